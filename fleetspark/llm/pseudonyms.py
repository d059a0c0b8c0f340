"""Replacing personal data by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format, so a card number
becomes another valid card number and a date another date.  The same value
gets the same pseudonym everywhere, which keeps documents linked, and only
the key leads back.
"""

from __future__ import annotations

import datetime
import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, END_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"]
ALPHABET_OF = {c: a for a in ALPHABETS for c in a}

NUMBER = re.compile(
    r"(?P<date>\d{4}-\d\d-\d\d(?!\w)|\d\d(?P<mark>[./])\d\d(?P=mark)\d{4}(?!\w))"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))"
    r"|(?P<card>\d{13,19}(?!\w)|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?!\w))"
    r"|(?P<phone>\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w))"
    r"|(?P<ssn>\d{3}-\d\d-\d{4}(?!\w))", re.ASCII)
INTERNATIONAL = re.compile(r"\d{1,15}(?:[ .-]?\(\d{1,5}\)|[ .-]\d{1,12}){0,7}(?<!\D\d)(?!\w)", re.ASCII)
# Telephone country codes with one and two digits; all others have three.
SHORT_COUNTRY_CODES = set("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                          "81 82 84 86 90 91 92 93 94 95 98".split())
IBAN = re.compile(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
DIGITS = re.compile(r"[0-9]+")
BEFORE_AT = re.compile(r"[\w.+-]+$")
AFTER_AT = re.compile(r"[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
ASSIGNED = re.compile(r"""[=:]\s*["']?([A-Za-z0-9_-]{16,})""")
SECRET_NAME = re.compile(r"(?:token|secret|password|key)[\"']?\s*$", re.IGNORECASE)


class Permuter:
    """Keyed permutations of the numbers below any size; ``kind`` picks one of many."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, kind: str, back: bool = False) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:  # a result beyond the size is permuted again, which keeps the mapping one to one
            left, right = value >> half, value & mask
            for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = right ^ self._scatter(r, left, size, kind, mask), left
                else:
                    left, right = right, left ^ self._scatter(r, right, size, kind, mask)
            value = left << half | right
            if value < size:
                return value

    def _scatter(self, r: int, part: int, size: int, kind: str, mask: int) -> int:
        text = f"{kind} {size} {r} {part}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=64).digest()) & mask

    def letters(self, text: str, kind: str, back: bool = False) -> str:
        """Permutes all texts of one pattern of digits, small and capital letters; other characters stay."""
        sets = [ALPHABET_OF.get(c) for c in text]
        out, value, size = list(text), 0, 1
        for c, a in zip(text, sets, strict=True):
            if a:
                value, size = value * len(a) + a.index(c), size * len(a)
        value = self(value, size, kind, back) if size > 1 else 0
        for k in reversed(range(len(text))):
            if sets[k]:
                value, at = divmod(value, len(sets[k]))
                out[k] = sets[k][at]
        return "".join(out)


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(c) if k % 2 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(payload)))
    return str(-total % 10)


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _refill(shape: str, characters: str) -> str:
    """Puts new digits and letters into the places of the old ones."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in shape)


def _number(permuter: Permuter, m: re.Match, back: bool) -> str | None:
    """The pseudonym of a number, or None if it isn't a valid one."""
    kind, text = next(k for k in ("date", "ip", "card", "phone", "ssn") if m[k]), m[0]
    digits = "".join(c for c in text if c.isdigit())
    if kind == "date":
        day, month, year = (text[8:], text[5:7], text[:4]) if text[4] == "-" else (text[:2], text[3:5], text[6:])
        month_first = text[4] != "-" and int(month) > 12  # only such dates can't be read the other way round
        if month_first:
            day, month = month, day
        try:
            place = datetime.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= place < END_DAY - FIRST_DAY:
            return None
        new = None
        while new is None or month_first and new.day <= 12:
            place = permuter(place, END_DAY - FIRST_DAY, kind, back)
            new = datetime.date.fromordinal(FIRST_DAY + place)
        if text[4] == "-":
            return new.isoformat()
        return new.strftime(f"%m{text[2]}%d{text[2]}%Y" if month_first else f"%d{text[2]}%m{text[2]}%Y")
    if kind == "ip":
        parts = text.split(".")
        if max(map(int, parts)) > 255 or any(len(p) > 1 and p[0] == "0" for p in parts):
            return None
        return ".".join(map(str, permuter(int.from_bytes(bytes(map(int, parts))), 2**32, kind, back).to_bytes(4)))
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        payload = permuter.letters(digits[:-1], kind, back)
        return _refill(text, payload + luhn_digit(payload))
    return _refill(text, permuter.letters(digits, kind, back))


def _international(permuter: Permuter, shape: str, back: bool) -> str | None:
    """The pseudonym of a telephone number after its plus sign; the country stays."""
    digits = "".join(c for c in shape if c.isdigit())
    if not 8 <= len(digits) <= 15:
        return None
    code = next((digits[:k] for k in (1, 2) if digits[:k] in SHORT_COUNTRY_CODES), digits[:3])
    return _refill(shape, code + permuter.letters(digits[len(code):], "phone", back))


def pseudonymise(text: str, permuter: Permuter, back: bool = False) -> tuple[str, int]:
    """The text with pseudonyms for personal data, and how many there are; ``back`` undoes it.

    Covers e-mail addresses, telephone (also international), card (by check digit), account (IBAN)
    and social security numbers, IPv4 addresses, dates from 1900 to 2099, and
    values assigned to a token, key, secret or password.
    """
    found = []  # (start, end, new text)
    at = text.find("@")
    while at >= 0:
        name, host = BEFORE_AT.search(text[max(0, at - 64):at]), AFTER_AT.match(text, at + 1)
        if name and host:
            site, dot, top = host[0].rpartition(".")
            found.append((at - len(name[0]), host.end(), permuter.letters(name[0], "name", back) + "@"
                          + permuter.letters(site, "site", back) + dot + top))
        at = text.find("@", host.end() if host else at + 1)
    for m in ASSIGNED.finditer(text):
        if SECRET_NAME.search(text[max(0, m.start() - 24):m.start()]):
            found.append((*m.span(1), permuter.letters(m[1], "secret", back)))
    done = 0
    for run in DIGITS.finditer(text):
        a = run.start()
        if a < done:
            continue
        before = text[a - 1] if a else " "
        if before.isalpha() and a > 1 and (m := IBAN.match(text, a - 2)) and not text[a - 3:a - 2].isalnum():
            plain = m[0].replace(" ", "")
            if _iban_rest(plain) == 1:
                own = permuter.letters(plain[4:], "account", back)
                check = f"{98 - _iban_rest(plain[:2] + '00' + own):02d}"
                found.append((*m.span(), _refill(m[0], plain[:2] + check + own)))
                done = m.end()
        elif not (before.isalnum() or before == "_" or before == "." and a > 1 and text[a - 2].isdigit()):
            m = INTERNATIONAL.match(text, a) if before == "+" and not text[max(0, a - 2):a - 1].isalnum() else None
            new = _international(permuter, m[0], back) if m else None
            if new is None:
                m = NUMBER.match(text, a)
                new = _number(permuter, m, back) if m else None
            if new is not None:
                found.append((*m.span(), new))
                done = m.end()
    parts, end, n = [], 0, 0
    for a, b, new in sorted(found):
        if a >= end:
            parts += [text[end:a], new]
            end, n = b, n + 1
    return "".join([*parts, text[end:]]), n


def pseudonymised(text: Column, key: bytes) -> Column:
    """Struct of the new ``text`` and ``n_replaced``; NULL stays NULL with none replaced."""
    @F.pandas_udf("text string, n_replaced int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        permuter = Permuter(key)
        return pd.DataFrame([(None, 0) if t is None else pseudonymise(t, permuter) for t in texts],
                            columns=["text", "n_replaced"])

    return replace(text)


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """The documents with pseudonyms in ``text``; all other columns and rows stay as they are."""
    return docs.withColumn("text", pseudonymised(F.col("text"), key)["text"])


EXAMPLE_KEY = b"replace this key and keep it secret"


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Every document's text with pseudonyms, and their number."""
    return read_table(spark, data_dir, "documents").select("doc_id", pseudonymised(F.col("text"), key).alias("new")).select(
        "doc_id", "new.*")
