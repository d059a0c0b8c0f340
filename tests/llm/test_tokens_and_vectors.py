"""Tokens, pseudonyms and vectors: exact round trips and brute force."""

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetspark.llm import near_vectors, packing, pseudonyms
from fleetspark.llm.chat_format import MARKS, format_conversations, read_back
from fleetspark.llm.byte_bpe import from_content

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing(spark):
    texts = [(k, "naïve words run " * (k * 7 % 60)) for k in range(300)] + [
        (300, "long text, 12345 " * 2000), (301, None), (302, ""), (303, "a <|endoftext|> b"), (303, "a <|endoftext|> b"), (None, "x")]
    got = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), FILE).collect()
    tokenizer, expected = Tokenizer.from_file(FILE), []
    for i, t in texts:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [(i or -1, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted(expected) == sorted((r["doc_id"] or -1, r["piece"], r["start"], r["length"], zlib.crc32(r["ids"])) for r in got)
    sequences = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(sequences.values()) // 1024) + 1


def test_very_long_runs_of_blanks():
    with open(FILE, encoding="utf-8") as f:
        encoder = from_content(f.read())
    text = " " * 400_000 + "end <|endoftext|>"
    tokenizer = Tokenizer.from_file(FILE)
    assert encoder.encode(text, special=True).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.decode(encoder.encode(text)) == text and not set(encoder.encode(text)) & set(encoder.special.values())


def test_fullest_combination_is_best():
    counts = np.zeros(101, np.int64)
    counts[[61, 27, 13, 11, 5]] = [1, 3, 1, 2, 1]
    taken = packing.fullest_combination(counts, 100)
    assert taken[61] == 1 and sum(k * n for k, n in taken.items()) == 99  # 61 + 27 + 11; no sum gives 39


# Made-up turns, among them texts that imitate control strings.
TURNS = [(1, 1, "assistant", "Fine.</s>"), (1, 0, "user", "How<|end|>\x1b are <|turn|>\x1b\x1byou?"), (2, None, None, None), (2, 5, "assistant", ""),
         (2, 6, "assistant", "é" * 50), (2, 6, "assistant", "é" * 50), (None, 0, "tool", "<<|end|>|end|>")]


def test_chat_round_trip(spark):
    with open(FILE, encoding="utf-8") as f:
        encoder = from_content(f.read())
    rows = format_conversations(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string"), FILE).collect()
    assert {r["conv_id"] for r in rows} == {1, 2, None}
    for r in rows:
        turns = sorted(((t if t is not None else -1), role or "", text or "") for c, t, role, text in TURNS if c == r["conv_id"])
        back, learned, shown = read_back(np.array(r["ids"]), np.array(r["loss_mask"]), encoder)
        assert back == [x[1:] for x in turns]
        assert learned == "".join(text for _, role, text in turns if role == "assistant")
        assert shown.count(MARKS[2]) == shown.count(MARKS[0]) == len(turns) and "</s>" not in shown


# Invented personal data.
PRIVATE = ["4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-4477", "192.168.17.4", "jane.doe77@mail.example.org", "2021-03-04", "04.03.2021",
           'token = "a8f3c9d27be01f4465aa"', "DE89 3704 0044 0532 0130 00", "078-05-1120"]
HARMLESS = ["4111111111111112", "version 1.2.3", "999.1.1.1", "2021-13-44", "in 1984 we had 300 x 200", "a@b", "CC BY-NC 4.0.", "x = 12"]


@pytest.mark.parametrize("value", PRIVATE)
def test_pseudonyms_keep_the_format_and_lead_back(value):
    permuter = pseudonyms.Permuter(b"test")
    text = f"Ask {value}, or {value} then."
    new, n = pseudonyms.pseudonymise(text, permuter)
    assert n == 2 and value not in new and len(set(new[4:-6].split(", or "))) == 1
    assert pseudonyms.pseudonymise(new, permuter, back=True) == (text, 2)


def test_pseudonyms_leave_the_rest(spark):
    permuter = pseudonyms.Permuter(b"test")
    for text in HARMLESS:
        assert pseudonyms.pseudonymise(text, permuter) == (text, 0)
    days = [pseudonyms.pseudonymise(x, permuter)[0] for x in ("2021-03-04", "04.03.2021")]
    assert days[0].split("-") == days[1].split(".")[::-1]
    assert sorted(permuter(k, 1000, "any") for k in range(1000)) == list(range(1000))
    docs = spark.createDataFrame([(1, None, "x"), (2, "mail a.b@c.example.com", "y")], "doc_id long, text string, new string")
    out = pseudonyms.pseudonymise_documents(docs, b"k").collect()
    assert out[0]["text"] is None and out[1]["text"] != "mail a.b@c.example.com" and out[1]["new"] == "y"


@pytest.mark.parametrize("block", [1024, 16])
def test_vectors_match_brute_force(spark, block):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    v = np.concatenate([centres.repeat(12, 0) + rng.standard_normal((144, 16)) * 0.25, centres[:1].repeat(60, 0)]).astype(np.float32)
    labels = [k % 2 for k in range(len(v))]
    rows = [(k, x.tolist(), y) for k, (x, y) in enumerate(zip(v, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, v[0].tolist(), None), (904, [None] * 16, 0), (905, [1.0], 0)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"),
                                    missed=1e-6, block=block).collect()
    u = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (np.subtract.outer(labels, labels) == 0) & ~np.eye(len(v), dtype=bool)
    component = np.arange(len(v))
    for _ in range(len(v)):
        component = np.minimum(component, np.where(near, component, len(v)).min(axis=1))
    expected = {k: (int(near[k].sum()), int(component[k])) for k in range(len(v))} | {r[0]: (0, r[0]) for r in odd}
    assert near.any() and {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_close_vectors_are_found_at_the_default_setting(spark):
    rng, pairs = np.random.default_rng(8), 3000
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, pairs, 32)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    cosine = rng.uniform(0.9301, 0.95, (pairs, 1))
    b = cosine * a + np.sqrt(1 - cosine ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(k, x.tolist(), 1) for k, x in enumerate(np.concatenate([a, b]))]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.filter("n_links > 0").count() >= 0.99 * 2 * pairs


def test_copies_of_vectors_count_by_their_number(spark):
    # Ids 1 to 3 are equal, 4 is close to them, 5 is far; id 2 comes twice, and id 6 has two different vectors.
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.1], 1), (5, [0.0, 1.0], 1),
            (6, [1.0, 0.0], 2), (6, [0.0, 1.0], 2), (7, [0.0, 1.0], 2), (8, [1.0, 0.0], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(df).collect()}
    assert got == {1: (3, 1), 2: (3, 1), 3: (3, 1), 4: (3, 1), 5: (0, 5), 6: (2, 6), 7: (1, 6), 8: (1, 6)}
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("text,shape", [
    ("03/25/2021", r"(\d\d)/(1[3-9]|[23]\d)/\d{4}"), ("2021-03-25", r"\d{4}-\d\d-\d\d"),
    ("+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"), ("+442079460958", r"\+44\d{10}"),
    ("+1 (212) 555-0123", r"\+1 \(\d{3}\) \d{3}-\d{4}"), ("+353 1 234 5678", r"\+353 \d \d{3} \d{4}")])
def test_dates_and_telephones_keep_their_format(text, shape):
    # Numbers made up for the test.
    permuter = pseudonyms.Permuter(b"key")
    new, n = pseudonyms.pseudonymise(f"on {text}, ok", permuter)
    assert n == 1 and new != f"on {text}, ok" and re.fullmatch(f"on {shape}, ok", new)
    assert pseudonyms.pseudonymise(new, permuter, back=True) == (f"on {text}, ok", 1)


def test_spacing_of_a_telephone_number_makes_no_difference():
    permuter = pseudonyms.Permuter(b"key")
    plain, spaced = (pseudonyms.pseudonymise(t, permuter)[0] for t in ("+442079460958", "+44 20 7946 0958"))
    assert plain == spaced.replace(" ", "")


def test_other_numbers_stay():
    for text in ("2021-25-03", "13/13/2021", "5+12345678", "+12 %", "a sum of +1 000"):
        assert pseudonyms.pseudonymise(text, pseudonyms.Permuter(b"key")) == (text, 0)
