"""Quality rules: how far a document's make-up lies from its language.

Two histograms of every document are compared with a reference of its
language by Jensen-Shannon distance: characters by class, and common words.
Symbol-ridden text and lists of loose words stray far from both.  Short
texts scatter widely, so there is a minimum length and their limits are wider.

Everything runs as built-in Spark expressions in one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.sources.tables import read_table

BLANK = r"[\x20\x09-\x0D]"

# Occurrences per 1,000 words of running text, by language.
COMMON_WORDS = {
    "en": {"the": 62, "of": 32, "and": 27, "to": 25, "a": 22, "in": 20, "is": 11, "that": 11, "for": 10, "it": 10,
           "was": 9, "with": 7, "on": 7, "as": 7, "by": 6, "be": 6},
    "fr": {"de": 50, "la": 28, "le": 22, "et": 20, "les": 16, "des": 15, "en": 12, "un": 11, "du": 11, "une": 9,
           "que": 9, "est": 8, "pour": 7, "qui": 7, "dans": 7, "au": 6},
    "de": {"der": 34, "die": 33, "und": 26, "in": 18, "den": 13, "von": 11, "zu": 10, "das": 10, "mit": 9, "sich": 8,
           "des": 8, "auf": 8, "ist": 8, "im": 7, "nicht": 7, "ein": 6},
    "es": {"de": 56, "la": 35, "que": 26, "el": 26, "en": 24, "y": 23, "los": 15, "las": 10, "se": 10, "del": 10,
           "un": 9, "por": 8, "con": 8, "no": 8, "una": 7, "para": 6},
}
# Shares of letters and other characters, blanks, sentence marks, digits and symbols.
CHARACTER_CLASSES = (0.810, 0.165, 0.020, 0.004, 0.001)


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 equal, 1 disjoint) of two arrays of shares."""
    def part(x, y):
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def _shares(counts: list[Column], total: Column) -> Column:
    return F.transform(F.array(*counts), lambda n: n / F.greatest(total, F.lit(1)))


def _by_language(lang: Column, values: dict) -> Column:
    """The literal of the row's language; NULL for languages without a reference."""
    out = F.lit(None)
    for name, value in values.items():
        out = F.when(lang == name, F.array(*map(F.lit, value))).otherwise(out)
    return out


def score_documents(docs: DataFrame, common_words: dict = COMMON_WORDS, character_classes: tuple = CHARACTER_CLASSES,
                    min_words: int = 50, max_repeat_percent: int = 50, max_char_distance: float = 0.13,
                    max_word_distance: float = 0.22, scatter_words: int = 60) -> DataFrame:
    """Counts, distances and verdict of every document.

    ``docs`` has ``text`` and ``lang``; the result holds the whole input row
    in the struct ``row`` (so no extra column can clash) beside the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, the distances, ``base_failed`` and ``kept``.

    Fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated three-word windows, fail the base rules.  The allowed
    distances widen by ``scatter_words / n_words`` for chance in short texts.

    A NULL text counts as empty and fails the base rules.  Documents whose
    language has no reference (or is NULL) are judged by characters alone.
    Equal rows get equal verdicts; an empty table gives an empty result.
    """
    langs = {k: list(v) for k, v in common_words.items()}
    expected = {k: [n / 1000 for n in v.values()] + [1 - sum(v.values()) / 1000] for k, v in common_words.items()}
    bins = max(map(len, langs.values()))
    if min(map(len, langs.values())) != bins:
        raise ValueError("every language needs the same number of common words")
    any_common = sorted({w for v in langs.values() for w in v})
    blanks = F.lit(" \t\n\x0b\x0c\r")

    d = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("body"))
    d = d.withColumn("bare", F.btrim("body", blanks))
    d = d.withColumn("words", F.when(F.col("bare") == "", F.array().cast("array<string>"))
                     .otherwise(F.split("bare", BLANK + "+")))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, blanks) != "")
    d = d.select(
        "row", F.size("words").cast("long").alias("n_words"), F.length("body").alias("n_chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        *[F.regexp_count("body", F.lit(x)).cast("long").alias(n)
          for n, x in (("n_symbols", "[#*$%&|<>]"), ("n_mark", r"[.,;:!?'\"()\-]"), ("n_digit", "[0-9]"))],
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        # The position of a window fills the low bits of its key, its hash the others.
        F.ceil(F.log2(F.size("words") + 1)).cast("int").alias("low_bits"),
        # Every common word keeps blanks of its own, so that removing one word leaves its neighbours whole.
        F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: w.isin(any_common)), "  "), F.lit(" ")).alias("common"))

    hashes, low_bits = F.col("hashes"), F.col("low_bits")
    d = d.withColumn("windows", F.sort_array(F.transform(
        F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.call_function("shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), low_bits)
        .bitwiseOR(i.cast("long")))))
    windows = F.col("windows")

    def key(x):
        return F.call_function("shiftright", x, low_bits)

    # Sorted by hash, equal windows are neighbours; their positions then say which words they cover.
    d = d.withColumn("at", F.sort_array(F.transform(F.filter(
        windows, lambda x, k: (key(x) == key(F.get(windows, k - 1))) | (key(x) == key(F.get(windows, k + 1)))),
        lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), low_bits) - 1))))
    at = F.col("at")
    covered = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3))))
    listed = _by_language(F.col("row.lang"), langs)

    def occurrences(word):
        return ((F.octet_length("common") - F.octet_length(F.replace("common", F.concat(F.lit(" "), word, F.lit(" ")))))
                / (F.octet_length(word) + 2)).cast("int")

    found = [occurrences(F.get(listed, F.lit(k))) for k in range(bins)]
    others = [F.col("n_chars") - F.col("word_chars"), F.col("n_mark"), F.col("n_digit"), F.col("n_symbols")]
    d = d.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
        _distance(_shares([F.col("n_chars") - sum(others[1:], others[0])] + others, F.col("n_chars")),
                  F.array(*map(F.lit, character_classes))).alias("char_distance"),
        F.when(listed.isNotNull(), F.array(*found)).alias("found"))
    counts = F.concat("found", F.array(F.col("n_words") - F.aggregate("found", F.lit(0), lambda a, x: a + x)))
    d = d.withColumn("word_distance", _distance(
        F.transform(counts, lambda n: n / F.greatest("n_words", F.lit(1))), _by_language(F.col("row.lang"), expected)))
    d = d.drop("found")
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    scatter = 1 + scatter_words / F.greatest("n_words", F.lit(1))
    strays = (F.col("char_distance") > max_char_distance * scatter) | (
        F.coalesce("word_distance", F.lit(0.0)) > max_word_distance * scatter)
    return d.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~strays)


def keep_natural(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass, with their own columns."""
    scored = score_documents(docs, **rules)
    # The row number, never negative, keeps Spark from moving the filter below and repeating all steps in it.
    return scored.select("row", (F.col("kept") & (F.monotonically_increasing_id() >= 0)).alias("kept")).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document in ``documents``."""
    return score_documents(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance",
        "word_distance", "base_failed", "kept")
