"""Phrases whose words stand together more often than their parts would suggest.

Only windows of the longest phrase length are ever counted: each word with
those that follow it in the same piece of text, padded where the piece ends.
A ROLLUP over the words of these windows then gives the counts of all shorter
phrases, single words and whole languages as sums of their continuations.

Tasks count the windows of their texts first and send them as blocks of word
numbers with a small vocabulary, a few bytes for each different window.  What
follows the words of a rare window is dropped before the ROLLUP, so its input
grows with the number of words and frequent phrases, not of all windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetspark.llm.storage import stored
from fleetspark.llm.words import mix, slices
from fleetspark.sources.tables import read_table

PIECE_END = r"[.,;:!?\n\x0B\f\r]+"  # no phrase goes beyond these characters
SLICE = 4_000_000  # bytes of text counted at once
GROUP = 8_000_000  # bytes of text whose windows are added up in one task


def _windows(texts: pa.Array, size: int) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct words of some texts after an empty one, and for each word its number and those of the words after it (0: none)."""
    ended = pc.binary_join_element_wise(texts, *pa.array([".", ""], pa.large_string()))
    words = pc.list_flatten(pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(ended), PIECE_END, " . ")))
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    known = coded.dictionary
    numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    end = known.index(pa.scalar(".", known.type)).as_py() + 1
    numbers = np.concatenate([np.where(numbers == end, 0, numbers), np.zeros(size, np.int64)])
    columns = [numbers[:-size]]
    for k in range(1, size):
        columns.append(np.where(columns[-1] > 0, numbers[k:k - size], 0))
    full = columns[0] > 0
    return pa.concat_arrays([pa.array([""], known.type), known]), [c[full] for c in columns]


def _added_up(columns: list[np.ndarray], times: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows in rising order, with the sum of their times."""
    width = max((int(c.max(initial=0)) for c in columns), default=0) + 1
    key, most = columns[0], width
    for c in columns[1:]:
        if most * width > 2**63:  # ranks keep the key below the square of the number of rows
            ranked, key = np.unique(key, return_inverse=True)
            most = len(ranked)
        key, most = key * width + c, most * width
    order = np.argsort(key)
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    return [c[order[first]] for c in columns], np.add.reduceat(times[order], first) if len(first) else times


def _blocks(lang: str, words: pa.Array, columns: list[np.ndarray], times: np.ndarray, dealt: np.ndarray) -> pa.RecordBatch:
    """One row for each group that windows are dealt to, with only the words that occur there, numbered in the smallest integers."""
    order = np.argsort(dealt, kind="stable")
    parts, starts = np.unique(dealt[order], return_index=True)
    borders = np.append(starts, len(order)).astype(np.int32)
    used, windows = [np.zeros(0, np.int32)], []
    for a, b in pairwise(borders):
        numbers = pa.array(np.concatenate([c[order[a:b]] for c in columns]).astype(np.int32)).dictionary_encode()
        used.append(numbers.dictionary.to_numpy())
        windows.append(numbers.indices.to_numpy().astype(np.min_scalar_type(len(used[-1]))).tobytes())
    known = pa.LargeListArray.from_arrays(np.cumsum([len(u) for u in used]), words.cast(pa.string()).take(pa.array(np.concatenate(used))))
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(parts), pa.string()), "part": pa.array(parts.astype(np.int32)),
        "words": pc.binary_join(known, " "),
        "windows": pa.array(windows, pa.binary()), "times": pa.ListArray.from_arrays(borders, times[order])})


def count_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """Occurrences of all phrases of up to ``longest`` words that occur ``min_count`` times or more.

    Takes ``lang`` and ``text``; returns ``lang``, ``phrase`` (words joined by blanks), ``size`` and ``times``.  The
    row of size 0 has the number of all words of the language.  A to Z count as small letters.  A NULL text is
    empty, a NULL language ``und``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // GROUP))
    names = [f"w{k}" for k in range(1, longest + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique():
                texts = batch.column("text").filter(pc.equal(langs, lang)).cast(pa.large_string())
                for a, b in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), SLICE):
                    words, columns = _windows(texts[a:b], longest)
                    columns, times = _added_up(columns, np.ones(len(columns[0]), np.int64))
                    codes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
                    dealt = mix(codes[columns[0]] * np.uint64(31) + codes[columns[min(1, longest - 1)]]) % np.uint64(groups)
                    yield _blocks(lang.as_py(), words, columns, times, dealt.astype(np.min_scalar_type(groups)))

    def add(blocks: pa.Table) -> pa.Table:
        """Adds up equal windows; words that only continue rare phrases become empty."""
        known = pc.split_pattern(blocks.column("words").combine_chunks().cast(pa.large_string()), " ")
        words = pa.concat_arrays([pa.array([""], pa.large_string()), known.flatten()]).dictionary_encode()
        codes, start, windows = words.indices.to_numpy(), 1, []
        times = [x.values.to_numpy() for x in blocks.column("times")]
        for n, block, t in zip(pc.list_value_length(known).to_pylist(), blocks.column("windows"), times, strict=True):
            numbers = np.frombuffer(block.as_py(), np.min_scalar_type(n)).reshape(longest, len(t)).astype(np.int64)
            windows.append(codes[numbers + start])
            start += n
        columns, times = _added_up([c.astype(np.int64) for c in np.concatenate(windows, axis=1)], np.concatenate(times))
        for k in range(longest, 1, -1):
            new = np.any([np.diff(c, prepend=-1) != 0 for c in columns[:k]], axis=0)
            sums = np.add.reduceat(times, np.flatnonzero(new))
            columns[k - 1] = np.where(sums[np.cumsum(new) - 1] < min_count, 0, columns[k - 1])
        columns, times = _added_up(columns, times)
        return pa.table({"lang": pa.array([blocks.column("lang")[0].as_py()] * len(times), pa.string())} | {
            n: words.dictionary.take(pa.array(c)).cast(pa.string()) for n, c in zip(names, columns, strict=True)} | {"times": times})

    windows = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
               .mapInArrow(count, "lang string, part int, words string, windows binary, times array<long>")
               .groupBy("lang", "part").applyInArrow(add, "lang string, " + "".join(f"{n} string, " for n in names) + "times long"))
    sums = (windows.rollup("lang", *names).agg(F.sum("times").alias("times"), F.grouping_id().alias("level"))
            .filter(F.col("lang").isNotNull()))
    for n in names:  # padded windows count for their beginnings only
        sums = sums.filter(F.col(n).isNull() | (F.col(n) != ""))
    size = F.size(F.filter(F.array(*names), lambda w: w.isNotNull()))
    return (sums.select("lang", F.concat_ws(" ", *names).alias("phrase"), size.alias("size"), "times")
            .filter((F.col("times") >= min_count) | (F.col("size") == 0)))


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, covered_percent: int = 50) -> DataFrame:
    """Scores the phrases of 2 to ``longest`` words of each language.

    A phrase that occurs ``a`` times is cut in two where the score is lowest, the earliest cut among equal ones.  With
    ``l`` and ``r`` occurrences of the two parts, the score is a million times a * a / (l * r), rounded down.
    Phrases of which a longer one covers ``covered_percent`` of the occurrences or more are left out.  Returns
    ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    counts = stored(count_phrases(docs, longest, min_count), "phrases")
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - size)").alias("rest"))
    for part, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.filter("size > 0").select("lang", F.col("phrase").alias(part), F.col("times").alias(times)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    whole = F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]).cast("decimal(31,0)")
    cuts = cuts.withColumn("above", whole).withColumn("below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    inner = F.expr("""flatten(transform(sequence(2, size - 1), n ->
        transform(sequence(1, size - n + 1), k -> array_join(slice(split(phrase, ' '), k, n), ' '))))""")
    covered = (phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(covered, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    words = counts.filter("size = 0").select("lang", F.col("times").alias("n"))
    return kept.join(words, "lang").select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def top_collocations(spark: SparkSession, data_dir: str, most: int = 2000) -> DataFrame:
    """The best-scored phrases of each language of the documents."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(read_table(spark, data_dir, "documents")).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


TOP_COLLOCATIONS_SQL = r"""
WITH texts AS (
  SELECT coalesce(lang, 'und') AS lang,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
pieces AS (SELECT lang, unnest(string_split_regex(text, '[.,;:!?\n\x0B\f\r]')) AS piece FROM texts),
words AS (SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces),
runs AS (SELECT lang, len(w) AS size, w, unnest(range(1, len(w) + 1)) AS i FROM words),
phrases AS (
  SELECT lang, array_to_string(w[i:i + n - 1], ' ') AS phrase, n, count(*) AS f
  FROM runs, (SELECT unnest([1, 2, 3]) AS n) WHERE i + n - 1 <= size GROUP BY ALL),
totals AS (SELECT lang, sum(f) AS n FROM phrases WHERE n = 1 GROUP BY lang),
cuts AS (
  SELECT p.lang, p.phrase, p.n AS size, p.f AS a, k, string_split(p.phrase, ' ') AS w
  FROM phrases p, (SELECT unnest([1, 2]) AS k) WHERE p.n > 1 AND p.f >= 10 AND k < p.n),
scored AS (
  SELECT c.lang, c.phrase, c.size, c.a, k, x.f AS l, y.f AS r,
         (1000000::HUGEINT * c.a * c.a) // (x.f::HUGEINT * y.f) AS score
  FROM cuts c JOIN phrases x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[1:k], ' ')
  JOIN phrases y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[k + 1:], ' ')),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
longer AS (
  SELECT lang, phrase, max(a) AS a FROM (
    SELECT lang, array_to_string(w[1:2], ' ') AS phrase, a FROM cuts WHERE size = 3
    UNION ALL SELECT lang, array_to_string(w[2:3], ' '), a FROM cuts WHERE size = 3) GROUP BY ALL),
kept AS (SELECT c.* FROM lowest c LEFT JOIN longer b USING (lang, phrase) WHERE b.a IS NULL OR 100 * b.a < 50 * c.a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
       a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""
