"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, each weighted by how often
it occurs there and, mildly, by how rare it is in the corpus.  Improved
consistent weighted sampling draws from two documents the same sample with
a probability equal to their weighted Jaccard similarity.  Documents that
agree in a whole band of samples share a bucket.  All documents of a bucket
are compared, block against block, unless they are in one class already, and
count as near copies once their exact weighted similarity reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.storage import stored
from fleetspark.llm.words import Words, mix, slices, text_bytes
from fleetspark.sources.tables import read_table

COUNTERS = 1 << 18  # shared counters of the document frequencies
DRAWS = 1 << 14  # random triples behind each sample
PART_BYTES = 1 << 24  # shingles of a part of a bucket


def _shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice of texts: first row, borders, distinct shingles of each text, their counts, and word-sequence keys.

    A text of fewer words than a shingle counts as one shingle of all of them.
    """
    data, borders = text_bytes(texts)
    for a, b in slices(np.diff(borders)):
        words = Words(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
        hashes, first = words.windows(size)
        rows = np.searchsorted(words.borders, first, "right") - 1
        n_words = np.diff(words.borders)
        order = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.borders[:-1], n_words).astype(np.uint64)
        placed = np.concatenate([mix(words.hashes + order * np.uint64(0x9E3779B97F4A7C15)), np.zeros(1, np.uint64)])
        keys = np.where(n_words > 0, np.add.reduceat(placed, np.minimum(words.borders[:-1], len(placed) - 1)), 0)
        short = np.flatnonzero((n_words > 0) & (n_words < size))
        hashes, rows = np.concatenate([hashes, keys[short]]), np.concatenate([rows, short])
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(hashes)))
        yield a, np.searchsorted(rows[at], np.arange(b - a + 1)), hashes[at], counts, keys


def shingle_weights(docs: DataFrame, size: int, rarity: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that weights shingles, given their hashes and counts in a text.

    Document frequencies are counted over the whole corpus in a fixed number
    of shared counters, less the average that other shingles add to one.
    The weight is count * (1 + rarity * idf), idf running from 0 (in every
    document) to 1 (in one).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for _, _, hashes, _, _ in _shingles(batch.column(0), size):
                total += np.bincount((hashes >> np.uint64(46)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        block = used >> 12
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        ends = np.append(cuts, len(used))[1:]
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([-1, *block[cuts].tolist()], pa.int32()),
            "places": pa.array([[0], *[(used[a:b] & 4095).tolist() for a, b in zip(cuts, ends, strict=True)]], pa.list_(pa.int32())),
            "counts": pa.array([[documents], *[total[used[a:b]].tolist() for a, b in zip(cuts, ends, strict=True)]], pa.list_(pa.int64()))})

    def add(parts: pa.Table) -> pa.Table:
        total = np.bincount(parts.column("places").combine_chunks().flatten().to_numpy(),
                            parts.column("counts").combine_chunks().flatten().to_numpy(), minlength=4096)
        return pa.table({"block": parts.column("block")[:1], "counts": pa.array([total.astype(np.int64).tolist()])})

    seen, documents = np.zeros(COUNTERS), 1
    for block, counts in (docs.select("text").mapInArrow(count, "block int, places array<int>, counts array<long>")
                          .groupBy("block").applyInArrow(add, "block int, counts array<long>").collect()):
        if block < 0:
            documents = max(counts[0], 1)
        else:
            seen[block * 4096:(block + 1) * 4096] = counts
    frequency = np.clip(seen - seen.mean(), 1, documents)
    factor = (1 + rarity * np.log(documents / frequency) / np.log(documents + 1)).astype(np.float32)
    return lambda hashes, counts: counts.astype(np.float32) * factor[(hashes >> np.uint64(46)).astype(np.int64)]


class Sampler:
    """Improved consistent weighted sampling: as many samples of each text as there are multipliers.

    A shingle's random numbers for a sample are taken from a table by its
    hash; equal draws are told apart by further bits of the hash.
    """

    def __init__(self, samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self.multipliers = rng.integers(1, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.r = rng.gamma(2, 1, (samples, DRAWS)).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, (samples, DRAWS))).astype(np.float32)
        self.beta = rng.random((samples, DRAWS), np.float32)

    def __call__(self, hashes: np.ndarray, weights: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """One row of samples for each (non-empty) text."""
        log_w = np.log(weights)
        out = np.empty((len(borders) - 1, len(self.multipliers)), np.uint64)
        for k, m in enumerate(self.multipliers):
            own = hashes * m
            draw = (own >> np.uint64(50)).astype(np.int32)
            r, beta = self.r[k][draw], self.beta[k][draw]
            steps = np.floor(log_w / r + beta) - beta + np.float32(1)
            rank = (self.log_c[k][draw] - r * steps).view(np.int32)
            rank = np.where(rank < 0, ~rank, rank ^ np.int32(-2**31)).view(np.uint32)  # in the order of the floats
            out[:, k] = np.minimum.reduceat(rank.astype(np.uint64) << np.uint64(32) | own & np.uint64(2**32 - 1),
                                            borders[:-1])
        return out


def _links_between(ids: np.ndarray, classes: np.ndarray, ours: np.ndarray, theirs: np.ndarray, earlier: np.ndarray,
                   hashes: list[np.ndarray], weights: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the classes of near copies among two parts of a bucket, or within one part.

    ``ours`` and ``theirs`` are the places of the two parts.  ``earlier`` holds
    each document's keys of the bands before; who agrees in one of them met there.
    """
    sizes = np.array([len(h) for h in hashes])
    starts = np.cumsum(sizes) - sizes
    known, place = np.unique(np.concatenate(hashes), return_inverse=True)
    flat = np.concatenate(weights)
    total = np.add.reduceat(flat, starts, dtype=np.float64)
    own, classes, found = np.zeros(len(known), np.float32), classes.copy(), []
    within = ours is theirs
    for n, i in enumerate(ours):
        others = theirs[n + 1:] if within else theirs
        others = others[classes[others] != classes[i]]
        others = others[np.minimum(total[others], total[i]) >= threshold * np.maximum(total[others], total[i]) * (1 - 1e-9)]
        others = others[~(earlier[others] == earlier[i]).any(axis=1)]
        if not len(others):
            continue
        mine = slice(starts[i], starts[i] + sizes[i])
        own[place[mine]] = flat[mine]
        ends = np.cumsum(sizes[others])
        begins = ends - sizes[others]
        at = np.arange(ends[-1]) + np.repeat(starts[others] - begins, sizes[others])
        shared = np.add.reduceat(np.minimum(own[place[at]], flat[at]), begins, dtype=np.float64)
        own[place[mine]] = 0
        near = others[shared >= threshold * (total[i] + total[others] - shared)]
        joined, first = np.unique(classes[near], return_index=True)
        found += [(ids[i], ids[j]) for j in near[first]]
        classes[np.isin(classes, joined)] = classes[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return a, b


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, bands: int = 12, rows: int = 4,
                      rarity: float = 0.1, part: int = 512, seed: int = 11) -> DataFrame:
    """Per document id its class: ``doc_id``, ``class_id`` (smallest id in it) and ``kept`` (is that id).

    Documents with the same words in the same order form one class at once
    and go on as one.  Each document is first checked against the smallest
    one that it shares a bucket with, which settles most groups.  Then every
    bucket that still holds several classes is compared whole; those of more
    than ``part`` documents are split, and their parts meet pair by pair in
    separate tasks.  With the defaults a pair at the threshold shares a bucket,
    and so is compared, with 99.8 % chance.

    Texts without words, NULL ones included, are in no class but their own.
    Rows without an id are left out.  Rows with equal ids count as one
    document.  Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    weigh = shingle_weights(docs, shingle, rarity)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(bands * rows, seed)
        for batch in batches:
            for a, borders, hashes, counts, keys in _shingles(batch.column("text"), shingle):
                full = np.flatnonzero(np.diff(borders))
                found = np.zeros((len(keys), bands), np.int64)
                if len(full):
                    samples = sampler(hashes, weigh(hashes, counts), np.append(borders[full], len(hashes)))
                    band = np.zeros((len(full), bands), np.uint64)
                    for k in range(rows):
                        band = mix(band + samples[:, k::rows] + np.arange(bands, dtype=np.uint64))
                    found[full] = band.view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(found.ravel(), bands).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, len(keys)), "words_key": pa.array(keys.view(np.int64)),
                    "bands": lists})

    sampled = stored(docs.mapInArrow(sample, "doc_id long, words_key long, bands array<long>"), "samples")
    full = sampled.filter("words_key <> 0")
    copies = full.groupBy("words_key").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    copies = stored(copies, "copies")

    banded = copies.select(F.col("first").alias("doc_id"), "bands", F.posexplode("bands").alias("band", "key"))
    leaders = banded.groupBy("band", "key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).filter("a < z")
    members = stored(banded.join(leaders.drop("z"), ["band", "key"]), "members")

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, borders, hashes, counts, _ in _shingles(batch.column("text"), shingle):
                weights = weigh(hashes, counts)
                cut = [slice(*x) for x in zip(borders[:-1], borders[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, len(cut)),
                    "shingles": pa.array([hashes[c].tobytes() for c in cut], pa.binary()),
                    "weights": pa.array([weights[c].tobytes() for c in cut], pa.binary()),
                    "size": pa.array(np.diff(borders) * 12, pa.int64())})

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for row in range(batch.num_rows):
                (s, v), (t, w) = ((np.frombuffer(batch.column(f"shingles_{x}")[row].as_buffer(), np.uint64),
                                   np.frombuffer(batch.column(f"weights_{x}")[row].as_buffer(), np.float32)) for x in "ab")
                at = np.minimum(np.searchsorted(t, s), len(t) - 1)
                shared = float(np.minimum(v, w[at])[t[at] == s].sum(dtype=np.float64))
                near.append(shared >= threshold * (v.sum(dtype=np.float64) + w.sum(dtype=np.float64) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    sets = stored(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                  .mapInArrow(weighted, "doc_id long, shingles binary, weights binary, size long").filter("size > 0"), "shingles")

    closest = members.filter("doc_id <> a").groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a"))
    for x in "ab":
        closest = closest.join(sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"shingles_{x}"),
                                           F.col("weights").alias(f"weights_{x}")), x)
    links = stored(closest.select("a", "b", "shingles_a", "weights_a", "shingles_b", "weights_b")
                   .mapInArrow(alike, "a long, b long"), "links")

    classes = connected_components(links).withColumnRenamed("id", "doc_id")
    members = stored(members.drop("a").join(classes, "doc_id", "left").join(sets.select("doc_id", "size"), "doc_id")
                     .withColumn("class", F.coalesce("component", "doc_id")).drop("component"), "classes")
    parts = (members.groupBy("band", "key")
             .agg(F.min("class").alias("low"), F.max("class").alias("high"),
                  F.ceil(F.greatest(F.count("*") / part, F.sum("size") / PART_BYTES)).cast("int").alias("parts"))
             .filter("low < high").select("band", "key", "parts"))
    # Each part of a bucket meets itself and every other part once.
    dealt = (members.drop("size").join(parts, ["band", "key"])
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
             .drop("parts", "other").join(sets.drop("size"), "doc_id"))

    def compare(rows: pa.Table) -> pa.Table:
        band, low, high = (rows.column(c)[0].as_py() for c in ("band", "low", "high"))
        own = rows.column("part").to_numpy()
        ours = np.flatnonzero(own == low)
        a, b = _links_between(
            rows.column("doc_id").to_numpy(), rows.column("class").to_numpy(), ours,
            ours if low == high else np.flatnonzero(own == high),
            rows.column("bands").combine_chunks().flatten().to_numpy().reshape(len(own), -1)[:, :band],
            [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")],
            [np.frombuffer(x.as_buffer(), np.float32) for x in rows.column("weights")], threshold)
        return pa.table({"a": a, "b": b})

    classes = connected_components(links.union(
        dealt.groupBy("band", "key", "low", "high").applyInArrow(compare, "a long, b long")))

    firsts = copies.join(classes, copies["first"] == classes["id"], "left").select(
        "words_key", F.coalesce("component", "first").alias("class_id"))
    return (sampled.join(firsts, "words_key", "left").groupBy("doc_id")
            .agg(F.coalesce(F.min("class_id"), "doc_id").alias("class_id"))
            .withColumn("kept", F.col("class_id") == F.col("doc_id")))


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents without their near copies; the smallest id of a class stays, and so do rows without an id."""
    gone = near_copy_classes(docs, **settings).filter("NOT kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"].cast("long") == F.col("gone_id"), "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))
