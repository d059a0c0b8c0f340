"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors of unit length are projected on random directions, and the quantised
projections of several directions make a bucket, in several tables at once.
Vectors that meet in a bucket are compared exactly, block against block.

Equal vectors are compared once and counted by their number.  Ids and keys
are grouped first; a vector itself travels only to buckets where it has company.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fleetspark.llm.components import connected_components
from fleetspark.llm.storage import stored
from fleetspark.llm.words import mix
from fleetspark.sources.tables import read_table


def unit_vectors(v: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision."""
    v = v / np.abs(v).max(axis=1, keepdims=True)  # no overflow in the squares
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _same_cell(distance: float, width: float) -> float:
    """Chance that two points so far apart fall into one cell of a random projection."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_shape(vectors: int, threshold: float, width: float, missed: float, bucket: int = 64) -> tuple[int, int]:
    """Projections per table and tables, so that unrelated vectors rarely meet and close ones seldom don't."""
    near, far = _same_cell(math.sqrt(2 - 2 * threshold), width), _same_cell(math.sqrt(2), width)
    projections = max(2, math.ceil(math.log(max(vectors / bucket, 1)) / -math.log(far)))
    return projections, math.ceil(math.log(missed) / math.log(1 - near ** projections))


def near_vectors(vectors: DataFrame, threshold: float = 0.93, width: float = 1.5, missed: float = 0.001,
                 block: int = 1024, seed: int = 5) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (is that id).  A link at the threshold is missed with probability ``missed``,
    a closer one less often.

    Vectors that are NULL or all zeros, hold NULL or non-finite numbers, or
    have no label link with nothing; nor do vectors of different lengths.  Rows
    with equal ids belong to one component, and exact repeats of a row count once.  Buckets of more than ``block`` vectors
    are split, and their parts compared pair by pair in separate tasks.
    """
    # Vectors travel in the precision they came in.
    form = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    usable = stored(vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
                    .filter(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                            & F.exists("embedding", lambda x: x != 0))
                    .select("vec_id", "embedding", F.xxhash64("label", F.size("embedding")).alias("kind")), "vectors")
    largest = usable.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    projections, tables = table_shape(largest, threshold, width, missed)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                given = flat[starts[rows][:, None] + np.arange(dim)]
                v = unit_vectors(given)
                rng = np.random.default_rng((seed, int(dim)))
                cells = np.floor((v @ rng.standard_normal((dim, projections * tables))
                                  + rng.random(projections * tables) * width) / width).astype(np.int64)
                keys = np.repeat(batch.column("kind").to_numpy()[rows].view(np.uint64)[:, None], tables, 1)
                keys = mix(keys + np.arange(tables, dtype=np.uint64))
                for k in range(projections):
                    keys = mix(keys + cells[:, k::projections].view(np.uint64))
                kinds = batch.column("kind").to_numpy()[rows]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(rows)),
                    "copy": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16, salt=k.tobytes()).digest()
                                      for x, k in zip(v, kinds, strict=True)], pa.binary()),
                    "vector": pa.array([x.tobytes() for x in given.astype(form)], pa.binary()),
                    "keys": pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), tables).cast(pa.list_(pa.int64()))})

    hashed = stored(usable.mapInArrow(buckets, "vec_id long, copy binary, vector binary, keys array<long>"), "buckets")
    members = hashed.select("copy", "vec_id").distinct()
    copies = stored(members.groupBy("copy").agg(F.min("vec_id").alias("leader"), F.count("*").alias("n")), "copies")
    leaders = copies.select("copy", F.col("leader").alias("vec_id"), "n")
    at = ["vec_id", "copy"]
    keys = stored(hashed.select(*at, "keys").join(leaders, at).dropDuplicates(at)
                  .select(*at, "n", F.posexplode("keys").alias("table", "key")), "keys")
    parts = (keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
             .select("key", F.ceil(F.col("size") / block).cast("int").alias("parts")))
    shared = keys.join(parts, "key").groupBy(*at, "n").agg(F.collect_list(F.struct("table", "key", "parts")).alias("shared"))
    # Each part of a bucket meets itself and every other part once.
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    earlier = F.filter("shared", lambda x: x["table"] < F.col("table"))
    dealt = (shared.join(hashed.select(*at, "vector"), at).dropDuplicates(at)
             .select("*", F.inline("shared")).withColumn("earlier", earlier)
             .withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", "table", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", *at, "n", "vector", F.col("earlier.table").alias("met_tables"), F.col("earlier.key").alias("met_keys")))

    def compare(rows: pa.Table) -> pa.Table:
        ids, part = rows.column("vec_id").to_numpy(), rows.column("part").to_numpy()
        table, low, high = (rows.column(c)[0].as_py() for c in ("table", "low", "high"))
        v = unit_vectors(np.frombuffer(b"".join(rows.column("vector").to_pylist()), form).reshape(len(ids), -1).astype(float))
        n = rows.column("n").to_numpy()
        met = rows.column("met_tables").combine_chunks()
        keys, row = np.zeros((len(ids), table), np.int64), np.repeat(np.arange(len(ids)), met.value_lengths().to_numpy())
        keys[row, met.flatten().to_numpy()] = rows.column("met_keys").combine_chunks().flatten().to_numpy()
        a, b = np.flatnonzero(part == low), np.flatnonzero(part == high)
        i, j = np.nonzero(v[a] @ v[b].T >= threshold)
        i, j = a[i], b[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        # A pair that met in an earlier table was counted there.
        new = np.concatenate([~((keys[x] == keys[y]) & (keys[x] != 0)).any(axis=1)
                              for x, y in ((i[k:k + 100_000], j[k:k + 100_000]) for k in range(0, len(i), 100_000))]
                             or [np.zeros(0, bool)]) & (ids[i] != ids[j])
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, i[new], n[j[new]])
        np.add.at(links, j[new], n[i[new]])
        nearest, before = ids.copy(), None
        while before is None or (nearest != before).any():
            before = nearest.copy()
            np.minimum.at(nearest, i, before[j])
            np.minimum.at(nearest, j, before[i])
        some = (links > 0) | (nearest != ids)
        return pa.table({"copy": rows.column("copy").filter(pa.array(some)), "leader": ids[some], "links": links[some],
                         "nearest": nearest[some]})

    found = stored(dealt.groupBy("key", "low", "high").applyInArrow(
        compare, "copy binary, leader long, links long, nearest long"), "links")
    # Different vectors under one id tie their groups together.
    placed = members.join(copies, "copy")
    tied = placed.groupBy("vec_id").agg(F.min("leader").alias("a"), F.max("leader").alias("z")).filter("a < z").join(
        placed.select("vec_id", F.col("leader").alias("b")), "vec_id").select("a", "b")
    classes = connected_components(found.select(F.col("leader").alias("a"), F.col("nearest").alias("b")).union(tied))
    groups = (copies.join(found.groupBy("copy").agg(F.sum("links").alias("links")), "copy", "left")
              .join(classes.withColumnRenamed("id", "leader"), "leader", "left")
              .select("copy", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                      F.coalesce("component", "leader").alias("component")))
    linked = members.join(groups, "copy").groupBy("vec_id").agg(
        F.sum("links").alias("n_links"), F.min("component").alias("component"))
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-equal vectors in ``embeddings``."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
