"""Seeded samples that are the same on every run and every partitioning.

Each row draws a keyed-hash uniform number from its id; a sample of k rows is
the k rows with the smallest numbers.  A threshold derived from the row count
first keeps only a little more than k rows, and exact ranks among those come
from the balanced position toolkit, so no single task sorts the sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.scalars import keyed_uniform
from fleetspark.operators import sequence

RANK_BUCKETS = 1 << 20


def smallest_by_hash(df: DataFrame, k: int, seed: int, key: str = "reading_id",
                     total: int | None = None) -> DataFrame:
    """Exactly min(k, rows) distinct rows, each equally likely, chosen by seed."""
    if k <= 0:
        return df.limit(0)
    total = df.count() if total is None else total
    drawn = df.withColumn("_u", keyed_uniform(seed, F.col(key)))
    keep = drawn
    if total > 0 and k < total:
        threshold = min(1.0, (k + 6.0 * math.sqrt(k) + 10.0) / total)
        kept = drawn.where(F.col("_u") < threshold)
        if threshold >= 1.0 or kept.count() >= k:
            keep = kept
    pos = sequence.with_positions(keep, [], ["_u", key], F.floor(F.col("_u") * RANK_BUCKETS))
    return pos.where(F.col("_pos") < k).drop("_pos", "_u")


def sample_exact(df: DataFrame, n: int = 1000, seed: int = 42, key: str = "reading_id") -> DataFrame:
    """A seeded random sample of at most n rows, distinct by ``key``."""
    return smallest_by_hash(df, n, seed, key)


def stratified_sample(df: DataFrame, label: str, fraction: float, shares: dict[int, float],
                      seed: int = 42, key: str = "reading_id") -> DataFrame:
    """Budget = fraction x rows; stratum s gets floor(budget x share_s) rows.

    Strata smaller than their quota are taken whole.  Strata are appended
    (UNION ALL).  Only the per-stratum counts reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    total = sum(counts.values())
    budget = fraction * total
    parts = []
    for value, share in shares.items():
        quota = int(math.floor(budget * share + 1e-9))
        stratum = df.where(F.col(label) == value)
        parts.append(smallest_by_hash(stratum, quota, seed, key, total=counts.get(value, 0)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
