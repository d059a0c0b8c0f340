"""Ordered per-device computations that stay balanced when one device is huge.

A window partitioned by device alone sends all of a device's rows to one
task.  Here each ordered partition (a device, a trip) is cut into chunks by
a key that grows with the order (the UTC hour of the reading by default).
Rows are processed within (partition, chunk) windows, and only small
per-chunk summaries are combined across chunks:

* ``with_positions``: the exact 0-based position of each row in its
  partition, from per-chunk counts and a running sum over the chunks;
* ``lag_by_position``: the value k rows earlier, by an equi-join on position;
* ``fill``: last (or next) non-NULL value, carried across chunk borders;
* ``next_event``: the first event at or after each row's time;
* ``values_at_ranks`` and ``running_totals``: order statistics and running sums
  of values that are counted before they are ordered;
* ``ewma``: exponentially weighted mean of earlier values, exact to double
  precision, over fixed-size blocks of positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def hour_chunk(ts: str = "timestamp") -> Column:
    """Default chunk key for time-ordered partitions."""
    return F.date_trunc("hour", F.col(ts))


def _order_cols(order: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc_nulls_first() if descending else F.col(c).asc_nulls_first()
            for c in order]


def with_positions(df: DataFrame, part: Sequence[str], order: Sequence[str], chunk,
                   pos_col: str = "_pos", total_col: str | None = None,
                   weight: Column | None = None) -> DataFrame:
    """Adds the 0-based position of each row within ``part`` in ``order``.

    ``chunk`` (a column, or a list of columns from coarse to fine) must never
    decrease along ``order`` within a partition.  Offsets are summed level by
    level: across coarse chunks over a small per-chunk summary, then across
    the fine chunks inside each coarse one, so no summary window grows with
    the data and rows are numbered only within the finest chunk.  The order
    must be total for positions to be deterministic.  With ``total_col`` the
    partition's row count is added; with a 0/1 ``weight``, positions count
    only earlier rows of weight 1.
    """
    part = list(part)
    levels = list(chunk) if isinstance(chunk, (list, tuple)) else [chunk]
    names = [f"_chunk{i}" for i in range(len(levels))]
    w = F.lit(1) if weight is None else weight
    d = df.withColumns({n: c for n, c in zip(names, levels)}).withColumn("_w", w.cast("long"))
    counts = d.groupBy(*part, *names).agg(F.sum("_w").alias("_cnt"))
    offsets = None
    for i, name in enumerate(names):
        outer = [*part, *names[:i]]
        level = counts.groupBy(*outer, name).agg(F.sum("_cnt").alias("_lvl"))
        running = Window.partitionBy(*outer).orderBy(name).rowsBetween(UNBOUNDED, -1)
        level = level.select(*outer, name, F.coalesce(F.sum("_lvl").over(running), F.lit(0)).alias(f"_off{i}"))
        offsets = level if offsets is None else offsets.join(level, outer, "inner")
    offsets = offsets.withColumn("_offset", sum((F.col(f"_off{i}") for i in range(len(names))), F.lit(0)))
    keep = [*part, *names, "_offset"]
    if total_col:
        totals = counts.groupBy(*part).agg(F.sum("_cnt").alias(total_col))
        if part:
            offsets = offsets.join(totals, part, "inner")
        else:  # one global total: a scalar subquery
            offsets = offsets.withColumn(total_col, totals.select(total_col).scalar())
        keep.append(total_col)
    in_chunk = Window.partitionBy(*part, *names).orderBy(*_order_cols(order))
    if weight is None:
        local = d.withColumn("_local", F.row_number().over(in_chunk) - 1)
    else:
        local = d.withColumn("_local", F.coalesce(
            F.sum("_w").over(in_chunk.rowsBetween(UNBOUNDED, -1)), F.lit(0)))
    joined = local.join(offsets.select(*keep), [*part, *names], "inner")
    return joined.withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_offset", "_local", "_w", *names)


def second_chunks(ts: str = "timestamp") -> list[Column]:
    """Coarse-to-fine chunks for orders over the whole fleet: hour, then second."""
    return [F.date_trunc("hour", F.col(ts)), F.unix_seconds(F.col(ts))]


def lag_by_position(df: DataFrame, part: Sequence[str], values: dict[str, str], k: int,
                    pos_col: str = "_pos") -> DataFrame:
    """Adds, for each ``source: target`` pair, the source value k positions earlier.

    Rows with fewer than k earlier rows get NULL.  The join on (partition,
    position) is hash-partitioned on both, so a hot partition spreads out.
    """
    part = list(part)
    earlier = df.select(*part, (F.col(pos_col) + k).alias(pos_col),
                        *[F.col(src).alias(dst) for src, dst in values.items()])
    return df.join(earlier, [*part, pos_col], "left")


def fill(df: DataFrame, part: Sequence[str], order: Sequence[str], chunk: Column,
         cols: Sequence[str], direction: str = "forward", inclusive: bool = True,
         suffix: str = "") -> DataFrame:
    """Replaces NULLs by the nearest non-NULL value of the same partition.

    ``forward`` takes the last earlier value, ``backward`` the first later
    one; with ``inclusive=False`` a row never takes its own value.  Values
    with no candidate stay NULL.  Results go to ``<col><suffix>``.
    """
    part, cols = list(part), list(cols)
    descending = direction == "backward"
    d = df.withColumn("_chunk", chunk)
    frame_end = 0 if inclusive else -1
    local_w = (Window.partitionBy(*part, "_chunk").orderBy(*_order_cols(order, descending))
               .rowsBetween(UNBOUNDED, frame_end))
    local = d.withColumns({f"_loc_{c}": F.last(c, ignorenulls=True).over(local_w) for c in cols})
    pick = F.min_by if descending else F.max_by
    summary = d.groupBy(*part, "_chunk").agg(*[
        pick(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order]))).alias(f"_end_{c}")
        for c in cols])
    chunk_order = F.col("_chunk").desc() if descending else F.col("_chunk").asc()
    carry_w = Window.partitionBy(*part).orderBy(chunk_order).rowsBetween(UNBOUNDED, -1)
    carries = summary.select(*part, "_chunk", *[
        F.last(f"_end_{c}", ignorenulls=True).over(carry_w).alias(f"_car_{c}") for c in cols])
    joined = local.join(carries, [*part, "_chunk"], "inner")
    out = joined.withColumns({f"{c}{suffix}": F.coalesce(F.col(f"_loc_{c}"), F.col(f"_car_{c}"))
                              for c in cols})
    return out.drop("_chunk", *[f"_loc_{c}" for c in cols], *[f"_car_{c}" for c in cols])


def next_event(df: DataFrame, part: Sequence[str], at: str, events: DataFrame, event_at: str,
               out_col: str) -> DataFrame:
    """Adds the time of the partition's first event at or after each row's time ``at`` (NULL if none).

    Rows without a time find no event.  Both sides are merged in time order,
    so no row is paired with more than one event.
    """
    rows = df.withColumns({"_at": F.coalesce(F.col(at), F.timestamp_seconds(F.lit(0))), "_event": F.lit(None).cast("timestamp"),
                           "_is_event": F.lit(0)})
    both = rows.unionByName(events.where(F.col(event_at).isNotNull()).select(
        *part, F.col(event_at).alias("_at"), F.col(event_at).alias("_event"), F.lit(1).alias("_is_event")),
        allowMissingColumns=True)
    found = fill(both, part, ["_at", "_is_event"], hour_chunk("_at"), ["_event"], "backward")
    return found.where("_is_event = 0").withColumn(out_col, F.when(F.col(at).isNotNull(), F.col("_event"))).drop(
        "_at", "_event", "_is_event")


def value_chunk(value: str) -> Column:
    """Chunk key for orders by a number of any size: steps of a hundredth of a percent."""
    v = F.col(value)
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * 10_000)


def values_at_ranks(df: DataFrame, part: Sequence[str], value: str, ranks: dict[str, Column]) -> DataFrame:
    """One row per partition: ``n`` values and, for each name, the value at a 0-based rank.

    A rank is an expression of ``n``.  Counts per chunk of values tell which
    chunks hold the ranks, and only their values are ordered, each once with
    its number of repeats.
    """
    part = list(part)
    vals = df.where(F.col(value).isNotNull()).select(*part, F.col(value).cast("double").alias("_v")).withColumn(
        "_chunk", value_chunk("_v"))
    whole = Window.partitionBy(*part)
    chunks = vals.groupBy(*part, "_chunk").agg(F.count("*").alias("_c")).withColumns({
        "n": F.sum("_c").over(whole),
        "_end": F.sum("_c").over(whole.orderBy("_chunk").rowsBetween(UNBOUNDED, 0))})
    asked = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank"))
                                for name, rank in ranks.items()])).alias("t")
    wanted = chunks.select("*", asked).where("t.rank >= _end - _c AND t.rank < _end").select(
        *part, "n", "_chunk", "t.name", F.expr("t.rank - (_end - _c)").alias("_rank"))
    in_chunk = Window.partitionBy(*part, "_chunk").orderBy("_v").rowsBetween(UNBOUNDED, 0)
    ordered = (vals.join(wanted.select(*part, "_chunk").distinct(), [*part, "_chunk"], "left_semi")
               .groupBy(*part, "_chunk", "_v").agg(F.count("*").alias("_c"))
               .withColumn("_end", F.sum("_c").over(in_chunk)))
    picked = wanted.join(ordered, [*part, "_chunk"]).where("_rank >= _end - _c AND _rank < _end")
    return picked.groupBy(*part).agg(F.first("n").alias("n"), *[
        F.max(F.when(F.col("name") == name, F.col("_v"))).alias(name) for name in ranks])


def running_totals(df: DataFrame, part: Sequence[str], order: str, chunk: Column, cols: Sequence[str]) -> DataFrame:
    """Adds for each column its sum up to and including the row (``<col>_upto``) and in all (``<col>_total``)."""
    part = list(part)
    d = df.withColumn("_chunk", chunk)
    whole = Window.partitionBy(*part)
    before = whole.orderBy("_chunk").rowsBetween(UNBOUNDED, -1)
    sums = d.groupBy(*part, "_chunk").agg(*[F.sum(c).alias(f"_{c}") for c in cols])
    offsets = sums.select(*part, "_chunk", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}_before")
                                             for c in cols],
                          *[F.sum(f"_{c}").over(whole).alias(f"{c}_total") for c in cols])
    in_chunk = Window.partitionBy(*part, "_chunk").orderBy(order).rowsBetween(UNBOUNDED, 0)
    local = d.withColumns({f"{c}_upto": F.sum(c).over(in_chunk) for c in cols})
    return local.join(offsets, [*part, "_chunk"]).withColumns(
        {f"{c}_upto": F.col(f"{c}_upto") + F.col(f"_{c}_before") for c in cols}).drop(
        "_chunk", *[f"_{c}_before" for c in cols])


def ewma(df: DataFrame, part: Sequence[str], value: str, pos_col: str = "_pos",
         com: float = 5.0, block: int = 256, out_col: str = "ewma") -> DataFrame:
    """Exponentially weighted mean of each row's earlier values in its partition.

    Weight of a value k positions back is r^(k-1) with r = com / (1 + com);
    NULL values still age the weights.  The mean over all rows up to and
    including a non-NULL row p, M(p), is built per block of ``block``
    positions from in-block sums scaled by r^(-j) plus the two previous
    blocks' end states (older blocks weigh below r^block, beneath double
    precision, and M(p) always has weight >= 1 on its own value).  The mean
    of a row's earlier values equals M at the last earlier non-NULL row,
    which a forward fill supplies.  Needs positions from ``with_positions``.
    """
    part = list(part)
    r = com / (1.0 + com)
    x = F.col(value).cast("double")
    present = x.isNotNull()
    d = df.withColumns({
        "_blk": F.floor(F.col(pos_col) / block),
        "_j": F.pmod(F.col(pos_col), F.lit(block)).cast("int"),
    })
    scale = F.pow(F.lit(r), -F.col("_j"))
    d = d.withColumns({"_a": F.when(present, x * scale).otherwise(0.0),
                       "_b": F.when(present, scale).otherwise(0.0)})
    in_block = Window.partitionBy(*part, "_blk").orderBy("_j").rowsBetween(UNBOUNDED, 0)
    d = d.withColumns({"_sa": F.sum("_a").over(in_block), "_sb": F.sum("_b").over(in_block)})
    ends = d.groupBy(*part, "_blk").agg(
        (F.sum("_a") * (r ** (block - 1))).alias("_ea"), (F.sum("_b") * (r ** (block - 1))).alias("_eb"))
    shifted = ends.select(*part, F.explode(F.array(
        F.struct((F.col("_blk") + 1).alias("_blk"), F.col("_ea").alias("_ca"), F.col("_eb").alias("_cb")),
        F.struct((F.col("_blk") + 2).alias("_blk"), (F.col("_ea") * (r ** block)).alias("_ca"),
                 (F.col("_eb") * (r ** block)).alias("_cb")))).alias("s")).select(*part, "s.*")
    carry = shifted.groupBy(*part, "_blk").agg(F.sum("_ca").alias("_ca"), F.sum("_cb").alias("_cb"))
    d = d.join(carry, [*part, "_blk"], "left")
    rj = F.pow(F.lit(r), F.col("_j"))
    num = rj * F.col("_sa") + rj * r * F.coalesce(F.col("_ca"), F.lit(0.0))
    den = rj * F.col("_sb") + rj * r * F.coalesce(F.col("_cb"), F.lit(0.0))
    d = d.withColumn("_mean_incl", F.when(present, num / den))
    d = d.drop("_blk", "_j", "_a", "_b", "_sa", "_sb", "_ca", "_cb")
    pos_chunk = F.floor(F.col(pos_col) / (block * 16))
    filled = fill(d, part, [pos_col], pos_chunk, ["_mean_incl"], "forward", inclusive=False,
                  suffix="_prev")
    return filled.withColumnRenamed("_mean_incl_prev", out_col).drop("_mean_incl")
