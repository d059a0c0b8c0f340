"""Per-device and per-trip time-series features of the readings.

All orders are (timestamp, reading_id) within the device or trip; every
feature is built on the balanced primitives of ``sequence``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators import sequence

TIME_ORDER = ["timestamp", "reading_id"]


def _dbl(name: str):
    return F.col(name).cast("double")


def known_devices(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("device_id").isNotNull())


def assign_trips(readings: DataFrame) -> DataFrame:
    """Trip = dense rank of the reading's UTC date among its device's dates.

    Ranks are taken over the distinct (device, date) pairs, a table of at
    most devices x days rows, and joined back.
    """
    dated = known_devices(readings).withColumn("date", F.to_date("timestamp"))
    days = dated.select("device_id", "date").distinct()
    ranked = days.withColumn(
        "trip", F.dense_rank().over(Window.partitionBy("device_id").orderBy("date")).cast("int"))
    return dated.join(ranked, ["device_id", "date"], "inner")


def trip_summary(readings: DataFrame) -> DataFrame:
    """One row per device and trip; a drop is a pressure below that of the reading before it, signs ignored.

    The window holds one device's readings of one day.
    """
    pressure = F.abs("air_pressure")
    before = F.lag(pressure).over(Window.partitionBy("device_id", "trip").orderBy(*TIME_ORDER))
    return assign_trips(readings).withColumn("_drop", pressure < before).groupBy("device_id", "trip").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("readings"),
        F.avg("temperature").alias("mean_temperature"), F.max("rotation_speed").alias("peak_rotation_speed"),
        F.count_if("_drop").alias("pressure_drops"))


def lagged_airflow(readings: DataFrame, n: int = 5) -> DataFrame:
    """Rotation speed n readings earlier in the trip / current pressure as landed."""
    trip = ["device_id", "trip_id"]
    rows = known_devices(readings).select("reading_id", *trip, "timestamp", "rotation_speed",
                                          "air_pressure")
    pos = sequence.with_positions(rows, trip, TIME_ORDER, sequence.hour_chunk())
    lagged = sequence.lag_by_position(pos, trip, {"rotation_speed": "_lag_rotation"}, n)
    return lagged.withColumn("airflow", F.try_divide(F.col("_lag_rotation"), F.col("air_pressure")))


def forward_fill(readings: DataFrame, cols: Sequence[str] = ("temperature", "rotation_speed")) -> DataFrame:
    """Each device's last known value at or before the reading, else 0."""
    rows = known_devices(readings).select("reading_id", "device_id", "timestamp", *cols)
    filled = sequence.fill(rows, ["device_id"], TIME_ORDER, sequence.hour_chunk(), cols, "forward")
    return filled.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


def fill_gaps(readings: DataFrame, col: str = "temperature") -> DataFrame:
    """Within a trip: own value, else next known, else last known, else 0."""
    trip = ["device_id", "trip_id"]
    rows = known_devices(readings).select("reading_id", *trip, "timestamp", col)
    chunk = sequence.hour_chunk()
    nxt = sequence.fill(rows, trip, TIME_ORDER, chunk, [col], "backward", suffix="_next")
    both = sequence.fill(nxt, trip, TIME_ORDER, chunk, [col], "forward", suffix="_last")
    return both.withColumn(col, F.coalesce(F.col(col), F.col(f"{col}_next"), F.col(f"{col}_last"),
                                           F.lit(0.0)).cast("double"))


def ewma_residual(readings: DataFrame, col: str = "temperature", com: float = 5.0) -> DataFrame:
    """EWMA of each device's earlier values and the reading's deviation from it."""
    rows = known_devices(readings)
    pos = sequence.with_positions(rows, ["device_id"], TIME_ORDER, sequence.hour_chunk())
    out = sequence.ewma(pos, ["device_id"], col, com=com)
    return out.withColumn("residual", F.col(col).cast("double") - F.col("ewma"))


def device_percentiles(readings: DataFrame, col: str = "temperature",
                       qs: Sequence[float] = (0.89, 0.93), names: Sequence[str] = ("p89", "p93")) -> DataFrame:
    """Exact linearly interpolated percentiles per device, without gathering a device."""
    at = {name: (F.col("n") - 1) * q for name, q in zip(names, qs)}
    ranks = {f"{name}_{side}": pick(h) for name, h in at.items() for side, pick in (("lo", F.floor), ("hi", F.ceil))}
    found = sequence.values_at_ranks(known_devices(readings), ["device_id"], col, ranks)
    return found.select("device_id", *[
        (F.col(f"{name}_lo") + (F.col(f"{name}_hi") - F.col(f"{name}_lo")) * (h - F.floor(h))).alias(name)
        for name, h in at.items()])


def approx_device_percentiles(readings: DataFrame, col: str = "temperature",
                              qs: Sequence[float] = (0.89, 0.93), names: Sequence[str] = ("p89", "p93"),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per device from mergeable quantile sketches.

    Each returned value is an actual value whose rank is within n/accuracy
    of the target; sketches are combined map-side, so a hot device is never
    gathered into one task.
    """
    vals = known_devices(readings).where(F.col(col).isNotNull())
    agg = vals.groupBy("device_id").agg(
        F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy).alias("_p"))
    return agg.select("device_id", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def group_centered(readings: DataFrame, col: str = "density", factor: float = 0.5) -> DataFrame:
    """|value - factor x the device's mean value| per reading."""
    rows = known_devices(readings)
    means = rows.groupBy("device_id").agg(F.avg(F.col(col).cast("double")).alias("_mean"))
    return rows.join(means, "device_id", "inner").withColumn(
        "value", F.abs(F.col(col).cast("double") - factor * F.col("_mean")))


def rule_labels(readings: DataFrame, plant: str = "F12", model2: str = "Stratos240",
                model3: str = "Stratos360") -> DataFrame:
    """The first of the five engineering defect rules that holds labels the row.

    Rules, in priority order (residual from ``ewma_residual``, percentiles
    from ``device_percentiles``; pressure as landed):
    1. residual > 1.8 and plant = ``plant`` and temperature > p89
    2. residual > 1.8 and model = ``model2`` and temperature > p89
    3. residual > 1.9 and model = ``model3`` and temperature > p93
    4. delay > 39 and rotation speed > 590
    5. density > 4.2 and air pressure < 780
    """
    resid = ewma_residual(readings)
    pct = device_percentiles(readings)
    rows = resid.join(pct, "device_id", "left")
    t = F.col("temperature")
    res = F.col("residual")
    rules = [
        (res > 1.8) & (F.col("factory_id") == plant) & (t > F.col("p89")),
        (res > 1.8) & (F.col("model_id") == model2) & (t > F.col("p89")),
        (res > 1.9) & (F.col("model_id") == model3) & (t > F.col("p93")),
        (_dbl("delay") > 39) & (_dbl("rotation_speed") > 590),
        (_dbl("density") > 4.2) & (_dbl("air_pressure") < 780),
    ]
    rule = F.lit(None).cast("int")
    for i in reversed(range(len(rules))):
        rule = F.when(F.coalesce(rules[i], F.lit(False)), F.lit(i + 1)).otherwise(rule)
    return rows.withColumn("rule", rule).withColumn(
        "label", F.when(F.col("rule").isNotNull(), 1).otherwise(0))


def delayed_labels(labelled: DataFrame, n: int = 20) -> DataFrame:
    """Each device's label moved n readings later; the first n readings get 0."""
    pos = sequence.with_positions(labelled, ["device_id"], TIME_ORDER, sequence.hour_chunk())
    lagged = sequence.lag_by_position(pos, ["device_id"], {"label": "_lag_label"}, n)
    return lagged.withColumn("delayed_label", F.coalesce(F.col("_lag_label"), F.lit(0)).cast("int"))


def sliding_window_stats(readings: DataFrame, size: str = "150 seconds", slide: str = "30 seconds",
                         offset: str = "15 seconds", col: str = "temperature") -> DataFrame:
    """Count, min and max per device over sliding windows [start, start + size).

    Each reading falls in size / slide windows; Spark expands and partially
    aggregates them in the scan's stage, before the shuffle.
    """
    rows = known_devices(readings).select("device_id", "timestamp", col)
    agg = rows.groupBy("device_id", F.window("timestamp", size, slide, offset).alias("w")).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.col(col).cast("double")).alias(f"min_{col}"),
        F.max(F.col(col).cast("double")).alias(f"max_{col}"))
    return agg.select("device_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "count", f"min_{col}", f"max_{col}")
