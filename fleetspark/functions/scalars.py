"""Scalar column expressions used across the pipeline.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plants a device can be assigned to, all with equal weight.
PLANTS = ["F12", "H07", "K33", "M21", "R09"]

# Engine models with their assignment weights (share of the fleet).
MODEL_WEIGHTS = [
    ("Stratos120", 5), ("Stratos240", 3), ("Stratos360", 2),
    ("Vireo1000", 2), ("Vireo2000", 3), ("Vireo3000", 1),
    ("HalcyonX40", 1), ("HalcyonX45", 3),
    ("Kestrel1", 3), ("Kestrel2", 2), ("Kestrel250", 1),
    ("Aurel1200", 1), ("Aurel2400", 2), ("Aurel4800", 4),
]

_UNIT = float(1 << 53)


def product_line(model: Column) -> Column:
    """The model id with every digit 0-9 removed; case and other characters kept."""
    return F.regexp_replace(model, "[0-9]", "")


def time_buckets(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """UTC calendar buckets of a timestamp: date, day, Monday week start, hour."""
    return df.withColumns({
        "date": F.to_date(ts),
        "day": F.date_trunc("day", ts),
        "week_start": F.date_trunc("week", ts),
        "hour_start": F.date_trunc("hour", ts),
    })


def normalize_label(defect: Column) -> Column:
    """Missing label counts as 0; otherwise truncated toward zero to an int."""
    return F.coalesce(defect, F.lit(0.0)).cast("int")


def keyed_uniform(seed: int, *keys: Column) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the keys.

    Stable across runs and partitionings, unlike ``rand()``, whose values
    depend on how rows are split among tasks.
    """
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _UNIT


def keyed_index(seed: int, n: int, *keys: Column) -> Column:
    """A stable index in [0, n) chosen by a hash of the keys."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *keys), F.lit(n)).cast("int")


def hash_assign(device_id: Column, seed: int = 42) -> tuple[Column, Column]:
    """Stable plant and weighted model per device id, chosen by a keyed hash."""
    slots = [m for m, w in MODEL_WEIGHTS for _ in range(w)]
    plant = F.element_at(F.array(*[F.lit(p) for p in PLANTS]),
                         keyed_index(seed, len(PLANTS), F.lit("plant"), device_id) + 1)
    model = F.element_at(F.array(*[F.lit(m) for m in slots]),
                         keyed_index(seed, len(slots), F.lit("model"), device_id) + 1)
    return plant, model


def mask_readings(readings: DataFrame, temperature_rate: float = 0.10,
                  pressure_rate: float = 0.05, seed: int = 7) -> DataFrame:
    """Blanks a share of temperatures and negates a share of pressures.

    Each reading is faulted independently of the others, by a keyed hash of
    its id, so the same seed always plants the same faults.
    """
    rid = F.col("reading_id")
    return readings.withColumns({
        "temperature": F.when(keyed_uniform(seed, F.lit("temperature"), rid) < temperature_rate,
                              F.lit(None).cast("double")).otherwise(F.col("temperature")),
        "air_pressure": F.when(keyed_uniform(seed, F.lit("pressure"), rid) < pressure_rate,
                               -F.col("air_pressure")).otherwise(F.col("air_pressure")),
    })


def mask_inspection_times(inspections: DataFrame, rate: float = 0.05, seed: int = 7) -> DataFrame:
    """Blanks a share of inspection times, drawn for each row by itself.

    The draw is keyed by the inspection's values and, as rows can repeat
    exactly, by the number of the repeat.
    """
    numbered = inspections.groupBy(*inspections.columns).agg(F.count("*").alias("_rows")).withColumn(
        "_repeat", F.explode(F.expr("sequence(1L, _rows)")))
    key = F.xxhash64(*[F.col(c) for c in inspections.columns], F.col("_repeat"))
    return numbered.withColumn(
        "timestamp", F.when(keyed_uniform(seed, F.lit("timestamp"), key) < rate,
                            F.lit(None).cast("timestamp")).otherwise(F.col("timestamp"))).select(*inspections.columns)


def derived_measures(df: DataFrame, base: float = 1013.0, lapse: float = 2.2,
                     signal: str = "airflow_rate") -> DataFrame:
    """Pressure from temperature by lapse rate; delay from a signal and rotation speed."""
    return df.withColumns({
        "derived_pressure": F.lit(float(base)) - (F.col("temperature").cast("double") - 15.0) * float(lapse),
        "derived_delay": F.abs(F.col(signal).cast("double") * F.sqrt(F.col("rotation_speed").cast("double"))),
    })
