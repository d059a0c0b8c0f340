"""Hourly silver and per-device gold tables of the telemetry pipeline.

Two profiles share one code path:

* ``lenient``: all readings, left-joined to their inspections, pressure
  sign corrected;
* ``strict``: only readings with valid pressure, inner-joined.

Silver averages each measure per UTC hour window, device, model, plant,
trip and label (NULL labels form their own group).  Gold then counts silver
rows and averages the hourly means per device, plant, model and label.
Both are plain grouped aggregations, so Spark combines partial aggregates
before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.anomalies import correct_pressure, valid_pressure
from fleetspark.operators.joins import join_inspections

MEASURES = ["temperature", "density", "delay", "rotation_speed", "air_pressure"]
SILVER_GROUP = ["device_id", "model_id", "factory_id", "trip_id", "defect"]
GOLD_GROUP = ["device_id", "factory_id", "model_id", "defect"]


def labelled_readings(readings: DataFrame, inspections: DataFrame,
                      profile: str = "lenient") -> DataFrame:
    """Readings with their inspection labels, as each profile defines them."""
    cols = ["device_id", "model_id", "factory_id", "trip_id", "timestamp", *MEASURES]
    if profile == "lenient":
        joined = join_inspections(readings.select(*cols), inspections, "left")
        return correct_pressure(joined)
    if profile == "strict":
        kept = readings.select(*cols).where(valid_pressure())
        return join_inspections(kept, inspections, "inner")
    raise ValueError(f"unknown profile {profile!r}")


def silver_hourly(readings: DataFrame, inspections: DataFrame,
                  profile: str = "lenient") -> DataFrame:
    """Hourly means per device, model, plant, trip and label."""
    rows = labelled_readings(readings, inspections, profile)
    hourly = rows.groupBy(F.window("timestamp", "1 hour").alias("w"), *SILVER_GROUP).agg(
        *[F.avg(F.col(m).cast("double")).alias(m) for m in MEASURES])
    return hourly.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *SILVER_GROUP, *MEASURES)


def gold_device_metrics(silver: DataFrame) -> DataFrame:
    """Silver row count, first window and mean of hourly means per group."""
    return silver.groupBy(*GOLD_GROUP).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("window_start").alias("window_start"),
        *[F.avg(m).alias(f"average_{m}") for m in MEASURES])


def device_defect_rate(gold: DataFrame) -> DataFrame:
    """Percent of silver rows labelled defective per plant, device and model."""
    known = gold.where(F.col("device_id").isNotNull())
    return known.groupBy("factory_id", "device_id", "model_id").agg(
        F.try_divide(
            100.0 * F.sum(F.when(F.col("defect") == 1, F.col("count")).otherwise(0)),
            F.sum("count").cast("double")).alias("defect_rate"))


def factory_defect_rate(device_rates: DataFrame) -> DataFrame:
    """Unweighted mean of device defect rates per plant, highest first."""
    return (device_rates.where(F.col("factory_id").isNotNull())
            .groupBy("factory_id").agg(F.avg("defect_rate").alias("defect_rate"))
            .orderBy(F.desc("defect_rate"), F.asc("factory_id")))
