"""Stored silver and gold tables: full refresh and refresh of changed devices.

A full refresh replaces silver, then gold.  Both tables are partitioned by a
hash bucket of the device id.  When readings or inspections arrive, only the
devices that received rows are recomputed from the complete tables.  Their
buckets are written anew, in which other devices keep their stored rows as
they are.  Recomputing a whole device (not adding partial sums) keeps a
late inspection that relabels an earlier reading correct, and makes
replaying an increment harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import medallion
from fleetspark.sources.store import Store

SILVER, GOLD = "inspection_silver", "inspection_gold"
SILVER_COMMENT = "Hourly means per device, model, plant, trip and inspection label"
GOLD_COMMENT = "Per device, plant, model and label: silver row count, first window, mean measures"


def device_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col("device_id"), F.lit(""))), F.lit(buckets)).cast("int")


def with_device_bucket(df: DataFrame, buckets: int = 64) -> DataFrame:
    """Adds the device bucket, for storing readings or inspections partitioned by it."""
    return df.withColumn("_bucket", device_bucket(buckets))


def refresh_views(store: Store, readings: DataFrame, inspections: DataFrame,
                  profile: str = "lenient", buckets: int = 64) -> DataFrame:
    """Recomputes and replaces silver, then gold; returns gold."""
    silver = medallion.silver_hourly(readings, inspections, profile).withColumn("_bucket", device_bucket(buckets))
    stored_silver = store.overwrite(SILVER, silver, SILVER_COMMENT, partition_by=["_bucket"])
    gold = medallion.gold_device_metrics(stored_silver.drop("_bucket")).withColumn(
        "_bucket", device_bucket(buckets))
    return store.overwrite(GOLD, gold, GOLD_COMMENT, partition_by=["_bucket"]).drop("_bucket")


def refresh_changed_devices(store: Store, readings: DataFrame, inspections: DataFrame,
                            new_readings: DataFrame, new_inspections: DataFrame,
                            profile: str = "lenient", buckets: int = 64) -> DataFrame:
    """Recomputes silver and gold only for devices with new rows.

    ``readings`` and ``inspections`` are the complete tables (new rows
    included); ``new_*`` are the rows that arrived.  Returns gold.
    """
    devices = (new_readings.select("device_id").unionByName(new_inspections.select("device_id")).distinct()
               .select(F.col("device_id").alias("_device"), device_bucket(buckets).alias("_in")).checkpoint(eager=True))
    # At most `buckets` rows: a proven bound for broadcasting.
    touched = F.broadcast(devices.select(F.col("_in").alias("_bucket")).distinct())
    is_new = F.col("device_id").eqNullSafe(F.col("_device")) & (F.col("_bucket") == F.col("_in"))

    def in_scope(df: DataFrame) -> DataFrame:
        # Tables stored partitioned by the device bucket are pruned to the
        # touched partitions; others are filtered by the computed bucket.
        keyed = df if "_bucket" in df.columns else df.withColumn("_bucket", device_bucket(buckets))
        return keyed.join(touched, "_bucket", "left_semi").join(devices, is_new, "left_semi").drop("_bucket")

    def replace(name: str, fresh: DataFrame) -> None:
        kept = store.table(name).join(touched, "_bucket", "left_semi").join(devices, is_new, "left_anti")
        store.overwrite_partitions(name, kept.unionByName(fresh.withColumn("_bucket", device_bucket(buckets))), ["_bucket"])

    replace(SILVER, medallion.silver_hourly(in_scope(readings), in_scope(inspections), profile))
    replace(GOLD, medallion.gold_device_metrics(in_scope(store.table(SILVER))))
    return store.table(GOLD).drop("_bucket")
