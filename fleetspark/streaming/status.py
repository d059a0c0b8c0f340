"""The latest state of every device, kept up to date from the sensor stream.

The stream's state holds one row per device with the newest known value of
each measure and the time it was read.  Values are chosen by reading time,
not by arrival, so late or repeated readings and the division into batches
make no difference.  A task reduces its readings to one row per device before
they are dealt out, so a device that sends a third of them is no burden.

Each batch writes only devices it has changed.  The table is partitioned by a
hash of the device, and a batch that is repeated writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.anomalies import lenient_rule
from fleetspark.sources.store import Store
from fleetspark.streaming.refresh import with_device_bucket

STATUS = "device_status"
MEASURES = ["airflow_rate", "rotation_speed", "air_pressure", "temperature", "delay", "density"]


def latest_status(readings: DataFrame) -> DataFrame:
    """One row per device: last contact, last known value of each measure, latest anomaly (batch or stream)."""
    def known(measure: str):
        when = F.when(F.col(measure).isNotNull(), F.struct("timestamp", "reading_id"))
        value = F.abs(measure) if measure == "air_pressure" else F.col(measure)
        return F.max_by(value, when).alias(measure)

    return readings.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max("timestamp").alias("last_seen"), *[known(m) for m in MEASURES],
        F.max(F.when(lenient_rule(), F.col("timestamp"))).alias("last_anomaly"))


def run_status_stream(readings_stream: DataFrame, store: Store, buckets: int = 64) -> DataFrame:
    """One triggered run over the readings that arrived since the last; returns the status table."""
    def save(changed: DataFrame, batch: int) -> None:
        changed = with_device_bucket(changed, buckets).persist()
        if store.exists(STATUS):
            # At most `buckets` rows: a proven bound for broadcasting.
            touched = F.broadcast(changed.select("_bucket").distinct())
            others = store.table(STATUS).join(touched, "_bucket", "left_semi").join(changed, "device_id", "left_anti")
            rows = others.unionByName(changed)
        else:
            rows = changed
        # Rows of a bucket are written together, or each task would add a small file to every bucket.
        store.write_partitions(STATUS, rows.repartition("_bucket"), ["_bucket"])
        changed.unpersist()

    query = (latest_status(readings_stream).writeStream.outputMode("update").foreachBatch(save)
             .option("checkpointLocation", store.checkpoint(STATUS)).queryName(f"{store.database}_{STATUS}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    store.register(STATUS, "Last contact, last known measures and latest anomaly of each device")
    return store.table(STATUS).drop("_bucket")


DEVICE_STATUS_SQL = """
SELECT device_id, max(timestamp) AS last_seen,
       arg_max(airflow_rate, (timestamp, reading_id)) FILTER (WHERE airflow_rate IS NOT NULL) AS airflow_rate,
       arg_max(rotation_speed, (timestamp, reading_id)) FILTER (WHERE rotation_speed IS NOT NULL) AS rotation_speed,
       arg_max(abs(air_pressure), (timestamp, reading_id)) FILTER (WHERE air_pressure IS NOT NULL) AS air_pressure,
       arg_max(temperature, (timestamp, reading_id)) FILTER (WHERE temperature IS NOT NULL) AS temperature,
       arg_max(delay, (timestamp, reading_id)) FILTER (WHERE delay IS NOT NULL) AS delay,
       arg_max(density, (timestamp, reading_id)) FILTER (WHERE density IS NOT NULL) AS density,
       max(timestamp) FILTER (WHERE (CAST(delay AS DOUBLE) > 155 AND rotation_speed > 800) OR temperature > 101
                                 OR (CAST(density AS DOUBLE) > 4.6 AND air_pressure < 840)) AS last_anomaly
FROM readings WHERE device_id IS NOT NULL GROUP BY device_id
"""
