"""A copy of the reading stream without readings that were sent again.

Copies have equal reading times, so the table is partitioned by date and only
the dates that a batch touches are read again, however old they are.  No
state grows with the stream.  Rows are stored under the number of their
batch, and a batch that is repeated replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.sources.store import Store

UNIQUE = "unique_readings"
LANDING_COLUMNS = ["reading_id", "source_file", "arrived_at"]


def first_copies(readings: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Of readings equal in all but their landing columns, the one that arrived first; none where ``known`` has a copy.

    NULL equals NULL.
    """
    sent = [c for c in readings.columns if c not in LANDING_COLUMNS]
    rows = readings.withColumn("_new", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.select(*sent, F.lit(False).alias("_new")), allowMissingColumns=True)
    copies = Window.partitionBy(*sent).orderBy("_new", "arrived_at", "reading_id")
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1 AND _new").drop("_copy", "_new")


def same_dates(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored readings of the dates that occur in ``readings``; partitions of other dates aren't read."""
    days = [r[0] for r in readings.select(F.unix_date(F.to_date("timestamp"))).distinct().collect()]
    same = F.unix_date("_date").isin([d for d in days if d is not None])
    return stored.where(same | F.col("_date").isNull() if None in days else same)


def run_unique_stream(readings_stream: DataFrame, store: Store) -> DataFrame:
    """One triggered run over the readings that arrived since the last; returns the table of distinct readings."""
    columns = readings_stream.columns

    def save(arrived: DataFrame, batch: int) -> None:
        known = same_dates(store.table(UNIQUE).where(F.col("_batch") != batch), arrived) if store.exists(UNIQUE) else None
        rows = first_copies(arrived, known).withColumns({"_date": F.to_date("timestamp"), "_batch": F.lit(batch)})
        # Rows of a date are written together, or each task would add a small file to every date.
        store.write_partitions(UNIQUE, rows.hint("rebalance", F.col("_date")), ["_date", "_batch"])

    query = (readings_stream.writeStream.foreachBatch(save).option("checkpointLocation", store.checkpoint(UNIQUE))
             .queryName(f"{store.database}_{UNIQUE}").trigger(availableNow=True).start())
    query.awaitTermination()
    store.register(UNIQUE, "Readings without those sent again")
    return store.table(UNIQUE).select(*columns)


UNIQUE_READINGS_SQL = """
SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id, trip_id, factory_id, model_id, timestamp, airflow_rate, rotation_speed,
                                        air_pressure, temperature, delay, density ORDER BY arrived_at, reading_id) = 1
"""
