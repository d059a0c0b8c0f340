"""Joins of readings with inspections and dimension tables.

Inspections grow with the readings (a few percent of them), so they are
never broadcast; Spark shuffles both sides on (device_id, timestamp), which
spreads even a very hot device over many tasks.  Only fixed dimension
tables are broadcast, and only after their size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KEYS = ["device_id", "timestamp"]

# Largest dimension table (in rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only for a side proven to hold at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap even
    when the table turns out large; a large side is left to the planner.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def valid_inspections(inspections: DataFrame) -> DataFrame:
    """Inspections having both a timestamp and a device id; repeats kept."""
    return inspections.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())


def join_inspections(readings: DataFrame, inspections: DataFrame, how: str = "left") -> DataFrame:
    """Readings paired with inspections of the same device and timestamp.

    Repeated inspections repeat the reading; with ``how='left'`` a reading
    without inspection keeps a NULL ``defect``.  NULL keys never match.
    """
    labels = valid_inspections(inspections).select(*JOIN_KEYS, F.col("defect").cast("double"))
    return readings.join(labels, JOIN_KEYS, how)


def join_daily_baseline(readings: DataFrame, daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Attaches a per-date value to each reading; a missing date gives NULL."""
    dated = readings.withColumn(date_col, F.to_date("timestamp"))
    return dated.join(broadcast_if_small(daily), date_col, "left")
