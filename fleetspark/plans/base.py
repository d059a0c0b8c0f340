"""Shared plumbing of the query entry points."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetspark.session import use_utc
from fleetspark.sources.tables import Tables


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The fleet tables of one folder, read in a UTC session."""
    use_utc(spark)
    return Tables(spark, data_dir)


# Common SQL building blocks (portable: UTC wall clock from an instant).
VALID_INSPECTIONS_SQL = (
    "SELECT device_id, timestamp, defect FROM inspections "
    "WHERE timestamp IS NOT NULL AND device_id IS NOT NULL")


def utc_hour(col: str) -> str:
    return f"to_timestamp(floor(epoch({col}) / 3600) * 3600)"


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def utc_trunc(unit: str, col: str) -> str:
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {col})))"
