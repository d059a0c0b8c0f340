"""Functions callable from Spark SQL: a table function and a Python string function."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_defects_by_model(spark: SparkSession, readings: DataFrame, inspections: DataFrame,
                              name: str = "defects_by_model_between",
                              start: str = "2023-01-01", end: str = "2023-12-31") -> str:
    """Registers a SQL table function: defects per engine model between two dates.

    ``SELECT * FROM defects_by_model_between()`` uses the default range;
    ``defects_by_model_between(DATE'2024-01-01', DATE'2024-03-31')`` or named
    arguments choose another.  The end date is included.  The function reads
    the given readings and inspections through session views.
    """
    readings_view, inspections_view = f"{name}__readings", f"{name}__inspections"
    readings.createOrReplaceTempView(readings_view)
    inspections.createOrReplaceTempView(inspections_view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            start_date DATE DEFAULT DATE'{start}', end_date DATE DEFAULT DATE'{end}')
        RETURNS TABLE (model_id STRING, defects BIGINT)
        RETURN
          SELECT r.model_id, count(1) AS defects
          FROM {readings_view} r
          JOIN {inspections_view} i
            ON r.device_id = i.device_id AND r.timestamp = i.timestamp
          WHERE i.defect = 1
            AND to_date(r.timestamp) BETWEEN start_date AND end_date
          GROUP BY r.model_id""")
    return name


def greeting(device_ids: pd.Series) -> pd.Series:
    """'Hello, ' followed by the device id, for a batch of ids."""
    return "Hello, " + device_ids.astype(str)


def register_greeting(spark: SparkSession, name: str = "greeting") -> str:
    """Registers the greeting as a vectorized (Arrow-batched) SQL function."""
    spark.udf.register(name, F.pandas_udf(greeting, "string"))
    return name
