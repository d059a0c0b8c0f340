"""Queries that write stored tables and return them read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.plans.base import open_tables
from fleetspark.sources import catalog, csvio
from fleetspark.sources.store import Store
from fleetspark.streaming import refresh


def refresh_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store silver then gold (lenient profile); return gold."""
    t = open_tables(spark, data_dir)
    return refresh.refresh_views(Store.fresh(spark, "refresh"), t.readings, t.inspections, "lenient")


def refresh_silver_gold_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store silver then gold (strict profile); return gold."""
    t = open_tables(spark, data_dir)
    return refresh.refresh_views(Store.fresh(spark, "refresh-strict"), t.readings, t.inspections, "strict")


def publish_price_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish list and repair prices as described tables; report model coverage."""
    t = open_tables(spark, data_dir)
    return catalog.publish_price_tables(Store.fresh(spark, "prices"), t.list_prices, t.repair_prices,
                                        t.readings)


PRICE_COVERAGE_SQL = """
WITH m AS (SELECT model_id FROM list_prices UNION SELECT model_id FROM repair_prices
           UNION SELECT model_id FROM readings WHERE model_id IS NOT NULL)
SELECT m.model_id, l.list_price, r.repair_price,
       m.model_id IN (SELECT model_id FROM readings WHERE model_id IS NOT NULL) AS in_fleet
FROM m LEFT JOIN list_prices l ON m.model_id = l.model_id
LEFT JOIN repair_prices r ON m.model_id = r.model_id
"""


def export_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land readings and inspections as CSV (append) and read them back typed."""
    t = open_tables(spark, data_dir)
    root = Store.fresh(spark, "export").root
    sensor_dir, inspection_dir = f"{root}/landing/sensor", f"{root}/landing/inspection"
    csvio.export_landing_csv(t.readings, t.inspections, sensor_dir, inspection_dir)
    return csvio.read_back(spark, sensor_dir, inspection_dir)


LANDED_ROWS_SQL = """
SELECT 'sensor' AS zone, device_id, trip_id, factory_id, model_id, timestamp, airflow_rate,
       rotation_speed, air_pressure, temperature, CAST(delay AS DOUBLE) AS delay,
       CAST(density AS DOUBLE) AS density, CAST(NULL AS DOUBLE) AS defect
FROM readings
UNION ALL
SELECT 'inspection', device_id, NULL, NULL, NULL, timestamp, NULL, NULL, NULL, NULL, NULL, NULL, defect
FROM inspections
"""
