"""Dashboard, alert and insight queries, and the scalar helpers they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions import scalars, sql_functions
from fleetspark.operators import medallion, reports
from fleetspark.plans.base import VALID_INSPECTIONS_SQL, open_tables, utc_date, utc_trunc
from fleetspark.plans.pipeline import (GOLD_DEVICE_METRICS_SQL, LENIENT_ANOMALY_IDS_SQL,
                                       SILVER_HOURLY_SQL)

# Default selections of the dashboard filters.
DEFAULT_DEVICES = ("900001",)
DEFAULT_MODEL = None


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return medallion.gold_device_metrics(medallion.silver_hourly(t.readings, t.inspections))


# ---------------------------------------------------------------- inspections

def device_inspection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: clean and defect inspections."""
    return reports.device_inspection_counts(open_tables(spark, data_dir).inspections)


DEVICE_INSPECTION_COUNTS_SQL = f"""
SELECT device_id, CAST(count(CASE WHEN defect = 0 THEN 1 END) AS BIGINT) AS clean_inspections,
       CAST(count(CASE WHEN defect = 1 THEN 1 END) AS BIGINT) AS defect_inspections
FROM ({VALID_INSPECTIONS_SQL}) GROUP BY device_id
"""


def inspection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counters: total clean and total defect inspections."""
    return reports.inspection_totals(open_tables(spark, data_dir).inspections)


INSPECTION_TOTALS_SQL = f"""
SELECT CAST(count(CASE WHEN defect = 0 THEN 1 END) AS BIGINT) AS clean_inspections,
       CAST(count(CASE WHEN defect = 1 THEN 1 END) AS BIGINT) AS defect_inspections
FROM ({VALID_INSPECTIONS_SQL})
"""


def daily_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day: defect and non-defect inspections."""
    return reports.daily_inspections(open_tables(spark, data_dir).inspections)


DAILY_INSPECTIONS_SQL = f"""
SELECT device_id, {utc_trunc('day', 'timestamp')} AS day,
       CAST(count(CASE WHEN defect > 0 THEN 1 END) AS BIGINT) AS defect_count,
       CAST(count(CASE WHEN defect = 0 THEN 1 END) AS BIGINT) AS not_defect_count
FROM ({VALID_INSPECTIONS_SQL}) GROUP BY ALL
"""


def weekly_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide weekly totals of defect and non-defect inspections."""
    return reports.weekly_inspections(open_tables(spark, data_dir).inspections)


WEEKLY_INSPECTIONS_SQL = f"""
SELECT {utc_trunc('week', 'day')} AS week_start,
       CAST(sum(defect_count) AS BIGINT) AS defect_count,
       CAST(sum(not_defect_count) AS BIGINT) AS not_defect_count
FROM ({DAILY_INSPECTIONS_SQL}) GROUP BY ALL
"""


# ---------------------------------------------------------------- silver charts

def daily_temperature_by_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly temperature per UTC day, split by inspection label."""
    t = open_tables(spark, data_dir)
    silver = medallion.silver_hourly(t.readings, t.inspections)
    return reports.daily_measure_by_defect(silver, "temperature", "avg_temperature")


def daily_density_by_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly density per UTC day, split by inspection label."""
    t = open_tables(spark, data_dir)
    silver = medallion.silver_hourly(t.readings, t.inspections)
    return reports.daily_measure_by_defect(silver, "density", "avg_density")


def _daily_measure_sql(measure: str, out: str) -> str:
    return f"""SELECT {utc_date('window_start')} AS day, defect, avg({measure}) AS {out}
FROM ({SILVER_HOURLY_SQL}) WHERE device_id IS NOT NULL GROUP BY ALL"""


DAILY_TEMPERATURE_BY_DEFECT_SQL = _daily_measure_sql("temperature", "avg_temperature")
DAILY_DENSITY_BY_DEFECT_SQL = _daily_measure_sql("density", "avg_density")


# ---------------------------------------------------------------- gold dashboards

def dashboard_filtered_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows under the default device and model filter selections."""
    out = reports.dashboard_filter(_gold(spark, data_dir), DEFAULT_DEVICES, DEFAULT_MODEL)
    return out.select("device_id", "factory_id", "model_id", "defect", "count")


FILTERED_GOLD_SQL = f"""
SELECT device_id, factory_id, model_id, defect, count FROM ({GOLD_DEVICE_METRICS_SQL})
WHERE device_id IS NOT NULL AND device_id IN ('900001')
"""


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine model, gold rows passing the default device filter."""
    return reports.facet_counts(_gold(spark, data_dir), "model_id", DEFAULT_DEVICES, DEFAULT_MODEL)


MODEL_FACET_COUNTS_SQL = f"""
SELECT model_id AS value, CAST(count(CASE WHEN device_id IN ('900001') THEN 1 END) AS BIGINT) AS matching
FROM ({GOLD_DEVICE_METRICS_SQL})
WHERE device_id IS NOT NULL AND model_id IS NOT NULL GROUP BY model_id
"""


def maintenance_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance expenses per product line from defective devices and repair prices."""
    t = open_tables(spark, data_dir)
    return reports.maintenance_by_product_line(_gold(spark, data_dir), t.repair_prices)


MAINTENANCE_BY_PRODUCT_LINE_SQL = f"""
WITH m AS (
  SELECT model_id, count(DISTINCT device_id) AS defective_devices
  FROM ({GOLD_DEVICE_METRICS_SQL}) WHERE defect = 1 AND device_id IS NOT NULL GROUP BY model_id)
SELECT regexp_replace(m.model_id, '[0-9]', '', 'g') AS product_line,
       CAST(sum(m.defective_devices) AS BIGINT) AS defective_devices,
       CAST(sum(m.defective_devices * p.repair_price) AS BIGINT) AS maintenance_cost
FROM m LEFT JOIN repair_prices p ON m.model_id = p.model_id
GROUP BY 1
"""


def maintenance_by_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair cost of defective devices per plant and engine model."""
    t = open_tables(spark, data_dir)
    return reports.maintenance_by_factory(_gold(spark, data_dir), t.repair_prices)


MAINTENANCE_BY_FACTORY_SQL = f"""
SELECT g.factory_id, g.model_id, count(DISTINCT g.device_id) AS defective_devices,
       CAST(count(DISTINCT g.device_id) * max(p.repair_price) AS BIGINT) AS maintenance_cost
FROM ({GOLD_DEVICE_METRICS_SQL}) g LEFT JOIN repair_prices p ON g.model_id = p.model_id
WHERE g.defect = 1 AND g.device_id IS NOT NULL GROUP BY g.factory_id, g.model_id
"""


# ---------------------------------------------------------------- alerts

def anomalous_device_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the number of distinct devices with lenient anomalies."""
    return reports.anomalous_device_alert(open_tables(spark, data_dir).readings, threshold=0)


ANOMALOUS_DEVICE_ALERT_SQL = f"""
SELECT CAST(count(DISTINCT r.device_id) AS BIGINT) AS anomalous_devices,
       count(DISTINCT r.device_id) > 0 AS fires
FROM readings r JOIN ({LENIENT_ANOMALY_IDS_SQL}) a ON r.reading_id = a.reading_id
"""


def approx_anomalous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct anomalous devices per UTC date (mergeable sketches)."""
    return reports.approx_anomalous_devices(open_tables(spark, data_dir).readings)


def recent_anomaly_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies in the last 10 minutes before the latest anomaly; fires above 0."""
    return reports.recent_anomaly_alert(open_tables(spark, data_dir).readings)


RECENT_ANOMALY_ALERT_SQL = f"""
WITH a AS (SELECT r.timestamp FROM readings r JOIN ({LENIENT_ANOMALY_IDS_SQL}) x
           ON r.reading_id = x.reading_id),
m AS (SELECT max(timestamp) AS as_of FROM a)
SELECT m.as_of, CAST(count(a.timestamp) AS BIGINT) AS anomalies_count,
       count(a.timestamp) > 0 AS fires
FROM m LEFT JOIN a ON a.timestamp > m.as_of - INTERVAL 10 MINUTE
GROUP BY m.as_of
"""


def anomaly_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the lenient and strict threshold rules predict inspected defects."""
    t = open_tables(spark, data_dir)
    return reports.anomaly_rule_metrics(t.readings, t.inspections)


ANOMALY_RULE_METRICS_SQL = f"""
WITH p AS (
  SELECT i.defect = 1 AS actual,
         coalesce((CAST(r.delay AS DOUBLE) > 155 AND r.rotation_speed > 800) OR r.temperature > 101
                  OR (CAST(r.density AS DOUBLE) > 4.6 AND r.air_pressure < 840), false) AS lenient,
         coalesce(r.air_pressure > 0 AND CAST(r.delay AS DOUBLE) > 155 AND r.rotation_speed > 800
                  AND r.temperature > 86 AND CAST(r.density AS DOUBLE) < 4.1
                  AND r.air_pressure < 840, false) AS strict
  FROM readings r JOIN ({VALID_INSPECTIONS_SQL}) i
    ON r.device_id = i.device_id AND r.timestamp = i.timestamp
  WHERE i.defect IS NOT NULL),
c AS (
  SELECT 'lenient' AS profile, count(CASE WHEN actual AND lenient THEN 1 END) AS tp,
         count(CASE WHEN NOT actual AND lenient THEN 1 END) AS fp, count(CASE WHEN actual AND NOT lenient THEN 1 END) AS fn FROM p
  UNION ALL
  SELECT 'strict', count(CASE WHEN actual AND strict THEN 1 END), count(CASE WHEN NOT actual AND strict THEN 1 END),
         count(CASE WHEN actual AND NOT strict THEN 1 END) FROM p)
SELECT profile, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       CAST(tp + fp AS BIGINT) AS predicted
FROM c
"""


def top_defect_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device with the most defect-labelled readings."""
    t = open_tables(spark, data_dir)
    return reports.top_defect_devices(t.readings, t.inspections, k=1)


TOP_DEFECT_DEVICES_SQL = """
WITH c AS (
  SELECT r.device_id, count(*) AS defect_rows
  FROM readings r JOIN inspections i ON r.device_id = i.device_id AND r.timestamp = i.timestamp
  WHERE i.defect = 1 AND r.device_id IS NOT NULL GROUP BY r.device_id)
SELECT CAST(row_number() OVER (ORDER BY defect_rows DESC, device_id) AS INTEGER) AS rank,
       device_id, CAST(defect_rows AS BIGINT) AS defect_rows
FROM c ORDER BY defect_rows DESC, device_id LIMIT 1
"""


def worst_device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All joined rows of the device with most defects."""
    t = open_tables(spark, data_dir)
    return reports.worst_device_rows(t.readings, t.inspections)


WORST_DEVICE_ROWS_SQL = f"""
WITH top AS (SELECT device_id FROM ({TOP_DEFECT_DEVICES_SQL}))
SELECT r.reading_id, CAST(coalesce(i.defect, 0) AS INTEGER) AS defect
FROM readings r JOIN top ON r.device_id = top.device_id
LEFT JOIN inspections i ON r.device_id = i.device_id AND r.timestamp = i.timestamp
"""


def defects_by_model_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects per engine model in 2023, through a registered SQL table function."""
    t = open_tables(spark, data_dir)
    name = sql_functions.register_defects_by_model(spark, t.readings, t.inspections)
    return spark.sql(f"SELECT model_id, defects FROM {name}()")


DEFECTS_BY_MODEL_2023_SQL = f"""
SELECT r.model_id, CAST(count(*) AS BIGINT) AS defects
FROM readings r JOIN ({VALID_INSPECTIONS_SQL}) i
  ON r.device_id = i.device_id AND r.timestamp = i.timestamp
WHERE i.defect = 1 AND {utc_date('r.timestamp')} BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY r.model_id
"""


# ---------------------------------------------------------------- scalars

def product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line of each engine model named by readings or price tables."""
    t = open_tables(spark, data_dir)
    models = (t.readings.select("model_id").distinct()
              .unionByName(t.list_prices.select("model_id"))
              .unionByName(t.repair_prices.select("model_id"))
              .where(F.col("model_id").isNotNull()).distinct())
    return models.select("model_id", scalars.product_line(F.col("model_id")).alias("product_line"))


PRODUCT_LINE_SQL = """
SELECT model_id, regexp_replace(model_id, '[0-9]', '', 'g') AS product_line
FROM (SELECT model_id FROM readings UNION SELECT model_id FROM list_prices
      UNION SELECT model_id FROM repair_prices)
WHERE model_id IS NOT NULL
"""


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date, day, Monday week start and hour of every reading."""
    r = open_tables(spark, data_dir).readings.select("reading_id", "timestamp")
    return scalars.time_buckets(r).select("reading_id", "date", "day", "week_start", "hour_start")


TIME_BUCKETS_SQL = f"""
SELECT reading_id, {utc_date('timestamp')} AS date, {utc_trunc('day', 'timestamp')} AS day,
       {utc_trunc('week', 'timestamp')} AS week_start, {utc_trunc('hour', 'timestamp')} AS hour_start
FROM readings
"""


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection labels as integers, missing counted as no defect."""
    i = open_tables(spark, data_dir).inspections
    return i.select("device_id", "timestamp", scalars.normalize_label(F.col("defect")).alias("label"))


NORMALIZED_LABELS_SQL = """
SELECT device_id, timestamp, CAST(trunc(coalesce(defect, 0)) AS INTEGER) AS label FROM inspections
"""


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure from temperature by lapse rate, and delay from airflow and rotation."""
    r = open_tables(spark, data_dir).readings
    return scalars.derived_measures(r).select("reading_id", "derived_pressure", "derived_delay")


DERIVED_MEASURES_SQL = """
SELECT reading_id, 1013.0 - (temperature - 15.0) * 2.2 AS derived_pressure,
       abs(airflow_rate * sqrt(rotation_speed)) AS derived_delay
FROM readings
"""


def hash_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable plant and weighted model per device id, from a keyed hash."""
    devices = open_tables(spark, data_dir).readings.select("device_id").where(
        F.col("device_id").isNotNull()).distinct()
    plant, model = scalars.hash_assign(F.col("device_id"), seed=42)
    return devices.select("device_id", plant.alias("assigned_factory"), model.alias("assigned_model"))


def mask_planted_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and inspections with planted faults, to try quality rules on.

    10 % of temperatures and 5 % of inspection times are blanked, and 5 % of
    pressures negated; ``source`` tells the two kinds of rows apart.
    """
    t = open_tables(spark, data_dir)
    readings = scalars.mask_readings(t.readings, 0.10, 0.05, seed=7).select(
        F.lit("reading").alias("source"), "reading_id", "device_id", "timestamp", "temperature", "air_pressure")
    inspections = scalars.mask_inspection_times(t.inspections, 0.05, seed=7).select(
        F.lit("inspection").alias("source"), "device_id", "timestamp", "defect")
    return readings.unionByName(inspections, allowMissingColumns=True).select(
        "source", "reading_id", "device_id", "timestamp", "defect", "temperature", "air_pressure")


def python_string_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A greeting per device from a Python function registered for SQL."""
    name = sql_functions.register_greeting(spark)
    devices = open_tables(spark, data_dir).readings.select("device_id").where(
        F.col("device_id").isNotNull()).distinct()
    return devices.select("device_id", F.call_function(name, F.col("device_id")).alias("greeting"))


GREETINGS_SQL = """
SELECT DISTINCT device_id, 'Hello, ' || device_id AS greeting FROM readings WHERE device_id IS NOT NULL
"""
