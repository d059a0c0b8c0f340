"""Telemetry pipeline queries: quality rules, anomalies, joins, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import anomalies, joins, medallion, quality
from fleetspark.plans.base import VALID_INSPECTIONS_SQL, open_tables, utc_hour


# ---------------------------------------------------------------- anomalies

def anomaly_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings meeting any of the three lenient engineering rules."""
    return anomalies.anomaly_any(open_tables(spark, data_dir).readings).select("reading_id")


LENIENT_ANOMALY_IDS_SQL = """
SELECT reading_id FROM readings
WHERE (CAST(delay AS DOUBLE) > 155 AND rotation_speed > 800) OR temperature > 101
   OR (CAST(density AS DOUBLE) > 4.6 AND air_pressure < 840)
"""


def anomaly_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-pressure readings meeting all five strict conditions."""
    return anomalies.anomaly_all(open_tables(spark, data_dir).readings).select("reading_id")


STRICT_ANOMALY_IDS_SQL = """
SELECT reading_id FROM readings
WHERE air_pressure > 0 AND CAST(delay AS DOUBLE) > 155 AND rotation_speed > 800
  AND temperature > 86 AND CAST(density AS DOUBLE) < 4.1 AND air_pressure < 840
"""


def correct_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute value of every reading's air pressure."""
    r = open_tables(spark, data_dir).readings.select("reading_id", "air_pressure")
    return anomalies.correct_pressure(r)


CORRECTED_PRESSURE_SQL = "SELECT reading_id, abs(air_pressure) AS air_pressure FROM readings"


# ---------------------------------------------------------------- quality

def pressure_warn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with a flag telling whether its pressure is valid."""
    r = open_tables(spark, data_dir).readings.select("reading_id", "air_pressure")
    return quality.expect_warn(r, [quality.valid_pressure_rule()]).select("reading_id", "valid_pressure")


PRESSURE_WARN_FLAGS_SQL = """
SELECT reading_id, coalesce(air_pressure > 0, false) AS valid_pressure FROM readings
"""


def pressure_drop_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with valid pressure only, as the strict profile keeps them."""
    r = open_tables(spark, data_dir).readings.select("reading_id", "device_id", "timestamp", "air_pressure")
    return quality.expect_drop(r, [quality.valid_pressure_rule()])


VALID_PRESSURE_READINGS_SQL = """
SELECT reading_id, device_id, timestamp, air_pressure FROM readings WHERE air_pressure > 0
"""


def inspection_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections having both a timestamp and a device id."""
    return quality.expect_drop(open_tables(spark, data_dir).inspections, quality.inspection_rules())


COMPLETE_INSPECTIONS_SQL = """
SELECT defect, timestamp, device_id, source_file, arrived_at FROM inspections
WHERE timestamp IS NOT NULL AND device_id IS NOT NULL
"""


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per quality rule of both landed datasets."""
    t = open_tables(spark, data_dir)
    return quality.expectation_metrics(t.readings, "readings", [quality.valid_pressure_rule()]).unionByName(
        quality.expectation_metrics(t.inspections, "inspections", quality.inspection_rules()))


EXPECTATION_METRICS_SQL = """
WITH r AS (SELECT count_if(coalesce(air_pressure > 0, false)) AS p, count(*) AS n FROM readings),
i AS (SELECT count_if(timestamp IS NOT NULL) AS pt, count_if(device_id IS NOT NULL) AS pd,
             count_if(timestamp IS NOT NULL AND device_id IS NOT NULL) AS pa, count(*) AS n
      FROM inspections)
SELECT 'readings' AS dataset, 'valid_pressure' AS rule, 'warn' AS action,
       CAST(p AS BIGINT) AS passed_records, CAST(n - p AS BIGINT) AS failed_records FROM r
UNION ALL SELECT 'readings', 'all', 'warn', CAST(p AS BIGINT), CAST(n - p AS BIGINT) FROM r
UNION ALL SELECT 'inspections', 'valid_timestamp', 'drop', CAST(pt AS BIGINT), CAST(n - pt AS BIGINT) FROM i
UNION ALL SELECT 'inspections', 'valid_device_id', 'drop', CAST(pd AS BIGINT), CAST(n - pd AS BIGINT) FROM i
UNION ALL SELECT 'inspections', 'all', 'drop', CAST(pa AS BIGINT), CAST(n - pa AS BIGINT) FROM i
"""

PRIMARY_KEYS = {
    "readings": ["device_id", "timestamp"],
    "inspections": ["device_id", "timestamp"],
    "tickets": ["ticket_number", "revision"],
    "chat_turns": ["request_id", "turn"],
}


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and duplicated primary keys, and exact copies, of the core tables."""
    t = open_tables(spark, data_dir)
    out = None
    for name, keys in PRIMARY_KEYS.items():
        part = quality.primary_key_check(getattr(t, name), name, keys)
        out = part if out is None else out.unionByName(part)
    return out


def _pk_sql(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""SELECT '{table}' AS table_name,
  CAST((SELECT count(*) FROM {table}) AS BIGINT) AS total_rows,
  CAST((SELECT count(*) FROM {table} WHERE {any_null}) AS BIGINT) AS null_key_rows,
  CAST((SELECT count(*) FROM (SELECT {key_list} FROM {table} WHERE NOT ({any_null})
        GROUP BY {key_list} HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
  CAST((SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM {table} WHERE NOT ({any_null})
        GROUP BY {key_list} HAVING count(*) > 1)) AS BIGINT) AS excess_rows,
  CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT)
    AS exact_duplicate_rows"""


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(_pk_sql(t, k) for t, k in PRIMARY_KEYS.items())


def known_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard base dataset: readings that carry a device id."""
    r = open_tables(spark, data_dir).readings
    return r.where(F.col("device_id").isNotNull()).select("reading_id", "device_id", "timestamp")


KNOWN_DEVICE_READINGS_SQL = """
SELECT reading_id, device_id, timestamp FROM readings WHERE device_id IS NOT NULL
"""


# ---------------------------------------------------------------- joins

def join_inspections_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their inspection labels; uninspected readings keep NULL."""
    t = open_tables(spark, data_dir)
    r = t.readings.select("reading_id", "device_id", "timestamp")
    return joins.join_inspections(r, t.inspections, "left").select(
        "reading_id", "device_id", "timestamp", "defect")


LEFT_LABELLED_READINGS_SQL = f"""
WITH i AS ({VALID_INSPECTIONS_SQL})
SELECT r.reading_id, r.device_id, r.timestamp, i.defect
FROM readings r LEFT JOIN i ON r.device_id = i.device_id AND r.timestamp = i.timestamp
"""


def join_inspections_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspected readings only, one row per (reading, inspection) pair."""
    t = open_tables(spark, data_dir)
    r = t.readings.select("reading_id", "device_id", "timestamp")
    return joins.join_inspections(r, t.inspections, "inner").select(
        "reading_id", "device_id", "timestamp", "defect")


INSPECTED_READINGS_SQL = f"""
WITH i AS ({VALID_INSPECTIONS_SQL})
SELECT r.reading_id, r.device_id, r.timestamp, i.defect
FROM readings r JOIN i ON r.device_id = i.device_id AND r.timestamp = i.timestamp
"""


def daily_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the ambient starting temperature of its UTC date."""
    t = open_tables(spark, data_dir)
    r = t.readings.select("reading_id", "timestamp")
    return joins.join_daily_baseline(r, t.daily_weather.select("date", "starting_temp")).select(
        "reading_id", "date", "starting_temp")


READINGS_WITH_WEATHER_SQL = """
SELECT r.reading_id, CAST(timezone('UTC', r.timestamp) AS DATE) AS date, w.starting_temp
FROM readings r LEFT JOIN daily_weather w ON CAST(timezone('UTC', r.timestamp) AS DATE) = w.date
"""


# ---------------------------------------------------------------- silver and gold

def silver_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly silver table, lenient profile."""
    t = open_tables(spark, data_dir)
    return medallion.silver_hourly(t.readings, t.inspections, "lenient")


def silver_hourly_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly silver table, strict profile."""
    t = open_tables(spark, data_dir)
    return medallion.silver_hourly(t.readings, t.inspections, "strict")


def gold_device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device gold metrics over the lenient silver table."""
    t = open_tables(spark, data_dir)
    return medallion.gold_device_metrics(medallion.silver_hourly(t.readings, t.inspections, "lenient"))


def _silver_sql(profile: str) -> str:
    if profile == "lenient":
        rows = f"""SELECT r.device_id, r.model_id, r.factory_id, r.trip_id, r.timestamp, i.defect,
         r.temperature, CAST(r.density AS DOUBLE) AS density, CAST(r.delay AS DOUBLE) AS delay,
         r.rotation_speed, abs(r.air_pressure) AS air_pressure
  FROM readings r LEFT JOIN ({VALID_INSPECTIONS_SQL}) i
    ON r.device_id = i.device_id AND r.timestamp = i.timestamp"""
    else:
        rows = f"""SELECT r.device_id, r.model_id, r.factory_id, r.trip_id, r.timestamp, i.defect,
         r.temperature, CAST(r.density AS DOUBLE) AS density, CAST(r.delay AS DOUBLE) AS delay,
         r.rotation_speed, r.air_pressure
  FROM readings r JOIN ({VALID_INSPECTIONS_SQL}) i
    ON r.device_id = i.device_id AND r.timestamp = i.timestamp
  WHERE r.air_pressure > 0"""
    return f"""SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       device_id, model_id, factory_id, trip_id, defect,
       avg(temperature) AS temperature, avg(density) AS density, avg(delay) AS delay,
       avg(rotation_speed) AS rotation_speed, avg(air_pressure) AS air_pressure
FROM (SELECT {utc_hour('timestamp')} AS ws, * FROM ({rows}))
GROUP BY ws, device_id, model_id, factory_id, trip_id, defect"""


SILVER_HOURLY_SQL = _silver_sql("lenient")
SILVER_HOURLY_STRICT_SQL = _silver_sql("strict")


def gold_sql(silver_sql: str) -> str:
    return f"""SELECT device_id, factory_id, model_id, defect, count(*) AS count,
       min(window_start) AS window_start,
       avg(temperature) AS average_temperature, avg(density) AS average_density,
       avg(delay) AS average_delay, avg(rotation_speed) AS average_rotation_speed,
       avg(air_pressure) AS average_air_pressure
FROM ({silver_sql})
GROUP BY device_id, factory_id, model_id, defect"""


GOLD_DEVICE_METRICS_SQL = gold_sql(SILVER_HOURLY_SQL)
GOLD_DEVICE_METRICS_STRICT_SQL = gold_sql(SILVER_HOURLY_STRICT_SQL)


def device_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect rate per plant, device and model from the lenient gold table."""
    t = open_tables(spark, data_dir)
    gold = medallion.gold_device_metrics(medallion.silver_hourly(t.readings, t.inspections))
    return medallion.device_defect_rate(gold)


def device_defect_rate_sql(gold_query: str) -> str:
    return f"""SELECT factory_id, device_id, model_id,
       100.0 * sum(CASE WHEN defect = 1 THEN count ELSE 0 END) / sum(count) AS defect_rate
FROM ({gold_query}) WHERE device_id IS NOT NULL
GROUP BY factory_id, device_id, model_id"""


DEVICE_DEFECT_RATE_SQL = device_defect_rate_sql(GOLD_DEVICE_METRICS_SQL)


def factory_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which plant has the highest defect rate: mean device rate per plant."""
    t = open_tables(spark, data_dir)
    gold = medallion.gold_device_metrics(medallion.silver_hourly(t.readings, t.inspections))
    return medallion.factory_defect_rate(medallion.device_defect_rate(gold))


def factory_defect_rate_sql(gold_query: str) -> str:
    return f"""SELECT factory_id, avg(defect_rate) AS defect_rate
FROM ({device_defect_rate_sql(gold_query)}) WHERE factory_id IS NOT NULL
GROUP BY factory_id ORDER BY defect_rate DESC, factory_id"""


FACTORY_DEFECT_RATE_SQL = factory_defect_rate_sql(GOLD_DEVICE_METRICS_SQL)


def factory_defect_rate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant defect rates among inspected readings of valid pressure."""
    t = open_tables(spark, data_dir)
    gold = medallion.gold_device_metrics(medallion.silver_hourly(t.readings, t.inspections, "strict"))
    return medallion.factory_defect_rate(medallion.device_defect_rate(gold))


FACTORY_DEFECT_RATE_STRICT_SQL = factory_defect_rate_sql(GOLD_DEVICE_METRICS_STRICT_SQL)
