"""Queries for maintenance planning: incidents, survival, drift, alarm limits, forecasts and past cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetspark.ml import forecast, past_cases
from fleetspark.ml.features import MEASURES
from fleetspark.operators import reliability
from fleetspark.plans.base import VALID_INSPECTIONS_SQL, open_tables, utc_date

NEW_YEAR_2024 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's anomalies as incidents, and the defect an inspection found within a week."""
    t = open_tables(spark, data_dir)
    return reliability.anomaly_incidents(t.readings, t.inspections)


ANOMALY_INCIDENTS_SQL = """
WITH anomalies AS (
  SELECT device_id, timestamp, temperature,
         timestamp - lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) > INTERVAL 30 MINUTE AS apart
  FROM readings
  WHERE device_id IS NOT NULL
    AND ((CAST(delay AS DOUBLE) > 155 AND rotation_speed > 800) OR temperature > 101
         OR (CAST(density AS DOUBLE) > 4.6 AND air_pressure < 840))),
runs AS (SELECT *, count(CASE WHEN apart THEN 1 END) OVER (PARTITION BY device_id ORDER BY timestamp) AS run FROM anomalies),
incidents AS (
  SELECT device_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS anomalies,
         max(temperature) AS peak_temperature
  FROM runs GROUP BY device_id, run)
SELECT i.*, min(d.timestamp) AS defect_found_at
FROM incidents i LEFT JOIN inspections d
  ON d.device_id = i.device_id AND d.defect = 1 AND d.timestamp >= started_at
     AND d.timestamp <= ended_at + INTERVAL 168 HOUR
GROUP BY ALL
"""


def defect_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the share of devices still without a found defect after so many days."""
    t = open_tables(spark, data_dir)
    return reliability.defect_survival(t.readings, t.inspections)


DEFECT_SURVIVAL_SQL = """
WITH units AS (
  SELECT device_id, model_id, min(timestamp) AS start, max(timestamp) AS last FROM readings
  WHERE device_id IS NOT NULL AND model_id IS NOT NULL GROUP BY ALL),
firsts AS (
  SELECT u.device_id, model_id, start, last, min(i.timestamp) AS found
  FROM units u LEFT JOIN inspections i ON i.device_id = u.device_id AND i.defect = 1 AND i.timestamp >= start GROUP BY ALL),
ages AS (
  SELECT model_id, found, CAST(floor((epoch_us(coalesce(found, last)) - epoch_us(start)) / 86400000000) AS BIGINT) AS days
  FROM firsts),
steps AS (
  SELECT model_id, days, count(found) AS defects,
         sum(count(*)) OVER (PARTITION BY model_id ORDER BY days DESC) AS at_risk
  FROM ages GROUP BY model_id, days)
SELECT model_id, days, CAST(at_risk AS BIGINT) AS at_risk, defects,
       product(1 - defects / at_risk) OVER (PARTITION BY model_id ORDER BY days) AS survival
FROM steps WHERE defects > 0
"""


def feature_drift_report(spark: SparkSession, data_dir: str, baseline_end: dt.datetime = NEW_YEAR_2024) -> DataFrame:
    """How far each month's sensor measures have drifted from the earlier readings."""
    return reliability.feature_drift(open_tables(spark, data_dir).readings, baseline_end)


FEATURE_DRIFT_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS early,
                  CAST(date_trunc('month', {utc_date('timestamp')}) AS DATE) AS month,
                  coalesce(airflow_rate, 'NaN') AS airflow_rate, coalesce(rotation_speed, 'NaN') AS rotation_speed,
                  coalesce(abs(air_pressure), 'NaN') AS air_pressure, coalesce(temperature, 'NaN') AS temperature,
                  coalesce(CAST(delay AS DOUBLE), 'NaN') AS delay, coalesce(CAST(density AS DOUBLE), 'NaN') AS density
           FROM readings)
  ON airflow_rate, rotation_speed, air_pressure, temperature, delay, density INTO NAME measure VALUE v),
m AS (SELECT measure, early, month, CASE WHEN NOT isnan(v) THEN v END AS value FROM long),
ranked AS (
  SELECT measure, value, row_number() OVER (PARTITION BY measure ORDER BY value) AS r, count(*) OVER (PARTITION BY measure) AS n
  FROM m WHERE early AND value IS NOT NULL),
cuts AS (SELECT measure, k, min(value) AS cut FROM ranked, range(1, 10) t(k) WHERE 10 * r >= k * n GROUP BY measure, k),
banded AS (
  SELECT measure, early, month, value, (SELECT count(*) FROM cuts c WHERE c.measure = m.measure AND c.cut < m.value) AS band
  FROM m),
base AS (
  SELECT measure, k, greatest(count(CASE WHEN band = k THEN 1 END) / count(value), 0.0001) AS b
  FROM banded, range(0, 10) t(k) WHERE early AND value IS NOT NULL GROUP BY measure, k),
months AS (
  SELECT measure, month, k, count(*) AS readings, count(value) AS known,
         greatest(count(CASE WHEN band = k AND value IS NOT NULL THEN 1 END) / nullif(count(value), 0), 0.0001) AS m
  FROM banded, range(0, 10) t(k) WHERE NOT early GROUP BY measure, month, k)
SELECT measure, month, any_value(readings) AS readings, any_value(1 - known / readings) AS missing_share,
       CASE WHEN any_value(known) > 0 THEN sum((m - b) * ln(m / b)) END AS psi
FROM months LEFT JOIN base USING (measure, k) GROUP BY measure, month
"""


def tune_anomaly_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single limit of each measure and side that best predicts inspected defects."""
    t = open_tables(spark, data_dir)
    return reliability.best_limits(t.readings, t.inspections)


BEST_LIMITS_SQL = f"""
WITH p AS (
  SELECT CAST(i.defect = 1 AS INTEGER) AS actual, airflow_rate, rotation_speed, abs(air_pressure) AS air_pressure, temperature,
         CAST(delay AS DOUBLE) AS delay, CAST(density AS DOUBLE) AS density
  FROM readings r JOIN ({VALID_INSPECTIONS_SQL}) i ON r.device_id = i.device_id AND r.timestamp = i.timestamp
  WHERE i.defect IS NOT NULL),
m AS (UNPIVOT p ON airflow_rate, rotation_speed, air_pressure, temperature, delay, density INTO NAME measure VALUE v),
flagged AS (
  SELECT DISTINCT measure, v, 'at_most' AS side, count(*) OVER w AS predicted, sum(actual) OVER w AS tp
  FROM m WINDOW w AS (PARTITION BY measure ORDER BY v)
  UNION ALL
  SELECT DISTINCT measure, v, 'at_least', count(*) OVER w, sum(actual) OVER w
  FROM m WINDOW w AS (PARTITION BY measure ORDER BY v DESC)),
scored AS (SELECT *, 2 * tp / (predicted + (SELECT sum(actual) FROM p)) AS f1 FROM flagged)
SELECT measure, side, v AS best_limit, predicted, CAST(tp AS BIGINT) AS tp,
       coalesce(tp / nullif((SELECT sum(actual) FROM p), 0), 0) AS recall, f1
FROM scored QUALIFY row_number() OVER (PARTITION BY measure, side ORDER BY f1 DESC, predicted) = 1
"""


def forecast_device_defects(spark: SparkSession, data_dir: str, as_of: dt.datetime = NEW_YEAR_2024,
                            horizon: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Which devices will show a defect in the next 30 days, from what was known at ``as_of``."""
    t = open_tables(spark, data_dir)
    return forecast.forecast_defects(t.readings, t.inspections, as_of, horizon)


def similar_past_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar inspected readings of other devices for each anomaly, and what was found there."""
    t = open_tables(spark, data_dir)
    return past_cases.similar_past_cases(t.readings, t.inspections)


def _per_measure(template: str, between: str = ", ") -> str:
    return between.join(template.format(m) for m in MEASURES)


SIMILAR_PAST_CASES_SQL = f"""
WITH sent AS (
  SELECT reading_id, device_id, timestamp, airflow_rate, rotation_speed, abs(air_pressure) AS air_pressure, temperature,
         CAST(delay AS DOUBLE) AS delay, CAST(density AS DOUBLE) AS density,
         ((CAST(delay AS DOUBLE) > 155 AND rotation_speed > 800) OR temperature > 101
          OR (CAST(density AS DOUBLE) > 4.6 AND air_pressure < 840)) IS TRUE AS is_anomaly
  FROM readings WHERE device_id IS NOT NULL),
filled AS (
  SELECT reading_id, device_id, timestamp, is_anomaly, {_per_measure("coalesce(last_value({0} IGNORE NULLS) OVER w, 0.0) AS {0}")}
  FROM sent WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, reading_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
spread AS (SELECT {_per_measure("coalesce(nullif(stddev_pop({0}), 0), 1) AS s_{0}")} FROM filled),
results AS (SELECT device_id, timestamp, bool_or(defect = 1) AS defect_found FROM inspections WHERE defect IS NOT NULL GROUP BY ALL),
cases AS (SELECT min(reading_id) AS case_id, device_id, defect_found, {_per_measure("{0}")}
          FROM filled JOIN results USING (device_id, timestamp) GROUP BY device_id, timestamp, defect_found, {_per_measure("{0}")}),
pairs AS (
  SELECT q.reading_id, c.case_id, sqrt({_per_measure("((q.{0} - c.{0}) / s_{0}) ** 2", " + ")}) AS distance, c.defect_found
  FROM filled q JOIN cases c ON q.is_anomaly AND q.device_id <> c.device_id CROSS JOIN spread)
SELECT reading_id, CAST(row_number() OVER (PARTITION BY reading_id ORDER BY distance, case_id) AS INTEGER) AS rank,
       case_id, distance, defect_found
FROM pairs QUALIFY rank <= 5
"""
