"""Time-series feature queries over the readings, and seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import grouped, sampling, timeseries
from fleetspark.plans.base import open_tables, utc_date
from fleetspark.session import shared_dir


def assign_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip number of every reading: rank of its UTC date among its device's dates."""
    return timeseries.assign_trips(open_tables(spark, data_dir).readings).select("reading_id", "trip")


TRIP_RANKS_SQL = f"""
SELECT reading_id, CAST(dense_rank() OVER (PARTITION BY device_id ORDER BY {utc_date('timestamp')})
                        AS INTEGER) AS trip
FROM readings WHERE device_id IS NOT NULL
"""


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, size, mean temperature, peak rotation speed and pressure drops of each device's trips."""
    return timeseries.trip_summary(open_tables(spark, data_dir).readings)


TRIP_REPORT_SQL = f"""
WITH trips AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY device_id ORDER BY {utc_date('timestamp')}) AS INTEGER) AS trip
  FROM readings WHERE device_id IS NOT NULL),
steps AS (
  SELECT *, abs(air_pressure) < lag(abs(air_pressure)) OVER (
              PARTITION BY device_id, trip ORDER BY timestamp, reading_id) AS drops FROM trips)
SELECT device_id, trip, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
       avg(temperature) AS mean_temperature, max(rotation_speed) AS peak_rotation_speed,
       count(*) FILTER (drops) AS pressure_drops
FROM steps GROUP BY device_id, trip
"""


def lagged_airflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotation speed five readings earlier in the trip over current pressure."""
    return timeseries.lagged_airflow(open_tables(spark, data_dir).readings).select("reading_id", "airflow")


LAGGED_AIRFLOW_SQL = """
SELECT reading_id,
       CASE WHEN air_pressure = 0 THEN NULL ELSE
         lag(rotation_speed, 5) OVER (PARTITION BY device_id, trip_id ORDER BY timestamp, reading_id)
         / air_pressure END AS airflow
FROM readings WHERE device_id IS NOT NULL
"""


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known temperature and rotation speed per device, else 0."""
    return timeseries.forward_fill(open_tables(spark, data_dir).readings).select(
        "reading_id", "temperature", "rotation_speed")


FORWARD_FILLED_SQL = """
SELECT reading_id,
  coalesce(last_value(temperature IGNORE NULLS) OVER w, 0.0) AS temperature,
  coalesce(last_value(rotation_speed IGNORE NULLS) OVER w, 0.0) AS rotation_speed
FROM readings WHERE device_id IS NOT NULL
WINDOW w AS (PARTITION BY device_id ORDER BY timestamp, reading_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature within a trip: own, else next known, else last known, else 0."""
    return timeseries.fill_gaps(open_tables(spark, data_dir).readings).select("reading_id", "temperature")


GAP_FILLED_TEMPERATURE_SQL = """
SELECT reading_id,
  coalesce(temperature,
           first_value(temperature IGNORE NULLS) OVER (PARTITION BY device_id, trip_id
             ORDER BY timestamp, reading_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
           last_value(temperature IGNORE NULLS) OVER (PARTITION BY device_id, trip_id
             ORDER BY timestamp, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           0.0) AS temperature
FROM readings WHERE device_id IS NOT NULL
"""


def ewma_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """EWMA (centre of mass 5) of each device's earlier temperatures, and the residual."""
    return timeseries.ewma_residual(open_tables(spark, data_dir).readings).select(
        "reading_id", "ewma", "residual")


EWMA_RESIDUAL_SQL = """
WITH h AS (
  SELECT reading_id, temperature,
         list(temperature) OVER (PARTITION BY device_id ORDER BY timestamp, reading_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM readings WHERE device_id IS NOT NULL),
s AS (
  SELECT reading_id, temperature,
         list_sum(list_transform(prev, lambda x, i: CASE WHEN x IS NULL THEN 0.0
                   ELSE x * pow(5.0 / 6.0, len(prev) - i) END)) AS num,
         list_sum(list_transform(prev, lambda x, i: CASE WHEN x IS NULL THEN 0.0
                   ELSE pow(5.0 / 6.0, len(prev) - i) END)) AS den
  FROM h)
SELECT reading_id, CASE WHEN den > 0 THEN num / den END AS ewma,
       temperature - CASE WHEN den > 0 THEN num / den END AS residual
FROM s
"""


def device_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated 89th and 93rd temperature percentiles per device."""
    return timeseries.device_percentiles(open_tables(spark, data_dir).readings)


DEVICE_PERCENTILES_SQL = """
SELECT device_id, quantile_cont(temperature, 0.89) AS p89, quantile_cont(temperature, 0.93) AS p93
FROM readings WHERE device_id IS NOT NULL AND temperature IS NOT NULL GROUP BY device_id
"""


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 89th and 93rd temperature percentiles per device from sketches."""
    return timeseries.approx_device_percentiles(open_tables(spark, data_dir).readings)


def group_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density distance from half the device's mean density."""
    return timeseries.group_centered(open_tables(spark, data_dir).readings).select("reading_id", "value")


GROUP_CENTERED_DENSITY_SQL = """
SELECT reading_id,
       abs(CAST(density AS DOUBLE) - 0.5 * avg(CAST(density AS DOUBLE)) OVER (PARTITION BY device_id)) AS value
FROM readings WHERE device_id IS NOT NULL
"""


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect labels from the five engineering rules in priority order."""
    return timeseries.rule_labels(open_tables(spark, data_dir).readings).select("reading_id", "rule", "label")


RULE_LABELS_SQL = f"""
WITH e AS ({EWMA_RESIDUAL_SQL}),
p AS ({DEVICE_PERCENTILES_SQL}),
x AS (
  SELECT r.reading_id,
    CASE WHEN e.residual > 1.8 AND r.factory_id = 'F12' AND r.temperature > p.p89 THEN 1
         WHEN e.residual > 1.8 AND r.model_id = 'Stratos240' AND r.temperature > p.p89 THEN 2
         WHEN e.residual > 1.9 AND r.model_id = 'Stratos360' AND r.temperature > p.p93 THEN 3
         WHEN CAST(r.delay AS DOUBLE) > 39 AND r.rotation_speed > 590 THEN 4
         WHEN CAST(r.density AS DOUBLE) > 4.2 AND r.air_pressure < 780 THEN 5 END AS rule
  FROM readings r JOIN e ON r.reading_id = e.reading_id LEFT JOIN p ON r.device_id = p.device_id
  WHERE r.device_id IS NOT NULL)
SELECT reading_id, CAST(rule AS INTEGER) AS rule,
       CAST(CASE WHEN rule IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label FROM x
"""


def delayed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule labels moved twenty readings later within each device."""
    labelled = timeseries.rule_labels(open_tables(spark, data_dir).readings)
    return timeseries.delayed_labels(labelled).select("reading_id", "delayed_label")


DELAYED_LABELS_SQL = f"""
WITH l AS ({RULE_LABELS_SQL})
SELECT r.reading_id,
       CAST(coalesce(lag(l.label, 20) OVER (PARTITION BY r.device_id ORDER BY r.timestamp, r.reading_id), 0)
            AS INTEGER) AS delayed_label
FROM readings r JOIN l ON r.reading_id = l.reading_id
"""


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature count, min and max per device over 150 s windows every 30 s."""
    return timeseries.sliding_window_stats(open_tables(spark, data_dir).readings)


SLIDING_WINDOW_STATS_SQL = """
SELECT device_id, to_timestamp(s) AS window_start, to_timestamp(s + 150) AS window_end,
       count(*) AS count, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM (SELECT device_id, temperature, floor((epoch(timestamp) - 15) / 30) * 30 + 15 - k * 30 AS s
      FROM readings CROSS JOIN range(5) t(k) WHERE device_id IS NOT NULL)
GROUP BY device_id, s
"""


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random sample of 1000 readings."""
    r = open_tables(spark, data_dir).readings.select("reading_id", "device_id", "timestamp")
    return sampling.sample_exact(r, n=1000, seed=42)


def stratified_inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection set drawn from rule-labelled readings: 0.4 % budget, 1/16 defects."""
    labelled = timeseries.delayed_labels(timeseries.rule_labels(open_tables(spark, data_dir).readings))
    rows = labelled.select("reading_id", "timestamp", "device_id", "delayed_label")
    # The labels feed several passes (stratum counts, thresholds, ranks);
    # checkpoint them once to the shared folder instead of recomputing.
    shared_dir(spark)
    rows = rows.checkpoint(eager=True)
    picked = sampling.stratified_sample(rows, "delayed_label", 0.004, {1: 1 / 16, 0: 15 / 16}, seed=42)
    return picked.select("reading_id", F.col("delayed_label").cast("double").alias("defect"),
                         "timestamp", "device_id")


def per_device_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pandas trip summary run per (device, trip) group of readings."""
    r = open_tables(spark, data_dir).readings.where(F.col("device_id").isNotNull()).select(
        "device_id", "trip_id", "timestamp", "reading_id", "temperature", "rotation_speed", "air_pressure")
    return grouped.grouped_apply(r, ["device_id", "trip_id"], ["timestamp", "reading_id"],
                                 grouped.trip_summary, grouped.TRIP_SUMMARY_SCHEMA)


TRIP_SUMMARY_SQL = """
WITH o AS (
  SELECT device_id, trip_id, timestamp, temperature, rotation_speed,
         air_pressure - lag(air_pressure) OVER (PARTITION BY device_id, trip_id ORDER BY timestamp, reading_id) AS dp
  FROM readings WHERE device_id IS NOT NULL)
SELECT device_id, trip_id, count(*) AS readings, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       epoch(max(timestamp) - min(timestamp)) / 60.0 AS minutes, avg(temperature) AS mean_temperature,
       max(rotation_speed) AS max_rotation_speed, CAST(count(CASE WHEN dp < 0 THEN 1 END) AS BIGINT) AS pressure_drops
FROM o GROUP BY device_id, trip_id
"""
