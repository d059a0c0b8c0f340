"""Streaming anomaly detection: readings through the rules of a profile into a table.

A stateless filter, so each micro-batch is independent and the result equals
the same filter over the whole table, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetspark.operators.anomalies import anomaly_all, anomaly_any
from fleetspark.sources.store import Store


def start_anomaly_stream(readings_stream: DataFrame, store: Store, name: str = "anomaly_detected",
                         interval: str | None = None, profile: str = "lenient"):
    """Writes the profile's anomalies of a reading stream to ``name`` (exactly once)."""
    anomalies = {"lenient": anomaly_any, "strict": anomaly_all}[profile](readings_stream)
    writer = (anomalies.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", store.checkpoint(name))
              .queryName(f"{store.database}_{name}"))
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start(store.path(name))


def run_anomaly_stream(readings_stream: DataFrame, store: Store, name: str = "anomaly_detected",
                       profile: str = "lenient") -> DataFrame:
    """One triggered run; returns the anomaly table."""
    start_anomaly_stream(readings_stream, store, name, profile=profile).awaitTermination()
    store.register(name, f"Readings meeting the {profile} anomaly rules")
    return store.read(name)


LENIENT_ANOMALY_READINGS_SQL = """
SELECT * FROM readings
WHERE (CAST(delay AS DOUBLE) > 155 AND rotation_speed > 800) OR temperature > 101
   OR (CAST(density AS DOUBLE) > 4.6 AND air_pressure < 840)
"""

STRICT_ANOMALY_READINGS_SQL = """
SELECT * FROM readings
WHERE air_pressure > 0 AND CAST(delay AS DOUBLE) > 155 AND rotation_speed > 800 AND temperature > 86
  AND CAST(density AS DOUBLE) < 4.1 AND air_pressure < 840
"""
