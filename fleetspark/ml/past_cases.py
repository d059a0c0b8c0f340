"""How earlier readings like an anomaly turned out.

A *case* is a reading that was inspected, so it is known whether a defect was
found.  Each anomaly is matched with the inspected readings of other devices
whose six measures are closest, every measure counted in its own standard
deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.ml.features import MEASURES
from fleetspark.operators import knn, sequence
from fleetspark.operators.anomalies import is_lenient_anomaly
from fleetspark.operators.joins import JOIN_KEYS


def scaled_measures(readings: DataFrame) -> DataFrame:
    """Readings of known devices with ``is_anomaly`` and their measures as ``vector``.

    A missing measure takes the device's last earlier value, else 0.  The
    anomaly rule sees the measures as they were sent.
    """
    rows = readings.where(F.col("device_id").isNotNull()).select(
        "reading_id", *JOIN_KEYS, is_lenient_anomaly().alias("is_anomaly"), *[F.col(m).cast("double").alias(m) for m in MEASURES])
    filled = sequence.fill(rows.withColumn("air_pressure", F.abs("air_pressure")), ["device_id"], ["timestamp", "reading_id"],
                           sequence.hour_chunk(), MEASURES, "forward")
    filled = filled.withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in MEASURES}).checkpoint(eager=True)
    spread = filled.agg(*[F.stddev_pop(m).alias(m) for m in MEASURES]).first()
    return filled.select("reading_id", *JOIN_KEYS, "is_anomaly", F.array(*[F.col(m) / (spread[m] or 1.0) for m in MEASURES]).alias("vector"))


def similar_past_cases(readings: DataFrame, inspections: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest cases of other devices per anomaly: ``reading_id``, ``rank``, ``case_id``, ``distance``, ``defect_found``.

    Readings that agree in device, time and measures are one case, named by the lowest id.  An inspection without a
    result makes no case.  Anomalies of one device with equal measures are searched for once.
    """
    rows = scaled_measures(readings)
    results = inspections.where(F.col("defect").isNotNull()).groupBy(*JOIN_KEYS).agg(F.max(F.col("defect") == 1).alias("defect_found"))
    cases = (rows.join(results, JOIN_KEYS).groupBy(*JOIN_KEYS, "vector")
             .agg(F.min("reading_id").alias("id"), F.first("defect_found").alias("defect_found")).checkpoint(eager=True))
    anomalies = rows.where("is_anomaly").select("reading_id", "device_id", "vector")
    asked = anomalies.groupBy("device_id", "vector").agg(F.min("reading_id").alias("id")).checkpoint(eager=True)
    hits = knn.exact_knn_of_others(asked, cases, "id", "vector", "device_id", k)
    return (anomalies.join(asked, ["device_id", "vector"]).join(hits, F.col("id") == F.col("q_id"))
            .join(cases.select(F.col("id").alias("case_id"), "defect_found"), F.col("n_id") == F.col("case_id"))
            .select("reading_id", "rank", "case_id", F.col("score").alias("distance"), "defect_found"))
