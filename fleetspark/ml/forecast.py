"""Chance that a device will show a defect in the coming weeks.

The history of each device is summed up as it was known at several past
dates, and a logistic model learns which histories led to a defect within the
horizon.  The same model then reads the history known today.  All dates are
counted in one pass, summed before the exchange, so a device with very many
readings is no burden.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.anomalies import is_lenient_anomaly
from fleetspark.operators.joins import valid_inspections

READING_COUNTS = ["known_readings", "recent_readings", "recent_anomalies"]
INSPECTION_COUNTS = ["known_inspections", "known_defects", "recent_inspections", "recent_defects"]


def _histories(rows: DataFrame, dates: list[dt.datetime], counts, outcome=None) -> DataFrame:
    """One row per device and date with the counts of ``counts(date)`` and the result of ``outcome(date)``."""
    per_date = [F.struct(F.lit(k).alias("date_no"), *[F.count_if(c).alias(name) for name, c in counts(date).items()],
                         *([outcome(date).alias("found")] if outcome else [])) for k, date in enumerate(dates)]
    return rows.groupBy("device_id").agg(F.array(*per_date).alias("h")).select("device_id", F.inline("h"))


def forecast_defects(readings: DataFrame, inspections: DataFrame, as_of: dt.datetime,
                     horizon: dt.timedelta = dt.timedelta(days=30), past_dates: int = 6, regularisation: float = 0.1) -> DataFrame:
    """``defect_probability`` for every device with a reading that had arrived by ``as_of``, and what was found.

    Only rows that had arrived by then are learned from.  ``defect_found`` is
    NULL for devices without an inspection result in the horizon.  The last
    horizon before ``as_of`` isn't learned from, as many of its inspections
    are still to arrive.  Where the past shows only one outcome, all devices
    get its smoothed share.
    """
    dates = [as_of, *[as_of - (k + 2) * horizon for k in range(past_dates)]]

    def read(date: dt.datetime) -> dict[str, Column]:
        known = F.col("arrived_at") < F.lit(date)
        recent = known & (F.col("timestamp") >= F.lit(date - horizon))
        return dict(zip(READING_COUNTS, (known, recent, recent & is_lenient_anomaly()), strict=True))

    def inspected(date: dt.datetime) -> dict[str, Column]:
        known = (F.col("arrived_at") < F.lit(date)) & F.col("defect").isNotNull()
        recent, bad = known & (F.col("timestamp") >= F.lit(date - horizon)), F.col("defect") == 1
        return dict(zip(INSPECTION_COUNTS, (known, known & bad, recent, recent & bad), strict=True))

    def found(date: dt.datetime) -> Column:
        within = (F.col("timestamp") >= F.lit(date)) & (F.col("timestamp") < F.lit(date + horizon))
        if date < as_of:
            within &= F.col("arrived_at") < F.lit(as_of)
        return F.max(F.when(within, F.col("defect") == 1))

    devices = _histories(readings.where(F.col("device_id").isNotNull()), dates, read).where("known_readings > 0")
    results = _histories(valid_inspections(inspections), dates, inspected, found)
    rows = devices.join(results, ["device_id", "date_no"], "left").fillna(0, INSPECTION_COUNTS)
    inputs = [f"log_{c}" for c in [*READING_COUNTS, *INSPECTION_COUNTS]]
    rows = rows.withColumns({f"log_{c}": F.log1p(c) for c in [*READING_COUNTS, *INSPECTION_COUNTS]})
    past = rows.where("date_no > 0 AND found IS NOT NULL").withColumn("label", F.col("found").cast("double")).persist()
    n, defects = past.agg(F.count("*"), F.count_if("found")).first()
    today = rows.where("date_no = 0")
    if 0 < defects < n:
        model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                                 LogisticRegression(regParam=regularisation)]).fit(past)
        today = model.transform(today).withColumn("defect_probability", vector_to_array("probability")[1])
    else:
        today = today.withColumn("defect_probability", F.lit((defects + 1) / (n + 2)))
    past.unpersist()
    return today.select("device_id", "known_readings", "known_defects", "defect_probability",
                        F.col("found").alias("defect_found"))
