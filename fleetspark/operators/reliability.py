"""Reports for maintenance: incidents, time to the first defect, drift of the sensors, alarm limits.

One device may send a large share of all readings, so nothing here gathers
the rows of a device: they are counted first, or ordered chunk by chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators import sequence
from fleetspark.operators.anomalies import anomaly_any
from fleetspark.operators.joins import JOIN_KEYS, valid_inspections

MEASURES = ["airflow_rate", "rotation_speed", "air_pressure", "temperature", "delay", "density"]


def _measures() -> Column:
    """One row per measure: its name and value, pressure without its sign."""
    return F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"),
                 (F.abs(m) if m == "air_pressure" else F.col(m)).cast("double").alias("value")) for m in MEASURES])).alias("m")


def found_defects(inspections: DataFrame) -> DataFrame:
    """Device and time of every inspection that found a defect, repeats once."""
    return valid_inspections(inspections).where("defect = 1").select(*JOIN_KEYS).distinct()


def anomaly_incidents(readings: DataFrame, inspections: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=30),
                      follow_up: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Runs of a device's anomalies with gaps of at most ``max_gap``, and the first defect found soon after.

    ``defect_found_at`` is the earliest from the start of the incident to
    ``follow_up`` after its end.  Readings without a device or time belong to
    no incident.
    """
    device = ["device_id"]
    moments = anomaly_any(readings).where("device_id IS NOT NULL AND timestamp IS NOT NULL").groupBy(*JOIN_KEYS).agg(
        F.count("*").alias("anomalies"), F.max("temperature").alias("peak")).withColumn("_at", F.col("timestamp"))
    hour = sequence.hour_chunk()
    after = sequence.fill(moments, device, ["timestamp"], hour, ["_at"], inclusive=False, suffix="_before")
    starts = F.col("_at_before").isNull() | (F.col("timestamp") - F.col("_at_before") > F.lit(max_gap))
    runs = sequence.fill(after.withColumn("started_at", F.when(starts, F.col("timestamp"))), device, ["timestamp"], hour,
                         ["started_at"])
    incidents = runs.groupBy("device_id", "started_at").agg(
        F.max("timestamp").alias("ended_at"), F.sum("anomalies").alias("anomalies"), F.max("peak").alias("peak_temperature"))
    found = sequence.next_event(incidents, device, "started_at", found_defects(inspections), "timestamp", "found")
    return found.withColumn("defect_found_at", F.when(F.col("found") <= F.col("ended_at") + F.lit(follow_up), F.col("found"))).select(
        "device_id", "started_at", "ended_at", "anomalies", "peak_temperature", "defect_found_at")


def defect_survival(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Share of each model's devices without a found defect after so many days in service (Kaplan-Meier).

    A device starts with its first reading as a model, and leaves with its first defect
    after that or, still sound, with its last reading.
    """
    units = readings.where("device_id IS NOT NULL AND model_id IS NOT NULL").groupBy("device_id", "model_id").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("last"))
    units = sequence.next_event(units, ["device_id"], "start", found_defects(inspections), "timestamp", "found")
    age = F.floor((F.unix_micros(F.coalesce("found", "last")) - F.unix_micros("start")) / 86_400_000_000)
    ages = units.where("start IS NOT NULL").groupBy("model_id", age.alias("days")).agg(
        F.count("*").alias("units"), F.count("found").alias("defects"))
    model = Window.partitionBy("model_id")
    older = model.orderBy(F.desc("days")).rowsBetween(sequence.UNBOUNDED, 0)
    steps = ages.withColumn("at_risk", F.sum("units").over(older)).where("defects > 0")
    younger = model.orderBy("days").rowsBetween(sequence.UNBOUNDED, 0)
    return steps.select("model_id", "days", "at_risk", "defects",
                        F.product(1 - F.col("defects") / F.col("at_risk")).over(younger).alias("survival"))


def feature_drift(readings: DataFrame, baseline_end: dt.datetime, bands: int = 10, least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each measure and month against the readings before ``baseline_end``.

    The baseline's values are cut into ``bands`` of equal size.  A band's
    share counts as at least ``least_share``.  Readings without a time count nowhere.
    """
    timed = readings.where(F.col("timestamp").isNotNull())
    early = F.col("timestamp") < F.lit(baseline_end)
    cuts = sequence.values_at_ranks(
        timed.where(early).select(_measures()).select("m.*"), ["measure"], "value",
        {f"cut{k}": F.floor((F.col("n") * k + bands - 1) / bands) - 1 for k in range(1, bands)})
    cuts = cuts.select("measure", F.array(*[f"cut{k}" for k in range(1, bands)]).alias("cuts"))
    month = F.when(~early, F.trunc("timestamp", "month")).alias("month")
    # One row per measure: a proven bound for broadcasting.
    banded = timed.select(month, _measures()).select("month", "m.*").join(F.broadcast(cuts), "measure", "left").withColumn(
        "band", F.when(F.col("value").isNotNull(), F.size(F.filter("cuts", lambda c: c < F.col("value")))))
    counts = banded.groupBy("measure", "month").agg(
        F.count("*").alias("readings"), F.count("value").alias("known"),
        F.array(*[F.count_if(F.col("band") == k) for k in range(bands)]).alias("counts"))
    base = counts.where("month IS NULL").select("measure", F.col("known").alias("base_known"), F.col("counts").alias("base_counts"))

    def term(now: Column, then: Column) -> Column:
        m, b = F.greatest(now / F.col("known"), F.lit(least_share)), F.greatest(then / F.col("base_known"), F.lit(least_share))
        return (m - b) * F.ln(m / b)

    psi = F.aggregate(F.zip_with("counts", "base_counts", term), F.lit(0.0), lambda total, x: total + x)
    return counts.where("month IS NOT NULL").join(F.broadcast(base), "measure", "left").select(
        "measure", "month", "readings", (1 - F.col("known") / F.col("readings")).alias("missing_share"),
        F.when((F.col("known") > 0) & (F.col("base_known") > 0), psi).alias("psi"))


def best_limits(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """For each measure and side, the limit that predicts inspected defects with the highest F1.

    Every value a measure has is tried.  Of limits with equal F1, the one that
    flags fewer readings wins.
    """
    labels = valid_inspections(inspections).where(F.col("defect").isNotNull()).select(*JOIN_KEYS, "defect")
    pairs = readings.join(labels, JOIN_KEYS).select((F.col("defect") == 1).cast("long").alias("actual"), _measures())
    values = pairs.groupBy("m.measure", "m.value").agg(F.count("*").alias("n"), F.sum("actual").alias("tp"))
    defects = values.groupBy("measure").agg(F.sum("tp").alias("defects"))
    values = sequence.running_totals(values.where(F.col("value").isNotNull()), ["measure"], "value",
                                     sequence.value_chunk("value"), ["n", "tp"])
    sides = F.explode(F.array(
        F.struct(F.lit("at_most").alias("side"), F.col("n_upto").alias("predicted"), F.col("tp_upto").alias("tp")),
        F.struct(F.lit("at_least").alias("side"), F.expr("n_total - n_upto + n").alias("predicted"),
                 F.expr("tp_total - tp_upto + tp").alias("tp")))).alias("s")
    # One row per measure: a proven bound for broadcasting.
    limits = values.select("measure", "value", sides).join(F.broadcast(defects), "measure").select(
        "measure", "s.side", F.struct((2 * F.col("s.tp") / (F.col("s.predicted") + F.col("defects"))).alias("f1"),
                                      (-F.col("s.predicted")).alias("fewer"), F.col("value").alias("best_limit"),
                                      F.col("s.tp").alias("tp"), "defects").alias("limit"))
    return limits.groupBy("measure", "side").agg(F.max("limit").alias("b")).select(
        "measure", "side", "b.best_limit", (-F.col("b.fewer")).alias("predicted"), "b.tp",
        F.when(F.col("b.defects") > 0, F.col("b.tp") / F.col("b.defects")).otherwise(0.0).alias("recall"), "b.f1")
