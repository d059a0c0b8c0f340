"""Dashboard, alert and insight queries over inspections, silver and gold.

Every query here is a grouped or global aggregation (partial aggregates are
combined before the shuffle) or a filter; dimension tables are broadcast
only after a size check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.scalars import product_line
from fleetspark.operators.anomalies import anomaly_any, is_lenient_anomaly, is_strict_anomaly
from fleetspark.operators.joins import JOIN_KEYS, broadcast_if_small, valid_inspections


def device_inspection_counts(inspections: DataFrame) -> DataFrame:
    """Per device: inspections without a defect and with one (repeats counted)."""
    return valid_inspections(inspections).groupBy("device_id").agg(
        F.count_if(F.col("defect") == 0).alias("clean_inspections"),
        F.count_if(F.col("defect") == 1).alias("defect_inspections"))


def inspection_totals(inspections: DataFrame) -> DataFrame:
    """The two headline counters; a global aggregate, so 0 on empty input."""
    return valid_inspections(inspections).agg(
        F.count_if(F.col("defect") == 0).alias("clean_inspections"),
        F.count_if(F.col("defect") == 1).alias("defect_inspections"))


def daily_inspections(inspections: DataFrame) -> DataFrame:
    """Per device and UTC day: defect (> 0) and clean (= 0) inspection counts."""
    return valid_inspections(inspections).groupBy(
        "device_id", F.date_trunc("day", "timestamp").alias("day")).agg(
        F.count_if(F.col("defect") > 0).alias("defect_count"),
        F.count_if(F.col("defect") == 0).alias("not_defect_count"))


def weekly_inspections(inspections: DataFrame) -> DataFrame:
    """Fleet-wide weekly totals (weeks start Monday 00:00 UTC).

    Equal to summing the daily per-device counts, but aggregated straight
    from the inspections in one shuffle.
    """
    return valid_inspections(inspections).groupBy(
        F.date_trunc("week", "timestamp").alias("week_start")).agg(
        F.count_if(F.col("defect") > 0).alias("defect_count"),
        F.count_if(F.col("defect") == 0).alias("not_defect_count"))


def daily_measure_by_defect(silver: DataFrame, measure: str, out_col: str) -> DataFrame:
    """Mean of a silver measure per UTC day and label; NULL label is a series."""
    return (silver.where(F.col("device_id").isNotNull())
            .groupBy(F.to_date("window_start").alias("day"), "defect")
            .agg(F.avg(measure).alias(out_col)))


def maintenance_by_product_line(gold: DataFrame, repair_prices: DataFrame) -> DataFrame:
    """Defective devices per model times the model's repair price, per product line."""
    per_model = (gold.where((F.col("defect") == 1) & F.col("device_id").isNotNull())
                 .groupBy("model_id")
                 .agg(F.countDistinct("device_id").alias("defective_devices")))
    prices = broadcast_if_small(repair_prices.select("model_id", "repair_price"))
    priced = per_model.join(prices, "model_id", "left").withColumn(
        "cost", F.col("defective_devices") * F.col("repair_price"))
    return priced.groupBy(product_line(F.col("model_id")).alias("product_line")).agg(
        F.sum("defective_devices").cast("bigint").alias("defective_devices"),
        F.sum("cost").cast("bigint").alias("maintenance_cost"))


def maintenance_by_factory(gold: DataFrame, repair_prices: DataFrame) -> DataFrame:
    """Defective devices per plant and model, and their repair cost (NULL without a price)."""
    defective = (gold.where((F.col("defect") == 1) & F.col("device_id").isNotNull())
                 .groupBy("factory_id", "model_id").agg(F.countDistinct("device_id").alias("defective_devices")))
    prices = broadcast_if_small(repair_prices.select("model_id", "repair_price"))
    return defective.join(prices, "model_id", "left").select(
        "factory_id", "model_id", "defective_devices",
        (F.col("defective_devices") * F.col("repair_price")).cast("bigint").alias("maintenance_cost"))


def anomalous_device_alert(readings: DataFrame, threshold: int = 0) -> DataFrame:
    """Distinct devices with lenient anomalies, and whether that exceeds the threshold."""
    counted = anomaly_any(readings.select("device_id", "delay", "rotation_speed", "temperature",
                                          "density", "air_pressure")).agg(
        F.countDistinct("device_id").alias("anomalous_devices"))
    return counted.select("anomalous_devices",
                          (F.col("anomalous_devices") > threshold).alias("fires"))


def approx_anomalous_devices(readings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct anomalous devices per UTC date with mergeable HLL sketches.

    Sketches are built per task and merged, so no task ever holds a day's
    devices.  Small days stay exact: the sketch keeps exact coupons until it
    fills, and ``lg_config_k=12`` (4096 buckets) keeps large days well
    within a few percent.
    """
    anomalies = anomaly_any(readings).where(F.col("device_id").isNotNull())
    return anomalies.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k)).alias("devices"))


def recent_anomaly_alert(readings: DataFrame, as_of=None, lookback: str = "10 minutes",
                         threshold: int = 0) -> DataFrame:
    """Anomalies later than ``as_of - lookback`` (no upper bound) and whether to fire.

    ``as_of`` defaults to the latest anomaly time, found by a scalar subquery.
    """
    anomalies = anomaly_any(readings).select("timestamp")
    spark = readings.sparkSession
    as_of_sql = ("(SELECT max(timestamp) FROM {a})" if as_of is None
                 else "CAST({as_of} AS TIMESTAMP)")
    return spark.sql(
        f"""SELECT {as_of_sql} AS as_of,
                   count_if(timestamp > {as_of_sql} - INTERVAL {lookback}) AS anomalies_count
            FROM {{a}}""",
        a=anomalies, as_of=None if as_of is None else str(as_of),
    ).select("as_of", "anomalies_count", (F.col("anomalies_count") > threshold).alias("fires"))


def dashboard_filter(gold: DataFrame, devices: Iterable[str] = (), model: str | None = None) -> DataFrame:
    """Gold rows under a multi-select device filter and a single-select model filter."""
    devices = list(devices)
    out = gold.where(F.col("device_id").isNotNull())
    if devices:
        out = out.where(F.col("device_id").isin(devices))
    if model is not None:
        out = out.where(F.col("model_id") == model)
    return out


def facet_counts(gold: DataFrame, field: str = "model_id", devices: Iterable[str] = (),
                 model: str | None = None) -> DataFrame:
    """Per value of one filter field, gold rows passing the AND of the other filters."""
    devices = list(devices)
    other = F.lit(True)
    if field != "device_id" and devices:
        other = other & F.col("device_id").isin(devices)
    if field != "model_id" and model is not None:
        other = other & (F.col("model_id") == model)
    return (gold.where(F.col("device_id").isNotNull() & F.col(field).isNotNull())
            .groupBy(F.col(field).alias("value"))
            .agg(F.count_if(F.coalesce(other, F.lit(False))).alias("matching")))


def defect_pair_counts(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per device: (reading, inspection) pairs whose inspection found a defect.

    Equal to counting defect = 1 rows of the full left join, but only the
    defective inspections take part in the shuffle.
    """
    defects = inspections.where(F.col("defect") == 1).select(*JOIN_KEYS)
    return (readings.select(*JOIN_KEYS).where(F.col("device_id").isNotNull())
            .join(defects, JOIN_KEYS, "inner")
            .groupBy("device_id").agg(F.count(F.lit(1)).alias("defect_rows")))


def top_defect_devices(readings: DataFrame, inspections: DataFrame, k: int = 1) -> DataFrame:
    """The k devices with most defect-labelled readings; ties to the smaller id."""
    order = [F.desc("defect_rows"), F.asc("device_id")]
    top = defect_pair_counts(readings, inspections).orderBy(*order).limit(k)
    # At most k rows reach this window, so a single partition is fine.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "device_id", "defect_rows")


def worst_device_rows(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Every joined row of the rank-1 device, defect NULL read as 0."""
    top1 = top_defect_devices(readings, inspections, 1).select("device_id")
    # top1 holds at most one row (limit 1), a proven bound for broadcasting.
    rows = readings.select("reading_id", *JOIN_KEYS).join(F.broadcast(top1), "device_id", "left_semi")
    labels = inspections.select(*JOIN_KEYS, "defect")
    return rows.join(labels, JOIN_KEYS, "left").select(
        "reading_id", F.coalesce(F.col("defect"), F.lit(0.0)).cast("int").alias("defect"))


def anomaly_rule_metrics(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Confusion counts, recall and F1 of both threshold profiles against labels."""
    labels = valid_inspections(inspections).where(F.col("defect").isNotNull()).select(
        *JOIN_KEYS, "defect")
    pairs = readings.join(labels, JOIN_KEYS, "inner").select(
        (F.col("defect") == 1).alias("actual"),
        is_lenient_anomaly().alias("lenient"), is_strict_anomaly().alias("strict"))
    aggs = []
    for p in ("lenient", "strict"):
        aggs += [F.count_if(F.col("actual") & F.col(p)).alias(f"{p}_tp"),
                 F.count_if(~F.col("actual") & F.col(p)).alias(f"{p}_fp"),
                 F.count_if(F.col("actual") & ~F.col(p)).alias(f"{p}_fn")]
    counts = pairs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("profile"), F.col(f"{p}_tp").alias("tp"),
                 F.col(f"{p}_fp").alias("fp"), F.col(f"{p}_fn").alias("fn"))
        for p in ("lenient", "strict")])).alias("m")
    out = counts.select(rows).select("m.*")
    return out.select("profile", "tp", "fp", "fn", *binary_scores("tp", "fp", "fn"))


def binary_scores(tp: str, fp: str, fn: str, recall: str = "recall", f1: str = "f1",
                  predicted: str = "predicted"):
    """Recall, F1 and predicted count of the positive class; 0 for a zero denominator."""
    t, p, n = F.col(tp), F.col(fp), F.col(fn)
    return [
        F.coalesce(F.try_divide(t.cast("double"), (t + n).cast("double")), F.lit(0.0)).alias(recall),
        F.coalesce(F.try_divide(2.0 * t, (2 * t + p + n).cast("double")), F.lit(0.0)).alias(f1),
        (t + p).alias(predicted),
    ]
