"""Approximate queries checked against exact answers on the given tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetspark.functions import scalars
from fleetspark.plans import dashboard, features
from tests.oracle import data_dir, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_percentiles_within_rank_bound(spark, folder):
    path = data_dir(folder)
    got = features.approx_temperature_percentiles(spark, path).toPandas().set_index("device_id")
    temps = duckdb_frame("SELECT device_id, temperature FROM readings WHERE device_id IS NOT NULL "
                         "AND temperature IS NOT NULL", path)
    for device, grp in temps.groupby("device_id"):
        vals = sorted(grp["temperature"])
        n = len(vals)
        for q, col in ((0.89, "p89"), (0.93, "p93")):
            v = got.loc[device, col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (device, col)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_devices(spark, folder):
    path = data_dir(folder)
    got = dashboard.approx_anomalous_devices(spark, path).toPandas()
    want = duckdb_frame(f"""SELECT CAST(timezone('UTC', r.timestamp) AS DATE) AS date,
        count(DISTINCT r.device_id) AS n FROM readings r
        JOIN ({dashboard.LENIENT_ANOMALY_IDS_SQL}) a ON r.reading_id = a.reading_id
        WHERE r.device_id IS NOT NULL GROUP BY 1""", path)
    merged = pd.merge(got.assign(date=pd.to_datetime(got["date"])),
                      want.assign(date=pd.to_datetime(want["date"])), on="date", how="outer")
    assert merged["devices"].notna().all() and merged["n"].notna().all()
    for _, row in merged.iterrows():
        if row["n"] <= 100:
            assert row["devices"] == row["n"]
        else:
            assert abs(row["devices"] - row["n"]) <= 0.05 * row["n"]


def test_hash_assign_is_stable_and_weighted(spark):
    ids = spark.range(0, 33000).select(F.col("id").cast("string").alias("device_id"))
    plant, model = scalars.hash_assign(F.col("device_id"), seed=42)
    a = ids.select("device_id", plant.alias("p"), model.alias("m"))
    b = ids.repartition(5).select("device_id", plant.alias("p"), model.alias("m"))
    assert a.exceptAll(b).count() == 0
    shares = {r[0]: r[1] for r in a.groupBy("m").count().collect()}
    for m, w in scalars.MODEL_WEIGHTS:
        assert abs(shares[m] / 33000 - w / 33) < 0.01
    assert set(r[0] for r in a.select("p").distinct().collect()) == set(scalars.PLANTS)


def test_repeated_inspections_are_masked_one_by_one(spark):
    df = spark.createDataFrame([("7", None), ("8", 1.0)], "device_id string, defect double").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(0))).join(spark.range(4000)).drop("id")
    out = scalars.mask_inspection_times(df, 0.05, seed=3)
    assert out.columns == df.columns
    counts = {r["device_id"]: (r["n"], r["blank"]) for r in out.groupBy("device_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("timestamp").isNull()).alias("blank")).collect()}
    assert all(n == 4000 and 140 < blank < 260 for n, blank in counts.values())


def test_mask_rates_and_determinism(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("reading_id"),
                                      F.lit(50.0).alias("temperature"), F.lit(900.0).alias("air_pressure"))
    m1 = scalars.mask_readings(df, 0.10, 0.05, seed=3)
    stats = m1.agg(F.avg(F.col("temperature").isNull().cast("int")).alias("t"),
                   F.avg((F.col("air_pressure") < 0).cast("int")).alias("p")).collect()[0]
    assert abs(stats["t"] - 0.10) < 0.01 and abs(stats["p"] - 0.05) < 0.01
    m2 = scalars.mask_readings(df.repartition(3), 0.10, 0.05, seed=3)
    assert m1.exceptAll(m2).count() == 0


def test_planted_faults_keep_every_row(spark):
    path = data_dir("sf0.01")
    out = dashboard.mask_planted_faults(spark, path)
    got = {r["source"]: r for r in out.groupBy("source").agg(
        F.count("*").alias("rows"), F.count("timestamp").alias("times"), F.count("temperature").alias("temperatures"),
        F.count("defect").alias("defects")).collect()}
    want = duckdb_frame("SELECT count(*) AS n, count(timestamp) AS times, count(temperature) AS temperatures FROM readings", path).iloc[0]
    seen = duckdb_frame("SELECT count(*) AS n, count(timestamp) AS times, count(defect) AS defects FROM inspections", path).iloc[0]
    assert (got["reading"]["rows"], got["reading"]["times"], got["reading"]["defects"]) == (want["n"], want["times"], 0)
    assert abs(got["reading"]["temperatures"] / want["temperatures"] - 0.9) < 0.01
    assert (got["inspection"]["rows"], got["inspection"]["defects"]) == (seen["n"], seen["defects"])
    assert abs(got["inspection"]["times"] / seen["times"] - 0.95) < 0.02
