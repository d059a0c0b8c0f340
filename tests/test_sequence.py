"""Balanced sequence primitives against plain pandas computations on built rows."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import sampling, sequence, timeseries

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _series(spark, values, device="1", start=T0, step_s=60, first_id=1):
    rows = [(first_id + i, device, 1, start + dt.timedelta(seconds=i * step_s), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "reading_id long, device_id string, trip_id int, "
                                       "timestamp timestamp, temperature double")


def _pandas_ewma(values, com=5.0):
    s = pd.Series(values, dtype="float64")
    return s.ewm(com=com, adjust=True, ignore_na=False).mean().shift(1).where(
        s.notna().cumsum().shift(1).fillna(0) > 0)


def test_ewma_golden_series(spark):
    df = _series(spark, [10.0, 20.0, None, 40.0, 30.0])
    out = timeseries.ewma_residual(df).orderBy("reading_id").select("ewma").collect()
    got = [r[0] for r in out]
    assert got[0] is None
    assert got[1:] == pytest.approx([10.0, 15.454545, 15.454545, 26.252546], abs=1e-6)


def test_ewma_long_series_with_gaps_matches_pandas(spark):
    rng = random.Random(3)
    values = [None if rng.random() < 0.2 else rng.uniform(20, 90) for _ in range(900)]
    values[300:850] = [None] * 550  # a gap longer than two blocks
    df = _series(spark, values)
    got = [r[0] for r in timeseries.ewma_residual(df).orderBy("reading_id").select("ewma").collect()]
    want = _pandas_ewma(values).tolist()
    for g, w in zip(got, want):
        if w is None or (isinstance(w, float) and np.isnan(w)):
            assert g is None
        else:
            assert g == pytest.approx(w, rel=1e-9)


def test_percentiles_golden(spark):
    df = _series(spark, [10.0, 20.0, 40.0, 30.0])
    row = timeseries.device_percentiles(df).collect()[0]
    assert row["p89"] == pytest.approx(36.7)
    assert row["p93"] == pytest.approx(37.9)


def test_positions_cross_chunks_and_lag(spark):
    values = [float(i) for i in range(500)]
    df = _series(spark, values, step_s=37)
    pos = sequence.with_positions(df, ["device_id"], ["timestamp", "reading_id"], sequence.hour_chunk())
    got = dict(pos.select("reading_id", "_pos").collect())
    assert got == {i + 1: i for i in range(500)}
    lagged = sequence.lag_by_position(pos, ["device_id"], {"temperature": "prev"}, 5)
    rows = dict(lagged.select("reading_id", "prev").collect())
    assert rows[1] is None and rows[5] is None and rows[6] == 0.0 and rows[500] == 494.0


def test_fill_forward_and_backward_across_hours(spark):
    values = [None, 1.0, None, None, None, 2.0, None]
    df = _series(spark, values, step_s=1800)  # every row in a new half hour
    fwd = timeseries.forward_fill(df, ["temperature"]).orderBy("reading_id")
    assert [r[0] for r in fwd.select("temperature").collect()] == [0.0, 1.0, 1.0, 1.0, 1.0, 2.0, 2.0]
    gaps = timeseries.fill_gaps(df).orderBy("reading_id")
    assert [r[0] for r in gaps.select("temperature").collect()] == [1.0, 1.0, 2.0, 2.0, 2.0, 2.0, 2.0]


def test_sample_is_exact_size_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "reading_id")
    a = {r[0] for r in sampling.sample_exact(df, 300, seed=9).collect()}
    b = {r[0] for r in sampling.sample_exact(df.repartition(7), 300, seed=9).collect()}
    assert len(a) == 300 and a == b
    small = sampling.sample_exact(df.limit(10), 300, seed=9).count()
    assert small == 10


def test_stratified_quotas(spark):
    df = spark.range(0, 16000).withColumnRenamed("id", "reading_id").withColumn(
        "label", (F.col("reading_id") % 10 == 0).cast("int"))
    out = sampling.stratified_sample(df, "label", 0.05, {1: 1 / 16, 0: 15 / 16}, seed=1)
    counts = {r[0]: r[1] for r in out.groupBy("label").count().collect()}
    assert counts == {1: 50, 0: 750}
    assert out.select("reading_id").distinct().count() == 800
