"""Incidents at their limits, forecasts that use only what was known, copies in the reading stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetspark.ml.forecast import forecast_defects
from fleetspark.operators import reliability, sequence
from fleetspark.sources.store import Store
from fleetspark.sources.tables import Tables
from fleetspark.streaming import unique
from tests.oracle import compare, data_dir

T0 = dt.datetime(2024, 1, 1)
READING = ("reading_id long, device_id string, trip_id int, factory_id string, model_id string, timestamp timestamp, "
           "airflow_rate double, rotation_speed double, air_pressure double, temperature double, delay float, density float, "
           "source_file string, arrived_at timestamp")
INSPECTION = "defect double, timestamp timestamp, device_id string, arrived_at timestamp"


def _reading(k, device, at, temperature=120.0, arrived=None):
    return (k, device, 1, "F12", "Kestrel1", at, 0.5, 300.0, 900.0, temperature, None, 2.0, f"f{k}", arrived or at)


def test_incidents_end_after_the_gap_and_see_defects_within_the_follow_up(spark):
    minutes = [0, 30, 30, 61, 50_000]
    readings = spark.createDataFrame([_reading(k, "1", T0 + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)], READING)
    week = dt.timedelta(days=7)
    found = [T0 - dt.timedelta(seconds=1), T0 + dt.timedelta(minutes=30) + week, T0 + dt.timedelta(minutes=50_000)]
    inspections = spark.createDataFrame([(1.0, at, "1", at) for at in found] + [(1.0, None, "1", T0)], INSPECTION)
    rows = reliability.anomaly_incidents(readings, inspections).orderBy("started_at").collect()
    assert [(r.anomalies, r.defect_found_at) for r in rows] == [(3, found[1]), (1, found[1]), (1, found[2])]
    assert reliability.anomaly_incidents(readings.limit(0), inspections).count() == 0


def test_values_at_ranks_count_repeats(spark):
    values = [-5.0, 7.0, 7.0, 7.0, 7.0, 1e300, None]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 0.0)], "k string, v double")
    rows = sequence.values_at_ranks(df, ["k"], "v", {"low": F.lit(0), "mid": F.col("n") - 2, "high": F.col("n") - 1})
    assert {r["k"]: (r["n"], r["low"], r["high"]) for r in rows.collect()} == {"a": (6, -5.0, 1e300), "b": (1, 0.0, 0.0)}
    assert rows.where("k = 'a'").first()["mid"] == 7.0


def test_forecast_learns_from_the_past_and_ignores_later_rows(spark):
    days = [T0 - dt.timedelta(days=d) for d in range(-20, 300, 5)]
    readings = spark.createDataFrame([_reading(100 * i + k, str(i), at, 50.0) for i in range(20) for k, at in enumerate(days)],
                                     READING)
    # Devices with even numbers fail at every inspection, the others never.
    inspections = spark.createDataFrame([(float(i % 2 == 0), at, str(i), at) for i in range(20) for at in days], INSPECTION)
    rows = forecast_defects(readings, inspections, T0).collect()
    assert len(rows) == 20
    for r in rows:
        assert r.defect_found == (int(r.device_id) % 2 == 0) == (r.defect_probability > 0.5)
    early = F.col("arrived_at") < F.lit(T0)
    known = forecast_defects(readings.where(early), inspections.where(early), T0).collect()
    assert all(r.defect_found is None for r in known)
    assert {r.device_id: r.defect_probability for r in known} == pytest.approx({r.device_id: r.defect_probability for r in rows})
    sound = forecast_defects(readings, inspections.where("defect = 0"), T0).collect()
    assert all(0 < r.defect_probability < 0.1 for r in sound)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_stream_keeps_first_copies_across_restarts(spark, folder, tmp_path):
    readings, store = Tables(spark, data_dir(folder)).readings, Store.fresh(spark, "unique-test")
    source = str(tmp_path / "readings")
    for low, high in (("2000-01-01", "2023-05-05"), ("2023-05-05", "2023-12-01"), ("2023-12-01", "2100-01-01")):
        readings.where((F.col("arrived_at") >= low) & (F.col("arrived_at") < high)).write.mode("append").parquet(source)
        kept = unique.run_unique_stream(spark.readStream.schema(readings.schema).parquet(source), store)
    compare(kept, unique.UNIQUE_READINGS_SQL, data_dir(folder))


def test_unique_stream_reads_only_dates_of_new_readings_again(spark, tmp_path):
    days = [T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2), None]
    old = spark.createDataFrame([_reading(k, None if k % 2 else "1", at, 50.0 + k, T0) for k, at in enumerate(days * 2)], READING)
    later = T0 + dt.timedelta(days=9)
    new = spark.createDataFrame([_reading(8, "1", days[0], 50.0, later), _reading(9, None, None, 57.0, later), _reading(10, "1", None, None, later),
                                 _reading(11, "1", None, None, later)], READING)
    store, source = Store.fresh(spark, "unique-dates"), str(tmp_path / "readings")
    for rows in (old, new):
        rows.write.mode("append").parquet(source)
        kept = unique.run_unique_stream(spark.readStream.schema(READING).parquet(source), store)
    assert sorted(r["reading_id"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 10]
    stored = store.table(unique.UNIQUE)
    assert {r["timestamp"] for r in unique.same_dates(stored, new).collect()} == {T0, None}
    assert {r["timestamp"] for r in unique.same_dates(stored, old.where("reading_id = 1")).collect()} == {days[1]}
    plan = unique.same_dates(stored, new)._jdf.queryExecution().executedPlan().toString()
    assert "_date" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
