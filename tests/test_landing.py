"""Landing-file parsing, exactly-once ingestion and stored-table jobs on built files."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import medallion
from fleetspark.operators.anomalies import lenient_rule
from fleetspark.sources import catalog
from fleetspark.sources.store import Store
from fleetspark.streaming import anomalies, refresh

SENSOR_HEADER = ("device_id,trip_id,factory_id,model_id,timestamp,airflow_rate,rotation_speed,"
                 "air_pressure,temperature,delay,density")


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture()
def zone(tmp_path):
    root = str(tmp_path / "zone")
    for kind in ("sensor", "inspection"):
        os.makedirs(os.path.join(root, "landing", "raw", kind))
    return root


def _store(spark):
    return Store.fresh(spark, "test-" + uuid.uuid4().hex[:6])


def _readings(spark, rows):
    return spark.createDataFrame(rows, "reading_id long, device_id string, trip_id int, factory_id string, "
                                       "model_id string, timestamp timestamp, airflow_rate double, "
                                       "rotation_speed double, air_pressure double, temperature double, "
                                       "delay float, density float")


def t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def _fixture_readings(spark):
    return _readings(spark, [
        (1, "1", 1, "plant1", "Alpha100", t(10, 0), 0.0, 900.0, 830.0, 90.0, 160.0, 4.0),
        (2, "1", 1, "plant1", "Alpha100", t(10, 30), 0.0, 500.0, -1000.0, 60.0, 10.0, 5.0),
        (3, "1", 1, "plant1", "Alpha100", t(10, 59, 59), 0.0, 500.0, 900.0, 80.0, 10.0, 1.0),
        (4, "1", 1, "plant1", "Alpha100", t(11, 0), 0.0, 800.0, 840.0, 101.0, 155.0, 4.6),
        (5, "2", 1, "plant1", "Beta200", t(10, 0), 0.0, 801.0, 950.0, None, 155.5, 1.0),
        (6, "3", 1, "plant2", "Beta200", t(10, 0), 0.0, 100.0, 950.0, 102.0, 1.0, 1.0),
    ])


def _fixture_inspections(spark):
    return spark.createDataFrame(
        [(1.0, t(10, 0), "1"), (0.0, t(10, 0), "2"), (1.0, t(10, 0), "3"), (1.0, None, "1"),
         (0.0, t(10, 0), None)], "defect double, timestamp timestamp, device_id string")


def test_golden_fixture_profiles(spark):
    r, i = _fixture_readings(spark), _fixture_inspections(spark)
    assert sorted(x[0] for x in r.where(lenient_rule()).select("reading_id").collect()) == [1, 2, 5, 6]
    assert medallion.silver_hourly(r, i, "lenient").count() == 5
    assert medallion.silver_hourly(r, i, "strict").count() == 3
    gold = medallion.gold_device_metrics(medallion.silver_hourly(r, i, "lenient"))
    assert gold.count() == 4
    g = gold.where((F.col("device_id") == "1") & F.col("defect").isNull()).collect()[0]
    assert g["count"] == 2 and g["average_temperature"] == pytest.approx(85.5)
    rates = {x[0]: x[1] for x in medallion.factory_defect_rate(medallion.device_defect_rate(gold)).collect()}
    assert rates["plant2"] == pytest.approx(100.0) and rates["plant1"] == pytest.approx(16.666667)


def test_refresh_changed_devices_equals_full_refresh(spark):
    r, i = _fixture_readings(spark), _fixture_inspections(spark)
    late_reading = _readings(spark, [(7, "3", 1, "plant2", "Beta200", dt.datetime(2024, 1, 1, 12, 0),
                                      0.0, 100.0, 950.0, 50.0, 1.0, 1.0)])
    late_insp = spark.createDataFrame([(0.0, dt.datetime(2024, 1, 1, 10, 30), "1")],
                                      "defect double, timestamp timestamp, device_id string")
    store = _store(spark)
    refresh.refresh_views(store, r, i, buckets=4)
    all_r, all_i = r.unionByName(late_reading), i.unionByName(late_insp)
    refresh.refresh_changed_devices(store, all_r, all_i, late_reading, late_insp, buckets=4)
    inc = refresh.refresh_changed_devices(store, all_r, all_i, late_reading, late_insp, buckets=4)
    full = medallion.gold_device_metrics(medallion.silver_hourly(all_r, all_i))
    assert inc.select(*full.columns).exceptAll(full).count() == 0
    assert full.exceptAll(inc.select(*full.columns)).count() == 0


def test_refresh_leaves_other_devices_alone(spark):
    r, i = _fixture_readings(spark), _fixture_inspections(spark)
    store = _store(spark)
    refresh.refresh_views(store, r, i, buckets=1)
    # A made-up value in the stored rows of a device without new rows shows whether they are computed again.
    for name, column in ((refresh.SILVER, "density"), (refresh.GOLD, "average_density")):
        rows = store.table(name).withColumn(column, F.when(F.col("device_id") == "2", -5.0).otherwise(F.col(column)))
        store.overwrite_partitions(name, rows.checkpoint(eager=True), ["_bucket"])
    gold = refresh.refresh_changed_devices(store, r, i, r.where("device_id = '1'"), i.limit(0), buckets=1)
    assert {x["average_density"] == -5.0 for x in gold.where("device_id = '2'").collect()} == {True}
    assert gold.where("device_id <> '2' AND average_density = -5").isEmpty()
    assert gold.count() == medallion.gold_device_metrics(medallion.silver_hourly(r, i)).count()


def test_anomaly_stream_equals_batch(spark, tmp_path):
    r = _fixture_readings(spark)
    store = _store(spark)
    src = str(tmp_path / "src")
    r.where("reading_id <= 3").write.parquet(src)
    anomalies.run_anomaly_stream(spark.readStream.schema(r.schema).parquet(src), store)
    r.where("reading_id > 3").write.mode("append").parquet(src)
    out = anomalies.run_anomaly_stream(spark.readStream.schema(r.schema).parquet(src), store)
    assert sorted(x[0] for x in out.select("reading_id").collect()) == [1, 2, 5, 6]


def test_schema_merge_write_and_comments(spark):
    store = _store(spark)
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    catalog.schema_merge_write(store, "docs", first)
    second = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, extra string")
    out = catalog.schema_merge_write(store, "docs", second)
    assert out.columns == ["k", "v", "extra"] and out.count() == 2
    feed = catalog.change_feed(store, "docs")
    assert feed.where("_commit_version = 1 AND _change_type = 'insert'").count() == 2
    assert feed.where("_commit_version = 1 AND _change_type = 'delete'").count() == 1
    prices = spark.createDataFrame([("M1", 10)], "model_id string, list_price long")
    repairs = spark.createDataFrame([("M2", 3)], "model_id string, repair_price long")
    cov = catalog.publish_price_tables(store, prices, repairs, _fixture_readings(spark).limit(0))
    assert cov.count() == 2 and store.comment("list_price") == catalog.LIST_PRICE_COMMENT


def test_refresh_prunes_tables_stored_by_device_bucket(spark, tmp_path):
    r, i = _fixture_readings(spark), _fixture_inspections(spark)
    path = str(tmp_path / "readings")
    refresh.with_device_bucket(r, 4).write.partitionBy("_bucket").parquet(path)
    stored = spark.read.parquet(path)
    store = _store(spark)
    refresh.refresh_views(store, r, i, buckets=4)
    late = r.where("reading_id = 6")
    gold = refresh.refresh_changed_devices(store, stored, i, late, i.limit(0), buckets=4)
    full = medallion.gold_device_metrics(medallion.silver_hourly(r, i))
    assert gold.select(*full.columns).exceptAll(full).count() == 0
    assert full.exceptAll(gold.select(*full.columns)).count() == 0
