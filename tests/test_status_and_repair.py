"""Device status from the stream, and rescued values read again."""

import json
import os

import pytest
from pyspark.sql import functions as F

from fleetspark.sources.store import Store
from fleetspark.sources.tables import read_table
from fleetspark.streaming import status
from tests.oracle import compare


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_status_does_not_depend_on_arrival(spark, tmp_path, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    readings, store = read_table(spark, folder, "readings"), Store.fresh(spark, "status-test")
    source = str(tmp_path / "readings")
    for wave in (2, 0, 1):  # later readings may come first
        readings.where(F.abs(F.hash("reading_id")) % 3 == wave).write.mode("append").parquet(source)
        out = status.run_status_stream(spark.readStream.schema(readings.schema).parquet(source), store, buckets=4)
    compare(out, status.DEVICE_STATUS_SQL, folder)


def test_status_has_one_file_for_each_bucket(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    readings, store = read_table(spark, folder, "readings"), Store.fresh(spark, "status-files")
    source = str(tmp_path / "readings")
    for wave in range(2):
        readings.where(F.abs(F.hash("reading_id")) % 2 == wave).write.mode("append").parquet(source)
        status.run_status_stream(spark.readStream.schema(readings.schema).parquet(source), store, buckets=4)
        stored = store.table(status.STATUS)
        assert len(stored.inputFiles()) == stored.select("_bucket").distinct().count() == 4
