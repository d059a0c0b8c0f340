"""Odd but valid landed files, exact CSV round trips, and tables that cannot be read."""

import pytest

from fleetspark.sources import csvio
from fleetspark.sources.store import Store


def test_strings_survive_csv(spark, tmp_path):
    rows = [(1, " 7"), (2, ""), (3, None), (4, 'a "b", '), (5, "\t")]
    df = spark.createDataFrame(rows, "id int, s string")
    csvio.csv_append(df, f"{tmp_path}/out")
    assert sorted(map(tuple, csvio.csv_scan(spark, f"{tmp_path}/out", "id int, s string").collect())) == rows


def test_unreadable_table_is_an_error(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert not store.exists("missing")
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a parquet file, on purpose")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        store.exists("broken")
