"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetspark.session import run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes a table to the cluster's shared checkpoint folder and reads it back.

    The work behind it is then done once, whatever happens to an executor.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
