"""A store of named tables under one shared root folder.

Each table is a Parquet folder ``<root>/<name>`` registered in the session
catalog under a database of the store, with an optional comment.  Jobs
replace tables whole or overwrite selected partitions.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetspark.session import run_dir


class Store:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "fleet_" + re.sub(r"[^0-9a-zA-Z_]", "_", uuid.uuid4().hex[:12])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store") -> Store:
        """A new store in a new folder under the session's shared folder."""
        return cls(spark, run_dir(spark, name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def register(self, name: str, comment: str | None = None) -> bool:
        """Names an existing table folder (a stream sink, say) in the catalog."""
        if not self.exists(name):
            return False
        self._register(name, comment)
        return True

    def exists(self, name: str) -> bool:
        """Whether the table has data files; any other trouble with reading it is an error."""
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as e:
            # The second case is a stream sink without a file yet.
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Unable to infer schema" in str(e):
                return False
            raise
        return True

    def _register(self, name: str, comment: str | None) -> None:
        full = self.table_name(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.spark.catalog.createTable(full, path=self.path(name), source="parquet",
                                       description=comment)

    def overwrite(self, name: str, df: DataFrame, comment: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Replaces the table whole and returns it scanned back."""
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        self._register(name, comment)
        return self.table(name)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Replaces only the partitions present in ``df`` and returns the table."""
        self.write_partitions(name, df, partition_by)
        return self.table(name)

    def write_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replaces only the partitions present in ``df`` (dynamic overwrite); without rows, no file is written."""
        (df.write.mode("overwrite").format("parquet").partitionBy(*partition_by)
         .option("partitionOverwriteMode", "dynamic").save(self.path(name)))

    def table(self, name: str) -> DataFrame:
        """The table's current files (partition columns included)."""
        return self.spark.read.parquet(self.path(name))

    read = table

    def comment(self, name: str) -> str | None:
        return self.spark.catalog.getTable(self.table_name(name)).description
