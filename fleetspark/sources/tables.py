"""Reading the fleet's parquet tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "readings", "inspections", "landing_lines", "daily_weather", "list_prices",
    "repair_prices", "tickets", "ticket_vectors", "chat_turns", "chat_responses",
    "eval_cases", "retrieved_tickets", "ticket_judgements",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
