"""Published dimension tables and schema-evolving table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.sources.store import Store

LIST_PRICE_COMMENT = "Sale price per engine model"
REPAIR_PRICE_COMMENT = "Cost of one repair per engine model"


def publish_price_tables(store: Store, list_prices: DataFrame, repair_prices: DataFrame,
                         readings: DataFrame) -> DataFrame:
    """Writes ``list_price`` and ``maintenance_price`` with comments, and reports coverage.

    One row per model named by either price table or by the fleet, with
    both prices (NULL when missing) and whether the fleet has that model.
    """
    lp = store.overwrite("list_price", list_prices.select("model_id", "list_price"), LIST_PRICE_COMMENT)
    rp = store.overwrite("maintenance_price", repair_prices.select("model_id", "repair_price"),
                         REPAIR_PRICE_COMMENT)
    fleet = (readings.select("model_id").where(F.col("model_id").isNotNull()).distinct()
             .withColumn("in_fleet", F.lit(True)))
    out = lp.join(rp, "model_id", "full").join(fleet, "model_id", "full")
    return out.select("model_id", "list_price", "repair_price",
                      F.coalesce(F.col("in_fleet"), F.lit(False)).alias("in_fleet"))


def schema_merge_write(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Overwrites a table, accepting new columns and keeping columns it had.

    Columns the new rows lack stay in the table as NULL.  Every write also
    appends its row changes (inserted and deleted rows, as a multiset
    difference against the previous version) to ``<name>_changes`` with the
    commit version, so readers can follow the table's change feed.
    """
    previous, old_columns = None, []
    if store.exists(name):
        previous = store.table(name).cache()
        old_columns = previous.columns
    merged = df
    if previous is not None:
        merged = df.unionByName(previous.limit(0), allowMissingColumns=True)
        ordered = old_columns + [c for c in df.columns if c not in old_columns]
        merged = merged.select(*ordered)
    version = _next_version(store, name)
    if previous is not None:
        base = previous.unionByName(merged.limit(0), allowMissingColumns=True).select(*merged.columns)
        changes = (merged.exceptAll(base).withColumn("_change_type", F.lit("insert"))
                   .unionByName(base.exceptAll(merged).withColumn("_change_type", F.lit("delete"))))
    else:
        changes = merged.withColumn("_change_type", F.lit("insert"))
    changes = changes.withColumn("_commit_version", F.lit(version))
    changes.write.mode("append").option("mergeSchema", "true").parquet(store.path(f"{name}_changes"))
    if previous is not None:
        previous.unpersist()
    staged = store.overwrite(f"{name}__v{version}", merged)
    return store.overwrite(name, staged)


def _next_version(store: Store, name: str) -> int:
    if not store.exists(f"{name}_changes"):
        return 0
    row = store.table(f"{name}_changes").agg(F.max("_commit_version")).collect()[0][0]
    return 0 if row is None else row + 1


def change_feed(store: Store, name: str) -> DataFrame:
    return store.spark.read.option("mergeSchema", "true").parquet(store.path(f"{name}_changes"))
