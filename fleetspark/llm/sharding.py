"""Dealing rows into shards of bounded size by extendible hashing.

A shard holds the rows whose hash starts with certain bits.  Only a shard
above its byte limit splits, on the next bit, until all parts fit.  The
splits are worked out on sizes per hash prefix, not on the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import stored
from fleetspark.sources.tables import read_table

FINER_BITS = 6


def _prefix(bits: Column | int) -> Column:
    """The first bits of the hash as text."""
    return F.substring("bits", 1, bits) if isinstance(bits, int) else F.substring(F.col("bits"), F.lit(1), bits)


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Adds to each row of ``docs`` its shard, in the struct ``placed`` beside the input row ``row``.

    ``placed`` has ``shard`` (the bits its rows' hashes start with), ``depth``
    (their number), ``n_bytes`` (UTF-8 bytes of the row's text) and
    ``shard_bytes``.  The hash covers ``doc_id`` and ``text``, so rows with
    NULL or equal ids spread too.  Two kinds of rows cannot be split and may
    exceed the limit: one text larger than it, and exact copies of one row.
    A NULL text has no bytes.  An empty table gives an empty result.
    """
    hashed = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0").alias("bits"))
    sizes = stored(hashed.groupBy("bits").agg(F.sum("n_bytes").alias("n_bytes")), "sizes")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth, directory, open_cells = 0, None, sizes
    while depth < 64:
        # Look some bits beyond where shards of even size would fit; few prefixes need a second look.
        finest = min(64, max(depth, math.ceil(math.log2(max(total / max_bytes, 1)))) + FINER_BITS)
        cells = open_cells.groupBy(_prefix(finest).alias("bits")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        nodes = (cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(finest))).alias("depth"))
                 .groupBy("depth", _prefix(F.col("depth")).alias("shard"))
                 .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n")))
        fits = nodes.filter((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1) | (F.col("depth") == 64))
        # A prefix that fits is a shard unless a shorter one fits already.
        parents = fits.select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("parent"))
        shards = (fits.withColumn("parent", F.expr("substring(shard, 1, depth - 1)")).join(parents, ["depth", "parent"], "left_anti")
                  .select("shard", "depth", "shard_bytes"))
        shards = stored(shards, "directory")
        directory = shards if directory is None else directory.union(shards)
        large = stored(nodes.filter((F.col("depth") == finest) & (F.col("shard_bytes") > max_bytes) & (F.col("n") > 1))
                       .select("shard"), "large")
        if finest == 64 or large.isEmpty():
            break
        open_cells = open_cells.withColumn("shard", _prefix(finest)).join(large, "shard", "left_semi").drop("shard")
        depth = finest + 1
    # Rows find their shard by the hash itself: every distinct hash is looked up once per depth in use.
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]  # at most 65
    places = (sizes.select("bits", F.explode(F.array(*map(F.lit, depths)) if depths else F.array().cast("array<int>")).alias("depth"))
              .withColumn("shard", _prefix(F.col("depth"))).join(directory, ["depth", "shard"])
              .select("bits", F.struct("shard", "depth", "shard_bytes").alias("at")))
    return hashed.join(places, "bits").select(
        "row", F.struct("at.shard", "at.depth", "n_bytes", "at.shard_bytes").alias("placed"))


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> None:
    """Writes the rows as Parquet, one folder ``shard=<bits>`` with one file per shard."""
    placed = assign_shards(docs, max_bytes).select("row.*", F.concat(F.lit("b"), "placed.shard").alias("shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, max_bytes: int = 8 << 20) -> DataFrame:
    """The shard of every document, none above 8 MiB of text."""
    return assign_shards(read_table(spark, data_dir, "documents"), max_bytes).select("row.doc_id", "placed.*")
