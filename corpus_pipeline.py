"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import divergence, mixing, near_copies, packing, pseudonyms
from fleetspark.llm.storage import stored
from fleetspark.sources.tables import read_table

MIX_SHARE = 0.8  # of the tokens that are left when sources are mixed


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose characters or words stray from their language."""
    return divergence.keep_natural(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise_documents(docs, pseudonyms.EXAMPLE_KEY).withColumn(
        "n_chars", F.length("text").cast("long"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Selects documents so that sources meet their target weights, each at most once."""
    return mixing.mix_sources(docs, mixing.corpus_levels(), mixing.WEIGHTS, MIX_SHARE, max_epochs=1).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_natural_text),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mixture", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
