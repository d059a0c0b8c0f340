"""Ticket categories predicted from descriptions.

A naive Bayes model over the words of all categorized tickets.  Each ticket is
judged by the model of all *other* tickets: its own words and category are
taken off the counts first.  So a misfiled ticket can't vouch for itself, and
no model has to be trained twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.retrieval.tickets import TOKEN

_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_UNITS = 1 << 24  # logarithms are added up as whole numbers, so their order doesn't matter


def normalized_category(category: Column) -> Column:
    """Lower case without white space around it; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(category, _EDGES, "")), F.lit(""))


def predict_categories(tickets: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Per ticket its ``given_category`` and the ``predicted_category`` that its words suggest.

    ``tickets`` has one row per ``ticket_number``, with ``category`` and ``issue_description``.  Only categories that share
    a word with the ticket compete; without any, the most frequent category of the other tickets is taken.  The
    prediction is NULL only if no other ticket has a category.  Ties go to the category first in the alphabet.
    """
    rows = tickets.select("ticket_number", normalized_category(F.col("category")).alias("given_category"),
                          F.regexp_extract_all(F.lower("issue_description"), F.lit(TOKEN), 0).alias("words"))
    rows = rows.withColumn("length", F.coalesce(F.size("words"), F.lit(0))).checkpoint(eager=True)
    words = rows.select("ticket_number", "given_category", "length", F.explode("words").alias("word")).groupBy(
        "ticket_number", "given_category", "length", "word").agg(F.count("*").alias("n"))
    filed = rows.where("given_category IS NOT NULL")
    totals = filed.groupBy(F.col("given_category").alias("category")).agg(
        F.count("*").alias("n_tickets"), F.sum("length").alias("n_words")).checkpoint(eager=True)
    counts = (filed.select(F.col("given_category").alias("category"), F.explode("words").alias("word"))
              .groupBy("word", "category").agg(F.count("*").alias("n_seen"))
              .groupBy("word").agg(F.collect_list(F.struct("category", "n_seen")).alias("seen")))
    vocabulary = rows.select(F.explode("words").alias("word")).distinct().count()

    def units(x: Column) -> Column:
        return F.round(F.log(x) * _UNITS).cast("long")

    own = (F.col("category").eqNullSafe(F.col("given_category"))).cast("long")
    shared = words.join(counts, "word").select("ticket_number", "given_category", "length", "n", F.inline("seen"))
    shared = shared.withColumn("others", F.col("n_seen") - own * F.col("n")).where("others > 0")
    scores = shared.groupBy("ticket_number", "given_category", "length", "category").agg(
        F.sum(F.col("n") * units(1 + F.col("others") / smoothing)).alias("evidence"))
    scores = scores.join(totals, "category").withColumn(
        "score", F.col("evidence") + units(F.col("n_tickets") - own)
        - F.col("length") * units((F.col("n_words") - own * F.col("length")) / smoothing + vocabulary))
    best = scores.groupBy("ticket_number").agg(F.min(F.struct((-F.col("score")).alias("cost"), "category"))["category"].alias("likely"))

    # Taking one ticket off can only move the most frequent category behind the second.
    top = [(r["category"], r["n_tickets"]) for r in totals.orderBy(F.desc("n_tickets"), "category").limit(2).collect()]
    usual = F.lit(top[0][0] if top else None).cast("string")
    if top:
        name, n = top[0]
        rest = min([(1 - n, name)] * (n > 1) + [(-m, c) for c, m in top[1:]], default=(0, None))[1]
        usual = F.when(F.col("given_category") == name, F.lit(rest)).otherwise(usual)
    return rows.join(best, "ticket_number", "left").select(
        "ticket_number", "given_category", F.coalesce("likely", usual).alias("predicted_category"))
