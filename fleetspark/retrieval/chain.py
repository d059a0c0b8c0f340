"""The chat chain over whole tables: search query, tickets, prompt, answer.

The caller supplies the embedder (text column to vector column) and the
generator (message lists to strings); both default to offline stand-ins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators import knn
from fleetspark.retrieval import chat, tickets


def letter_counts(text: Column) -> Column:
    """Occurrences of each letter a to z, capitals counted alike: a small vector that needs no model."""
    return F.array(*[F.coalesce(F.regexp_count(text, F.lit(f"[{c}{c.upper()}]")), F.lit(0)).cast("double")
                     for c in "abcdefghijklmnopqrstuvwxyz"])


def echo_system(prompts: list) -> list:
    """A generator that returns each prompt's system message, to see what a model would be told."""
    return [messages[0]["content"] for messages in prompts]


def nearest_tickets(queries: DataFrame, live: DataFrame, embedder: Callable[[Column], Column] | None = None,
                    k: int = 3, exact: bool = False) -> DataFrame:
    """The k live tickets most similar to each query: (request_id, rank, ticket_number, issue_description).

    Approximate searches leave out texts whose vector is zero.  Exact ones
    round similarities to 9 decimals and give such texts a similarity of 0;
    ties go to the smaller ticket number.
    """
    q = tickets.embed(queries.select("request_id", "query"), "query", embedder).select(
        F.col("request_id").alias("id"), "embedding").checkpoint(eager=True)
    t = tickets.embed(live.select("ticket_number", "issue_description"), "issue_description", embedder).select(
        F.col("ticket_number").alias("id"), "embedding").checkpoint(eager=True)
    some = tickets.nonzero(F.col("embedding"))
    search = knn.exact_cross_knn if exact else knn.approx_cross_knn
    hits = search(q.where(some), t.where(some), "id", "embedding", k).select("q_id", "n_id", "score")
    if exact:
        for asking, asked in ((some, t.where(~some)), (~some, t)):
            first = asked.orderBy("id").limit(k).agg(F.collect_list("id").alias("ids"))
            hits = hits.unionByName(q.where(asking).select(
                F.col("id").alias("q_id"), F.explode(first.scalar()).alias("n_id"), F.lit(0.0).alias("score")))
    best = Window.partitionBy("q_id").orderBy(F.col("score").desc(), "n_id")
    ranked = hits.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.withColumnRenamed("n_id", "ticket_number").join(
        live.select("ticket_number", "issue_description"), "ticket_number").select(
        F.col("q_id").alias("request_id"), "rank", "ticket_number", "issue_description")


def answer_requests(convs: DataFrame, live: DataFrame, embedder: Callable[[Column], Column] | None = None,
                    generator: chat.Generator | None = None, k: int = 3, exact: bool = False) -> DataFrame:
    """Answers every conversation: (request_id, query, tickets, context, response).

    ``convs`` comes from ``chat.conversations``, ``live`` from
    ``tickets.live_tickets``.  Queries and answers are stored once made, so the
    generator runs once for each rewritten query and once for each answer,
    unless an executor is lost on the way.
    """
    queries = chat.retrieval_queries(convs, generator).checkpoint(eager=True)
    hits = nearest_tickets(queries, live, embedder, k, exact).checkpoint(eager=True)
    found = tickets.format_context(hits, "request_id").join(hits.groupBy("request_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "ticket_number"))), lambda h: h["ticket_number"]).alias("tickets")),
        "request_id")
    prompts = chat.assemble_prompts(convs.join(found, "request_id", "left"), F.col("context"))
    answers = chat.generate(prompts, "messages", "response", generator, ["request_id"]).checkpoint(eager=True)
    return (answers.join(queries.select("request_id", "query"), "request_id").join(found, "request_id", "left")
            .select("request_id", "query", F.coalesce("tickets", F.array().cast("array<string>")).alias("tickets"),
                    "context", "response"))


def score_retrieval(responses: DataFrame, retrieved: DataFrame, judgements: DataFrame) -> DataFrame:
    """Precision and recall of the tickets behind each request's latest answer, against reviewers' judgements.

    One row per request with a relevant ticket.  Repeated rows count once.
    """
    pair = ["request_id", "ticket_number"]
    relevant = judgements.where("relevant AND ticket_number IS NOT NULL").select(*pair).distinct()
    latest = responses.where("response IS NOT NULL").groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    hits = (retrieved.where("ticket_number IS NOT NULL").groupBy(*pair, "attempt").agg(F.min("position").alias("position"))
            .join(relevant.withColumn("_good", F.lit(True)), pair, "left")
            .groupBy("request_id", "attempt").agg(
                F.count("*").alias("_hits"), F.count("_good").alias("_good"),
                F.min(F.when(F.col("_good"), F.col("position"))).alias("first_relevant")))
    wanted = relevant.groupBy("request_id").agg(F.count("*").alias("_wanted")).join(latest, "request_id", "left")
    good = F.coalesce("_good", F.lit(0))
    return wanted.join(hits, ["request_id", "attempt"], "left").select(
        "request_id", "attempt", F.coalesce("_hits", F.lit(0)).alias("retrieved"), good.alias("relevant_retrieved"),
        F.coalesce(good / F.col("_hits"), F.lit(0.0)).alias("precision"), (good / F.col("_wanted")).alias("recall"),
        "first_relevant")
