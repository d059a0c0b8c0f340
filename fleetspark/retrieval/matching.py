"""Similar earlier tickets for every newly opened ticket, run by run.

Each run takes the ticket revisions that arrived since the last one, brings
the stored index up to date, and matches the tickets opened in between with
the tickets as they stood just before.  A run that failed is made up for by
repeating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.retrieval.tickets import nonzero
from fleetspark.retrieval.vector_index import LEAF_ROWS, OPEN, VectorIndex
from fleetspark.sources.store import Store

RUNS, OPENED, MATCHES = "matching_runs", "opened_tickets", "ticket_matches"
MATCH = "query_ticket string, rank int, ticket_number string, revision int, similarity double"


class TicketMatcher:
    """Suggests for each new ticket the ``k`` most similar ones known when it was opened."""

    def __init__(self, store: Store, k: int = 3, leaf_rows: int = LEAF_ROWS):
        self.store, self.k = store, k
        self.index = VectorIndex(store, "ticket_vectors", leaf_rows)

    def run(self, revisions: DataFrame, vectors: DataFrame) -> int:
        """Takes in new revisions, none older than those of earlier runs; returns the number of leaves rewritten.

        A revision without a non-zero vector ends the ticket's entry, as a deletion does.  Repeated rows count once.
        """
        spark = self.store.spark
        done = self.store.table(RUNS).agg(F.max("run"), F.max("seen")).first() if self.store.exists(RUNS) else (None, None)
        run, seen = (done[0] or 0) + 1, done[1] or 0
        vectors = vectors.dropDuplicates(["ticket_number", "revision"]).select("ticket_number", "revision", F.transform(
            "embedding", lambda x: x.cast("double")).alias("vector"))
        later = F.lead("_from").over(Window.partitionBy("ticket_number").orderBy("revision"))
        new = (revisions.select("ticket_number", "revision", "op", F.unix_micros("updated_at").alias("_from")).distinct()
               .withColumn("_to", F.coalesce(later, F.lit(OPEN))).join(vectors, ["ticket_number", "revision"], "left")
               .checkpoint(eager=True))
        if new.isEmpty():
            return 0
        usable = (F.col("op") == "upsert") & nonzero(F.col("vector"))
        versions = new.where(usable).select(F.col("ticket_number").alias("id"), F.col("revision").alias("version"), "vector", "_from", "_to")
        ended = new.groupBy(F.col("ticket_number").alias("id")).agg(F.min("_from").alias("end"))
        written = self.index.update(versions, ended, forget=seen)

        opened = new.groupBy("ticket_number").agg(F.min_by(F.struct("revision", "_from", "vector", usable.alias("usable")), "revision").alias("first"))
        if self.store.exists(OPENED):
            opened = opened.join(self.store.table(OPENED).where(F.col("run") < run), "ticket_number", "left_anti")
        opened = opened.checkpoint(eager=True)
        asked = opened.where("first.usable").select(F.col("ticket_number").alias("id"), "first.vector", F.col("first._from").alias("at"))
        hits = self.index.search(asked, self.k) if not asked.isEmpty() else spark.createDataFrame([], "q_id string, rank int, n_id string, score double")
        known = self.index.entries().select(F.col("id").alias("n_id"), F.col("version").alias("revision"), "_from", "_to")
        then = hits.join(asked.select(F.col("id").alias("q_id"), "at"), "q_id").join(known, "n_id").where(
            (F.col("_from") < F.col("at")) & (F.col("_to") >= F.col("at")))
        found = then.select(F.col("q_id").alias("query_ticket"), "rank", F.col("n_id").alias("ticket_number"), "revision", F.col("score").alias("similarity"))
        for name, rows in ((MATCHES, found), (OPENED, opened.select("ticket_number"))):
            self.store.overwrite_partitions(name, rows.withColumn("run", F.lit(run)), ["run"])
        new.agg(F.lit(run).alias("run"), F.greatest(F.max("_from"), F.lit(seen)).alias("seen")).write.mode("append").parquet(self.store.path(RUNS))
        return written

    def matches(self) -> DataFrame:
        """All suggestions so far."""
        if not self.store.exists(MATCHES):
            return self.store.spark.createDataFrame([], MATCH)
        return self.store.table(MATCHES).drop("run")
