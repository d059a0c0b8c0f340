"""Stored neighbour index: matches of new tickets against SQL, for any division of the feed into runs."""

import os

import pytest
from pyspark.sql import functions as F

from fleetspark.retrieval.matching import TicketMatcher
from fleetspark.sources.store import Store
from fleetspark.sources.tables import read_table
from tests.oracle import compare

NEW_TICKET_MATCHES_SQL = """
WITH v AS (SELECT DISTINCT ON (ticket_number, revision) ticket_number, revision, CAST(embedding AS DOUBLE[]) AS e FROM ticket_vectors),
revisions AS (
  SELECT ticket_number, revision, op, updated_at, min(revision) OVER t AS first,
         lead(updated_at) OVER (PARTITION BY ticket_number ORDER BY revision) AS until
  FROM (SELECT DISTINCT ticket_number, revision, op, updated_at FROM tickets) WINDOW t AS (PARTITION BY ticket_number)),
known AS (SELECT r.*, e FROM revisions r JOIN v USING (ticket_number, revision)
          WHERE op = 'upsert' AND list_sum(list_transform(e, lambda x: abs(x))) > 0),
pairs AS (
  SELECT q.ticket_number AS query_ticket, n.ticket_number, n.revision,
         round(list_dot_product(q.e, n.e) / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(n.e, n.e))), 9) AS similarity
  FROM known q JOIN known n ON q.revision = q.first AND n.updated_at < q.updated_at AND (n.until IS NULL OR n.until >= q.updated_at)
                           AND n.ticket_number <> q.ticket_number)
SELECT query_ticket, CAST(row_number() OVER (PARTITION BY query_ticket ORDER BY similarity DESC, ticket_number) AS INTEGER) AS rank,
       ticket_number, revision, similarity
FROM pairs QUALIFY rank <= 3
"""


@pytest.mark.parametrize("name,runs,leaf_rows", [("sf0.01", 1, 4096), ("sf0.01", 4, 20), ("odd", 3, 30)])
def test_matches_of_new_tickets(spark, name, runs, leaf_rows):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    tickets, vectors = read_table(spark, folder, "tickets"), read_table(spark, folder, "ticket_vectors")
    borders = tickets.select(F.percentile_approx(F.unix_micros("updated_at"), [k / runs for k in range(1, runs)])).first()[0] if runs > 1 else []
    matcher = TicketMatcher(Store.fresh(spark, "matching-test"), leaf_rows=leaf_rows)
    at = F.unix_micros("updated_at")
    for start, end in zip([0, *borders], [*borders, 1 << 62], strict=True):
        matcher.run(tickets.where((at > start) & (at <= end)), vectors)
    compare(matcher.matches(), NEW_TICKET_MATCHES_SQL, folder)


def test_an_update_writes_only_leaves_that_change(spark, sf001):
    tickets, vectors = read_table(spark, sf001, "tickets"), read_table(spark, sf001, "ticket_vectors")
    store = Store.fresh(spark, "leaves-test")
    matcher = TicketMatcher(store, leaf_rows=20)
    last = tickets.where("op = 'upsert'").join(vectors, ["ticket_number", "revision"], "left_semi").orderBy(F.desc("updated_at")).first()
    late = F.col("updated_at") >= F.lit(last["updated_at"])
    matcher.run(tickets.where(~late), vectors)
    files = store.table("ticket_vectors_entries").select("_metadata.file_path").distinct()
    before = {r[0] for r in files.collect()}
    assert matcher.run(tickets.where(late & (F.col("ticket_number") == last["ticket_number"])), vectors) <= 9
    after = {r[0] for r in store.table("ticket_vectors_entries").select("_metadata.file_path").distinct().collect()}
    assert len(before) > 8 and len(before - after) <= 2
    count = matcher.matches().count()
    assert matcher.run(tickets.limit(0), vectors) == 0 and matcher.matches().count() == count
