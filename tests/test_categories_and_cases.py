"""Ticket categories learned from the other tickets, and nearest targets of other owners."""

import numpy as np
import pytest
from fleetspark.retrieval.categories import predict_categories
from tests.oracle import data_dir

TICKET = "ticket_number string, category string, issue_description string"


def _predicted(spark, rows):
    return {r["ticket_number"]: r["predicted_category"] for r in predict_categories(spark.createDataFrame(rows, TICKET)).collect()}


def test_a_tickets_own_category_does_not_count(spark):
    # Made-up tickets; the last ones have no words, a word of their own, and no category.
    rows = [(f"b{k}", " Billing\t", "refund of the invoice") for k in range(4)] + [
        (f"s{k}", "staffing", "roster of the shift") for k in range(3)] + [
        ("blank", "billing", ""), ("alone", "staffing", "zebra"), ("open", "  ", "shift roster")]
    found = _predicted(spark, rows)
    assert found["b0"] == found["blank"] == found["alone"] == "billing" and found["s0"] == found["open"] == "staffing"
    for own in ("staffing", "never seen before", None):
        for k in (0, 7, 8):
            changed = [(n, own if i == k else c, d) for i, (n, c, d) in enumerate(rows)]
            assert _predicted(spark, changed)[rows[k][0]] == found[rows[k][0]]


def test_categories_without_other_tickets(spark):
    assert _predicted(spark, [("a", "billing", "refund"), ("b", None, "refund")]) == {"a": None, "b": "billing"}
    assert _predicted(spark, [("a", None, "refund")]) == {"a": None}
    assert predict_categories(spark.createDataFrame([], TICKET)).count() == 0
