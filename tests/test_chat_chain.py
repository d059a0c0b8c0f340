"""The chat chain: exact ticket ranking against brute force, and one generator call per need."""

import math
import re

from pyspark.sql import functions as F

from fleetspark.retrieval import chain, chat

# Tickets and conversations here are made up for the test.
TICKETS = [("T07", "abc"), ("T02", "cab"), ("T03", "aabbcc"), ("T01", "zzz"), ("T05", "123"), ("T04", "a"), ("T06", "ab")]


def _vector(text):
    return [len(re.findall(f"[{c}{c.upper()}]", text or "")) for c in "abcdefghijklmnopqrstuvwxyz"]


def _cosine(a, b):
    norm = math.hypot(*a) * math.hypot(*b)
    return round(sum(x * y for x, y in zip(a, b)) / norm, 9) if norm else 0.0


def test_exact_tickets_match_brute_force(spark):
    live = spark.createDataFrame(TICKETS, "ticket_number string, issue_description string")
    asked = [("q1", "Cba"), ("q2", "zebra"), ("q3", "?!"), ("q4", None), ("q5", "xyz")]
    queries = spark.createDataFrame(asked, "request_id string, query string")
    got = {}
    for r in chain.nearest_tickets(queries, live, chain.letter_counts, 3, exact=True).orderBy("rank").collect():
        got.setdefault(r["request_id"], []).append(r["ticket_number"])
    for request, text in asked:
        want = sorted(TICKETS, key=lambda t: (-_cosine(_vector(text), _vector(t[1])), t[0]))[:3]
        assert got[request] == [t for t, _ in want], request


def test_generator_runs_once_per_rewrite_and_answer(spark):
    calls = spark.sparkContext.accumulator(0)

    def counting(prompts):
        calls.add(len(prompts))
        return chat.offline_generator(prompts)

    turns = [("r1", 1, "user", "abc?"), ("r2", 1, "user", "zzz"), ("r2", 2, "assistant", "yes"), ("r2", 3, "user", "more")]
    convs = chat.conversations(spark.createDataFrame(turns, "request_id string, turn int, role string, content string"))
    live = spark.createDataFrame(TICKETS, "ticket_number string, issue_description string")
    out = chain.answer_requests(convs, live, generator=counting)
    rows = {r["request_id"]: r for r in out.collect()}
    out.agg(F.count("*")).collect()
    assert rows["r2"]["query"] == "zzz more" and all(r["response"] for r in rows.values())
    assert calls.value == 3  # one rewrite, two answers
