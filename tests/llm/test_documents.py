"""Document operators against plain Python on small, odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetspark.llm import divergence, intervals, mixing, near_copies, passages, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, row string, grp int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def rows(texts):
    """Documents with extra columns whose names clash with internal ones."""
    return [(i, t, "en" if i is None or i % 3 else None, f"s{(i or 0) % 2}", None, "x", None, 1) for i, t in texts]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "of", "and", "to", "é", "naïve", "cat", "runs", "far", "home", "river", "stone"] + [f"w{k}" for k in range(300)]
    passage = " ".join(rng.choice(words) for _ in range(70))
    out = [(k, " ".join(rng.choice(words) for _ in range(rng.choice([3, 60, 400])))) for k in range(40)]
    out += [(40 + k, f"{out[k][1]} \t\n {passage} tail{k}") for k in range(8)]
    out += [(50, passage), (51, passage), (52, "the same line again\n" * 60), (53, "a" * 700), (54, None), (55, ""), (56, " \n "),
            (57, "one"), (None, passage + " x"), (59, " ".join(rng.choice(words) for _ in range(60_000))), (60, out[2][1]), (60, out[2][1])]
    return out


def test_counts_and_verdicts(spark, texts):
    got = divergence.score_documents(spark.createDataFrame(rows(texts), SCHEMA)).select("row.doc_id", "row.text", "*").collect()
    assert len(got) == len(texts)
    for r in got:
        words = WORD.findall(r["text"] or "")
        seen = defaultdict(set)
        for k in range(len(words) - 2):
            seen[tuple(words[k:k + 3])] |= {k, k + 1, k + 2}
        times = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = set().union(*(v for w, v in seen.items() if times[w] > 1), set())
        lines = [x for x in (r["text"] or "").split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_symbols_are_rejected(spark):
    sentence = "It was the end of the day and the men of the house went to the river with a boat. "
    docs = spark.createDataFrame(rows([(1, sentence * 3 + "Others in the village said that it is good for them, " * 2),
                                       (2, "$$% qua### zor&&& || plim*** " * 15 + " ".join(f"#{k}$$" for k in range(90)))]), SCHEMA)
    kept = divergence.score_documents(docs, max_repeat_percent=100)
    assert {r["doc_id"]: r["kept"] for r in kept.select("row.doc_id", "kept").collect()} == {1: True, 2: False}


@pytest.mark.parametrize("per_group", [2048, 7])
def test_passages_match_brute_force(spark, texts, per_group):
    got = passages.remove_repeated_passages(spark.createDataFrame(rows(texts), SCHEMA), docs_per_group=per_group).collect()
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, t in sorted(texts, key=lambda x: order(x[0])):
        w = WORD.findall(t or "")
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), order(i))
    expected = []
    for i, t in texts:
        w = WORD.findall(t or "")
        out = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < order(i) for j in range(k, k + 50)}
        expected.append((order(i), len(w), len(out), " ".join(x for k, x in enumerate(w) if k not in out)))
    assert sorted(expected) == sorted((order(r["doc_id"]), r["n_words"], sum(x["end"] - x["start"] for x in r["removed"]), r["text"])
                                      for r in got)


@pytest.mark.parametrize("per_group", [2048, 7])
def test_repeated_bytes_match_brute_force(spark, texts, per_group):
    got = intervals.remove_repeated_bytes(spark.createDataFrame(rows(texts), SCHEMA), docs_per_group=per_group).collect()
    times = Counter(b[k:k + 200] for _, t in texts for b in [(t or "").encode()] for k in range(len(b) - 199))
    expected = []
    for i, t in texts:
        b = (t or "").encode()
        out = bytearray(len(b))
        for k in range(len(b) - 199):
            if times[b[k:k + 200]] > 1:
                out[k:k + 200] = b"\1" * 200
        expected.append((-1 if i is None else i, len(b), len(re.findall(b"\1+", bytes(out))), bytes(c for c, o in zip(b, out, strict=True) if not o)))
    assert sorted(expected) == sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], len(r["removed"]), bytes(r["kept"])) for r in got)


def test_repeated_bytes_of_a_passage_in_every_document(spark, monkeypatch):
    """No task gathers the surroundings of a passage from all documents."""
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    passage, merge = noise(400), intervals.merge_transforms
    texts = {k: f"{noise(300)}{k % 10}{passage}{k // 10 % 10}{noise(300)}" for k in range(300)}

    def merge_few(shards, length):
        assert sum(map(len, shards)) < 30_000
        return merge(shards, length)

    monkeypatch.setattr(intervals, "merge_transforms", merge_few)
    got = intervals.remove_repeated_bytes(spark.createDataFrame(rows(texts.items()), SCHEMA), docs_per_group=40).collect()
    times = Counter(t[k:k + 200] for t in texts.values() for k in range(len(t) - 199))
    for r in got:
        t = texts[r["doc_id"]]
        out = {j for k in range(len(t) - 199) if times[t[k:k + 200]] > 1 for j in range(k, k + 200)}
        assert bytes(r["kept"]).decode() == "".join(c for j, c in enumerate(t) if j not in out)
    assert len(got) == len(texts)


def test_anchors_seen_once_in_many_groups_are_crowded(spark):
    pack = lambda *numbers: np.array(numbers, np.uint64).tobytes()
    # Anchor 7 has another segment in each group, anchor 8 the same one everywhere, the others are rare.
    counted = spark.createDataFrame(
        [(0, g, pack(7, 8, 100 + g), pack(1000 + g, 5, 2000 + g)) for g in range(50)]
        + [(1, g, pack(*[9] * 10), pack(*range(g * 10, g * 10 + 10))) for g in range(2)],
        "range int, group int, anchors binary, hashes binary")
    found = {(r["range"], r["group"]): bytes(r["crowded"]) for r in intervals.crowded_anchors(counted, 16).collect()}
    assert found == {(0, g): pack(7) for g in range(50)} | {(1, g): pack(9) for g in range(2)}
    assert {r["range"] for r in intervals.crowded_anchors(counted, 20).collect()} == {0}
    assert intervals.crowded_anchors(counted, 50).count() == 0


def test_near_copies(spark, texts):
    changed = texts[2][1].split() if len(texts[2][1].split()) > 300 else max((t for _, t in texts[:40]), key=len).split()
    original = " ".join(changed)
    near = " ".join(changed[:200] + ["other"] + changed[201:])
    half = " ".join(changed[:200] + [f"new{k}" for k in range(200)])
    docs = spark.createDataFrame(rows([(10, original), (4, near), (7, half), (9, original), (5, None), (6, ""), (8, "too short"),
                                       (3, "too short"), (None, original)]), SCHEMA)
    got = {r["doc_id"]: (r["class_id"], r["kept"]) for r in near_copies.near_copy_classes(docs).collect()}
    assert got == {10: (4, False), 4: (4, True), 9: (4, False), 7: (7, True), 5: (5, True), 6: (6, True), 8: (3, False), 3: (3, True)}
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {4, 7, 5, 6, 3, None}


def test_near_copies_within_a_template_family(spark):
    """Documents of one template are alike by 0.72, and 20 pairs among them by 0.84."""
    template = [f"t{k}" for k in range(400)]
    texts = {k: template + [f"own{k}x{j}" for j in range(78)] for k in range(240)}
    for k in range(20):
        texts[200 + k] = texts[100 + k][:436] + [f"new{k}x{j}" for j in range(42)]
    docs = spark.createDataFrame(rows([(k, " ".join(t)) for k, t in texts.items()]), SCHEMA)
    for part in (64, 512):
        got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs, rarity=0.0, part=part).collect()}
        assert got == {k: k - 100 if 200 <= k < 220 else k for k in texts}


def test_mixture_meets_budgets(spark):
    docs = spark.createDataFrame([(k, "w " * (1 + k % 7), "en", "big" if k % 10 else "small", None, "", "", 0) for k in range(2000)]
                                 + [(None, None, None, None, None, None, None, None)], SCHEMA)
    levels = {"lang": docs["lang"], "source": docs["source"]}
    mixed = mixing.mix_sources(docs, levels, {("en", "small"): 1, ("en", "big"): 4}, budget_share=0.4).select("row.*", "leaf", "n_tokens", "epoch")
    used = {r["source"]: r["n"] for r in mixed.selectExpr("leaf.source", "n_tokens").groupBy("source").agg({"n_tokens": "sum"})
            .withColumnRenamed("sum(n_tokens)", "n").collect()}
    total = sum(1 + k % 7 for k in range(2000))
    assert -1 < used["small"] - total * 0.08 < 7 and -1 < used["big"] - total * 0.32 < 7
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()


def test_shortage_goes_to_siblings_first():
    given = mixing.share_budget({("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}, {}, 400, 1)
    assert given == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert mixing.share_budget({("a", "x"): 10, ("b", "z"): 1000}, {}, 400, 2) == {("a", "x"): 20, ("b", "z"): 380}


def test_shards_fit_and_are_shallow(spark, texts, tmp_path):
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    limit = 6000
    got = sharding.assign_shards(docs, limit).select("row.doc_id", "placed.*").collect()
    assert len(got) == len(texts)
    size, members = Counter(), Counter()
    for r in got:
        size[r["shard"]] += r["n_bytes"]
        members[r["shard"]] += 1
    assert all(n <= limit or members[s] == 1 for s, n in size.items())
    assert all(a == b or not b.startswith(a) for a in size for b in size)
    assert all(r["shard_bytes"] == size[r["shard"]] for r in got)
    for s in size:  # a shard is only split if its parent was too large
        assert not s or sum(n for t, n in size.items() if t.startswith(s[:-1])) > limit
    sharding.write_shards(docs.drop("row"), f"{tmp_path}/shards", limit)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert divergence.keep_natural(docs).count() == 0
    assert passages.remove_repeated_passages(docs).count() == 0
    assert intervals.remove_repeated_bytes(docs).count() == 0
    assert near_copies.near_copy_classes(docs).count() == 0
    assert sharding.assign_shards(docs, 10).count() == 0
    assert mixing.mix_sources(docs, {"source": docs["source"]}, {}).count() == 0


@pytest.mark.parametrize("first", [None, "", " \n"])
def test_batches_that_start_with_no_words(spark, first):
    shared = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame(rows([(0, first), (1, "one"), (2, shared), (3, None), (4, shared + " end"), (5, "")]), SCHEMA).coalesce(1)
    got = {r["doc_id"]: (r["n_words"], r["text"]) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == {0: (0, ""), 1: (1, "one"), 2: (60, shared), 3: (0, ""), 4: (61, "end"), 5: (0, "")}
    kept = {r["doc_id"] for r in near_copies.keep_one_of_each(docs).collect()}
    assert {1, 2} <= kept and 4 not in kept
