"""Passage search and collocations against plain Python and SQL."""

import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from fleetspark.llm import collocations, phrase_index

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, word string, items string, passage int, position string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts):
    """Documents with extra columns whose names clash with internal ones."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, "x", "x", 1, "x") for i, t in texts], SCHEMA)


def leaks(texts, items, size=10):
    """Per document: words, hit words and items, by looking at every place."""
    out = []
    for i, t in texts:
        words, hit, found = WORD.findall(lower(t)), set(), set()
        for item, text in items:
            w = WORD.findall(lower(text))
            for k in range(max(len(w) - size, 0) + 1) if w else []:
                run = w[k:k + size]
                for a in range(len(words) - len(run) + 1):
                    if words[a:a + len(run)] == run:
                        hit |= set(range(a, a + len(run)))
                        found.add(item)
        out.append((i or -1, len(words), len(hit), sorted(found)))
    return sorted(out)


def test_leaked_items_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Élan", "Naïve", "ÉÉ", "x1", "42", "river", "Stone"] + [f"w{k}" for k in range(40)]
    phrase = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, phrase(25)) for k in range(12)] + [(20, "only four words here"), (21, None), (22, "..!"), (23, "rareword"),
                                                    (24, "the " * 12), (25, phrase(10)), (26, "Four words, ONLY here")]
    items += [(30, items[0][1]), (31, "never seen in any document at all but long enough to count")]
    texts = [(k, phrase(rng.choice([1, 30, 300]))) for k in range(40)]
    texts += [(40 + k, f"{phrase(20)}, {items[k][1][20:].upper()} {phrase(9)}") for k in range(12)]
    texts += [(60, "-- only four/words here; rareword"), (61, None), (62, ""), (63, "the " * 400), (None, items[3][1]), (None, items[4][1]),
              (64, items[1][1]), (64, items[1][1]), (64, "x"), (65, items[25 - 8][1]), (66, " " + phrase(20_000) + items[2][1])]
    found = phrase_index.find_leaked_items(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], sorted(r["items"])) for r in found.collect())
    assert got == leaks(texts, items)


def test_passages_with_words_out_of_place(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [(1, f"start {item} end"), (2, item.replace("delta", "delta indeed")), (3, item.replace(" delta", "")),
             (4, item.replace("delta", "delta a b c d"))]
    found = phrase_index.find_leaked_items(documents(spark, texts), spark.createDataFrame([(7, item)], "item_id long, text string"))
    got = {r["doc_id"]: (r["n_hit"], r["items"], r["near_items"]) for r in found.collect()}
    assert got == {1: (10, [7], []), 2: (0, [], [7]), 3: (0, [], []), 4: (0, [], [])}


def test_empty_tables_have_no_leaks(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert phrase_index.find_leaked_items(none, items).count() == 0
    (row,) = phrase_index.find_leaked_items(documents(spark, [(1, "a b")]), items.limit(0)).collect()
    assert (row["n_words"], row["n_hit"], row["items"]) == (2, 0, [])


def by_sql(texts_view):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS {texts_view}")
    return sorted(con.execute(collocations.TOP_COLLOCATIONS_SQL).fetchall())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_collocations_match_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = sorted(tuple(r) for r in collocations.top_collocations(spark, folder).collect())
    assert got == by_sql(f"SELECT * FROM read_parquet('{folder}/documents.parquet')")


def test_collocations_of_odd_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(collocations, "GROUP", 2_000)  # several groups on small input
    monkeypatch.setattr(collocations, "SLICE", 1_000)
    texts = [(k, t) for k, t in enumerate(
        [None, "", " \t ", "...", "new york city. " * 12, "New York\tCity!" * 11, "a a a a a a a a a a a a a a", "x\x0bnew york\n" * 30,
         "Ça ira, ça ira! " * 15, "hot dog stand " * 300, "hot dog " * 40, "one two"] * 2)]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in collocations.top_collocations(spark, str(tmp_path)).collect())
    assert got and got == by_sql(f"SELECT * FROM read_parquet('{tmp_path}/documents.parquet/*.parquet')")
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_windows_travel_in_one_row_for_each_group():
    words = pa.array(["", "new", "york", "city"], pa.large_string())
    columns = [np.array(c) for c in ([1, 1, 2, 3], [2, 0, 3, 0], [3, 0, 0, 0])]
    blocks = collocations._blocks("en", words, columns, np.array([5, 6, 7, 8]), np.array([900, 2, 900, 2]))
    assert blocks.to_pydict() == {
        "lang": ["en", "en"], "part": [2, 900], "words": ["new city ", "new york city "], "times": [[6, 8], [5, 7]],
        "windows": [bytes([0, 1, 2, 2, 2, 2]), bytes([0, 1, 1, 2, 2, 3])]}
    none = np.zeros(0, np.int64)
    assert collocations._blocks("en", words, [none] * 3, none, none).num_rows == 0


def test_equal_windows_add_up_whatever_their_number_of_words():
    rows = [(3_000_000, 1, 2, 3), (5, 0, 0, 0), (3_000_000, 1, 2, 3), (3_000_000, 1, 2, 4)]
    columns, times = collocations._added_up([np.array(c) for c in zip(*rows)], np.array([1, 2, 3, 4]))
    assert list(zip(*(c.tolist() for c in columns), times.tolist())) == [(5, 0, 0, 0, 2), (3_000_000, 1, 2, 3, 4), (3_000_000, 1, 2, 4, 4)]
