"""Mixing sources to target weights by budgets handed down a tree.

Levels such as domain, language and source form a tree.  Each node passes
its token budget to its children by their weights; what a child lacks goes to
its siblings, and to the siblings of its parent only when they are all used
up.  A leaf then takes whole epochs of its documents, and of the last epoch
the first documents in a seeded order, until its budget is reached.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetspark.llm.storage import stored
from fleetspark.sources.tables import read_table

SLOTS_BITS = 12  # the seeded order is cut into so many bits' worth of slots


def share_budget(leaves: dict[tuple[str, ...], int], weights: dict[tuple[str, ...], float], budget: float,
                 max_epochs: int) -> dict[tuple[str, ...], float]:
    """Tokens for each leaf, given the tokens it has.  A node without a weight weighs 1."""
    room, children = defaultdict(float), defaultdict(set)
    for path, tokens in leaves.items():
        for k in range(len(path) + 1):
            room[path[:k]] += tokens * max_epochs
            if k:
                children[path[:k - 1]].add(path[:k])

    given = {(): min(budget, room[()])}
    todo = [()]
    while todo:
        node = todo.pop()
        left, open_children = given[node], sorted(children[node])
        while open_children:
            total = sum(weights.get(c, 1.0) for c in open_children)
            part = left / total if total else 0.0
            short = [c for c in open_children if room[c] <= part * weights.get(c, 1.0)]
            for c in short or open_children:
                given[c] = room[c] if short else part * weights.get(c, 1.0)
                left -= given[c]
            open_children = [c for c in open_children if c not in short] if short else []
        todo += children[node]
    return {path: given[path] for path in leaves}


def _order(epoch: Column, seed: int) -> Column:
    return F.xxhash64("row_hash", epoch, F.lit(seed))


def _slot(order: Column) -> Column:
    return F.shiftrightunsigned(order, 64 - SLOTS_BITS)


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float],
                budget_share: float = 1.0, max_epochs: int = 4, seed: int = 17, tokens: Column | None = None) -> DataFrame:
    """The documents of the mixture, once per epoch they are used in.

    ``budget_share`` sets the token budget relative to what ``docs`` holds;
    ``tokens`` counts a document's tokens (by default its words).  Returns the
    input row in the struct ``row``, the levels' values in ``leaf``,
    ``n_tokens`` and ``epoch`` (from 1).

    A NULL level counts as an empty name and a NULL text as no tokens.  A leaf
    exceeds its budget by less than one document; exact copies of a row share
    their place in the order.  Leaves without tokens are left out.  There is
    one row per leaf on the driver, so levels should be catalogue-sized.
    """
    names = list(levels)
    words = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    tokens = F.when(words == "", 0).otherwise(F.regexp_count(words, F.lit(r"[\x20\x09-\x0D]+")) + 1) if tokens is None else tokens
    rows = docs.select(F.struct(*docs.columns).alias("row"), tokens.cast("long").alias("n_tokens"),
                       F.struct(*[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()]).alias("leaf"),
                       F.xxhash64("doc_id", "text").alias("row_hash"))
    slim = stored(rows.select("leaf", "n_tokens", "row_hash"), "tokens")

    totals = {tuple(r["leaf"]): r["n"] for r in slim.groupBy("leaf").agg(F.sum("n_tokens").alias("n")).collect() if r["n"]}
    given = share_budget(totals, weights, budget_share * sum(totals.values()), max_epochs)

    def table(columns: dict[str, list], paths: list[tuple[str, ...]]) -> DataFrame:
        leaf = pa.array([dict(zip(names, p, strict=True)) for p in paths], pa.struct([(n, pa.string()) for n in names]))
        return docs.sparkSession.createDataFrame(pa.table({"leaf": leaf} | {
            n: pa.array(v, pa.int64()) for n, v in columns.items()}))

    paths = sorted(totals)
    epochs = [int(given[p] // totals[p]) for p in paths]
    wanted = table({"epochs": epochs, "rest": [round(given[p] - e * totals[p]) for p, e in zip(paths, epochs, strict=True)]}, paths)

    # Find the slot in which each leaf's last epoch reaches its budget, then the place within that slot.
    ordered = slim.join(wanted.filter("rest > 0"), "leaf").withColumn("order", _order(F.col("epochs") + 1, seed))
    slots = ordered.groupBy("leaf", "rest", _slot(F.col("order")).alias("slot")).agg(F.sum("n_tokens").alias("n"))
    so_far = Window.partitionBy("leaf").orderBy("slot")
    last = (slots.withColumn("before", F.sum("n").over(so_far) - F.col("n"))
            .filter("before < rest AND before + n >= rest").select("leaf", "slot", "before"))
    inside = ordered.withColumn("slot", _slot(F.col("order"))).join(last, ["leaf", "slot"])
    earlier = Window.partitionBy("leaf").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    cuts = {tuple(r["leaf"]): (r["slot"], r["cut"]) for r in (
        inside.withColumn("before", F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
        .filter("before < rest").groupBy("leaf", "slot").agg(F.max("order").alias("cut")).collect())}
    plan = table({"epochs": epochs, "slot": [cuts.get(p, (-1, 0))[0] for p in paths],
                  "cut": [cuts.get(p, (-1, 0))[1] for p in paths]}, paths)

    order = _order(F.col("epochs") + 1, seed)
    in_last = (_slot(order) < F.col("slot")) | ((_slot(order) == F.col("slot")) & (order <= F.col("cut")))
    used = rows.join(plan, "leaf").withColumn("used", F.col("epochs") + in_last.cast("int")).filter("used > 0")
    return used.select("row", "leaf", "n_tokens", F.explode(F.sequence(F.lit(1), F.col("used").cast("int"))).alias("epoch"))


# The main crawl against all other sources, and languages by the use they get.
CRAWL_SOURCES = ["src0"]
WEIGHTS = {("crawl",): 2.0, ("curated",): 3.0} | {
    (d, lang): w for d in ("crawl", "curated") for lang, w in (("en", 6.0), ("fr", 1.5), ("de", 1.5), ("es", 1.0))}


def corpus_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    return {"domain": F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").otherwise("curated"),
            "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of ``documents``: as many tokens as there are, small sources up to four times."""
    return mix_sources(read_table(spark, data_dir, "documents"), corpus_levels(), WEIGHTS).select(
        "row.doc_id", "leaf.*", "n_tokens", "epoch")
