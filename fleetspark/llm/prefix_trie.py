"""Conversations that begin alike, as a trie of their turns with totals for every subtree.

A node stands for a distinct sequence of first turns.  It is known by a
digest of that sequence, chained turn by turn, so equal beginnings meet in
one group wherever their conversations lie.

Totals over subtrees are rolled up by centroid decomposition.  Each component
of the tree is cut at its centroid, the deepest node with more than half of
the component below it.  The total below the centroid goes to all nodes on
its path to the component's top, and the parts go on alone.  So a component
halves with every cut, however deep or broad the tree is.  Large components
are cut by joins; those that fit in a task are finished there the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.storage import stored

SMALL = 20_000  # nodes of a component that a task finishes
ROOT = b"\0" * 16
ID_BLOCK = 4096  # conversation ids in one string at most


def chain_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``n_bytes`` of the text, ``node`` and ``parent`` of each turn.

    ``node`` is the digest of the conversation up to the turn, ``parent`` that up to the turn before.
    """
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, state = None, 0, ROOT
        for batch in batches:
            rows = []
            for c, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text")), strict=True):
                if c != conv:
                    conv, depth, state = c, 0, ROOT
                role, text, parent = role.encode(), text.encode(), state
                state = hashlib.blake2b(parent + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                depth += 1
                rows.append((c, depth, len(text), state, parent))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                ["conv_id", "depth", "n_bytes", "node", "parent"])

    return (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).filter("conv_id IS NOT NULL")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
            .mapInArrow(chain, "conv_id long, depth int, n_bytes long, node binary, parent binary"))


def finish_components(parents: list[int], depths: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Subtree totals of the rows of ``own`` in a forest; ``parents`` are row numbers, -1 above a top."""
    totals, part_of, parts = own.copy(), list(parents), {}
    totals[:] = 0
    for v in np.argsort(depths, kind="stable").tolist():
        part_of[v] = v if parents[v] < 0 else part_of[parents[v]]
        parts.setdefault(part_of[v], []).append(v)
    waiting = list(parts.values())  # each part from its top down
    while waiting:
        part = waiting.pop()
        below = dict.fromkeys(part, 1)
        for v in reversed(part):
            if parents[v] in below:
                below[parents[v]] += below[v]
        centroid = next(v for v in reversed(part) if 2 * below[v] > len(part))
        inside, rest, under = {centroid: None}, [], {}
        for v in part:
            if parents[v] in inside:
                inside[v] = v if parents[v] == centroid else inside[parents[v]]
                under.setdefault(inside[v], []).append(v)
            elif v != centroid:
                rest.append(v)
        total, v = own[list(inside)].sum(axis=0), centroid
        while v in below:
            totals[v] += total
            v = parents[v]
        waiting += [*under.values(), *([rest] if rest else [])]
    return totals


def subtree_totals(nodes: DataFrame, steps: DataFrame, values: list[str], small: int | None = None) -> DataFrame:
    """Sums ``values`` (longs) over the subtree of each node: ``node`` and a column per value.

    ``nodes`` has ``node``, ``parent``, ``depth`` and ``conv_id``, the smallest conversation through the node; ``steps``
    has the ``depth``, ``node`` and ``parent`` of every turn of every conversation.
    """
    small = small or SMALL
    # A conversation is the smallest one of a run of nodes up to its end; their number gives the sizes of subtrees.
    runs = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max("depth").alias("last"))
    roots = steps.select("conv_id").union(nodes.filter("depth = 0").select("conv_id")).distinct()
    every = steps.select("conv_id", "depth", "node").union(roots.select("conv_id", F.lit(0), F.lit(ROOT)))
    sizes = every.join(runs, "conv_id").groupBy("node").agg(
        F.sum(F.col("last") - F.greatest("depth", "first") + 1).alias("below"))
    sums = [F.lit(0).cast("long").alias(f"{v}_added") for v in values]
    open_nodes = stored(nodes.join(sizes, "node").select(
        "node", "parent", "conv_id", "depth", F.lit(ROOT).alias("top"), "below", *values, *sums), "components")
    done, total = None, open_nodes.count()
    while True:
        tops = open_nodes.filter("node = top").select("top", F.col("below").alias("size"))
        sized = open_nodes.join(tops, "top")
        finished = sized.filter(F.col("size") <= small).drop("size")
        done = finished if done is None else done.unionByName(finished)
        large = stored(sized.filter(F.col("size") > small), "large-components")
        cuts = large.filter("2 * below > size").groupBy("top").agg(
            F.max(F.struct("depth", "node", "conv_id", "below")).alias("cut"))
        cuts = stored(cuts.select("top", F.col("cut.depth").alias("cut_depth"), F.col("cut.node").alias("centroid"),
                                  F.col("cut.conv_id").alias("through"), F.col("cut.below").alias("cut_below")), "cuts")
        if cuts.isEmpty():
            break
        # The turn after the centroid's depth tells in which part below it a node lies, if any.
        after = steps.select("conv_id", (F.col("depth") - 1).alias("cut_depth"), F.col("node").alias("part"), F.col("parent").alias("at"))
        placed = large.join(cuts, "top").join(after, ["conv_id", "cut_depth"], "left")
        beneath = (F.col("depth") > F.col("cut_depth")) & (F.col("at") == F.col("centroid"))
        placed = stored(placed.withColumn("new_top", F.when(F.col("node") == F.col("centroid"), F.col("node"))
                                          .when(beneath, F.col("part")).otherwise(F.col("top"))), "placed")
        under = placed.filter((F.col("new_top") != F.col("top")) | (F.col("node") == F.col("centroid")))
        gained = under.groupBy("top").agg(*[F.sum(v).alias(f"{v}_gained") for v in values])
        path = (steps.select("conv_id", "depth", F.col("parent").alias("node"))  # a turn's parent lies one step higher
                .join(cuts.select(F.col("through").alias("conv_id"), "cut_depth", "top"), "conv_id")
                .filter(F.col("depth") <= F.col("cut_depth")).select("top", "node", F.lit(True).alias("above")))
        updated = placed.join(path, ["top", "node"], "left").join(gained, "top")
        on_path = F.coalesce("above", F.lit(False))
        is_cut = F.col("node") == F.col("centroid")
        open_nodes = stored(updated.select(
            "node", "parent", "conv_id", "depth", F.col("new_top").alias("top"),
            F.when(is_cut, F.lit(1)).when(on_path, F.col("below") - F.col("cut_below")).otherwise(F.col("below")).alias("below"), *values,
            *[(F.col(f"{v}_added") + F.when(is_cut | on_path, F.col(f"{v}_gained")).otherwise(0)
               - F.when(is_cut, F.col(v)).otherwise(0)).alias(f"{v}_added") for v in values]), "components")

    def finish(rows: pa.Table) -> pa.Table:
        names, tops = rows.column("node").to_pylist(), rows.column("top").to_pylist()
        row = {n: k for k, n in enumerate(names)}
        parents = [-1 if n == t else row[p] for n, t, p in zip(names, tops, rows.column("parent").to_pylist(), strict=True)]
        own, added = (np.stack([rows.column(v + end).to_numpy() for v in values], 1) for end in ("", "_added"))
        totals = finish_components(parents, rows.column("depth").to_numpy(), own) + added
        return pa.table({"node": rows.column("node")} | {v: totals[:, k] for k, v in enumerate(values)})

    groups = max(1, total // (4 * small))
    return (done.withColumn("group", F.pmod(F.xxhash64("top"), F.lit(groups))).groupBy("group")
            .applyInArrow(finish, "node binary, " + ", ".join(f"{v} long" for v in values)))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and at which one each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn``, NULL first, equal ones by
    role and text; repeated rows stay.  A NULL role or text is empty.  Rows without a ``conv_id`` are in no conversation,
    and other columns are ignored.  ``conversations`` may name further ``conv_id`` without turns; these end at the root.

    Nodes have ``node``, ``parent``, ``depth``, ``conv_id`` (the smallest with this beginning), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: bytes of text that the subtree repeats.  Without any
    conversation there is no node.  The second table has ``conv_id`` and ``node``.
    """
    steps = stored(chain_turns(turns), "steps")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL"))
    ends = stored(ids.distinct().join(steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")), "conv_id", "left")
                  .select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node")), "ends")
    root = ends.groupBy(F.lit(ROOT).alias("node")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).alias("depth"),
                                                       F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("n_bytes"))
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"),
                                      F.max("parent").alias("parent"), F.max("n_bytes").alias("n_bytes")).union(root)
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, "n_children")
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_bytes")), "nodes")
    totals = subtree_totals(nodes, steps, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens", "n_bytes").join(totals, "node").join(parents, "parent", "left"), ends)


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie with a digest of the conversations that end at each, their ids in rising order.

    The ids of a node are hashed as a stream of bounded strings, so any number of them may end at one.
    """
    nodes, ends = build_trie(turns, conversations)
    blocks = (ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, said = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if n == node:
                    said.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, said.hexdigest()))
                node, said = n, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([x for x, _ in done], pa.binary()),
                                              "ends_sha256": pa.array([x for _, x in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([said.hexdigest()])})

    digests = (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
               .mapInArrow(digest, "node binary, ends_sha256 string"))
    return nodes.join(digests, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
