"""Removing word passages that an earlier document already has.

Every window of ``window`` consecutive words gets a Rabin-Karp hash, and
Spark brings equal hashes together to tell which windows repeat.  Repeated
windows that overlap or touch merge into the longest intervals to remove.

Documents are dealt into groups by id.  A group sends each distinct window
hash once, with the smallest document that has it, in blocks by hash range;
the range answers every group with the hashes whose smallest document lies
elsewhere.  So a passage that a third of all documents share costs one
entry per group, not one per document, and no pair is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.words import Words, slices, text_bytes
from fleetspark.sources.tables import read_table

NO_ID = np.iinfo(np.int64).max
REMOVED = "array<struct<start:int,end:int>>"


def _ids(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def _windows_of(table: pa.Table, window: int) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Slice by slice of a group's documents: first row, words, window hashes, their first words and rows."""
    data, borders = text_bytes(table.column("text"))
    for a, b in slices(np.diff(borders)):
        words = Words(data[borders[a]:borders[b]], borders[a:b + 1] - borders[a])
        hashes, first = words.windows(window)
        yield a, words, hashes, first, np.searchsorted(words.borders, first, "right") - 1 + a


def _first_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest owner of each."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes[new], owners[new]


def remove_repeated_passages(docs: DataFrame, window: int = 50, docs_per_group: int = 2048) -> DataFrame:
    """Takes out each word inside a window whose words also start in a document with a smaller id.

    Returns per document ``doc_id``, ``n_words``, the ``removed`` intervals
    of word positions (end exclusive, longest possible) and ``text``, the
    kept words joined by single blanks.  Windows are judged on the input.

    A NULL text counts as empty.  A NULL id counts as larger than any other;
    rows with equal ids never remove one another's words.  Texts shorter than
    a window stay whole.  Other columns are ignored.  A task holds one group
    of ``docs_per_group`` documents; raise it with memory on very large input.
    """
    groups = max(1, -(-docs.count() // docs_per_group))
    ranges = max(1, groups // 2)
    dealt = (docs.select(F.col("doc_id").cast("long"), "text")
             .withColumn("group", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).cast("int"))
             .repartition("group"))

    def send(batch: pa.Table) -> pa.Table:
        ids, found = _ids(batch), []
        for _, _, hashes, _, rows in _windows_of(batch, window):
            found.append(_first_owners(hashes, ids[rows]))
        hashes, owners = _first_owners(np.concatenate([h for h, _ in found]), np.concatenate([o for _, o in found]))
        part = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)  # rises with the hash
        cuts = np.searchsorted(part, np.arange(ranges + 1))
        full = np.flatnonzero(np.diff(cuts))
        known, places = np.unique(owners, return_inverse=True)
        places = places.astype(np.uint16 if len(known) < 2**16 else np.uint32)
        rows = []
        for r in full:
            own, own_places = np.unique(places[cuts[r]:cuts[r + 1]], return_inverse=True)
            rows.append((int(r), hashes[cuts[r]:cuts[r + 1]].tobytes(), known[own].tobytes(),
                         own_places.astype(places.dtype).tobytes(), places.dtype.itemsize))
        group = batch.column("group")[0].as_py()
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        return pa.table({"range": pa.array(columns[0], pa.int32()), "group": pa.array([group] * len(rows), pa.int32()),
                         "hashes": pa.array(columns[1], pa.binary()), "owners": pa.array(columns[2], pa.binary()),
                         "places": pa.array(columns[3], pa.binary()), "width": pa.array(columns[4], pa.int32())})

    def answer(blocks: pa.Table) -> pa.Table:
        blocks = blocks.to_pylist()
        hashes = [np.frombuffer(b["hashes"], np.uint64) for b in blocks]
        owners = [np.frombuffer(b["owners"], np.int64)[np.frombuffer(b["places"], f"u{b['width']}")] for b in blocks]
        every, smallest = _first_owners(np.concatenate(hashes), np.concatenate(owners))
        rows = []
        for block, own_hashes, own in zip(blocks, hashes, owners, strict=True):
            first = smallest[np.searchsorted(every, own_hashes)]
            other = first < own
            if other.any():
                rows.append((block["group"], own_hashes[other].tobytes()))
        return pa.table({"group": pa.array([r[0] for r in rows], pa.int32()),
                         "hashes": pa.array([r[1] for r in rows], pa.binary())})

    def cut(batch: pa.Table, answers: pa.Table) -> pa.Table:
        """Removes what another group has first, or a smaller id of this group."""
        if not batch.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "removed": pa.array([], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                             "text": pa.array([], pa.string())})
        ids, found = _ids(batch), []
        elsewhere = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
            np.frombuffer(x.as_py(), np.uint64) for x in answers.column("hashes")]))
        for _, _, hashes, _, rows in _windows_of(batch, window):
            found.append(_first_owners(hashes, ids[rows]))
        every, smallest = _first_owners(np.concatenate([h for h, _ in found]), np.concatenate([o for _, o in found]))
        gone = np.zeros(len(every), bool)
        gone[np.searchsorted(every, elsewhere)] = True
        data, borders = text_bytes(batch.column("text"))
        n_words, removed, texts = [], [], []
        for a, words, hashes, first, rows in _windows_of(batch, window):
            at = np.searchsorted(every, hashes)
            repeated = first[gone[at] | (smallest[at] < ids[rows])]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + window, -1)
            out = np.cumsum(change[:-1]) > 0
            piece = data[borders[a]:borders[a + len(words.borders) - 1]].tobytes()
            for k in range(len(words.borders) - 1):
                lo, hi = words.borders[k], words.borders[k + 1]
                n_words.append(hi - lo)
                steps = np.flatnonzero(np.diff(np.concatenate([[False], out[lo:hi], [False]]).astype(np.int8)))
                removed.append([{"start": s, "end": e} for s, e in zip(steps[::2].tolist(), steps[1::2].tolist(), strict=True)])
                row = piece[borders[a + k] - borders[a]:borders[a + k + 1] - borders[a]].split()
                if len(steps):
                    row = [w for w, x in zip(row, out[lo:hi].tolist(), strict=True) if not x]
                texts.append(b" ".join(row).decode())
        return pa.table({"doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                         "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                         "text": pa.array(texts, pa.string())})

    answers = (dealt.groupBy("group")
               .applyInArrow(send, "range int, group int, hashes binary, owners binary, places binary, width int")
               .groupBy("range").applyInArrow(answer, "group int, hashes binary"))
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        cut, f"doc_id long, n_words long, removed {REMOVED}, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were removed as repeated passages, and a digest of the kept text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
