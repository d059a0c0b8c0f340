"""Packing documents into training sequences of a fixed length by minimum bin slack.

Documents are tokenized once and only longer ones cut.  Which lengths go
together is decided on the histogram of piece lengths, at most one entry per
possible length however large the corpus is: for the longest piece left, a
bitset of reachable sums finds the combination that fills its sequence best,
and that combination is used as often as pieces last.  Spark numbers the
pieces of each length, and the number leads each to its place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.byte_bpe import from_content
from fleetspark.llm.storage import stored
from fleetspark.sources.tables import read_table


def fullest_combination(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """Copies of each length for one sequence that holds the longest piece left and has the least slack."""
    longest = int(np.flatnonzero(counts)[-1])
    room, left = capacity - longest, counts.copy()
    left[longest] -= 1
    sums, steps, limit = 1, [], (1 << room + 1) - 1  # bit s of sums: the lengths so far can add up to s
    for length in map(int, np.flatnonzero(left[:room + 1])[::-1]):
        steps.append((length, sums))
        more = min(int(left[length]), room // length)
        copies = 1
        while more > 0:
            copies = min(copies, more)
            sums |= sums << copies * length & limit
            more -= copies
            copies *= 2
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are (``counts[length]``).

    Rows of length, number of the first piece it holds for, sequences it
    fills, first sequence, and offset of the first copy, sorted by the first two.
    """
    left, used, rows, sequence = counts.copy(), np.zeros_like(counts), [], 0
    while left.any():
        taken = fullest_combination(left, capacity)
        times, offset = min(int(left[length]) // n for length, n in taken.items()), 0
        for length, n in taken.items():
            rows.append((length, int(used[length]), times, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2,
                   pieces_per_bucket: int = 4_000) -> DataFrame:
    """Pieces of tokenized documents and their places in sequences of at most ``length`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``.  Every document ends with ``end_id``.  A
    longer one is cut so that only its first piece may be shorter.  A NULL text
    is empty and gives a piece that holds the end id alone.  Rows with equal or
    NULL ids are packed one by one.  Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    broadcast = docs.sparkSession.sparkContext.broadcast(content)
    width = "u2" if max(from_content(content).size, end_id + 1) <= 2**16 else "u4"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = from_content(broadcast.value)
        for batch in batches:
            texts, at = batch.column("text"), 0
            while at < batch.num_rows:
                rows, pieces, starts, ids, size = [], [], [], [], 0
                while at < batch.num_rows and size < 1_000_000:
                    own = np.append(encoder.encode(texts[at].as_py() or "", special=True), end_id).astype(width)
                    borders = [0, *range((len(own) - 1) % length + 1, len(own) + 1, length)]
                    for k, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
                        rows.append(at)
                        pieces.append(k)
                        starts.append(a)
                        ids.append(own[a:b].tobytes())
                    size += len(own)
                    at += 1
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(rows)), "piece": pa.array(pieces, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array([len(x) // np.dtype(width).itemsize for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary())})

    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"), "pieces", "zstd")

    # Number the pieces of each length: within buckets of bounded size, then from bucket to bucket.
    buckets = max(1, -(-pieces.count() // pieces_per_bucket))
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(buckets))
    sizes = stored(pieces.groupBy("length", bucket.alias("bucket")).agg(F.count("*").alias("n")), "lengths")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = (pieces.withColumn("bucket", bucket)
                .withColumn("nth", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")))
                .join(firsts, ["length", "bucket"])
                .select("doc_id", "piece", "start", "length", "ids", (F.col("first") + F.col("nth") - 1).alias("number")))

    counts = np.zeros(length + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts, length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.searchsorted(plan[:, 0], np.arange(length + 2))
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = np.empty(len(size), np.int64)
            for own in np.unique(size):
                here = size == own
                row[here] = low[own] + np.searchsorted(plan[low[own]:low[own + 1], 1], number[here], "right") - 1
            _, first, times, sequence, offset = plan[row].T
            copy, nth = np.divmod(number - first, times)
            ids = [np.frombuffer(x.as_buffer(), width).astype("<u4").tobytes() for x in batch.column("ids")]
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in ("doc_id", "piece", "start", "length")}
                | {"ids": pa.array(ids, pa.binary()), "sequence_id": sequence + nth, "offset": offset + copy * size})

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids binary, "
                                      "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; ids as a checksum per piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json").select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
