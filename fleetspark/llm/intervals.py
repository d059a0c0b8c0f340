"""Removing byte strings that occur more than once, by merging Burrows-Wheeler transforms.

A string can only repeat where its *anchor* does: the 64 bytes in it with the
smallest hash.  So each text is cut into segments of string starts
that share one anchor, Spark counts segments and anchors, and only segments whose
anchor has several different segments need a closer look.  Each group of
documents contributes those as a shard.  The transforms of all shards merge
by refining their interleaving a few characters at a time, and once that has
covered the length of a string, starts that still share a block have the whole
string in common.  Suffixes are sorted within their shard only.

A passage shared by many documents gives an anchor about one segment for each
of them, as the bytes around it differ.  The segments of such a *crowded* anchor
are not gathered: each group hashes their strings one by one, and those are
counted wherever their own hash puts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import stored
from fleetspark.llm.words import _BYTE_CODES, mix, powers, slices, text_bytes
from fleetspark.sources.tables import read_table

GRAM = 64
RANGES = 8  # merges per group of documents; small ones stay in the processor's cache


class Segments:
    """Runs of string starts that share an anchor: first and last start, anchor, and a hash of all their bytes."""

    def __init__(self, data: np.ndarray, borders: np.ndarray, length: int):
        n = len(data)
        up, down = powers("byte", n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
        valid = np.zeros(n + 1, np.int8)
        long = np.diff(borders) >= length
        valid[borders[:-1][long]] += 1
        np.subtract.at(valid, borders[1:][long] - length + 1, 1)
        valid = np.cumsum(valid[:-1]) > 0
        self.first = self.last = np.zeros(0, np.int64)
        self.anchors = self.hashes = np.zeros(0, np.uint64)
        self.length, self.sums, self.down = length, sums, down
        if not valid.any():
            return
        hashes = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(sums) - GRAM])
        low = np.uint64(2**32 - 1)
        least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)  # the first of equal ones is the anchor
        grams, span = length - GRAM + 1, 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = grams - span
        least = np.minimum(least[:len(least) - rest], least[rest:])
        starts = np.flatnonzero(valid)
        anchor = (least[starts] & low).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(starts) > 1)
        self.first, self.anchors = starts[new], hashes[anchor[new]]
        self.last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
        ends = self.last + length
        self.hashes = mix((sums[ends] - sums[self.first]) * down[self.first] + mix((ends - self.first).astype(np.uint64)))

    def strings(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string that has one of these anchors."""
        some = np.isin(self.anchors, anchors)
        sizes = (self.last - self.first + 1)[some]
        starts = np.arange(sizes.sum()) + np.repeat(self.first[some] - (np.cumsum(sizes) - sizes), sizes)
        return starts, mix((self.sums[starts + self.length] - self.sums[starts]) * self.down[starts])


def _segments_of(texts: pa.ChunkedArray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, Segments]]:
    """By slice of texts: first row, bytes, borders and segments."""
    data, borders = text_bytes(texts)
    for a, b in slices(np.diff(borders)):
        own, own_borders = data[borders[a]:borders[b]], borders[a:b + 1] - borders[a]
        yield a, own, own_borders, Segments(own, own_borders, length)


def _shard_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of a cyclic text sorted by their first ``length`` symbols, by doubling."""
    n = len(text)
    at, rank, depth = np.arange(n), np.zeros(n, np.int64), 0
    for k in range(min(7, length)):
        rank = rank * 257 + text[(at + k) % n]
        depth += 1
    while True:
        rank = np.unique(rank, return_inverse=True)[1]
        if depth == length:
            return np.argsort(rank, kind="stable")
        step = min(depth, length - depth)
        rank, depth = rank * n + rank[(at + step) % n], depth + step


def merge_transforms(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every position of the shards' texts, one after the other, the block it ends up in.

    Positions share a block if their next ``length`` symbols agree.  ``shard``
    says which shard each place of the merged order belongs to; a round deals
    the places out by the few symbols before them, as that shard's transform
    gives them.
    """
    orders = [_shard_order(t, length) for t in texts]
    for step in (5, 4, 2, 1):  # symbols per round: as many as 16 bits can tell apart here
        if length % step:
            continue
        codes = [sum(np.roll(t, k + 1).astype(np.int64) * 257**k for k in range(step)) for t in texts]
        kinds, before = np.unique(np.concatenate([c[o] for c, o in zip(codes, orders, strict=True)]), return_inverse=True)
        if len(kinds) < 2**16:
            break
    before = before.astype(np.uint16) if len(kinds) < 2**16 else before
    shard = np.repeat(np.arange(len(texts), dtype=np.uint16), [len(t) for t in texts])
    block, symbols = np.zeros(len(shard), np.int32), np.empty_like(before)
    for _ in range(length // step):
        symbols[np.argsort(shard, kind="stable")] = before
        dealt = np.argsort(symbols, kind="stable")
        shard, symbol, old = shard[dealt], symbols[dealt], block[dealt]
        edge = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        block[0] = 0
        np.cumsum(edge, out=block[1:])
    out = np.empty_like(block)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    out[np.concatenate([o + s for o, s in zip(orders, starts, strict=True)])] = block[np.argsort(shard, kind="stable")]
    return out


def _table(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.Table:
    values = list(zip(*rows, strict=True)) or [[]] * len(columns)
    return pa.table({n: pa.array(v, t) for (n, t), v in zip(columns.items(), values, strict=True)})


REPLY = {"group": pa.int32(), "hashes": pa.binary(), "starts": pa.binary(), "stops": pa.binary(), "wanted": pa.binary(),
         "strings": pa.binary(), "crowded": pa.binary()}
REPLY_SCHEMA = "group int, hashes binary, starts binary, stops binary, wanted binary, strings binary, crowded binary"
COUNTED = {"range": pa.int32(), "group": pa.int32(), "anchors": pa.binary(), "hashes": pa.binary(), "again": pa.binary()}
COUNTED_SCHEMA = "range int, group int, anchors binary, hashes binary, again binary"
WHOLE = 2**62


def _all_of(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    """The numbers in all cells of a binary column."""
    return np.concatenate([np.zeros(0, kind)] + [np.frombuffer(x.as_buffer(), kind) for x in column if x.is_valid])


def crowded_anchors(counted: DataFrame, limit: int) -> DataFrame:
    """Anchors with more than ``limit`` different segments, for each ``range`` and ``group`` that has some: ``crowded``.

    ``counted`` lists the ``anchors`` and ``hashes`` of the different segments of each group.  A group reports an anchor
    once, with the number of its segments and the smallest hash, so an anchor found everywhere loads no task more than
    others.  Segments beyond a group's first count as different from those of other groups; an anchor may thus be called
    crowded too early, but never too late.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, several, least = [], [], []
            for anchors, hashes in zip(batch.column("anchors"), batch.column("hashes"), strict=True):
                anchors, hashes = np.frombuffer(anchors.as_buffer(), np.uint64), np.frombuffer(hashes.as_buffer(), np.uint64)
                order = np.lexsort((hashes, anchors))
                kind, at, n = np.unique(anchors[order], return_index=True, return_counts=True)
                kinds.append(kind.tobytes())
                several.append(n.astype(np.int32).tobytes())
                least.append(hashes[order][at].tobytes())
            yield pa.RecordBatch.from_pydict({
                "range": batch.column("range"), "group": batch.column("group"), "kinds": pa.array(kinds, pa.binary()),
                "several": pa.array(several, pa.binary()), "least": pa.array(least, pa.binary())})

    def add_up(reports: pa.Table) -> pa.Table:
        kinds, least = _all_of(reports.column("kinds")), _all_of(reports.column("least"))
        every, kind = np.unique(kinds, return_inverse=True)
        order = np.lexsort((least, kind))
        new = np.ones(len(kind), bool)
        new[1:] = (np.diff(kind[order]) > 0) | (least[order][1:] != least[order][:-1])
        different = np.bincount(kind[order][new], minlength=len(every)) + np.bincount(
            kind, _all_of(reports.column("several"), np.int32) - 1, len(every))
        hot, rows, at = (different > limit)[kind], [], 0
        for part, group, own in zip(*(reports.column(c).to_pylist() for c in ("range", "group", "kinds")), strict=True):
            n = len(own) // 8
            if hot[at:at + n].any():
                rows.append((part, group, kinds[at:at + n][hot[at:at + n]].tobytes()))
            at += n
        return _table(rows, {"range": pa.int32(), "group": pa.int32(), "crowded": pa.binary()})

    return (counted.select("range", "group", "anchors", "hashes")
            .mapInArrow(report, "range int, group int, kinds binary, several binary, least binary")
            .groupBy("range").applyInArrow(add_up, "range int, group int, crowded binary"))


def remove_repeated_bytes(docs: DataFrame, length: int = 200, docs_per_group: int = 2048) -> DataFrame:
    """Takes out each byte inside a ``length``-byte string that also starts anywhere else.

    Texts count as UTF-8; strings never cross documents, but may repeat and
    overlap within one.  Returns ``doc_id``, ``n_bytes``, the ``removed`` byte
    intervals (end exclusive, longest possible) and ``kept``, the remaining
    bytes, which may begin or end inside a character.

    A NULL text is empty.  Rows with equal or NULL ids are separate documents.
    Other columns are ignored.  A task holds one group of ``docs_per_group``
    documents, or a like share of the segments to compare; an anchor with more
    segments than that is crowded.
    """
    if length < GRAM:
        raise ValueError(f"strings need at least {GRAM} bytes")
    groups = max(1, -(-docs.count() // docs_per_group))
    ranges = RANGES * groups
    dealt = (docs.select(F.col("doc_id").cast("long"), "text")
             .withColumn("group", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).cast("int"))
             .repartition("group"))

    def by_range(anchors: np.ndarray) -> np.ndarray:
        return (mix(anchors) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)

    def count(batch: pa.Table) -> pa.Table:
        """Each distinct segment of the group, and whether it occurs again here."""
        found = [(s.anchors, s.hashes) for _, _, _, s in _segments_of(batch.column("text"), length)]
        anchors, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        hashes, at, n = np.unique(hashes, return_index=True, return_counts=True)
        anchors, part, rows = anchors[at], by_range(anchors[at]), []
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            rows.append((int(part[own[0]]), batch.column("group")[0].as_py(), anchors[own].tobytes(), hashes[own].tobytes(),
                         (n[own] > 1).tobytes()))
        return _table(rows, COUNTED)

    def without_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for b in batch.to_pylist():
                anchors = np.frombuffer(b["anchors"], np.uint64)
                calm = ~np.isin(anchors, np.frombuffer(b["crowded"] or b"", np.uint64))
                if calm.any():
                    rows.append((b["range"], b["group"], anchors[calm].tobytes(), np.frombuffer(b["hashes"], np.uint64)[calm].tobytes(),
                                 np.frombuffer(b["again"], bool)[calm].tobytes()))
            yield from _table(rows, COUNTED).to_batches()

    def judge(blocks: pa.Table) -> pa.Table:
        """Segments found twice repeat whole; where an anchor has others too, one group sends the text of each."""
        blocks = blocks.sort_by("group").to_pylist()
        anchors, hashes = (np.concatenate([np.frombuffer(b[c], np.uint64) for b in blocks]) for c in ("anchors", "hashes"))
        again = np.concatenate([np.frombuffer(b["again"], bool) for b in blocks])
        sizes = [len(b["again"]) for b in blocks]
        every, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        repeats = np.bincount(same, 1 + again) > 1
        kinds, kind = np.unique(anchors[first], return_inverse=True)
        open_kinds = (np.bincount(kind, minlength=len(kinds)) > 1) & (np.bincount(kind, ~repeats, len(kinds)) > 0)
        sends = np.zeros(len(hashes), bool)
        sends[first[open_kinds[kind]]] = True
        rows, at = [], 0
        for b, n in zip(blocks, sizes, strict=True):
            own, whole, wanted = hashes[at:at + n], repeats[same[at:at + n]], sends[at:at + n]
            k = int(whole.sum())
            if k or wanted.any():
                rows.append((b["group"], own[whole].tobytes(), np.zeros(k, np.int64).tobytes(),
                             np.full(k, WHOLE).tobytes(), own[wanted].tobytes(), b"", b""))
            at += n
        return _table(rows, REPLY)

    def send(batch: pa.Table, replies: pa.Table) -> pa.Table:
        """The wanted segments of the group, once each, by range; without a hash, lists of strings of crowded anchors."""
        columns = {"range": pa.int32(), "group": pa.int32(), "hash": pa.int64(), "whole": pa.bool_(), "bytes": pa.binary()}
        wanted, whole, crowded = (np.unique(_all_of(replies.column(c))) for c in ("wanted", "hashes", "crowded"))
        if not len(wanted) and not len(crowded) or not batch.num_rows:
            return _table([], columns)
        group, rows, sent, strings = batch.column("group")[0].as_py(), [], set(), []
        for _, data, _, s in _segments_of(batch.column("text"), length):
            strings.append(s.strings(crowded)[1])
            some = np.flatnonzero(np.isin(s.hashes, wanted))
            part, twice = by_range(s.anchors[some]), np.isin(s.hashes[some], whole)
            for k, r, w in zip(some.tolist(), part.tolist(), twice.tolist(), strict=True):
                if (h := int(s.hashes[k].view(np.int64))) not in sent:
                    sent.add(h)
                    rows.append((r, group, h, w, data[s.first[k]:s.last[k] + length].tobytes()))
        strings, n = np.unique(np.concatenate(strings), return_counts=True)
        for again in (False, True):
            own = strings[(n > 1) == again]
            part = by_range(own)
            order = np.argsort(part, kind="stable")
            for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
                rows.append((int(part[some[0]]), group, None, again, own[some].tobytes()))
        return _table(rows, columns)

    def repeated_strings(listed: pa.Table) -> list[tuple]:
        """Answers each list of strings with those that occur again, there or in another list."""
        lists = [np.frombuffer(x.as_py(), np.uint64) for x in listed.column("bytes")]
        sizes = [len(x) for x in lists]
        _, same = np.unique(np.concatenate(lists), return_inverse=True)
        again = listed.column("whole").to_numpy()
        repeats = np.split((np.bincount(same, np.repeat(1 + again, sizes)) > 1)[same], np.cumsum(sizes)[:-1])
        return [(g, b"", b"", b"", b"", x[r].tobytes(), b"")
                for g, x, r in zip(listed.column("group").to_pylist(), lists, repeats, strict=True) if r.any()]

    def compare(segments: pa.Table) -> pa.Table:
        """Merges the shards of one range; answers for each segment which of its string starts repeat."""
        listed = segments.filter(segments.column("hash").is_null())
        replies = repeated_strings(listed) if listed.num_rows else []
        segments = segments.filter(segments.column("hash").is_valid()).sort_by("group")
        if not segments.num_rows:
            return _table(replies, REPLY)
        group, hashes = (segments.column(c).to_numpy() for c in ("group", "hash"))
        parts = [np.append(np.frombuffer(x.as_buffer(), np.uint8).astype(np.uint16) + 1, np.uint16(0))
                 for x in segments.column("bytes")]
        starts = np.cumsum([0, *map(len, parts)])
        _, cuts = np.unique(group, return_index=True)
        texts = [np.concatenate(parts[a:b]) for a, b in zip(cuts, [*cuts[1:], len(parts)], strict=True)]
        block = merge_transforms(texts, length)
        copies = np.zeros(len(block), np.int64)  # how often each string start counts; the ends of segments are none
        whole = segments.column("whole").to_numpy(zero_copy_only=False)
        for a, b, w in zip(starts[:-1].tolist(), starts[1:].tolist(), whole.tolist(), strict=True):
            copies[a:b - length] = 2 if w else 1
        repeated = (np.bincount(block, copies)[block] > 1) & (copies == 1)
        steps = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
        begin, stop = np.flatnonzero(steps > 0), np.flatnonzero(steps < 0)
        segment, rows = np.searchsorted(starts, begin, "right") - 1, []
        for g in np.unique(group[segment]):
            own = group[segment] == g
            rows.append((int(g), hashes[segment[own]].tobytes(), (begin - starts[segment])[own].tobytes(),
                         (stop - starts[segment])[own].tobytes(), b"", b"", b""))
        return _table(rows + replies, REPLY)

    def cut(batch: pa.Table, replies: pa.Table) -> pa.Table:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        begin, stop = (_all_of(replies.column(c), np.int64) for c in ("starts", "stops"))
        hashes, strings, crowded = (_all_of(replies.column(c)) for c in ("hashes", "strings", "crowded"))
        order = np.argsort(hashes, kind="stable")
        hashes, begin, stop = hashes[order], begin[order], stop[order]
        sizes, removed, kept = [], [], []
        for _, data, borders, s in _segments_of(batch.column("text"), length) if batch.num_rows else []:
            low, high = np.searchsorted(hashes, s.hashes, "left"), np.searchsorted(hashes, s.hashes, "right")
            segment = np.repeat(np.arange(len(low)), high - low)
            reply = np.arange(len(segment)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[segment]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, s.first[segment] + begin[reply], 1)
            np.add.at(change, np.minimum(s.first[segment] + stop[reply], s.last[segment] + 1) + length - 1, -1)
            begins, own = s.strings(crowded)
            begins = begins[np.isin(own, strings)]
            change[begins] += 1
            change[begins + length] -= 1
            out = np.cumsum(change[:-1]) > 0
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], out[a:b], [False]]).astype(np.int8))).tolist()
                sizes.append(b - a)
                removed.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2], strict=True)])
                kept.append((data[a:b][~out[a:b]] if edges else data[a:b]).tobytes())
        return pa.table({"doc_id": batch.column("doc_id") if batch.num_rows else pa.array([], pa.int64()),
                         "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, spans),
                         "kept": pa.array(kept, pa.binary())})

    by_group = dealt.groupBy("group")
    counted = stored(by_group.applyInArrow(count, COUNTED_SCHEMA), "segments")
    crowds = stored(crowded_anchors(counted, docs_per_group), "crowded-anchors")
    judged = (counted.join(crowds, ["range", "group"], "left").mapInArrow(without_crowded, COUNTED_SCHEMA)
              .groupBy("range").applyInArrow(judge, REPLY_SCHEMA))
    none = F.lit(b"")
    judged = judged.union(crowds.select("group", *[none] * 5, "crowded"))
    compared = (by_group.cogroup(judged.groupBy("group"))
                .applyInArrow(send, "range int, group int, hash long, whole boolean, bytes binary")
                .groupBy("range").applyInArrow(compare, REPLY_SCHEMA))
    return by_group.cogroup(judged.union(compared).groupBy("group")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
