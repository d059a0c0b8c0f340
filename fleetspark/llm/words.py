"""Hashing the words and word windows of whole texts, many texts at a time.

Works on Arrow columns inside tasks.  Words are the runs of bytes between
ASCII blanks.  Their hashes, and those of windows of words, are polynomial
(Rabin-Karp) over 64 bits, so all windows of a text come from one pass of
running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK_BYTES = b" \t\n\x0b\x0c\r"
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANK_BYTES)] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASES = {"byte": 0x9E3779B97F4A7C15, "word": 0xC2B2AE3D27D4EB4F}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}
SLICE_BYTES = 2_000_000


def powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers (mod 2^64) of a base and of its inverse."""
    if kind not in _powers or len(_powers[kind][0]) < n:
        size, base = max(n, 2 * SLICE_BYTES if kind == "byte" else SLICE_BYTES), _BASES[kind]
        factors = np.empty((2, size), np.uint64)
        factors[0], factors[1], factors[:, 0] = base, pow(base, -1, 2**64), 1
        _powers[kind] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _powers[kind][0][:n], _powers[kind][1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(sizes: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows of about ``most`` bytes; a larger row comes alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield start, stop
        start = stop


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and the n + 1 text borders; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # several chunks, or none
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.fill_null("").cast(pa.large_string())
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[borders[0]:borders[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return data, borders - borders[0]


class Words:
    """The words of some texts: byte ranges, 64-bit hashes, and the n + 1 borders of texts among the words."""

    def __init__(self, data: np.ndarray, borders: np.ndarray):
        blank = _IS_BLANK[data]
        before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
        before[1:-1], after[:-2] = blank[:-1], blank[1:]
        before[borders[:-1]] = True
        after[borders[1:][np.diff(borders) > 0] - 1] = True  # an empty text has no last byte
        self.starts = np.flatnonzero(~blank & before[:-1])
        self.ends = np.flatnonzero(~blank & after[:-1]) + 1
        self.borders = np.searchsorted(self.starts, borders)
        up, down = powers("byte", len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words within one text, and the index of each one's first word."""
        n = len(self.hashes)
        up, down = powers("word", n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * up[:-1], out=sums[1:])
        room = np.repeat(self.borders[1:], np.diff(self.borders)) - np.arange(n)
        first = np.flatnonzero(room >= size)
        return mix((sums[first + size] - sums[first]) * down[first]), first
