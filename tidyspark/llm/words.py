"""Words of whole Arrow batches as 64-bit hashes, computed with numpy.

The corpus operators compare words and runs of words, never their spelling, so
a text is read once as bytes and every word becomes one number. A run of ``k``
words gets its number from a running sum, whatever ``k`` is. Two different
runs share a number with a chance near 1 in 2**64 per pair compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 18  # bytes hashed at once; bounds the working memory for texts of any length
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


_POWER, _POWER_BACK = _powers(_BASE, _PIECE + 1), _powers(_inverse(_BASE), _PIECE + 1)


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """A number for each byte value, 0 for separators; ``lower`` treats A-Z as
    a-z. Bytes of characters outside ASCII always belong to words."""
    codes = np.arange(256)
    if lower:
        codes[65:91] += 32
    table = mix(codes.astype(np.uint64) + np.uint64(1))
    table[list(separators)] = 0
    return table


SPACES = bytes(range(9, 14)) + b" "
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
PLAIN = byte_table(SPACES, lower=False)
LOWER = byte_table(SPACES, lower=True)
ALPHANUMERIC = byte_table(NOT_ALPHANUMERIC, lower=True)


@dataclass
class Words:
    """``hashes`` of all words of a batch in order; words of text ``i`` are
    ``first[i]:first[i + 1]``. ``start`` and ``end`` are byte positions in
    ``data``, where text ``i`` begins at ``text_start[i]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``k`` words that begin at each word, and whether that
        run lies inside one text. Runs that do not fit have hash 0."""
        n = len(self.hashes)
        out, fits = np.zeros(n, np.uint64), np.zeros(n, bool)
        if n >= k:
            for a in range(0, n - k + 1, _PIECE - k):
                part = self.hashes[a : a + _PIECE - 1]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _POWER[: len(part)])])
                m = len(part) - k + 1
                if m > 0:
                    out[a : a + m] = (sums[k:] - sums[:m]) * _POWER_BACK[:m]
            fits[: n - k + 1] = True
        for back in range(1, k):
            ends = self.first[1:][self.counts >= back] - back
            fits[ends] = False
        out = mix(out + np.uint64(k))
        out[~fits] = 0
        return out, fits


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """Split and hash the words of a string column; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body and body.size else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (table != 0)[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # texts touch in the buffer; a word ends with its text
    begins[joined] = stops[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = np.zeros(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = int(np.searchsorted(end, start[a] + _PIECE, "right"))
        if b <= a:  # one word longer than a piece
            hashes[a] = _long_word(data[start[a] : end[a]], table)
            a += 1
            continue
        lo = start[a]
        part = table[data[lo : end[b - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWER[: len(part)], out=sums[1:])
        hashes[a:b] = (sums[end[a:b] - lo] - sums[start[a:b] - lo]) * _POWER_BACK[start[a:b] - lo]
        a = b
    return Words(mix(hashes + _STEP), np.searchsorted(start, bounds), start, end, data, bounds)


def _long_word(data: np.ndarray, table: np.ndarray) -> np.uint64:
    total, scale = np.uint64(0), np.uint64(1)
    jump = np.uint64(pow(int(_BASE), _PIECE, 1 << 64))
    with np.errstate(over="ignore"):
        for a in range(0, len(data), _PIECE):
            part = table[data[a : a + _PIECE]]
            total += scale * np.sum(part * _POWER[: len(part)], dtype=np.uint64)
            scale *= jump
    return total


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", most: int = _PIECE) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text (one
    row at least), so that memory does not depend on how rows were batched."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), np.int64)
    total = np.cumsum(sizes)
    a = 0
    while a < len(sizes):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + most, "right")))
        yield batch.slice(a, b - a)
        a = b
