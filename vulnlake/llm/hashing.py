"""Vectorised hashing of many texts at once, for use inside tasks.

A batch of texts is laid end to end as one byte array. Prefix sums of a
polynomial over random byte values then give the hash of any span in constant
time, so shingles, lines and fixed-length windows of a whole batch are hashed with
a few array operations.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = 0x9E3779B97F4A7C15 | 5
BYTE_VALUES = np.random.Generator(np.random.PCG64(20201020)).integers(1, 2**64, 256, dtype=np.uint64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the bounds of each row; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def _power_table(base: int, bits: int) -> np.ndarray:
    steps = np.full(2**bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(20, (n + 1).bit_length()))[:n + 1]


class SpanHashes:
    """Hashes of arbitrary spans of one byte array; equal spans have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data))[:-1], out=self.sums[1:])
        self.back = _powers(pow(BASE, -1, 2**64), len(data))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes, by start."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.back[:len(self.sums) - width])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def small_batches(batches, text: str, limit: int = 1 << 17):
    """Cut record batches so that each holds about ``limit`` bytes of text and array work stays in the cache."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GAP = np.zeros(256, bool)
GAP[[32, *range(9, 14)]] = True
SEED = np.uint64(0x9E3779B97F4A7C15)
STEPS = np.array([0x8CB92BA72F3D8DD7, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], np.uint64)


def first_in_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a hash appears for the first time within its row."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(mix(hashes + row.astype(np.uint64) * SEED), return_index=True)[1]] = True
    return first


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words end at a byte of ``gap`` (white space) and at the end of a row."""
    inside = np.concatenate([[False], ~gap[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return start, end, np.searchsorted(bounds, start, side="right") - 1


def shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each row's distinct shingles of ``width`` lower-cased words, ordered by row.

    A row with fewer words has one shingle of them all; a row without words has none.
    """
    data, bounds = joined_bytes(texts)
    data = LOWER[data]
    start, end, row = word_spans(data, bounds)
    words = np.concatenate([SpanHashes(data).spans(start, end), np.zeros(width, np.uint64)])
    count = np.bincount(row, minlength=len(texts))
    left = np.cumsum(count)[row] - np.arange(len(row))
    at = np.flatnonzero((left >= width) | ((count[row] < width) & (left == count[row])))
    total = np.zeros(len(at), np.uint64)
    for i in range(width):
        total += np.where(left[at] > i, mix(words[at + i] ^ STEPS[i % 5]) * STEPS[i % 5], np.uint64(0))
    hashes, row = mix(total), row[at]
    first = first_in_row(row, hashes)
    return row[first], hashes[first]


class Known:
    """Numbers of frequent features by hash. A feature whose slot another one took counts as unknown."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, slot_bits: int):
        self.shift = np.uint64(64 - slot_bits)
        self.keys, self.values = np.zeros(1 << slot_bits, np.uint64), np.zeros(1 << slot_bits, values.dtype)
        slot = hashes >> self.shift
        self.keys[slot], self.values[slot] = hashes, values

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is known, and its number if it is."""
        slot = hashes >> self.shift
        return self.keys[slot] == hashes, self.values[slot]
