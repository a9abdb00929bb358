"""Vectorised text statistics: whole Arrow text columns as NumPy byte arrays.

Texts of a batch lie one after the other in one buffer, so words, hashes and
counts of many documents come from a few array operations instead of a Python
loop over words.  Batches are worked on in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SLICE_ROWS = 4096
# Shingle hashes leave 12 bits free for a document's number within a slice.
HASH_BITS = 52

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20_240_101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    No run has more than ``SLICE_ROWS`` rows.  Yields the rows, their text bytes and the texts' offsets in those bytes.  A
    longer text forms a run of its own; a null text counts as empty.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + SLICE_ROWS)
        at = offsets[first : last + 1]
        yield batch.slice(first, last - first), data[at[0] : at[-1]], at - at[0]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and document number of every run of non-blank bytes."""
    solid = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_BLANK[data], out=solid[:-1])
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | starts_text[1:]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = solid[:-1] & (~solid[1:] | starts_text[1:])
    first, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return first, end, np.searchsorted(offsets, first, side="right") - 1


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, with A-Z read as a-z."""
    if not len(first):
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER_CODES[data] * powers[:-1], out=sums[1:])
    # Dividing by the power of the first byte makes the hash independent of the place.
    inverse = np.full(len(data) + 1, pow(_BASE, -1, 2**64), dtype=np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mix((sums[end] - sums[first]) * inverse[first] + (end - first).astype(np.uint64))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words, and its document's number.

    A document with fewer words has its whole word sequence as its only run, and
    one without words has none.
    """
    first, end, doc = words(data, offsets)
    hashes = word_hashes(data, first, end)
    counts = np.bincount(doc, minlength=len(offsets) - 1)
    place = np.arange(len(hashes)) - np.concatenate([[0], np.cumsum(counts)])[doc]
    left = counts[doc] - place
    keep = (left >= size) | (place == 0)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(size, len(hashes))):
        # Short documents end before their last run does.
        more = mix(runs[: len(hashes) - k] + hashes[k:] + np.uint64(k + 1))
        runs[: len(hashes) - k] = np.where(left[: len(hashes) - k] > k, more, runs[: len(hashes) - k])
    return runs[keep] >> np.uint64(64 - HASH_BITS), doc[keep]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every document's distinct shingles in ascending order, and their documents' numbers."""
    runs, doc = shingles(data, offsets, size)
    packed = np.sort(runs | (doc.astype(np.uint64) << np.uint64(HASH_BITS)))
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    return packed & np.uint64((1 << HASH_BITS) - 1), (packed >> np.uint64(HASH_BITS)).astype(np.int64)
