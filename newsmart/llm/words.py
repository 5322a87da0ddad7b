"""Hashes of the words of many texts at once, for operators that compare texts.

Texts arrive in Arrow batches. Words are runs of bytes that are not
separators; since every separator is ASCII, UTF-8 texts need no decoding. A
word's hash is a polynomial over its bytes modulo 2**64, taken as a difference
of running sums, so that all words of a block are hashed by a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; bounds the memory of the passes below.
BLOCK_BYTES = 1 << 21
_FACTOR = 0x9E3779B97F4A7C15 | 5
_SEED = 20240101

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# ASCII characters other than letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


def blocks(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``block_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + block_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and the last ends; null counts as empty."""
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


@lru_cache(maxsize=4)
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to words, its lower-case form (A-Z only), its random weight."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    weight = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
    return in_word, lower, weight[lower]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    up, down = (np.full(length, f, np.uint64) for f in (_FACTOR, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(raw: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes of ``text_bytes``; no word runs over a text's end."""
    inside = _tables(separators)[0][raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def lower_case(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _tables(WHITE_SPACE)[1][raw]


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z read as a-z, and where each text's words start and the last end."""
    raw, offsets = text_bytes(texts)
    starts, ends = word_spans(raw, offsets, separators)
    first = np.searchsorted(starts, offsets)
    return span_hashes(raw, starts, ends, separators), first


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, separators: bytes = WHITE_SPACE) -> np.ndarray:
    weight = _tables(separators)[2]
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        length = int(ends[to - 1] - base)
        up, down = _powers(1 << max(16, (length - 1).bit_length()))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(weight[raw[base : base + length]] * up[:length], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by its first word; the caller leaves out runs that cross texts."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_FACTOR) + hashes[i : i + count]
    return mix(total)
