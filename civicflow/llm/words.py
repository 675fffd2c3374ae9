"""Vectorised word handling over Arrow string batches.

Words are runs of characters other than space and the five ASCII control
characters from tab to carriage return. A whole batch of texts is treated as
one byte buffer, so hashing words and word windows costs a few numpy passes
whatever the number and length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
WINDOW_CODES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, which bounds what a task
    holds for the texts it works on."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets of each text.
    A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word's number of each
    text (one more entry than texts)."""
    inside = IS_WORD[raw]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(raw)]
    start[edges] = inside[edges]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    edges = edges[edges > 0]
    end[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, equal for equal bytes."""
    if not len(raw):
        return np.empty(0, np.uint64)
    powers = np.full(len(raw), BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.empty(len(raw) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(BYTE_CODES[raw] * powers, out=sums[1:])
    # dividing by the power at the start makes the hash independent of position
    inverse = np.full(len(raw) + 1, INVERSE, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` consecutive words inside one text, and the
    first run's number of each text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    if not begin[-1]:
        return np.empty(0, np.uint64), begin
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total += hashes[k : len(hashes) - size + 1 + k] * WINDOW_CODES[k]
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    return mix(total[at]), begin


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the lower-cased word windows of each text, sorted
    within a text, and the first one's number of each text. A text of fewer
    words than `size` has one shingle, all its words; a text without words
    has none."""
    raw, offsets = text_bytes(texts)
    raw = LOWER[raw]
    starts, ends, first = word_spans(raw, offsets)
    hashes = span_hashes(raw, starts, ends)
    windows, begin = window_hashes(hashes, first, size)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
    words = np.diff(first)
    short = np.flatnonzero((words > 0) & (words < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = words[short] > k
            whole[has] += hashes[first[short[has]] + k] * WINDOW_CODES[k]
        windows = np.concatenate([windows, mix(whole + words[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((windows, owner))
    windows, owner = windows[order], owner[order]
    new = np.ones(len(windows), bool)
    new[1:] = (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1])
    windows, owner = windows[new], owner[new]
    return windows, np.searchsorted(owner, np.arange(len(offsets)))
