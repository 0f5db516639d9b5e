"""Hashes of words and of word windows, for whole Arrow columns at once.

Words are runs of characters other than ASCII white space. Their hashes are
polynomials over the UTF-8 bytes, taken from running sums, so no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at once, and rows handed on together; they bound a task's memory.
CHUNK, SLICE = 1 << 20, 1 << 22
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes so that all their bits can be used."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]  # A-Z count as a-z
_GAP = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about ``size`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(int(start), int(end - start))


def hash_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of words of each text
    (NULL: 0). ``fold_case``: A-Z count as a-z."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
    edges -= edges[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    word = ~_GAP[data]
    # Between two bytes lies a word's edge if either is a gap or a text ends there.
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~word[1:] | ~word[:-1]
    edge[edges] = True
    starts, ends = np.flatnonzero(word & edge[:-1]), np.flatnonzero(word & edge[1:]) + 1
    counts = np.diff(np.searchsorted(starts, edges))
    table, out = _FOLDED if fold_case else _EXACT, np.empty(len(starts), np.uint64)
    groups = np.unique(np.searchsorted(starts, np.arange(0, len(data) + CHUNK, CHUNK)))
    longest = max((int(ends[b - 1] - starts[a]) for a, b in zip(groups[:-1], groups[1:], strict=True)), default=1)
    up, down = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    for a, b in zip(groups[:-1], groups[1:], strict=True):
        first = starts[a]
        sums = np.zeros(ends[b - 1] - first + 1, np.uint64)
        np.cumsum(table[data[first : ends[b - 1]]] * up[: len(sums) - 1], out=sums[1:])
        out[a:b] = (sums[ends[a:b] - first] - sums[starts[a:b] - first]) * down[starts[a:b] - first]
    return mix(out), counts


def hash_windows(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``size`` consecutive words within one text: its hash, the
    text's number and the window's first word in it."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _STEP
        out += words[k : k + n]
    text = np.repeat(np.arange(len(counts)), counts)[:n]
    place = np.arange(n) - (np.cumsum(counts) - counts)[text]
    inside = place + size <= counts[text]
    return mix(out[inside]), text[inside], place[inside]
