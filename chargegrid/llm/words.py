"""Word and shingle hashes of whole batches of texts, computed with numpy.

A word is a longest run of characters other than the six ASCII white-space
characters.  Hashes depend on a word's bytes alone, so every task of every
job gives a word the same 64-bit value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[list(SPACES)] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_ANY = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base modulo 2**64, and their inverses."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES)
        both = []
        for base in (int(_BASE), pow(int(_BASE), -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        _POWERS[:] = both
    return _POWERS[0][:n], _POWERS[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the index of each text's first word.

    The second array has one more entry than there are texts.  With ``lower``
    the letters A-Z count as a-z.
    """
    data, starts = text_bytes(texts)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    first, total = 0, 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + CHUNK_BYTES, "right")) - 1)
        found, at = _chunk_words(data[starts[first] : starts[last]], starts[first : last + 1] - starts[first], lower)
        hashes.append(found)
        counts.append(at[1:] + total)
        total += len(found)
        first = last
    return np.concatenate(hashes), np.concatenate(counts)


def _chunk_words(data: np.ndarray, starts: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    space = _IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = ~space[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    up, down = _powers(len(data))
    sums = np.add.reduceat((_BYTE_LOWER if lower else _BYTE)[data] * up, at)
    return mix(sums * down[at]), np.searchsorted(at, starts)


def part_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the parts of a byte string that start at the given places, white space included."""
    up, down = _powers(len(data))
    return mix(np.add.reduceat(_ANY[data] * up, at) * down[at]) if len(at) else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by joining runs of doubling length."""
    done, value = 0, np.zeros(len(words), np.uint64)
    part, size = words, 1
    while size <= length:
        if length & size:
            n = len(part) - done
            value = value[:n] * np.uint64(pow(int(_BASE), size, 2**64)) + part[done : done + n] if n > 0 else part[:0]
            done += size
        n = len(part) - size
        if n <= 0 and size * 2 <= length:
            return part[:0]
        part = part[:n] * np.uint64(pow(int(_BASE), size, 2**64)) + part[size:] if n > 0 else part[:0]
        size *= 2
    return mix(value[: max(0, len(words) - length + 1)])


def keyed_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """Cut a partition that is sorted by ``key`` into one table for each key value."""
    value, parts = None, []
    for batch in batches:
        keys = batch.column(key)
        if not len(keys):
            continue
        marks = keys.to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(marks[1:] != marks[:-1]) + 1).tolist(), len(marks)]
        for a, b in zip(cuts, cuts[1:]):
            if parts and marks[a] != value:
                yield value, pa.Table.from_batches(parts)
                parts = []
            value = marks[a]
            parts.append(batch.slice(a, b - a))
    if parts:
        yield value, pa.Table.from_batches(parts)
