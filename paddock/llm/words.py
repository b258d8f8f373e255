"""Word and n-gram hashes of whole text columns, computed a block of texts at a time.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z
count as a-z. All hashes are 64 bits wide and stable between runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to n."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n, BLOCK_BYTES) + 1
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into blocks of whole texts: first row, bytes, text offsets in them.

    A text longer than ``block_bytes`` makes a block of its own; null counts as empty.
    """
    column = pc.fill_null(column, "") if column.null_count else column
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offset_buffer, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and per text the index of its first word (one more at the end)."""
    inside = ~_SPACE[data]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[filled] = inside[filled]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    before = filled[filled > 0] - 1
    closes[before] = inside[before]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, letter case aside."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words, across text ends too; callers leave those out."""
    count = max(len(words) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's distinct ``n``-word shingles, sorted by hash.

    A text of fewer words has its whole word sequence as one shingle, a text without words none.
    """
    for row, data, offsets in text_blocks(column):
        starts, ends, firsts = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        grams = ngram_hashes(words, n)
        for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
            if b - a >= n:
                yield row + i, np.unique(grams[a : b - n + 1])
            else:
                yield row + i, ngram_hashes(words[a:b], b - a) if b > a else grams[:0]
