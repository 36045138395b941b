"""Words, shingles and hashes of Arrow text columns, computed on whole buffers.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, with A-Z
lower-cased; other letters keep their case.  Hashes are 64-bit and depend on the
bytes alone, so every process on every machine gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Each byte takes some dozens of bytes of work arrays while its chunk is hashed.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span codes[start:end]; equal spans hash alike wherever they lie."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), dtype=np.uint64, out=total[1:])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    back = _power(_BASE_INVERSE, int(starts.max()) + 1)
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of runs of rows of about size bytes; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(len(column), max(row + 1, end))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most rows, so that Python objects made of them stay few at a time."""
    for batch in batches:
        for row in range(0, batch.num_rows, rows):
            yield batch.slice(row, rows)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds): the byte span of each word, and where each row's words begin.

    outside: for each byte value, whether it lies between words.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~outside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = offsets[:-1][inside[offsets[:-1]]]
    first[cut] = True
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    inner = cut[cut > 0]
    last[inner[inside[inner - 1]] - 1] = True
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashed_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, hashes): the byte span and the hash of each word."""
    starts, ends, _ = word_spans(data, offsets)
    return starts, ends, span_hashes(_BYTE_CODES[_LOWER[data]], starts, ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): a hash for every word, and where each row's words begin."""
    starts, ends, bounds = word_spans(data, offsets, outside)
    return span_hashes(_BYTE_CODES[_LOWER[data]], starts, ends), bounds


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of size words; shorter input is one shingle, no words none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, len(words))):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return mix(out + np.uint64(min(size, len(words))))
