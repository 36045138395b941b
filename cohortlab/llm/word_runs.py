"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period that fits into it twice or more and
that no neighbouring word continues.  Short periods are read off directly: the text is
compared with itself moved by that many words.  For the rest, every completed block of
2, 4, 8, ... words (cut at multiples of its length) has a catcher.  As words are
appended, the catcher compares the latest words with its block; when they match, the
distance between both is the period of a possible square, which is then followed in both
directions until it breaks.  A square inside a known run is part of that run, so squares
merge into runs and text that only repeats itself costs no more than other text.

The comparisons of different words do not depend on each other, so NumPy makes them for
many appended words and many texts at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import mix

MIN_WORDS = 12
DIRECT_PERIODS = 7
CHUNK_WORDS = 1 << 18

# Two primes below 2^31: products of two remainders fit into 64 bits.
_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_103_515_245, 69_069_069)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo a prime."""
    known = np.ones(1, dtype=np.uint64)
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime)])
    return known[:n]


class _Spans:
    """Compares stretches of one sequence by two independent sums, in constant time each."""

    def __init__(self, codes: np.ndarray):
        self._sums, self._back = [], []
        mixed = mix(codes.astype(np.uint64) + np.uint64(1))
        for base, prime in zip(_BASES, _PRIMES):
            p = np.uint64(prime)
            total = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(mixed % p * _powers(base, prime, len(codes)) % p, out=total[1:])
            self._sums.append(total % p)
            self._back.append(_powers(pow(base, -1, prime), prime, len(codes) + 1))

    def of(self, start, length) -> np.ndarray:
        """A value above zero for each stretch; equal stretches have equal values."""
        both = []
        for total, back, prime in zip(self._sums, self._back, _PRIMES):
            p = np.uint64(prime)
            both.append((total[start + length] + p - total[start]) % p * back[start] % p)
        return (both[0] << np.uint64(31)) + both[1] + np.uint64(1 << 62)

    def windows(self, size: int) -> np.ndarray:
        """The value of every stretch of this size."""
        n = len(self._sums[0]) - size
        both = []
        for total, back, prime in zip(self._sums, self._back, _PRIMES):
            p = np.uint64(prime)
            both.append((total[size:] + p - total[:n]) % p * back[:n] % p)
        return (both[0] << np.uint64(31)) + both[1] + np.uint64(1 << 62)

    def common(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from left and right on, going forward (1) or back (-1)."""
        n = len(self._sums[0]) - 1
        room = n - right if step > 0 else left
        found = np.zeros(len(left), dtype=np.int64)
        size = 1 << max(0, int(room.max(initial=0)).bit_length() - 1)
        while size:
            able = np.flatnonzero(found + size <= room)
            a, b = ((x[able] + found[able] if step > 0 else x[able] - found[able] - size) for x in (left, right))
            same = self.of(a, size) == self.of(b, size)
            found[able[same]] += size
            size >>= 1
        return found


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True with at least this length."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    keep = ends - starts >= least
    return starts[keep], ends[keep]


class _Runs:
    """Runs found so far, and for each word the known run that reaches furthest."""

    def __init__(self, n: int):
        self.rows: list[np.ndarray] = []
        self.until = np.zeros(n, dtype=np.int64)
        self.period = np.ones(n, dtype=np.int64)

    def add(self, starts: np.ndarray, ends: np.ndarray, period) -> None:
        rows = np.unique(np.stack([starts, ends, np.broadcast_to(period, starts.shape)], axis=1), axis=0)
        # A run is found once more with each multiple of its period; the smallest comes first.
        first = np.ones(len(rows), dtype=bool)
        first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        for start, end, p in rows[first]:
            if self.until[start] >= end and p % self.period[start] == 0:
                continue
            self.rows.append(np.array([start, end, p]))
            further = self.until[start:end] < end
            self.until[start:end][further] = end
            self.period[start:end][further] = p

    def covers(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        return (self.until[start] >= end) & (period % self.period[start] == 0)


def find_runs(codes: np.ndarray, longest: int | None = None) -> np.ndarray:
    """(start, end, period) of every run of MIN_WORDS words or more, by start, then period.

    codes: one integer per word, equal for equal words.  longest: no run is longer than this.
    """
    n = len(codes)
    longest = n if longest is None else longest
    runs = _Runs(n)
    for period in range(1, min(DIRECT_PERIODS, n - 1) + 1):
        starts, ends = _stretches(codes[:-period] == codes[period:], max(MIN_WORDS, 2 * period) - period)
        runs.add(starts, ends + period, period)
    spans = _Spans(codes) if longest > 2 * DIRECT_PERIODS else None
    size = (DIRECT_PERIODS + 1) // 2
    while 4 * size <= longest:
        for block, distance in _caught(spans.windows(size), size):
            new = ~runs.covers(block, block + distance + size, distance)
            block, distance = block[new], distance[new]
            start = block - spans.common(block, block + distance, -1)
            end = block + distance + spans.common(block, block + distance, 1)
            square = end - start >= 2 * distance
            runs.add(start[square], end[square], distance[square])
        size *= 2
    if not runs.rows:
        return np.zeros((0, 3), dtype=np.int64)
    found = np.array(runs.rows)
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def _caught(windows: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(block start, distance) wherever a block of this size comes again 2 to 4 sizes later."""
    blocks = windows[::size]
    later = np.concatenate([windows, np.zeros(4 * size, dtype=np.uint64)])
    rows = max(1, CHUNK_WORDS // size)
    for low in range(0, len(blocks), rows):
        high = min(len(blocks), low + rows)
        view = np.lib.stride_tricks.sliding_window_view(
            later[(low + 2) * size:(high + 3) * size], 2 * size)[::size][:high - low]
        same = view == blocks[low:high, None]
        # The next block at the same distance continues the same square.
        same[1:] &= ~same[:-1]
        block, distance = np.nonzero(same)
        if len(block):
            yield (block + low) * size, distance + 2 * size


def _batch_runs(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of each text; the texts are laid out in one sequence, a unique mark after each."""
    numbers = defaultdict(count().__next__)
    ends = np.cumsum([len(words) + 1 for words in texts])
    codes = np.empty(int(ends[-1]), dtype=np.int64)
    codes[ends - 1] = -np.arange(1, len(texts) + 1)
    for end, words in zip(ends, texts):
        codes[end - 1 - len(words):end - 1] = list(map(numbers.__getitem__, words))
    found = find_runs(codes, max(map(len, texts)))
    bounds = np.searchsorted(found[:, 0], np.concatenate([[0], ends]))
    for end, words, low, high in zip(ends, texts, bounds[:-1], bounds[1:]):
        yield found[low:high] - np.array([end - 1 - len(words)] * 2 + [0])


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def find_word_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row's whole text.

    runs: (start, length, period) in words, by start, then period.  collapsed: the text
    with one space between words and only the first period of each run.  A null or empty
    text has no words, no runs and an empty collapsed text.  Repeated rows and null ids
    stay; doc_id may have any type; other columns are ignored; no rows give no rows.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def chunks(column: pa.Array) -> Iterator[list[list[bytes]]]:
        held, size = [], 0
        for text in column:
            held.append((text.as_py() or "").encode().split())
            size += len(held[-1])
            if size >= CHUNK_WORDS:
                yield held
                held, size = [], 0
        if held:
            yield held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1)):
                found = list(_batch_runs(texts))
                flat = np.concatenate(found)
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                    [pa.array(flat[:, 0]), pa.array(flat[:, 1] - flat[:, 0]), pa.array(flat[:, 2])], fields=list(run)))
                collapsed = [_collapse(*pair).decode() for pair in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array([len(t) for t in texts], pa.int64()), runs,
                     pa.array(collapsed, pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])
                done += len(texts)

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, n_words bigint, "
                                   "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def digest_runs(found: DataFrame) -> DataFrame:
    """One flat row per document: its longest run, and checksums of all runs and of the collapsed text."""
    # Greatest length first, then smallest start and period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
