"""Document fingerprints of improbable byte windows in chained Bloom filters.

A byte's information is its surprise after the byte before it, under the byte pairs of
the whole corpus; a window's rarity is the entropy that it sums up.  The rarest window
of each neighbourhood is a feature, so an edit moves only the features near it.  The
features go into Bloom filters of fixed size, a new one when the last is full, and two
chains are compared by how far their set bits overlap beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.words import mix, small_batches, span_hashes, text_chunks

WINDOW = 32
REACH = 24
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5

_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_surprise(documents: DataFrame) -> np.ndarray:
    """Bits of surprise of each byte after each other byte, over all texts (256 x 256)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                pairs = data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]
                # Neighbouring texts lie side by side; their meeting bytes are no pair.
                inside = np.ones(len(data) + 1, dtype=bool)
                inside[offsets] = False
                total += np.bincount(pairs[inside[1:len(data)]], minlength=1 << 16)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << 16)), pa.array(total)], names=["pair", "n"])

    counts = np.zeros(1 << 16)
    for pair, n in (documents.select("text").mapInArrow(count, "pair bigint, n bigint")
                    .groupBy("pair").agg(F.sum("n")).collect()):
        counts[pair] = n
    counts = counts.reshape(256, 256) + 1 / 256
    return -np.log2(counts / counts.sum(axis=1, keepdims=True))


def _largest_around(values: np.ndarray, reach: int) -> np.ndarray:
    """Maximum of each value and its neighbours up to reach on both sides."""
    size = 2 * reach + 1
    padded = np.full(-(-(len(values) + 2 * reach) // size) * size, -np.inf)
    padded[reach:reach + len(values)] = values
    blocks = padded.reshape(-1, size)
    forward = np.maximum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.maximum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.maximum(backward[:len(values)], forward[size - 1:size - 1 + len(values)])


def features(text: bytes, surprise: np.ndarray) -> np.ndarray:
    """Hashes of the rarest windows, in text order; a shorter text is one window."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= WINDOW:
        starts, ends = np.zeros(min(1, len(data)), dtype=np.int64), np.full(min(1, len(data)), len(data))
    else:
        # Whole units, so that equal windows tie exactly wherever they lie.
        bits = np.rint(surprise[data[:-1], data[1:]] * 1024).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(bits)])
        rarity = total[WINDOW - 1:] - total[:-(WINDOW - 1)]
        starts = np.flatnonzero(rarity == _largest_around(rarity, REACH))
        ends = starts + WINDOW
    return span_hashes(_CODES[data], starts, ends)


def fingerprint(text: str | None, surprise: np.ndarray) -> np.ndarray:
    """The chained filters of a text, one row of bytes each; an empty text has none."""
    found = features((text or "").encode("utf-8", "surrogatepass"), surprise)
    if not len(found):
        return np.zeros((0, FILTER_BITS // 8), dtype=np.uint8)
    found = found[np.sort(np.unique(found, return_index=True)[1])]
    chain = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
    row = np.arange(len(found)) // FILTER_FEATURES
    for k in range(HASHES):
        chain[row, (found >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return np.packbits(chain, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shorter chain's bits that the other has beyond chance, from 0 to 1.

    Each filter counts with its best partner.  Two empty chains are alike (1), an
    empty one and another are not (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    other = np.unpackbits(b, axis=1).astype(np.float32)
    size_b = other.sum(axis=1)
    shared = weight = 0.0
    for row in a:
        own = np.unpackbits(row).astype(np.float32)
        size = own.sum()
        # Overlap that unrelated filters reach, even the best of several.
        chance = size * size_b / FILTER_BITS
        chance += 2 * np.sqrt(chance)
        most = np.minimum(size, size_b)
        best = ((other @ own - chance) / np.maximum(most - chance, 1)).max()
        shared += size * min(1.0, max(0.0, float(best)))
        weight += size
    return float(shared / weight)


def as_text(chain: np.ndarray) -> str:
    """Base64 of a chain's filters."""
    return base64.b64encode(chain.tobytes()).decode()


def compare_fingerprints(rows: DataFrame, others: Sequence[str], surprise: np.ndarray) -> DataFrame:
    """Fingerprint the column text and other text columns, and compare it with each of them.

    Adds fingerprint and, for every other column c, c_fingerprint and near_c (0 to 1).  Null
    texts count as empty.  Each row is compared for itself, so repeated rows give repeated
    results; the texts are left out, and so are columns that have the new names.
    """
    added = ["fingerprint", *(f"{c}_fingerprint" for c in others), *(f"near_{c}" for c in others)]
    kept = [c for c in rows.columns if c not in ("text", *others, *added)]
    shared = rows.sparkSession.sparkContext.broadcast(surprise)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            chains = [[fingerprint(t.as_py(), shared.value) for t in batch.column(c)] for c in ("text", *others)]
            near = [[likeness(a, b) for a, b in zip(chains[0], other)] for other in chains[1:]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array([as_text(x) for x in c], pa.string()) for c in chains),
                 *(pa.array(n, pa.float64()) for n in near)], names=[*kept, *added])

    kinds = [T.StringType()] * (1 + len(others)) + [T.DoubleType()] * len(others)
    return rows.mapInArrow(compare, T.StructType(
        [*(rows.schema[c] for c in kept), *(T.StructField(n, k) for n, k in zip(added, kinds))]))
