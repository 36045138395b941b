"""Benchmark items that leak into a corpus.

Every window of a document that is as long as an item gets a SimHash of its words; a
document somewhat shorter than the item is one window as a whole.  A multi-index finds
the items whose SimHash is near: if two 64-bit values differ in at most 15 bits, one of
their four 16-bit blocks differs in at most 3, so looking up all values that near in
each block misses none.  The weighted Jaccard similarity of the five-word shingles, each
counted as often as it occurs, then decides.  A window without a single shingle of any
item cannot pass that test and is not hashed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from cohortlab.llm.words import SHINGLE_WORDS, shingle_hashes, text_chunks, word_hashes
from cohortlab.sources.tables import read_table

SIMILARITY = 0.75
RADIUS = 15
BLOCKS = 4
# Items of one pass over the corpus; their index takes about 40 KB each.
ITEMS_PER_PASS = 2_000

_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                  for bits in combinations(range(16), n)], dtype=np.uint64)


def simhashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of each window of length words: a bit is set when most words have it."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.zeros((len(words) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    votes = total[starts + length] - total[starts]
    return np.packbits(2 * votes > length, axis=1, bitorder="little").view("<u8").reshape(-1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two shingle lists, each shingle weighted by its count."""
    both, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(where[:len(a)], minlength=len(both))
    in_b = np.bincount(where[len(a):], minlength=len(both))
    return float(np.minimum(in_a, in_b).sum() / max(1, np.maximum(in_a, in_b).sum()))


class ItemIndex:
    """Items by the near values of their SimHash blocks, one table for each item length."""

    def __init__(self, item_ids: list, texts: list[str]):
        self.item_ids = item_ids
        self.shingles: list[np.ndarray] = []
        self.short: dict[bytes, list[int]] = defaultdict(list)
        by_length: dict[int, list[tuple[int, np.uint64]]] = defaultdict(list)
        for number, text in enumerate(texts):
            words, _ = word_hashes(*next(text_chunks(pa.array([text])))[1:])
            self.shingles.append(shingle_hashes(words))
            if 0 < len(words) < SHINGLE_WORDS:
                self.short[words.tobytes()].append(number)
            elif len(words):
                by_length[len(words)].append((number, simhashes(words, np.zeros(1, np.int64), len(words))[0]))
        self.tables = {length: self._table(items) for length, items in by_length.items()}
        long = [s for s in self.shingles if len(s)]
        self.known = np.unique(np.concatenate(long)) if long else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.known >> np.uint64(44)] = True

    @staticmethod
    def _table(items: list[tuple[int, np.uint64]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        numbers, hashes = np.array([n for n, _ in items]), np.array([h for _, h in items], dtype=np.uint64)
        keys = np.concatenate([((np.uint64(b) << np.uint64(16)) | ((hashes >> np.uint64(16 * b)) & np.uint64(0xFFFF)
                                                                   )[:, None] ^ _NEAR).reshape(-1)
                               for b in range(BLOCKS)])
        owner = np.tile(np.repeat(np.arange(len(items)), len(_NEAR)), BLOCKS)
        order = np.argsort(keys, kind="stable")
        return keys[order], owner[order], numbers, hashes

    def near(self, length: int, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item number) of all SimHashes within the radius."""
        keys, owner, numbers, hashes = self.tables[length]
        found = []
        for b in range(BLOCKS):
            wanted = (np.uint64(b) << np.uint64(16)) | ((windows >> np.uint64(16 * b)) & np.uint64(0xFFFF))
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
            window = np.repeat(np.arange(len(windows)), high - low)
            at = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[window]
            item = owner[at]
            near = np.bitwise_count(windows[window] ^ hashes[item]) <= RADIUS
            found.append(window[near] * len(numbers) + item[near])
        for pair in np.unique(np.concatenate(found)).tolist():
            yield pair // len(numbers), int(numbers[pair % len(numbers)])

    def leaks(self, words: np.ndarray, shingles: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Best (similarity, start, length) in words of each item found around the hits."""
        best: dict[int, tuple[float, int, int]] = {}
        for item_length in self.tables:
            length, reach = min(item_length, len(words)), min(item_length, len(words)) - SHINGLE_WORDS
            # A shorter document shares all of its shingles with the item at most.
            if reach + 1 < SIMILARITY * (item_length - SHINGLE_WORDS + 1):
                continue
            # Windows that hold at least one hit.
            covered = np.zeros(len(words) + 2, dtype=np.int32)
            np.add.at(covered, np.maximum(0, hits - reach), 1)
            np.add.at(covered, hits + 1, -1)
            starts = np.flatnonzero(np.cumsum(covered)[:len(words) - length + 1] > 0)
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1) if len(starts) else []:
                base = group[0]
                hashes = simhashes(words[base:group[-1] + length], group - base, length)
                for window, item in self.near(item_length, hashes):
                    start = int(group[window])
                    alike = weighted_similarity(shingles[start:start + reach + 1], self.shingles[item])
                    if alike >= SIMILARITY and alike > best.get(item, (0.0,))[0]:
                        best[item] = (alike, start, length)
        return best


def _find(documents: DataFrame, item_type, index: ItemIndex) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)
    item_arrow = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for first, data, offsets in text_chunks(batch.column("text")):
                words, bounds = word_hashes(data, offsets)
                shingles = shingle_hashes(words) if len(words) >= SHINGLE_WORDS else words[:0]
                hits = np.flatnonzero(index.maybe[shingles >> np.uint64(44)])
                hits = hits[np.isin(shingles[hits], index.known)]
                document = np.searchsorted(bounds, hits, side="right") - 1
                inside = hits + SHINGLE_WORDS <= bounds[document + 1]
                hits, document = hits[inside], document[inside]
                for row in np.unique(document).tolist():
                    low, high = bounds[row], bounds[row + 1]
                    found = index.leaks(words[low:high], shingles[low:high], hits[document == row] - low)
                    rows += [(first + row, index.item_ids[i], *f) for i, f in found.items()]
                if index.short:
                    for row in np.flatnonzero(np.diff(bounds) < SHINGLE_WORDS).tolist():
                        own = words[bounds[row]:bounds[row + 1]]
                        rows += [(first + row, index.item_ids[i], 1.0, 0, len(own))
                                 for i in index.short.get(own.tobytes(), [])]
            row, item, alike, start, length = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, item_arrow),
                 pa.array(alike, pa.float64()), pa.array(start, pa.int64()), pa.array(length, pa.int64())],
                names=["doc_id", "item_id", "similarity", "start_word", "n_words"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {doc_type}, item_id {item_type.simpleString()}, similarity double, start_word bigint, "
                "n_words bigint")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words) of every item found in a document.

    An item counts once for each row of documents, where it is most alike.  Items of
    fewer than five words leak only into documents of exactly these words.  Null or
    empty texts hold and match nothing; repeated rows are reported each for itself; a
    null doc_id stays null; other columns are ignored; an empty table gives no rows.
    A large benchmark is searched for in several passes.
    """
    item_type = benchmark.schema["item_id"].dataType
    passes, ids, texts = [], [], []
    for item_id, text in benchmark.select("item_id", "text").filter("text IS NOT NULL").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        if len(ids) == ITEMS_PER_PASS:
            passes.append(_find(documents, item_type, ItemIndex(ids, texts)))
            ids, texts = [], []
    if ids or not passes:
        passes.append(_find(documents, item_type, ItemIndex(ids or [None], texts or [""])))
    return reduce(DataFrame.unionAll, passes)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark item in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
