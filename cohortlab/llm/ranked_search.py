"""The best documents for each of many short queries, ranked by weighted term counts.

Only terms that some query asks for matter, so each document is first reduced to them.
Every task lays its documents out as a tree: a document's terms, most widespread first,
are its path, and documents with the same first terms share it.  A node knows, for all
documents below it, the greatest count of each term and the smallest length factor, hence
the best score that any of them could reach.  A query walks the tree depth first, best
child first, and leaves out every branch that cannot beat the documents it has.

Queries are searched in blocks of bounded size; each block reads the documents once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.storage import Scratch
from cohortlab.llm.words import text_chunks, word_hashes
from cohortlab.sources.tables import read_table

TOP = 10
BLOCK_TERMS = 2_000_000
LEAF_DOCUMENTS = 64
TREE_TERMS = 2_000_000
# Terms beyond these share their bounds with others; the bounds stay valid.
BOUND_COLUMNS = 8_192
_SHARES = 64

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_OUTSIDE = np.ones(256, dtype=bool)
_OUTSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _row_terms(column: pa.Array) -> Iterator[np.ndarray]:
    """The term hashes of each text, with repeats."""
    for _, data, offsets in text_chunks(column):
        terms, bounds = word_hashes(data, offsets, _OUTSIDE)
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield terms[low:high]


def term_parts(counts, factors):
    """What an occurrence count adds to a score, per unit of the term's weight."""
    return 1_000_000_000 * counts // (1_000 * counts + 8 * factors)


def _column(ranks: np.ndarray) -> np.ndarray:
    """The bound column of each rank: its own for the most widespread terms, a shared one beyond."""
    half = BOUND_COLUMNS // 2
    return np.where(ranks < half, ranks, half + ranks % half)


class TermTree:
    """Documents of one batch as a tree of shared term paths, with bounds for every branch."""

    def __init__(self, ranks: np.ndarray, counts: np.ndarray, offsets: np.ndarray, factors: np.ndarray):
        """ranks and counts hold each document's terms, ascending by rank, from offsets[i] to offsets[i + 1]."""
        paths = ranks.astype(">u4").tobytes()
        order = sorted(range(len(factors)), key=lambda i: paths[4 * offsets[i]:4 * offsets[i + 1]])
        self.documents = np.array([i for i in order if offsets[i + 1] > offsets[i]], dtype=np.int64)
        sizes = np.diff(offsets)[self.documents]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(self.starts[-1]) + np.repeat(offsets[self.documents] - self.starts[:-1], sizes)
        self.ranks, counts = ranks[places], counts[places]
        self.parts = term_parts(counts, np.repeat(factors[self.documents], sizes))
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        if len(self.documents):
            self._grow()
            self._bound(counts, factors[self.documents])

    def _path(self, i: int) -> np.ndarray:
        return self.ranks[self.starts[i]:self.starts[i + 1]]

    def _grow(self) -> None:
        """Number the nodes, parents first; small neighbouring branches become one leaf."""
        waiting = [(0, len(self.documents), -1)]
        while waiting:
            low, high, parent = waiting.pop()
            node = len(self.ranges)
            self.ranges.append((low, high))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if high - low <= LEAF_DOCUMENTS:
                continue
            # In sorted order, what the first and the last path share, all share.
            first, last = self._path(low), self._path(high - 1)
            shared = min(len(first), len(last))
            differ = np.flatnonzero(first[:shared] != last[:shared])
            depth = int(differ[0]) if len(differ) else shared
            if depth == len(last):
                continue
            places = self.starts[low:high] + depth
            here = np.where(places < self.starts[low + 1:high + 1], self.ranks[np.minimum(places, len(self.ranks) - 1)], -1)
            cuts = [low, *(np.flatnonzero(np.diff(here)) + low + 1).tolist(), high]
            start = low
            for cut, following in zip(cuts[1:], [*cuts[2:], math.inf]):
                if following - start > LEAF_DOCUMENTS:
                    waiting.append((start, cut, node))
                    start = cut

    def _bound(self, counts: np.ndarray, factors: np.ndarray) -> None:
        columns = _column(self.ranks)
        most = np.zeros((len(self.ranges), int(columns.max()) + 1), dtype=np.int64)
        least = np.zeros(len(self.ranges), dtype=np.int64)
        for node in reversed(range(len(self.ranges))):
            low, high = self.ranges[node]
            least[node] = factors[low:high].min()
            if self.children[node]:
                most[node] = most[self.children[node]].max(axis=0)
            else:
                entries = slice(self.starts[low], self.starts[high])
                np.maximum.at(most[node], columns[entries], counts[entries])
        self.bounds = np.ascontiguousarray(term_parts(most, least[:, None]).T)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], keys: list[tuple],
               by_rank: np.ndarray) -> list[tuple]:
        """The TOP smallest of best and (-score, *keys[i]) over documents i with a score above 0.

        by_rank: zeros, one for each rank; left as found.
        """
        if not self.ranges:
            return best
        columns = _column(terms)
        known = columns < len(self.bounds)
        bounds = (self.bounds[columns[known]] * weights[known, None]).sum(axis=0)
        by_rank[terms] = weights
        limit = -best[-1][0] if len(best) == TOP else 1
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] < limit:
                continue
            if self.children[node]:
                waiting.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            low, high = self.ranges[node]
            entries = slice(self.starts[low], self.starts[high])
            scores = np.add.reduceat(by_rank[self.ranks[entries]] * self.parts[entries],
                                     self.starts[low:high] - self.starts[low])
            found = np.flatnonzero(scores >= limit)
            if len(found):
                best = heapq.nsmallest(TOP, best + [(-int(scores[i]), *keys[self.documents[low + i]]) for i in found])
                limit = -best[-1][0] if len(best) == TOP else 1
        by_rank[terms] = 0
        return best


@dataclass
class _Block:
    """Queries searched together: their ids, terms as ranks, and each term's weight."""

    ids: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray
    ranks: np.ndarray
    documents: int
    occurrences: int


def _reduce(documents: DataFrame, vocabulary) -> DataFrame:
    """(doc_id, n_terms, terms, counts): each text reduced to the broadcast vocabulary's places."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = vocabulary.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for hashes in _row_terms(batch.column(1)):
                places = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
                found, times = np.unique(places[listed[places] == hashes], return_counts=True)
                sizes.append(len(hashes))
                terms.append(found.astype("<u4").tobytes())
                counts.append(times.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(counts, pa.binary())], names=["doc_id", "n_terms", "terms", "counts"])

    rows = documents.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_terms", T.LongType()),
                           T.StructField("terms", T.BinaryType()), T.StructField("counts", T.BinaryType())])
    return rows.mapInArrow(reduce, schema)


def _holders(reduced: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "documents"])

    held = np.zeros(size, dtype=np.int64)
    rows = (reduced.select("terms").mapInArrow(count, "term bigint, documents bigint")
            .groupBy("term").agg(F.sum("documents").alias("documents")))
    for term, documents in rows.collect():
        held[term] = documents
    return held


def _search(reduced: DataFrame, shared, item_type: T.DataType) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for each query of the block."""
    def trees(batch: pa.RecordBatch, block: _Block) -> Iterator[tuple[TermTree, list[tuple]]]:
        terms, counts = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u4").astype(np.int64) for k in (2, 3))
        offsets = np.cumsum([0, *(len(t.as_buffer()) // 4 for t in batch.column(2))])
        ranks = block.ranks[terms]
        by_document = np.lexsort([ranks, np.repeat(np.arange(batch.num_rows), np.diff(offsets))])
        ranks, counts = ranks[by_document], counts[by_document]
        factors = np.array([10 + 90 * n * block.documents // max(1, block.occurrences)
                            for n in batch.column(1).to_pylist()], dtype=np.int64)
        keys = [(i is not None, i) for i in batch.column(0).to_pylist()]
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + TREE_TERMS, side="right")) - 1)
            part = slice(offsets[low], offsets[high])
            yield TermTree(ranks[part], counts[part], offsets[low:high + 1] - offsets[low], factors[low:high]), keys[low:high]
            low = high

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        best: list[list[tuple]] = [[] for _ in block.terms]
        by_rank = np.zeros(len(block.weights), dtype=np.int64)
        for batch in batches:
            for tree, keys in trees(batch, block):
                for q, terms in enumerate(block.terms):
                    best[q] = tree.search(terms, block.weights[terms], best[q], keys, by_rank)
        rows = [(q, key, -score) for q, found in enumerate(best) for score, _, key in found]
        yield pa.RecordBatch.from_arrays(
            [block.ids.take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], key_type),
             pa.array([r[2] for r in rows], pa.int64())], names=["item_id", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type
    key_type = to_arrow_type(reduced.schema["doc_id"].dataType)
    return reduced.mapInArrow(search, T.StructType([
        T.StructField("item_id", item_type), T.StructField("doc_id", reduced.schema["doc_id"].dataType),
        T.StructField("score", T.LongType())]))


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): the distinct term hashes of each query text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([np.unique(t).tobytes() for t in _row_terms(batch.column(1))], pa.binary())],
                names=["item_id", "terms"])

    rows = items.select("item_id", "text")
    return rows.mapInArrow(split, T.StructType([rows.schema["item_id"], T.StructField("terms", T.BinaryType())]))


def search_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the TOP best documents for each item's text.

    A term's weight falls with the number of documents that hold it, and its occurrences
    count for less in longer texts; scores are whole numbers.  Equal scores go by
    ascending doc_id, nulls first.  Documents that share no term with an item are not
    listed, so items without text have no rows.  Rows with one item_id are one item; each
    repeated document row is ranked; empty tables give no rows; other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "ranked-search")
    queries = scratch.store(_item_terms(items), "items")
    total = queries.agg(F.sum(F.octet_length("terms") / 8)).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_TERMS))
    found = None
    for number in range(blocks):
        # About BLOCK_TERMS hashes.
        rows = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        by_item: dict = {}
        for item, terms in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            by_item.setdefault(item, []).append(np.frombuffer(terms, "<u8"))
        wanted = [np.unique(np.concatenate(terms)) for terms in by_item.values()]
        vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *wanted]))
        reduced = scratch.store(_reduce(documents, spark.sparkContext.broadcast(vocabulary)), f"documents-{number}")
        n, occurrences = reduced.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holders = _holders(reduced, len(vocabulary))
        order = np.argsort(-holders, kind="stable")
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = np.arange(len(order))
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holders[order]])
        block = _Block(pa.array(list(by_item), rows.schema.field(0).type),
                       [ranks[np.searchsorted(vocabulary, terms)] for terms in wanted],
                       weights, ranks, n, occurrences)
        best = scratch.store(_search(reduced, spark.sparkContext.broadcast(block), items.schema["item_id"].dataType),
                             f"found-{number}")
        scratch.remove(f"documents-{number}")
        found = best if found is None else found.union(best)
    # Tasks may be many: their lists are cut in shares before an item's meet in one place.
    found = found.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)))
    for keys in (["item_id", "share"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
