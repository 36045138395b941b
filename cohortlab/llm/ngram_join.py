"""Groups of documents that share most of their word n-grams, without missing a pair.

Documents with one set of shingles form a class, and classes are compared instead of
documents.  A link needs three quarters of a set's shingles to be shared, which rules
out most classes by counting shared shingles among the smallest hashes of each set.
The rest is dealt to blocks of bounded size; each class visits the blocks that hold one
of its rarest shingles.  There a T-occurrence search finds the sets that it overlaps
enough: the short inverted lists of its shingles are merged and counted, and the few
candidates left are compared with it whole, or looked up in the long lists when there are
more candidates than such lists (DivideSkip).  A block returns
one link per class at most, so large groups of near copies do not multiply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.storage import Scratch
from cohortlab.llm.words import mix, shingle_hashes, small_batches, text_chunks, word_hashes
from cohortlab.sources.tables import read_table

# Similarity in percent, so that the limit is exact.
PERCENT = 75
BLOCK_SHINGLES = 1_000_000
# Bits that tell shingles and classes apart where a mix-up costs only work; fewer bits shuffle less.
SHORT = (1 << 48) - 1


def needed(size):
    """Shingles of a set of this size that any linked set must share."""
    return -(-PERCENT * size // 100)


def prefix_size(size):
    """How many shingles of a set, in any order common to all, cannot all be unshared."""
    return size - needed(size) + 1


def _spare(size):
    return size // 10


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_chunks(column):
        words, bounds = word_hashes(data, offsets)
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingle_hashes(words[low:high]))


def _digest(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles), initial=np.uint64(0))])
    return int(mix(both[:1] + mix(both[1:] + np.uint64(len(shingles)))).view(np.int64)[0])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _digest(s)) for s in shingle_sets(batch.column("text"))]
        sizes, digests = zip(*sets) if sets else [[]] * 2
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                          pa.array(digests, pa.int64())], names=["doc_id", "n", "class"])


def _firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each set, some more than could all be unshared."""
    for batch in small_batches(batches):
        sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
        found = [s[:prefix_size(len(s)) + _spare(len(s))] for s in sets]
        classes = np.repeat(np.array([_digest(s) for s in sets], dtype=np.int64), [len(s) for s in found])
        shingles = np.concatenate(found) if found else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(classes & SHORT), pa.array(shingles.view(np.int64) & SHORT)],
                                         names=["short", "shingle"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [pa.array([_digest(s) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["class", "shingles"])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return np.count_nonzero(b[at] == a)


class _Block:
    """Inverted lists of the sets of one block, each sorted, and the links found in it."""

    def __init__(self, classes: list[int], sets: list[np.ndarray]):
        self.classes, self.sets = classes, sets
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owners = owner[order]
        self.keys, first = np.unique(shingles[order], return_index=True)
        self.ends = np.append(first[1:], len(shingles))
        self.starts = first
        self.parent = list(range(len(sets)))
        self.place = {c: i for i, c in enumerate(classes)}

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def overlapping(self, query: np.ndarray) -> np.ndarray:
        """Sets that share enough shingles with the query (T-occurrence search)."""
        at = np.searchsorted(self.keys, query)
        at[at == len(self.keys)] = 0
        lists = at[self.keys[at] == query]
        threshold = needed(len(query))
        if len(lists) < threshold:
            return lists[:0]
        sizes = self.ends[lists] - self.starts[lists]
        lists = lists[np.argsort(sizes, kind="stable")]
        probed = min(threshold - 1, int(threshold / (0.01 * np.log2(sizes.max() + 1) + 1)))
        short, long = lists[:len(lists) - probed], lists[len(lists) - probed:]
        merged = np.concatenate([self.owners[self.starts[k]:self.ends[k]] for k in short])
        counts = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero(counts >= threshold - probed)
        overlap = counts[found]
        if len(found) <= len(long):
            overlap = np.array([_common(query, self.sets[i]) for i in found.tolist()], dtype=np.int64)
            long = long[:0]
        for done, k in enumerate(long):
            members = self.owners[self.starts[k]:self.ends[k]]
            place = np.searchsorted(members, found)
            place[place == len(members)] = 0
            overlap += members[place] == found
            if done % 16 == 15:
                alive = overlap + len(long) - done - 1 >= threshold
                found, overlap = found[alive], overlap[alive]
                if not len(found):
                    return found
        union = len(query) + self.sizes[found] - overlap
        return found[100 * overlap >= PERCENT * union]

    def join(self, name: int, query: np.ndarray) -> tuple[int, int] | None:
        """Put all sets linked to the query in one group; the link to it if the query is from elsewhere."""
        found = self.overlapping(query)
        own = self.place.get(name)
        if own is not None:
            found = np.append(found, own)
        if not len(found):
            return None
        low = min(map(self.root, found.tolist()))
        for i in found.tolist():
            self.parent[self.root(i)] = low
        return None if own is not None else (name, self.classes[low])

    def links(self) -> list[tuple[int, int]]:
        return [(c, self.classes[self.root(i)]) for i, c in enumerate(self.classes) if self.root(i) != i]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by block, the sets of the block before the visiting ones."""
    def visits():
        for batch in batches:
            yield from zip(batch.column("block").to_pylist(), batch.column("visitor").to_pylist(),
                           batch.column("class").to_pylist(),
                           (s.values.to_numpy().view(np.uint64) for s in batch.column("shingles")))

    def out(links):
        a, b = zip(*links) if links else [[]] * 2
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    current, classes, sets, block, links = None, [], [], None, []

    def index():
        made = _Block(classes, sets)
        for name, members in zip(classes, sets):
            made.join(name, members)
        return made

    for number, visitor, name, shingles in visits():
        if number != current:
            if classes:
                yield out(links + (block or index()).links())
            current, classes, sets, block, links = number, [], [], None, []
        if not visitor:
            classes.append(name)
            sets.append(shingles)
            continue
        if classes:
            block = block or index()
            links.append(block.join(name, shingles))
            links = links if links[-1] else links[:-1]
    if classes:
        yield out(links + (block or index()).links())


def _links(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (a, b) that join all classes which overlap enough, directly or through others."""
    spark = sets.sparkSession
    members = sets.select("class", F.explode("shingles").alias("shingle"))
    shared = members.groupBy("shingle").count().filter("count > 1")
    # Rarest first; a shingle that no other set has leads to none.
    ranked = (members.join(shared, "shingle").groupBy("class")
              .agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("found")))
    alone = F.col("n") - F.size("found")
    left = (F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - alone).cast("int")
    # Near copies mostly agree in their smallest hash; crowded buckets are split at random.
    total = sets.agg(F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()[0]
    bucket = F.pmod(F.xxhash64(F.array_min("shingles")), F.lit(2 * total // BLOCK_SHINGLES + 1))
    placed = sets.select("class", F.size("shingles").alias("n"), bucket.alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("splits"))
    home = scratch.store(placed.join(sizes, "bucket").select("class", "n", F.xxhash64(
        "bucket", F.pmod(F.xxhash64("class"), "splits")).alias("block")), "home")
    rare = scratch.store(ranked.join(home, "class").filter(left > 0).select(
        "class", "n", "block", F.explode(F.slice("found", F.lit(1), left)).alias("f"))
        .select("class", "n", F.col("block").alias("own"), "f.shingle"), "rare")
    # Linked sets differ in size by a quarter at most, and of two blocks one visits the other.
    held = rare.groupBy("shingle", F.col("own").alias("block")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    visits = (rare.join(held, "shingle").filter((F.col("block") < F.col("own"))
                                                & (100 * F.col("n") >= PERCENT * F.col("low"))
                                                & (PERCENT * F.col("n") <= 100 * F.col("high")))
              .select("class", "block", F.lit(True).alias("visitor")).distinct()
              .union(home.select("class", "block", F.lit(False))))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * total // BLOCK_SHINGLES)
    return (visits.join(sets, "class").select("block", "visitor", "class", "shingles")
            .repartition(parts, "block").sortWithinPartitions("block", "visitor")
            .mapInArrow(_search, "a bigint, b bigint"))


def group_similar(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    A document's set holds its distinct runs of five words; with fewer words the whole
    text is one.  Two documents link when their sets have a Jaccard similarity of 75 %
    or more, and component_id is the smallest doc_id that links reach.  Null texts and
    those without words have no shingles and stay alone.  Repeated rows link with each
    other; a null doc_id is never a component_id unless the whole component has none;
    other columns are ignored; no rows give no rows.
    """
    scratch = Scratch(documents.sparkSession, "ngram-join")
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    summaries = scratch.store(documents.select("doc_id", "text").mapInArrow(
        _summaries, f"doc_id {doc_type}, n bigint, class bigint"), "summaries")
    classes = summaries.filter("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("first"), F.max("n").alias("n"), F.count("n").alias("copies"))
    firsts = documents.select("text").mapInArrow(_firsts, "short bigint, shingle bigint")
    repeated = firsts.groupBy("shingle").agg(F.count("shingle").alias("uses")).filter("uses > 1").select("shingle")
    hits = firsts.join(repeated, "shingle").groupBy("short").agg(F.count("shingle").alias("hits"))
    # Of the smallest hashes, at most as many are unshared as of the whole set.  Copies
    # count their shingles once each; those of a class alone pass here and find no link.
    short = F.col("class").bitwiseAND(SHORT)
    needed_hits = F.col("copies") * (1 + F.floor(F.col("n") / 10))
    possible = scratch.store(hits.join(classes.withColumn("short", short), "short")
                             .filter(F.col("hits") >= needed_hits).select("class", "first"), "possible")
    texts = documents.select("doc_id", "text").join(possible, F.col("doc_id").eqNullSafe(F.col("first")))
    sets = (texts.select("text").mapInArrow(_full_sets, "class bigint, shingles array<bigint>")
            .join(possible.select("class"), "class", "left_semi").dropDuplicates(["class"]))
    # Short numbers stand for the classes until the links between them are known.
    sets = scratch.store(sets.withColumn("number", F.monotonically_increasing_id()), "sets")
    links = _links(sets.select(F.col("number").alias("class"), "shingles"), scratch)
    for side in "ab":
        links = links.join(sets.select(F.col("number").alias(side), F.col("class").alias(f"{side}_")), side).withColumn(
            side, F.col(f"{side}_")).drop(f"{side}_")
    links = scratch.store(links, "links")
    roots = connected_components(links, scratch)
    grouped = classes.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "first", F.coalesce("root", "class").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = scratch.store(grouped.join(lowest, "root").select("class", "component_id"), "named")
    result = summaries.select("doc_id", F.col("n").alias("n_shingles"), "class").join(named, "class", "left")
    return result.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                         .otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by shared word n-grams."""
    return group_similar(read_table(spark, data_dir, "documents"))
