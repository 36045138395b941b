"""Text probabilities from a log-frequency Bloom filter of word-pair counts.

Counts are taken over all training texts.  A pair seen c times is stored under levels 1 to
1 + log2(c), and probing level after level until one is missing gives its count back, at
most halved.  The filter is broadcast; the probability of a word after another mixes
that count's share with the word's own add-one frequency.  A text is as likely to come
from the pair model as from single words alone, so a text without known pairs loses
next to nothing.

The filter grows with the pairs.  It is broadcast in shards of bounded size, one for each
pass over the texts; a pair lies in one shard, so the passes add up to the whole score.
Word counts are exact: the most frequent words are broadcast, all others joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.storage import Scratch
from cohortlab.llm.words import mix, text_chunks, word_hashes
from cohortlab.sources.tables import read_table

# A shard is held in memory by every worker.
SHARD_BITS = 1 << 30
COMMON_WORDS = 1 << 20
PAIR_WEIGHT = 0.5
BITS_PER_LEVEL = 12
HASHES = 8
# A key's bits lie in one segment, so segments can be built apart.
SEGMENT_BITS = 1 << 16
_KEYS_AT_ONCE = 4_000_000

_END = mix(np.array([1], dtype=np.uint64))[0]
_START = mix(np.array([2], dtype=np.uint64))[0]


def text_tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token hashes, bounds) of chunks of texts; each text ends with the end token."""
    for row, data, offsets in text_chunks(column):
        words, bounds = word_hashes(data, offsets)
        tokens = np.insert(words, bounds[1:], _END)
        yield row, tokens, bounds + np.arange(len(bounds))


def pair_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it, or with the start of the text."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = _START
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counts(parts: list[np.ndarray], is_word: bool) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), is_word)),
                                           pa.array(n)], names=["key", "is_word", "n"])

    words, pairs, held = [], [], 0
    for batch in batches:
        for _, tokens, bounds in text_tokens(batch.column("text")):
            words.append(tokens)
            pairs.append(pair_hashes(tokens, bounds))
            held += len(tokens)
            if held >= _KEYS_AT_ONCE:
                yield counts(words, True)
                yield counts(pairs, False)
                words, pairs, held = [], [], 0
    if held:
        yield counts(words, True)
        yield counts(pairs, False)


def _bit_positions(keys: np.ndarray, level: int, first: int) -> Iterator[np.ndarray]:
    """Four of the HASHES places of each key in its segment, from the first one on."""
    bits = mix(keys + np.uint64(0xA24BAED4963EE407 * (level * HASHES + first + 1) % (1 << 64)))
    for k in range(4):
        yield (bits >> np.uint64(16 * k)) & np.uint64(SEGMENT_BITS - 1)


class CountFilter:
    """A log-frequency Bloom filter: rows of segments, SEGMENT_BITS each."""

    def __init__(self, segments: np.ndarray):
        self.segments = segments

    @staticmethod
    def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
        return (mix(keys) >> np.uint64(32)) % np.uint64(segments)

    @staticmethod
    def build(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Bytes of one segment that holds the keys up to their levels."""
        bits = np.zeros(SEGMENT_BITS, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys, levels = keys[levels >= level], levels[levels >= level]
            for k in range(0, HASHES, 4):
                for position in _bit_positions(keys, level, k):
                    bits[position] = True
        return np.packbits(bits, bitorder="little")

    def levels(self, keys: np.ndarray, segment: np.ndarray | None = None) -> np.ndarray:
        """The highest level up to which each key is present; segment says in which row to look."""
        found = np.zeros(len(keys), dtype=np.int64)
        flat = self.segments.reshape(-1)
        if segment is None:
            segment = self.segment_of(keys, len(self.segments))
        at = np.arange(len(keys))
        base = segment.astype(np.int64) * (SEGMENT_BITS // 8)
        level = 1
        while len(at):
            for k in range(0, HASHES, 4):
                has = np.ones(len(at), dtype=bool)
                for position in _bit_positions(keys, level, k):
                    byte = flat[base + (position >> np.uint64(3)).astype(np.int64)]
                    has &= (byte >> (position & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, keys, base = at[has], keys[has], base[has]
            found[at] = level
            level += 1
        return found


def _level(count: Column) -> Column:
    return (F.floor(F.log2(count)) + 1).cast("int")


def _filter_segments(pairs: DataFrame) -> tuple[DataFrame, int]:
    """(segment, bytes) rows of a filter of all (key, n) rows, and the number of its segments."""
    levels = pairs.agg(F.sum(_level(F.col("n")))).first()[0] or 1
    segments = -(-levels * BITS_PER_LEVEL // SEGMENT_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(CountFilter.segment_of(keys, segments).astype(np.int64)), *batch.columns],
                names=["segment", "key", "level"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema(
            [("segment", pa.int64()), ("key", pa.int64()), ("level", pa.int32())]))
        number, keys, levels = (table[c].to_numpy() for c in ("segment", "key", "level"))
        order = np.argsort(number, kind="stable")
        number, keys, levels = number[order], keys[order].view(np.uint64), levels[order]
        found, first = np.unique(number, return_index=True)
        made = [CountFilter.build(k, v).tobytes() for k, v in zip(np.split(keys, first[1:]), np.split(levels, first[1:]))]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(made[:len(found)], pa.binary())],
                                         names=["segment", "bytes"])

    stored = pairs.select("key", _level(F.col("n")).alias("level"))
    built = (stored.mapInArrow(place, "segment bigint, key bigint, level int").repartition("segment")
             .mapInArrow(build, "segment bigint, bytes binary"))
    return built, segments


def _shard(built: DataFrame, low: int, high: int) -> CountFilter:
    out = np.zeros((high - low, SEGMENT_BITS // 8), dtype=np.uint8)
    for segment, data in built.filter(F.col("segment").between(low, high - 1)).toLocalIterator():
        out[segment - low] = np.frombuffer(data, dtype=np.uint8)
    return CountFilter(out)


def _pair_scores(uses: np.ndarray, before: np.ndarray, level: np.ndarray, whole: float) -> np.ndarray:
    """log10 probability of words used so often, after words used so often, by the level of the pair."""
    single = (uses + 1) / whole
    share = np.minimum(1.0, (level > 0) * 2.0 ** (level - 1) / np.maximum(before, 1))
    return np.log10(np.where(before > 0, PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * single, single))


def _sums(values: np.ndarray, owners: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(owners, values, rows).astype(np.float64)


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.Array:
    """One list for each row, of the values that it owns; owners ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(rows + 1)), pa.int32()), pa.array(values))


def _scorer(shared, low: int, high: int, segments: int, whole: float) -> Callable:
    """Pass over (row, doc_id, text) that scores the pairs of the segments from low to high.

    Pairs with a rare word are returned with their level, as its count is not known yet:
    uses and before hold counts, or ~k for the k-th rare word of the text.  What does not
    depend on pairs comes from the first pass alone.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, counts), pairs = shared.value
        for batch in batches:
            for row, tokens, bounds in text_tokens(batch.column("text")):
                rows = len(bounds) - 1
                text = np.repeat(np.arange(rows), np.diff(bounds))
                at = np.searchsorted(keys, tokens)
                at[at == len(keys)] = 0
                common = keys[at] == tokens if len(keys) else np.zeros(len(tokens), dtype=bool)
                rare = np.flatnonzero(~common)
                uses = counts[at] if len(keys) else np.zeros(len(tokens), dtype=np.int64)
                uses[rare] = ~(np.arange(len(rare)) - np.searchsorted(rare, bounds)[text[rare]])
                before = np.concatenate([[0], uses[:-1]])
                before[bounds[:-1]] = 0
                hashes = pair_hashes(tokens, bounds)
                segment = CountFilter.segment_of(hashes, segments).astype(np.int64)
                own = np.flatnonzero((segment >= low) & (segment < high))
                level = pairs.levels(hashes[own], segment[own] - low)
                known = (uses[own] >= 0) & (before[own] >= 0)
                done, later = own[known], own[~known]
                scores = _pair_scores(uses[done], before[done], level[known], whole)
                if low:
                    text_of_rare, rare, common = text[:0], rare[:0], np.zeros(len(tokens), dtype=bool)
                else:
                    text_of_rare = text[rare]
                single = np.log10((uses[common] + 1) / whole)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, rows), batch.column("doc_id").slice(row, rows),
                     pa.array(np.diff(bounds) * (low == 0)), pa.array(np.bincount(text[common], minlength=rows)),
                     pa.array(_sums(single, text[common], rows)), pa.array(_sums(scores, text[done], rows)),
                     _lists(tokens[rare].view(np.int64), text_of_rare, rows), _lists(uses[later], text[later], rows),
                     _lists(before[later], text[later], rows), _lists(level[~known].astype(np.int8), text[later], rows)],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "pair_score", "rare", "uses", "before",
                           "level"])
    return score


def _with_rare_words(whole: float) -> Callable:
    """Pass that adds the words and pairs left open, by the counts of each text's rare words."""
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, rows = batch.column("counts"), len(batch)
            counts, owner = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
            start = np.searchsorted(owner, np.arange(rows))
            text = pc.list_parent_indices(batch.column("uses")).to_numpy()

            def filled(name: str) -> np.ndarray:
                values = batch.column(name).flatten().to_numpy().copy()
                open_ = values < 0
                values[open_] = counts[start[text[open_]] + ~values[open_]]
                return values

            scores = _pair_scores(filled("uses"), filled("before"), batch.column("level").flatten().to_numpy(), whole)
            first = batch.column("n_tokens").to_numpy() > 0
            known = np.bincount(owner, counts > 0, rows).astype(np.int64) * first
            single = _sums(np.log10((counts + 1) / whole), owner, rows) * first
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("n_tokens"),
                 pa.array(batch.column("n_known").to_numpy() + known),
                 pa.array(batch.column("base_score").to_numpy() + single),
                 pa.array(batch.column("pair_score").to_numpy() + _sums(scores, text, rows))],
                names=["row", "doc_id", "n_tokens", "n_known", "base_score", "pair_score"])
    return finish


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every row's text by a model of the rows where training holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability by add-one word frequencies) and score (by the
    mixture with the pair model).  Null texts are empty and hold one token, the end;
    repeated rows are scored and counted each for itself; a null doc_id stays null;
    other columns are ignored; no rows give no rows.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "language-model")
    counts = scratch.store(documents.filter(training).select("text").mapInArrow(
        _counted, "key bigint, is_word boolean, n bigint").groupBy("is_word", "key").agg(F.sum("n").alias("n")), "counts")
    words = scratch.store(counts.filter("is_word").select("key", "n"), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow()
    order = np.argsort(top["key"].to_numpy().view(np.uint64))
    common = top["key"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]
    whole = float(total + distinct + 1)
    built, segments = _filter_segments(counts.filter("NOT is_word").select("key", "n"))
    built = scratch.store(built, "filter")
    scratch.remove("counts")

    step = SHARD_BITS // SEGMENT_BITS
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if segments > step:
        # All passes must see the same row numbers.
        texts = scratch.store(texts, "texts")
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    sums = f"row bigint, doc_id {doc_type}, n_tokens bigint, n_known bigint, base_score double, pair_score double"
    passes = []
    for low in range(0, segments, step):
        high = min(low + step, segments)
        shared = spark.sparkContext.broadcast((common, _shard(built, low, high)))
        passes.append(scratch.store(texts.mapInArrow(
            _scorer(shared, low, high, segments, whole),
            f"{sums}, rare array<bigint>, uses array<bigint>, before array<bigint>, level array<tinyint>"), f"scored-{low}"))
        shared.destroy()
    rare = passes[0].select("row", F.posexplode("rare").alias("place", "key")).join(words, "key", "left").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n")))).getField("n").alias("counts"))
    scored = reduce(DataFrame.unionAll, passes).join(rare, "row", "left").mapInArrow(_with_rare_words(whole), sums)
    base, pair = F.sum("base_score"), F.sum("pair_score")
    high, low = F.greatest(base, pair), F.least(base, pair)
    return scored.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (high + F.log10((1 + F.pow(F.lit(10.0), low - high)) / 2)).alias("score")).drop("row")


def is_held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them."""
    held_out = is_held_out(F.col("doc_id"))
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)
