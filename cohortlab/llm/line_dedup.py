"""Removal of lines that a corpus repeats, exactly or with up to two words changed.

A line's deletion neighbourhood is the line itself and, from eight words on, what is left
of it without any two of four blocks of neighbouring words.  Two changed, added or missing
words lie in two blocks at most, so near copies share a variant wherever they differ.  Only
lines that share one are compared, and a line goes when the word edit distance to any earlier
one is within the bound.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.storage import Scratch
from cohortlab.llm.words import hashed_spans, mix, text_chunks
from cohortlab.sources.tables import read_table

# Words that may be changed, added or missing; shorter lines must be equal.
MAX_EDITS = 2
MIN_WORDS = 8
BLOCKS = 4
# Lines of larger groups are compared only where all but two of FINE_BLOCKS blocks agree.
GROUP_LINES = 32
FINE_BLOCKS = 16

_STEP = 0xD6E8FEB86659FD93
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Lines:
    """The lines of a chunk of texts, as spans of word hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        begins = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        begins = begins[begins < len(data)]
        starts, _, self.words = hashed_spans(data, offsets)
        self.text = np.searchsorted(offsets, begins, side="right") - 1
        self.number = np.arange(len(begins)) - np.searchsorted(begins, offsets)[self.text]
        self.first = np.searchsorted(starts, begins)
        self.last = np.append(self.first[1:], len(starts))
        # Texts may share an id: a checksum beside the line number tells their lines apart.
        sums = np.array([zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.int64)
        self.key = (self.number.astype(np.int64) << 32) + sums[self.text]

    def variants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, lines, whole): each variant, its line, and whether it is the whole line."""
        words = self.words
        forward, back = _powers(_STEP, len(words) + 1), _powers(_BACK, len(words) + 1)
        total = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * forward[:-1], dtype=np.uint64, out=total[1:])

        def joined(tag: np.ndarray, *spans: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
            found = mix(tag.astype(np.uint64))
            for low, high in spans:
                found = mix(found + (total[high] - total[low]) * back[low])
            return found

        filled = np.flatnonzero(self.last > self.first)
        first, last = self.first[filled], self.last[filled]
        hashes, lines = [joined(np.zeros(len(filled)), (first, last))], [filled]
        long = last - first >= MIN_WORDS
        line, first, last = filled[long], first[long], last[long]
        n = last - first
        # The blocks before a removed one are counted from the left end and those after the second from the
        # right, so added or missing words move only what lies between the two, by one word at most: the longer
        # line also gives the words one further.  Lines up to two words shorter may have smaller blocks.
        for shorter in (0, MAX_EDITS):
            size = (n - shorter) // BLOCKS
            use = np.flatnonzero((size < n // BLOCKS) & (n - shorter >= MIN_WORDS)) if shorter else np.arange(len(n))
            a, b, size = first[use], last[use], size[use]
            for i, j in combinations(range(BLOCKS), 2):
                ends = (a, a + i * size), (b - (BLOCKS - 1 - j) * size, b)
                for moved in range(2 if j > i + 1 else 1):
                    middle = a + (i + 1) * size + moved, a + j * size + moved
                    hashes.append(joined((size * BLOCKS + i) * BLOCKS + j + 1, *ends, middle))
                    lines.append(line[use])
        hashes, lines = np.concatenate(hashes), np.concatenate(lines)
        return hashes, lines, np.arange(len(hashes)) < len(filled)


def within_edits(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether some words changed, added or removed, up to a number of them, make a into b."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    same = int(differ[0]) if len(differ) else n
    a, b = a[same:], b[same:]
    if not len(a) or not len(b):
        return len(a) + len(b) <= edits
    return edits > 0 and abs(len(a) - len(b)) <= edits and (
        within_edits(a[1:], b[1:], edits - 1) or within_edits(a[1:], b, edits - 1) or within_edits(a, b[1:], edits - 1))


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            found = _Lines(data, offsets)
            hashes, lines, whole = found.variants()
            # The lowest bit says whether it is the whole line.
            hashes = hashes & ~np.uint64(1) | whole.astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found.text[lines] + row)), pa.array(found.key[lines]),
                 pa.array(hashes.view(np.int64))], names=["doc_id", "line", "variant"])


def _line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the lines that the column wanted lists."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            found = _Lines(data, offsets)
            wanted = [set(w) for w in batch.column("wanted").slice(row, len(offsets) - 1).to_pylist()]
            keys, text = found.key.tolist(), found.text.tolist()
            lines = [i for i in range(len(keys)) if keys[i] in wanted[text[i]]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found.text[lines] + row, pa.int64())), pa.array(found.key[lines]),
                 pa.array([found.words[found.first[i]:found.last[i]].view(np.int64) for i in lines],
                          pa.list_(pa.int64()))], names=["doc_id", "line", "words"])


def fine_variants(words: np.ndarray) -> np.ndarray:
    """Hashes of a line without any two of up to FINE_BLOCKS blocks; lines within MAX_EDITS share one."""
    n = len(words)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_STEP, n), dtype=np.uint64, out=total[1:])
    back = _powers(_BACK, n + 1)
    found = []
    # Blocks are those of the shorter line of a pair, so a line also takes those of shorter ones.
    for size in range(max(MIN_WORDS, n - MAX_EDITS), n + 1):
        blocks = min(FINE_BLOCKS, size)
        bounds = np.arange(blocks + 1) * size // blocks
        i, j = np.triu_indices(blocks, 1)
        apart = j > i + 1
        i, j, moved = np.append(i, i[apart]), np.append(j, j[apart]), np.repeat([0, 1], [len(i), apart.sum()])
        hashes = mix(((size * blocks + i) * blocks + j + 1).astype(np.uint64))
        for low, high in ((0 * i, bounds[i]), (n - size + bounds[j + 1], n + 0 * i), (bounds[i + 1] + moved, bounds[j] + moved)):
            hashes = mix(hashes + (total[high] - total[low]) * back[low])
        found.append(hashes)
    return np.unique(np.concatenate(found))


def _fine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            part = batch.slice(row, 256)
            found = [fine_variants(w.values.to_numpy().view(np.uint64)) for w in part.column("words")]
            at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(at), part.column("line").take(at),
                 pa.array(np.concatenate(found).view(np.int64))], names=["doc_id", "line", "variant"])


def _grouped(lines: DataFrame) -> DataFrame:
    """Add each line's rank in its variant's group and the group's size; leave out groups of one line."""
    group = Window.partitionBy("variant")
    return (lines.withColumn("rank", F.row_number().over(group.orderBy("doc_id", "line")))
            .withColumn("size", F.count("rank").over(group)).filter("size > 1"))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within_edits(a.values.to_numpy(), b.values.to_numpy(), MAX_EDITS)
                for a, b in zip(batch.column("words"), batch.column("first_words"))]
        yield batch.select(["doc_id", "line"]).filter(pa.array(near, pa.bool_()))


def _repeats(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, line) of the lines that repeat an earlier one; line is a key of _Lines."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    variants = documents.mapInArrow(_variants, f"doc_id {kind}, line bigint, variant bigint")
    place = F.struct("doc_id", "line")
    shared = scratch.store(variants.groupBy("variant").count().filter("count > 1").select("variant"), "steps/shared")
    met = scratch.store(variants.join(shared.hint("shuffle_hash"), "variant"), "steps/met")

    whole = met.filter("variant & 1 = 1")
    firsts = whole.groupBy("variant").agg(F.min(place).alias("first"))
    gone = scratch.store(whole.join(firsts, "variant").filter(F.col("first") < place).select("doc_id", "line"),
                         "steps/equal")

    # What is left differs.  Each line is compared with the earlier ones that share a variant, the earliest
    # first and then ever more of them, until one is near.
    lines = scratch.store(_grouped(
        met.filter("variant & 1 = 0").join(gone, ["doc_id", "line"], "left_anti").distinct()), "steps/lines")
    wanted = lines.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    words = scratch.store(documents.join(wanted, "doc_id").mapInArrow(
        _line_words, f"doc_id {kind}, line bigint, words array<bigint>").dropDuplicates(["doc_id", "line"]), "steps/words")
    crowded = lines.filter(F.col("size") > GROUP_LINES).select("doc_id", "line").distinct()
    fine = _grouped(words.join(crowded, ["doc_id", "line"]).mapInArrow(
        _fine, f"doc_id {kind}, line bigint, variant bigint"))
    lines = scratch.store(lines.filter(F.col("size") <= GROUP_LINES).unionByName(fine).drop("size"), "steps/compared")
    earlier = lines.select("variant", *[F.col(c).alias(n) for c, n in (
        ("doc_id", "first_doc"), ("line", "first_line"), ("rank", "first_rank"))])
    others = words.toDF("first_doc", "first_line", "first_words")
    last = lines.agg(F.max("rank")).first()[0] or 0
    low, high = 1, 1
    while low < last:
        pairs = (lines.join(earlier.filter(F.col("first_rank").between(low, high)), "variant")
                 .filter("first_rank < rank").select("doc_id", "line", "first_doc", "first_line").distinct())
        near = scratch.store(
            pairs.join(words, ["doc_id", "line"]).join(others, ["first_doc", "first_line"])
            .select("doc_id", "line", "words", "first_words").mapInArrow(_near, f"doc_id {kind}, line bigint").distinct(),
            f"steps/near{low}")
        gone, lines = gone.union(near), lines.join(near, ["doc_id", "line"], "left_anti")
        low, high = high + 1, high * 16
    return gone


def _without_lines(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(texts, lines, removed lines) of a batch with the columns doc_id, text and _gone."""
    texts = batch.column("text")
    applies = pc.and_(batch.column("doc_id").is_valid(), texts.is_valid())
    lines, removed = pc.add(pc.count_substring(texts, "\n"), 1), np.zeros(len(texts), dtype=np.int64)
    changed = []
    for row in np.flatnonzero(batch.column("_gone").is_valid().to_numpy(zero_copy_only=False)).tolist():
        text = texts[row].as_py()
        own = zlib.crc32(text.encode())
        gone = {key >> 32 for key in batch.column("_gone")[row].as_py() if key & 0xFFFFFFFF == own}
        removed[row] = len(gone)
        if gone:
            changed.append("\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone))
    if changed:
        texts = pc.replace_with_mask(texts, pa.array(removed > 0), pa.array(changed, texts.type))
    return texts, pc.if_else(applies, lines.cast(pa.int64()), None), pa.array(removed)


def dedup_lines(documents: DataFrame) -> DataFrame:
    """Keep only the earliest of each group of equal or nearly equal lines.

    Earliest is by doc_id, then by place in the text.  Returns all rows and columns,
    with text without the repeated lines, and n_lines and n_removed, which replace
    columns of these names.  Lines compare by their words, A-Z in any case; from MIN_WORDS
    words on, up to MAX_EDITS of them may differ.  Lines without words always stay.
    Rows that share a doc_id count as one document, and equal rows do not remove each
    other's lines.  Rows with a null doc_id or text are returned as they are.
    """
    scratch = Scratch(documents.sparkSession, "line-dedup")
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    gone = scratch.store(_repeats(texts, scratch).groupBy("doc_id").agg(F.collect_set("line").alias("_gone")), "gone")
    kept = [c for c in documents.columns if c not in ("n_lines", "n_removed", "_gone")]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, removed = _without_lines(batch)
            columns = {c: batch.column(c) for c in kept} | {"text": texts}
            yield pa.RecordBatch.from_arrays([*columns.values(), lines, removed], names=[*kept, "n_lines", "n_removed"])

    schema = documents.select(*kept).schema.add("n_lines", "long").add("n_removed", "long")
    # A row without a text matches no line.
    joined = documents.select(*kept).join(gone, "doc_id", "left").withColumn(
        "_gone", F.when(F.col("text").isNotNull(), F.col("_gone")))
    scratch.remove("steps")
    return joined.mapInArrow(remove, schema)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many went."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
