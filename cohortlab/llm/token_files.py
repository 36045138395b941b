"""Token ids in a compact binary format, ordered by document.

Ids are replaced by their frequency rank, so that common tokens are small numbers, and
stored in a byte-aligned variable length: the data bytes of a document hold each rank
in one to four bytes, and separate control bytes hold four lengths each.  Without
branches per value, a document is decoded by table lookups over whole arrays.

A folder of token files has two tables: "documents" (doc_id, local_start, n_tokens, control,
data), one subfolder per part, in ascending doc_id order over and within the parts, and
"ranks" (token_id, rank).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.storage import Scratch, short_lived_shuffles
from cohortlab.llm.token_ids import encoder
from cohortlab.sources.tables import read_table

END_ID = 1

# Row c says which of a rank's four bytes are stored when its length code is c.
_KEPT = np.tri(4, 4, dtype=bool)
# Row b holds the four length codes of control byte b.
_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) bytes of an array of unsigned 32-bit ranks."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[_KEPT[codes]]
    padded = np.zeros(-(-len(codes) // 4) * 4, dtype=np.uint8)
    padded[:len(codes)] = codes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that encode_ranks() stored."""
    codes = _CODES[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[_KEPT[codes]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").reshape(-1)


def _tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(part, doc_id, local_start, n_tokens, ids) in ascending doc_id order."""
    schema = T.StructType([T.StructField("part", T.IntegerType()),
                           T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           T.StructField("local_start", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        width = _width(tokens.vocabulary_size)
        start = 0
        for batch in batches:
            ids = [np.append(np.frombuffer(tokens.encode(t.as_py()), "<u4"), np.uint32(end_id))
                   for t in batch.column("text")]
            counts = np.array([len(x) for x in ids], dtype=np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("doc_id"), pa.array(starts), pa.array(counts),
                 pa.array([x.astype(width).tobytes() for x in ids], pa.binary())],
                names=["part", "doc_id", "local_start", "n_tokens", "ids"])

    parts = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (documents.select("doc_id", "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    return ordered.mapInArrow(tokenize, schema)


def _width(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _ranked(tokenized: DataFrame, vocabulary: int, width: str) -> DataFrame:
    """(token_id, rank): the most frequent id has rank 0; equal counts go by id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), width)
            total += np.bincount(ids, minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token_id", "uses"])

    uses = tokenized.select("ids").mapInArrow(count, "token_id bigint, uses bigint")
    return (uses.groupBy("token_id").agg(F.sum("uses").alias("uses"))
            .select("token_id", (F.row_number().over(Window.orderBy(F.desc("uses"), "token_id")) - 1)
                    .cast("bigint").alias("rank")))


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode doc_id and text of every row and write the token files into a new folder.

    Each document ends with end_id.  Documents lie in ascending doc_id order, nulls
    first; rows with one doc_id lie by text and are all kept; a null or empty text is
    the end id alone; other columns are ignored; an empty table gives empty files.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "token-files")
    tokenized = scratch.store(_tokenized(documents, tokenizer_path, end_id), "tokens")
    tokens = encoder(tokenizer_path)
    vocabulary = max(tokens.vocabulary_size, end_id + 1)
    width = _width(tokens.vocabulary_size)
    # One row per id of the vocabulary at most.
    ranks = _ranked(tokenized, vocabulary, width)
    with short_lived_shuffles(spark):
        ranks.write.parquet(f"{folder}/ranks")
    lookup = np.zeros(vocabulary, dtype="<u4")
    for token_id, rank in spark.read.parquet(f"{folder}/ranks").collect():
        lookup[token_id] = rank
    shared = spark.sparkContext.broadcast(lookup)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_ranks(shared.value[np.frombuffer(ids.as_buffer(), width)])
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([c for c, _ in coded], pa.binary()),
                 pa.array([d for _, d in coded], pa.binary())],
                names=[*batch.schema.names[:4], "control", "data"])

    schema = T.StructType([*tokenized.schema.fields[:4], T.StructField("control", T.BinaryType()),
                           T.StructField("data", T.BinaryType())])
    (tokenized.mapInArrow(recode, schema).sortWithinPartitions("part", "local_start")
     .write.partitionBy("part").parquet(f"{folder}/documents"))
    scratch.remove("tokens")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document; start counts the ids of all before it.

    ids is binary, little-endian unsigned 32-bit.
    """
    stored = (spark.read.parquet(f"{folder}/documents")
              .select("part", "doc_id", "local_start", "n_tokens", "control", "data"))
    by_rank = np.array([r.token_id for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()],
                       dtype="<u4")
    shared = spark.sparkContext.broadcast(by_rank)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [shared.value[decode_ranks(c.as_py(), d.as_py(), n)].tobytes() for c, d, n in
                   zip(batch.column("control"), batch.column("data"), batch.column("n_tokens").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(ids, pa.binary())],
                                             names=[*batch.schema.names[:4], "ids"])

    # One row per part; the parts are as many as the files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start")))
    schema = T.StructType([*stored.schema.fields[:4], T.StructField("ids", T.BinaryType())])
    return (stored.mapInArrow(decode, schema).join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("local_start")).alias("start"), "n_tokens", "ids"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files, read them back and give each one's place and checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = Scratch(spark, "token-files").folder
    write_token_files(read_table(spark, data_dir, "documents"), folder, path)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
