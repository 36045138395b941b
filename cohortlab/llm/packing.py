"""Harmonic packing of tokenized documents into sequences of one length.

Pieces are sorted into classes by the reciprocal of the share of a sequence that they
take: class k holds pieces of at most 1/k of the capacity, and a sequence of that
class is full with exactly k of them.  So a task fills sequences without looking at
other tasks or searching for room.  Documents may be cut; a rest that would leave its
place too empty is cut to the next smaller class size, and what is still open when a
task ends is chained into full sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.token_ids import encoder
from cohortlab.sources.tables import read_table

CAPACITY = 1024
END_ID = 0
MAX_EMPTY = 0.02
_FLUSH_BYTES = 4 << 20
_FIELDS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length"]


def class_of(length: int, capacity: int) -> int:
    """How many pieces of this length a sequence holds."""
    return capacity // length


def cut_lengths(tokens: int, capacity: int, max_empty: float) -> list[int]:
    """Lengths of the pieces of a document, each filling its class size nearly whole."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = class_of(rest, capacity)
        piece = rest if rest * k >= (1 - max_empty) * capacity or rest <= k else capacity // (k + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


class _Packer:
    """Fills sequences with the pieces of one task and gathers the finished rows."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        k = class_of(len(ids) // 4, self.capacity)
        pieces = self.open.setdefault(k, [])
        pieces.append((doc_id, start, ids, doc_tokens))
        if len(pieces) == k:
            self._close(self.open.pop(k))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, ids, doc_tokens, self.next_id, offset, self.capacity))
            self.bytes += len(ids)
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Chain the pieces of sequences that are not full, cutting where one ends."""
        room, pieces = self.capacity, []
        for doc_id, start, ids, doc_tokens in (p for k in sorted(self.open) for p in self.open[k]):
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                pieces.append((doc_id, start, part, doc_tokens))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._close(pieces)
                    room, pieces = self.capacity, []
        self.open = {}
        if pieces:
            self._close(pieces)

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows, self.bytes = self.rows, [], 0
        columns = zip(*rows) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, max_empty: float = MAX_EMPTY) -> DataFrame:
    """Pack doc_id and text into sequences of capacity tokens; one row per piece.

    Returns doc_id, start (the document's tokens before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset in the sequence
    and sequence_length, to which a trainer pads.  Every token lies in exactly one
    piece and each document ends with end_id.  A null or empty text is that id
    alone; repeated rows are packed each for itself; a null doc_id stays null; other
    columns are ignored; no rows give no rows.  There is no shuffle: each task packs
    its own share of the input and pads at most its last sequence.
    """
    schema = T.StructType([documents.schema["doc_id"], *(
        T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in _FIELDS)])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        out = None
        for batch in batches:
            out = out or pa.schema([("doc_id", batch.schema.field(0).type),
                                    *((n, pa.binary() if n == "ids" else pa.int64()) for n in _FIELDS)])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                start = 0
                for length in cut_lengths(len(ids) // 4, capacity, max_empty):
                    packer.add(doc_id, start, ids[4 * start:4 * (start + length)], len(ids) // 4)
                    start += length
                if packer.bytes > _FLUSH_BYTES:
                    yield packer.take(out)
        packer.finish()
        if packer.rows:
            yield packer.take(out)

    return documents.select("doc_id", "text").mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length")
