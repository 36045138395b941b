"""Shards of near-equal bytes through a fixed number of virtual slots.

Every record's key decides its slot for good; a small versioned table says which shard
holds which slot.  When data grow or shards are added, the table is edited: only the
records of the slots that it moves change place, and readers of an older version still
find theirs.  All work on records is done by Spark's own functions.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.storage import Scratch
from cohortlab.sources.tables import read_table

SLOTS = 8_192
SHARDS = 40
RECORD_BYTES = 16


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key; it depends on nothing else."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def measure_slots(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot, from columns virtual_slot and size."""
    sizes = [0] * slots
    for slot, size in records.groupBy("virtual_slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def assign_slots(sizes: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """The shard of each slot, so that shards hold near-equal bytes.

    Without a current assignment the largest slots are placed first, each on the
    emptiest shard.  With one, slots leave their shard only if it still holds the mean
    without them (or no longer exists), the largest first, so few records move.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    placed = [-1] * len(sizes) if current is None else [s if s < shards else -1 for s in current]
    loads = [0] * shards
    for slot, shard in enumerate(placed):
        if shard >= 0:
            loads[shard] += sizes[slot]
    mean = sum(sizes) / shards
    by_size = sorted(range(len(sizes)), key=lambda s: (-sizes[s], s))
    for slot in by_size:
        shard = placed[slot]
        if shard >= 0 and sizes[slot] and loads[shard] - sizes[slot] >= mean:
            loads[shard] -= sizes[slot]
            placed[slot] = -1
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for slot in by_size:
        if placed[slot] < 0:
            load, shard = emptiest[0]
            placed[slot] = shard
            heapq.heapreplace(emptiest, (load + sizes[slot], shard))
    return placed


class SlotMap:
    """The versions of a slot-to-shard table, one folder each; old versions are never changed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def save(self, version: int, shards: list[int]) -> None:
        """Write a version; fails if it exists, so two editors cannot both add it."""
        listed = F.split(F.lit(",".join(map(str, shards))), ",")
        (self._spark.range(1).select(F.posexplode(listed).alias("virtual_slot", "shard"))
         .select("virtual_slot", F.col("shard").cast("int")).coalesce(1)
         .write.mode("error").parquet(f"{self.folder}/version={version}"))

    def read(self, version: int) -> DataFrame:
        """(virtual_slot, shard) of one version."""
        return self._spark.read.schema("virtual_slot int, shard int").parquet(f"{self.folder}/version={version}")

    def rebalance(self, version: int, sizes: list[int], shards: int) -> int:
        """Edit a version for new slot sizes or another number of shards; returns the new version."""
        current = [r.shard for r in self.read(version).orderBy("virtual_slot").collect()]
        self.save(version + 1, assign_slots(sizes, shards, current))
        return version + 1


def measured(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every row.

    size is the text's UTF-8 bytes (null: none) plus RECORD_BYTES for the rest.  Repeated
    ids share a slot, null ids too; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"),
                            slot_of(F.col("doc_id"), slots).alias("virtual_slot"))


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add shard and position to records that have a virtual_slot.

    position counts a shard's records from 0 without gaps: slots follow each other, and
    records lie by doc_id in each, so no task numbers more than one slot.
    """
    # One row per slot.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    firsts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (records.withColumn("nth", F.row_number().over(within) - 1)
            .join(F.broadcast(firsts), "virtual_slot")
            .withColumn("position", F.col("first") + F.col("nth")).drop("first", "nth"))


def shard_documents(documents: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Shard a table for the first time: write version 1 of its slot map and place every row by it."""
    spark = documents.sparkSession
    records = Scratch(spark, "slot-shards").store(measured(documents), "records")
    slot_map = SlotMap(spark, folder)
    slot_map.save(1, assign_slots(measure_slots(records), shards))
    return place_records(records, slot_map.read(1))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of near-equal size and number them there."""
    folder = Scratch(spark, "slot-maps").folder
    return shard_documents(read_table(spark, data_dir, "documents"), folder).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
