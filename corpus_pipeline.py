"""Cleans a text corpus and packs it into training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all rows that the stage before it
kept, and is stored before the next one starts.  All but the last return the columns of
the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.decontamination import find_leaks
from cohortlab.llm.line_dedup import dedup_lines
from cohortlab.llm.ngram_join import group_similar
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.storage import Scratch
from cohortlab.llm.toxicity import THRESHOLD, train
from cohortlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of all labels."""
    model = train(docs, read_table(spark, data_dir, "labels"))
    # Whole rows travel in one column, so that documents may have columns of any name.
    scored = model.score(docs.select(F.struct("*").alias("_row"), "text"))
    return scored.filter(F.col("score") < THRESHOLD).select("_row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents that had no other text."""
    cleaned = dedup_lines(docs).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number of their own in _row, also where ids repeat or are missing.

    The same stored table gives the same numbers each time it is read.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


def _without(rows: DataFrame, dropped: DataFrame, columns: list[str]) -> DataFrame:
    return rows.join(dropped.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word n-grams."""
    rows = _numbered(docs)
    groups = group_similar(rows.select(F.col("_row").alias("doc_id"), "text"))
    return _without(rows, groups.filter("component_id <> doc_id"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows = _numbered(docs)
    leaks = find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return _without(rows, leaks, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of one length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("n-gram Jaccard join", drop_similar),
          ("benchmark decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
