"""Named cohort tables stored as Parquet under one folder.

The study keeps one Parquet dataset per table: ``subjects`` (the subject
sheet), ``observations`` (regions of interest of the internal cohort),
``external_observations``, ``observation_files`` (raw upload listing),
``clinical_records`` (raw XML), ``key_map``, ``subject_summaries``,
``model_weights`` and ``factor_loadings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBJECTS = "subjects"
OBSERVATIONS = "observations"
EXTERNAL_OBSERVATIONS = "external_observations"
OBSERVATION_FILES = "observation_files"
CLINICAL_RECORDS = "clinical_records"
KEY_MAP = "key_map"
SUBJECT_SUMMARIES = "subject_summaries"
MODEL_WEIGHTS = "model_weights"
FACTOR_LOADINGS = "factor_loadings"

# Columns of the observation tables that identify or describe a region rather
# than measure it.
OBSERVATION_KEYS = ("row_id", "subject_id", "slide_id", "roi", "source_file",
                    "captured_at", "ingested_at")


def table_path(data_dir: str, name: str) -> str:
    """Location of one named table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
