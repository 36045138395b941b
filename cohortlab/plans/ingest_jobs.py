"""Ingest jobs: per-subject CSV uploads and clinical XML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans import inputs
from cohortlab.session import run_path, write_result
from cohortlab.sources.results import write_csv
from cohortlab.sources import clinical_xml, tables, uploads


def ingest_subject_files(spark: SparkSession, data_dir: str, suffix: str = "_HE.csv") -> DataFrame:
    """Stack the latest version of each per-subject CSV upload into one long table.

    The table is written as ``subject_file_rows``, each run in a folder of its own, so
    a restart never duplicates anything.
    """
    listing = spark.read.schema(uploads.LISTING_SCHEMA).parquet(
        tables.table_path(data_dir, tables.OBSERVATION_FILES))
    rows = uploads.subject_rows(uploads.latest_versions(listing), suffix)
    return write_result(rows, "subject_file_rows")


def convert_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every CSV upload (latest versions) as columnar rows with its source.

    Written as ``csv_folder_values``.
    """
    listing = inputs.read(spark, data_dir, tables.OBSERVATION_FILES)
    csvs = uploads.latest_versions(listing.where(F.col("file_name").endswith(".csv")))
    values = uploads.csv_values(csvs)
    return write_result(values, "csv_folder_values")


def extract_clinical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient record of the clinical XML files, written as CSV.

    Records go to ``clinical_records_csv`` (CSV with a header) and rejected files
    with their paths to ``clinical_records_rejected``.
    """
    files = inputs.read(spark, data_dir, tables.CLINICAL_RECORDS)
    parsed = write_result(clinical_xml.parse_records(files), "clinical_records_parsed")
    records = parsed.where(~F.col("rejected")).select("file_path", "record",
                                                      *clinical_xml.RECORD_FIELDS)
    write_csv(records, run_path(spark, "clinical_records_csv"))
    write_result(parsed.where(F.col("rejected")).select("file_path", "reason"), "clinical_records_rejected")
    return records
