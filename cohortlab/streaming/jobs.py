"""Structured Streaming jobs that keep cohort tables current as data arrives.

Sources are folders that receive files (regions, upload listings).  Every job keeps its
progress in a checkpoint folder that belongs to its table, and writes each micro-batch
into a folder of its own, so a batch that is replayed after a failure rewrites the same
rows and a restart neither loses nor repeats any.

Nothing is ever too late: a region counts unless an earlier one had its ``row_id``,
however old its time stamps are.  The keys seen so far lie in Spark's state store, dealt by
key, so a batch costs what it brings and not what the table holds.  They are kept for good;
:func:`cohortlab.session.build_session` chooses a store that holds them on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col, is_finite
from cohortlab.operators.logistic import LogisticModel, score
from cohortlab.sources import uploads

BATCH = "batch"


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="30 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


def _batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table written batch by batch, with the number of their ``batch``."""
    return spark.read.option("basePath", table).parquet(f"{table}/{BATCH}=*")


def _write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def _regions(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """Regions as they arrive, each ``row_id`` once over the whole life of the stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source).dropDuplicates(["row_id"]))


def ingest_observations(spark: SparkSession, source: str, table: str, checkpoint: str,
                        schema: T.StructType, files_per_batch: int = 1, available_now: bool = True):
    """Append each newly arrived region, once, with all its columns, to ``table``."""
    def write(arrived: DataFrame, batch_id: int) -> None:
        _write_batch(arrived, table, batch_id)

    writer = (_regions(spark, source, schema, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def score_observations(spark: SparkSession, source: str, table: str, checkpoint: str,
                       schema: T.StructType, model: LogisticModel, files_per_batch: int = 1,
                       available_now: bool = True):
    """Score each newly arrived region once with a fixed model; append the scores."""
    scored = score(_regions(spark, source, schema, files_per_batch), model).select(
        "row_id", "subject_id", "ingested_at", "probability", "prediction")

    def write(arrived: DataFrame, batch_id: int) -> None:
        _write_batch(arrived, table, batch_id)

    writer = scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def subject_means(spark: SparkSession, source: str, table: str, checkpoint: str,
                  schema: T.StructType, features: Sequence[str], files_per_batch: int = 1,
                  available_now: bool = True):
    """Running per-subject counts and sums of finite feature values.

    Each micro-batch writes the counts and sums of its new regions per subject;
    :func:`read_subject_means` adds the batches up.
    """
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.count(F.when(is_finite(col(f)), F.lit(1))).alias(f"n{i}"),
                 F.sum(F.when(is_finite(col(f)), col(f))).alias(f"s{i}")]

    def write(arrived: DataFrame, batch_id: int) -> None:
        _write_batch(arrived.groupBy("subject_id").agg(*aggs), table, batch_id)

    writer = (_regions(spark, source, schema, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_subject_means(spark: SparkSession, table: str, features: Sequence[str]) -> DataFrame:
    """Current per-subject means in long form: subject_id, feature, rows, mean."""
    totals = _batches(spark, table).groupBy("subject_id").agg(
        *[F.sum(f"{part}{i}").alias(f"{part}{i}") for i in range(len(features)) for part in "ns"])
    items = [F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").cast("long").alias("rows"),
                      F.when(F.col(f"n{i}") > 0, F.col(f"s{i}") / F.col(f"n{i}")).alias("mean"))
             for i, f in enumerate(features)]
    return totals.select("subject_id", F.explode(F.array(*items)).alias("_m")).select(
        "subject_id", "_m.feature", "_m.rows", "_m.mean")


def month_profiles(spark: SparkSession, source: str, table: str, checkpoint: str,
                   schema: T.StructType, model: LogisticModel, files_per_batch: int = 1,
                   available_now: bool = True):
    """Running counts and sums of a saved model's standardized inputs per month of capture.

    A region counts for the month in which it was captured, however late it arrives.
    :func:`read_month_profiles` adds the batches up.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (f, m, s) in enumerate(zip(model.features, model.means, model.scales)):
        z = F.when(is_finite(col(f)), (col(f) - F.lit(m)) / F.lit(s))
        aggs += [F.count(z).alias(f"n{i}"), F.sum(z).alias(f"s{i}"), F.sum(z * z).alias(f"q{i}")]

    def write(arrived: DataFrame, batch_id: int) -> None:
        month = F.to_date(F.date_trunc("month", "captured_at")).alias("month")
        _write_batch(arrived.groupBy(month).agg(*aggs), table, batch_id)

    writer = (_regions(spark, source, schema, files_per_batch).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_month_profiles(spark: SparkSession, table: str, features: Sequence[str]) -> DataFrame:
    """month, feature, rows, missing, and the mean and population deviation of its z-scores.

    A mean far from 0 or a deviation far from 1 says that the month's regions differ from
    those that the model learnt from.
    """
    totals = _batches(spark, table).groupBy("month").agg(F.sum("rows").alias("rows"), *[
        F.sum(f"{part}{i}").alias(f"{part}{i}") for i in range(len(features)) for part in "nsq"])
    items = []
    for i, f in enumerate(features):
        n = F.when(F.col(f"n{i}") > 0, F.col(f"n{i}"))
        mean = F.col(f"s{i}") / n
        items.append(F.struct(F.lit(f).alias("feature"), (F.col("rows") - F.col(f"n{i}")).alias("missing"), mean.alias(
            "mean_z"), F.sqrt(F.greatest(F.col(f"q{i}") / n - mean * mean, F.lit(0.0) * n)).alias("std_z")))
    return totals.select("month", "rows", F.explode(F.array(*items)).alias("_m")).select(
        "month", "_m.feature", "rows", "_m.missing", "_m.mean_z", "_m.std_z")


def ingest_files(spark: SparkSession, source: str, table: str, checkpoint: str,
                 suffix: str = "_HE.csv", files_per_batch: int = 1, available_now: bool = True):
    """Parse each arriving upload version; log versions and rows batch by batch.

    Versions go to ``table/versions``, also those of files without data rows, and parsed
    rows to ``table/rows``.  :func:`read_current_files` keeps, for every file name, only
    the rows of its latest version, so a file that is uploaded again replaces its rows.
    """
    listing = (spark.readStream.schema(uploads.LISTING_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch).parquet(source))

    def write(arrived: DataFrame, batch_id: int) -> None:
        latest = uploads.latest_versions(arrived)
        _write_batch(uploads.subject_rows(latest, suffix), f"{table}/rows", batch_id)
        _write_batch(latest.select("file_name", "modified_at"), f"{table}/versions", batch_id)

    writer = listing.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_current_files(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the latest version of every file; of equal versions the last batch's counts."""
    latest = _batches(spark, f"{table}/versions").groupBy("file_name").agg(
        F.max_by(BATCH, F.struct("modified_at", BATCH)).alias(BATCH))
    return (_batches(spark, f"{table}/rows").join(latest, ["file_name", BATCH])
            .select("subject_id", "file_name", "roi", "feature", "value"))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows that a streaming job appended to a table."""
    return _batches(spark, table).drop(BATCH)
