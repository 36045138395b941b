"""Profiles of tables and features, and the merged subject table.

Profiles are single aggregate passes over wide tables whose one-row result is
reshaped into one row per column or feature inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortlab.functions.columns import col, finite_or_null, is_finite


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: column, type, non_null (NaN counts), rows and columns."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                      F.col(f"_nn{i}").alias("non_null")) for i, f in enumerate(fields)]
    return wide.select(F.explode(F.array(*items)).alias("_c"), F.col("_rows").alias("rows")).select(
        "_c.column", "_c.type", "_c.non_null", "rows", F.lit(len(fields)).alias("columns"))


def missing_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: missing (NULL, NaN or infinite) count and rate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~is_finite(col(f))).alias(f"_m{i}") for i, f in enumerate(features)]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(f).alias("feature"), F.col(f"_m{i}").alias("missing"))
             for i, f in enumerate(features)]
    return wide.select(F.explode(F.array(*items)).alias("_f"), "_rows").select(
        "_f.feature", "_f.missing",
        F.when(F.col("_rows") > 0, F.col("_f.missing") / F.col("_rows")).alias("rate"))


def top_missing(missing: DataFrame, k: int = 10) -> DataFrame:
    """The k features with the highest missing rate, ties by name (one row per feature in)."""
    w = Window.orderBy(F.col("rate").desc_nulls_last(), F.col("feature").asc())
    ranked = missing.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("feature", "rate", "rank")


def degenerate_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features with no finite value ('empty') or a single distinct finite value ('constant')."""
    aggs = []
    for i, f in enumerate(features):
        x = finite_or_null(col(f))
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    items = []
    for i, f in enumerate(features):
        reason = (F.when(F.col(f"n{i}") == 0, "empty")
                   .when(F.col(f"lo{i}") == F.col(f"hi{i}"), "constant"))
        items.append(F.struct(F.lit(f).alias("feature"), reason.alias("reason")))
    return (wide.select(F.explode(F.array(*items)).alias("_d")).select("_d.*")
                .where(F.col("reason").isNotNull()))


def duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null values that occur more than once anywhere in the listed columns."""
    long = df.select(F.explode(F.array(*[col(c).cast("string") for c in columns])).alias("value"))
    return (long.where(F.col("value").isNotNull()).groupBy("value")
                .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


# ---------------------------------------------------------------------------
# The merged subject table
# ---------------------------------------------------------------------------

SUBJECT_COLUMNS = ("subject_id", "label", "cohort", "site", "age", "stage", "trial_id",
                   "enrolled_at")


def merge_subjects(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """One current row per subject from the stored table plus new sheet rows.

    The label is the non-null label of the earliest-enrolled row that has one
    (its enrolment time is kept in ``label_enrolled_at`` so a later merge can
    compare); the other columns come from the earliest-enrolled row.  Merging
    the same rows again changes nothing.
    """
    new = incoming.select(*SUBJECT_COLUMNS,
                          F.when(F.col("label").isNotNull(), F.col("enrolled_at"))
                           .alias("label_enrolled_at"))
    rows = new if current is None else current.select(*SUBJECT_COLUMNS, "label_enrolled_at") \
        .unionByName(new)
    attrs = [c for c in SUBJECT_COLUMNS if c not in ("subject_id", "label")]
    earliest = F.min(F.struct(F.col("enrolled_at").alias("_o"),
                              *[F.col(c).alias(c) for c in attrs if c != "enrolled_at"]))
    first_label = F.min(F.when(F.col("label").isNotNull(),
                               F.struct(F.col("label_enrolled_at").alias("_o"),
                                        F.col("label").alias("v"))))
    merged = rows.groupBy("subject_id").agg(earliest.alias("_e"), first_label.alias("_l"))
    return merged.select("subject_id", F.col("_l.v").cast("int").alias("label"),
                         *[F.col(f"_e.{c}").alias(c) for c in attrs if c != "enrolled_at"],
                         F.col("_e._o").alias("enrolled_at"),
                         F.col("_l._o").alias("label_enrolled_at"))


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_subject_table(spark: SparkSession, path: str, with_label_time: bool = False) -> DataFrame:
    """The latest committed version of the subject table."""
    versions = _versions(spark, path)
    if not versions:
        raise AnalysisException(f"no subject table at {path}")
    df = spark.read.parquet(f"{path}/version={versions[-1]}")
    return df if with_label_time else df.select(*SUBJECT_COLUMNS)


def merge_subject_table(spark: SparkSession, path: str, incoming: DataFrame) -> int:
    """Merge sheet rows into the subject table at ``path``; returns the new version.

    Each merge writes a complete new version next to the old ones and commits
    it by its success marker, so a merge that fails part-way leaves the
    previous version current, and readers never see a half-written table.
    """
    versions = _versions(spark, path)
    current = read_subject_table(spark, path, with_label_time=True) if versions else None
    merged = merge_subjects(current, incoming)
    nxt = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{path}/version={nxt}")
    return nxt
