"""Split and fold assignment jobs over the labelled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import col
from cohortlab.operators import sampling
from cohortlab.operators.prepare import all_finite
from cohortlab.plans import inputs


def holdout_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Labelled regions split at random; exactly ceil(test_size * n) are 'test'."""
    rows = inputs.labelled(spark, data_dir)
    return sampling.holdout_rows(rows, test_size=test_size, seed=seed).select(
        "row_id", "subject_id", "side")


def holdout_subjects(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Labelled subjects split at random; all rows of a subject share its side."""
    rows = inputs.labelled(spark, data_dir)
    return sampling.holdout_subjects(rows, test_size=test_size, seed=seed).select(
        "row_id", "subject_id", "side")


def kfold_rows(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled regions in k shuffled folds whose sizes differ by at most one."""
    rows = inputs.labelled(spark, data_dir)
    return sampling.kfold_rows(rows, k=k, seed=seed).select("row_id", "fold")


def kfold_subjects(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Unshuffled subject folds balanced by row count (snake order)."""
    rows = inputs.labelled(spark, data_dir)
    return sampling.kfold_subjects(rows, k=k).select("row_id", "subject_id", "fold")


def kfold_stratified_subjects(spark: SparkSession, data_dir: str, k: int = 5,
                              seed: int = 42) -> DataFrame:
    """Seeded subject folds balanced by subject label."""
    rows = inputs.labelled(spark, data_dir)
    return sampling.kfold_stratified_subjects(rows, k=k, seed=seed).select(
        "row_id", "subject_id", "fold")


def leave_one_row_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled region is its own fold."""
    rows = inputs.labelled(spark, data_dir)
    return rows.select("row_id", F.col("row_id").cast("long").alias("fold"))


def leave_one_subject_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fold per subject over complete labelled regions; folds with an empty side drop."""
    model = inputs.saved_model(spark, data_dir)
    rows = inputs.labelled(spark, data_dir).where(all_finite(model.features))
    per = rows.groupBy("subject_id").agg(F.count(F.lit(1)).alias("test_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_total")).withColumn("_j", F.lit(0))
    out = (per.withColumn("_j", F.lit(0)).join(F.broadcast(total), "_j")
              .withColumn("train_rows", F.col("_total") - F.col("test_rows")))
    return (out.where((F.col("test_rows") > 0) & (F.col("train_rows") > 0))
               .select(F.col("subject_id").alias("fold"), "test_rows", "train_rows"))


def fold_profile(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rows, subjects and label counts per snake-order subject fold."""
    rows = inputs.labelled(spark, data_dir)
    folds = sampling.snake_subject_folds(rows, k=k)
    labels = rows.select("subject_id", "label").distinct()
    per_subject = folds.join(labels, "subject_id")
    return per_subject.groupBy("fold").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("subjects"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"))


def augment_gaussian(spark: SparkSession, data_dir: str, copies: int = 1, std: float = 0.01,
                     seed: int = 42) -> DataFrame:
    """Labelled regions plus a noisy copy with N(0, std^2) noise on each finite feature value."""
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    out = sampling.augment_gaussian(rows, features, copies=copies, std=std, seed=seed)
    return out.select("row_id", "copy", "subject_id", "label", *[col(f) for f in features])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, views named as the tables) for the jobs above.
# ---------------------------------------------------------------------------

SNAKE_FOLDS_SQL = inputs.LABELLED_ROWS_SQL + """
, sizes AS (SELECT subject_id, count(DISTINCT row_id) AS n FROM labelled GROUP BY subject_id),
ordered AS (SELECT subject_id, n, row_number() OVER (ORDER BY n DESC, subject_id) - 1 AS i FROM sizes),
folds AS (SELECT subject_id, n,
                 (CASE WHEN (i // 5) % 2 = 0 THEN i % 5 + 1 ELSE 5 - i % 5 END)::INTEGER AS fold
          FROM ordered)
"""

KFOLD_SUBJECTS_SQL = SNAKE_FOLDS_SQL + """
SELECT l.row_id, l.subject_id, f.fold FROM labelled l JOIN folds f USING (subject_id)
"""

FOLD_PROFILE_SQL = SNAKE_FOLDS_SQL + """
, subj AS (SELECT DISTINCT subject_id, label FROM labelled)
SELECT f.fold, sum(f.n)::BIGINT AS rows, count(*)::BIGINT AS subjects,
       count(*) FILTER (WHERE s.label = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE s.label = 0)::BIGINT AS negatives
FROM folds f JOIN subj s USING (subject_id) GROUP BY f.fold
"""

LEAVE_ONE_ROW_OUT_SQL = inputs.LABELLED_ROWS_SQL + """
SELECT row_id, row_id::BIGINT AS fold FROM labelled
"""

LEAVE_ONE_SUBJECT_OUT_SQL = inputs.LABELLED_ROWS_SQL + """
, complete AS (""" + inputs.scored_sql("labelled") + """),
per AS (SELECT subject_id, count(*) AS t FROM complete GROUP BY subject_id)
SELECT subject_id AS fold, t::BIGINT AS test_rows,
       ((SELECT count(*) FROM complete) - t)::BIGINT AS train_rows
FROM per WHERE (SELECT count(*) FROM complete) - t > 0
"""
