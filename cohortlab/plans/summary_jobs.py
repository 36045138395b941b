"""Small-sample validation on one summary row per subject: a hold-out and leave-one-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort, metrics, prepare, sampling, screening
from cohortlab.operators.leave_one_out import leave_one_out
from cohortlab.operators.logistic import score
from cohortlab.operators.validation import fit_one
from cohortlab.plans import inputs
from cohortlab.session import materialize, write_result
from cohortlab.sources import tables


def _standardized_means(spark: SparkSession, data_dir: str, threshold: float, name: str):
    """Labelled subjects' mean summaries, complete and z-scored on the features that pass the screen.

    The kept features are written under ``name``.
    """
    means = inputs.read(spark, data_dir, tables.SUBJECT_SUMMARIES).where(F.col("stat") == "mean")
    labels = cohort.subject_labels(inputs.subjects(spark, data_dir), attributes=()).where("label IS NOT NULL")
    rows = materialize(cohort.distinct_rows(means, "subject_id").join(labels.select("subject_id", "label"), "subject_id"))
    stats = write_result(screening.screen_correlation(rows, inputs.features_of(rows), "label", threshold), name)
    kept = screening.survivors(stats)
    complete = rows.where(prepare.all_finite(kept)).select("subject_id", "label", *map(screening.col, kept))
    return prepare.standardize(complete, prepare.fit_scaling(complete, kept)), kept


def evaluate_summaries_holdout(spark: SparkSession, data_dir: str, threshold: float = 0.36,
                               seed: int = 42) -> DataFrame:
    """Train on four fifths of the subjects' summaries and report the AUC on the rest.

    Writes the kept features (``summary_holdout_features``) and the test rows' ROC points
    (``summary_holdout_roc``).
    """
    rows, kept = _standardized_means(spark, data_dir, threshold, "summary_holdout_features")
    sides = materialize(sampling.holdout_rows(rows, row_key="subject_id", seed=seed))
    counts = {r["side"]: r["count"] for r in sides.groupBy("side").count().collect()}
    auc = None
    if kept and len(counts) == 2:
        model = fit_one(sides.where("side = 'train'"), kept, scale=False)
        test = materialize(score(sides.where("side = 'test'"), model).select("label", "probability"))
        write_result(metrics.roc_curve(test), "summary_holdout_roc")
        auc = metrics.roc_auc(test).first()["auc"]
    return spark.createDataFrame([(len(kept), counts.get("train", 0), counts.get("test", 0), auc)],
                                 "features int, train_rows bigint, test_rows bigint, auc double")


def evaluate_summaries_leave_one_out(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Predict each subject from the summaries of all others; one AUC over all predictions.

    Writes the kept features (``summary_leave_one_out_features``) and the pooled ROC points
    (``summary_leave_one_out_roc``).  When the screen keeps no feature, subjects have no
    probability.
    """
    rows, kept = _standardized_means(spark, data_dir, threshold, "summary_leave_one_out_features")
    if not kept:
        return rows.select("subject_id", F.col("label").cast("int").alias("label"),
                           F.lit(None).cast("double").alias("probability"), F.lit(None).cast("double").alias("auc"))
    found = materialize(leave_one_out(rows, kept))
    write_result(metrics.roc_curve(found), "summary_leave_one_out_roc")
    pooled = metrics.roc_auc(found).first()
    return found.withColumn("auc", F.lit(pooled["auc"] if pooled else None).cast("double"))
