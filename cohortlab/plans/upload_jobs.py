"""From a folder of per-subject uploads to the features that track the outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort
from cohortlab.operators.logistic import univariate_logit_long
from cohortlab.session import write_result
from cohortlab.sources import uploads


def screen_upload_folder(spark: SparkSession, folder: str, subjects: DataFrame,
                         suffix: str = "_HE.csv", alpha: float = 0.05) -> DataFrame:
    """One univariate logistic fit for every feature that the folder's files name.

    Each file name's latest version counts; its name without ``suffix`` is the subject.
    Values bind to features by header, so files may order or choose their columns freely.
    Lines of subjects without a label drop.  A feature that no labelled line has a value of
    is 'degenerate' with n 0.  The stacked rows are written as ``upload_rows``, all features
    as ``upload_features`` and those with p below ``alpha`` as ``upload_features_significant``.
    """
    listing = uploads.latest_versions(uploads.read_upload_folder(spark, folder, f"*{suffix}"))
    labels = cohort.subject_labels(subjects, attributes=()).where("label IS NOT NULL").select("subject_id", "label")
    rows = write_result(uploads.subject_rows(listing, suffix).join(labels, "subject_id"), "upload_rows")
    fits = univariate_logit_long(rows).select("feature", "n", "coefficient", "odds_ratio", "p_value", "status")
    report = uploads.column_names(listing).join(fits, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).alias("n"), "coefficient", "odds_ratio", "p_value",
        F.coalesce("status", F.lit("degenerate")).alias("status"),
        F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"))
    report = write_result(report, "upload_features")
    write_result(report.where("significant"), "upload_features_significant")
    return report
