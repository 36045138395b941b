"""Feature screening jobs: correlation screens, significance screens and
correlation matrices over the labelled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import col
from cohortlab.functions.themes import theme_of
from cohortlab.operators import cohort, profile, sampling, screening
from cohortlab.operators.logistic import univariate_logit
from cohortlab.operators.permutation import permutation_levels
from cohortlab.plans import inputs
from cohortlab.plans.cohort_jobs import bagged_cohort
from cohortlab.session import materialize, write_result
from cohortlab.sources import tables


def bagged_correlation_screen(spark: SparkSession, data_dir: str,
                              threshold: float = 0.2) -> DataFrame:
    """Features tracking the label on the bagged cohort (|r| > threshold), ranked by |r|."""
    bagged = bagged_cohort(spark, data_dir)
    features = [f for f in bagged.columns if f not in ("subject_id", "label", "bag", "rows")]
    kept = screening.screen_correlation(bagged, features, "label", threshold)
    return screening.rank_by_abs(kept).select("feature", "r", "rank")


def screen_correlation(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Features whose correlation with the label exceeds the threshold in magnitude."""
    rows = inputs.labelled(spark, data_dir)
    return screening.screen_correlation(rows, inputs.features_of(rows), "label", threshold)


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features ranked by |r| with the label, NULL r last, ties by name."""
    rows = inputs.labelled(spark, data_dir)
    stats = screening.label_correlations(rows, inputs.features_of(rows), "label")
    return screening.rank_by_abs(stats).select("feature", "r", "rank")


def subject_level_screen(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Correlation screen on per-subject means of zero-filled features."""
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    means = sampling.subject_mean(rows, features)
    stats = screening.label_correlations(means, features, "label")
    kept = stats.where(F.abs(F.col("r")) > F.lit(threshold))
    return screening.rank_by_abs(kept).select("feature", F.col("n").alias("subjects"), "r", "rank")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson r of the image features over distinct regions (pairwise complete)."""
    features = inputs.loading_features(spark, data_dir)
    obs = cohort.distinct_rows(inputs.observations(spark, data_dir))
    return screening.pairwise_correlations(obs, features)


def correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-subject mean and spread summary correlated with every other.

    Mean rows join spread rows by subject; clashing feature names become
    '<feature>_x' (mean) and '<feature>_y' (spread).
    """
    summaries = inputs.read(spark, data_dir, tables.SUBJECT_SUMMARIES).dropDuplicates(
        ["subject_id", "stat"])
    features = inputs.features_of(summaries)
    means = summaries.where(F.col("stat") == "mean").drop("stat")
    spreads = summaries.where(F.col("stat") == "std").drop("stat")
    joined = cohort.join_summaries(means, spreads, "subject_id")
    variables = [f"{f}_x" for f in features] + [f"{f}_y" for f in features]
    return screening.pairwise_correlations(joined, variables)


def feature_correlation_report(spark: SparkSession, data_dir: str,
                               threshold: float = 0.2) -> DataFrame:
    """Correlation matrix of the features that pass the label-correlation screen."""
    rows = inputs.labelled(spark, data_dir)
    kept = screening.survivors(
        screening.screen_correlation(rows, inputs.features_of(rows), "label", threshold))
    return screening.pairwise_correlations(rows, kept)


def significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate logistic fit per feature, ranked by p-value, with input profiles written.

    Writes the table's shape (``significance_input_profile``), the screening
    table (``significance_report``) and the ten features with the highest
    missing rate (``significance_top_missing``).
    """
    rows = materialize(inputs.labelled(spark, data_dir))
    features = inputs.features_of(rows)
    fits = univariate_logit(rows, features)
    report = screening.rank_ascending(fits, "p_value").select(
        "feature", "n", "coefficient", "odds_ratio", "z", "p_value", "status", "rank")
    shape = profile.table_profile(rows).select("rows", "columns").limit(1)
    write_result(shape, "significance_input_profile")
    write_result(profile.top_missing(profile.missing_profile(rows, features), 10), "significance_top_missing")
    return write_result(report, "significance_report")


def screen_significance(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Features with univariate logistic p-value below alpha, in ascending p."""
    rows = inputs.labelled(spark, data_dir)
    fits = univariate_logit(rows, inputs.features_of(rows))
    kept = fits.where((F.col("status") == "ok") & (F.col("p_value") < F.lit(alpha)))
    return screening.rank_ascending(kept, "p_value").select("feature", "p_value", "rank")


def screen_two_stage(spark: SparkSession, data_dir: str, alpha: float = 0.05,
                     threshold: float = 0.2) -> DataFrame:
    """Features passing the significance screen and then the correlation screen.

    The survivors, of which there may be none, are written as ``two_stage_features``.
    """
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    fits = univariate_logit(rows, features)
    significant = [r["feature"] for r in fits.where(
        (F.col("status") == "ok") & (F.col("p_value") < F.lit(alpha))).select("feature").collect()]
    corr = screening.label_correlations(rows, significant, "label") if significant else None
    if corr is None:
        return write_result(fits.where(F.lit(False)).select(
            "feature", "p_value", F.lit(None).cast("double").alias("r")), "two_stage_features")
    out = (fits.select("feature", "p_value")
               .join(corr.where(F.abs(F.col("r")) > F.lit(threshold)).select("feature", "r"),
                     "feature"))
    return write_result(out, "two_stage_features")


def univariate_logit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Univariate logistic fits on per-subject means (finite values only)."""
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    means = sampling.subject_mean(rows, features, zero_fill=False)
    return univariate_logit(means, features).select(
        "feature", "n", "coefficient", "odds_ratio", "p_value", "status")


def permutation_screen(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Features whose link to the outcome is no accident, with subjects as evidence.

    Regions of one subject are no independent witnesses, so each subject counts once, with
    its mean; and as many features are tried, the chance that any of them does as well
    (``p_family``) decides.
    """
    features = inputs.loading_features(spark, data_dir)
    means = materialize(sampling.subject_mean(inputs.labelled(spark, data_dir), features, zero_fill=False))
    return permutation_levels(means, features).withColumn(
        "significant", F.coalesce(F.col("p_family") < alpha, F.lit(False)))


def tag_feature_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tissue theme of every feature named by the delivered loadings or the saved model."""
    names = (inputs.read(spark, data_dir, tables.FACTOR_LOADINGS).select("feature")
             .union(inputs.read(spark, data_dir, tables.MODEL_WEIGHTS).select("feature"))
             .distinct())
    return names.select("feature", theme_of(col("feature")).alias("theme"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, views named as the tables) for the jobs above.
# ---------------------------------------------------------------------------

LABEL_CORRELATIONS_SQL = inputs.LABELLED_ROWS_SQL + """
, sel AS (SELECT row_id, label,
                    COLUMNS(lambda c: c NOT IN (""" + inputs.REGION_KEY_COLUMNS_SQL + """))
             FROM labelled),
long AS (SELECT * FROM sel UNPIVOT INCLUDE NULLS
         (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, label))))),
stats AS (
  SELECT feature, count(x)::BIGINT AS n,
         CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(CASE WHEN x IS NOT NULL THEN label END) > 0
              THEN corr(x, label::DOUBLE) END AS r
  FROM (SELECT feature, label, CASE WHEN isfinite(value) THEN value END AS x FROM long)
  GROUP BY feature)
"""

SCREEN_CORRELATION_SQL = LABEL_CORRELATIONS_SQL + """
SELECT feature, n, r FROM stats WHERE abs(r) > 0.2
"""

RANK_FEATURES_SQL = LABEL_CORRELATIONS_SQL + """
SELECT feature, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::INTEGER AS rank
FROM stats
"""

TAG_FEATURE_THEMES_SQL = """
WITH names AS (SELECT feature FROM factor_loadings UNION SELECT feature FROM model_weights),
patterns(pattern, ord, theme) AS (VALUES ('epithelial', 0, 'Epithelium'), ('stroma', 1, 'Stroma'),
                                         ('tils', 2, 'TILs'), ('junk', 3, 'Necrosis'),
                                         ('ripleysk', 4, 'Interactions')),
hits AS (SELECT n.feature, p.theme,
                row_number() OVER (PARTITION BY n.feature ORDER BY instr(n.feature, p.pattern), p.ord) AS k
         FROM names n JOIN patterns p ON instr(n.feature, p.pattern) > 0)
SELECT n.feature, coalesce(h.theme, 'Other') AS theme
FROM names n LEFT JOIN (SELECT * FROM hits WHERE k = 1) h USING (feature)
"""
