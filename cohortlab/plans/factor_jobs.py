"""Factor analysis jobs: adequacy checks, extraction and rotation, scores, and
validation of models built on factor scores."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort, factors, metrics, profile, sampling, screening
from cohortlab.operators.validation import fit_one
from cohortlab.operators.logistic import score
from cohortlab.plans import inputs
from cohortlab.plans.fold_jobs import factor_folds
from cohortlab.session import materialize, write_result
from cohortlab.sources import tables

FACTOR_COLUMNS = ("factor_1", "factor_2", "factor_3", "factor_4")


def _distinct_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.distinct_rows(inputs.observations(spark, data_dir))


def usable_features(df: DataFrame, max_missing: float = 0.2) -> list[str]:
    """Features with a missing rate below the limit that are not empty or constant."""
    features = inputs.features_of(df)
    missing = profile.missing_profile(df, features)
    ok = {r["feature"] for r in missing.where(F.col("rate") < F.lit(max_missing)).collect()}
    bad = {r["feature"] for r in profile.degenerate_features(df, features).collect()}
    return [f for f in features if f in ok and f not in bad]


def scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of the image features' correlation matrix, descending, and Kaiser's count."""
    features = inputs.loading_features(spark, data_dir)
    _, _, _, R = screening.correlation_summary(_distinct_obs(spark, data_dir), features)
    ev = factors.eigenvalues(R)
    k = int(np.sum(ev > 1.0))
    rows = [(i + 1, float(v), k) for i, v in enumerate(ev)]
    return spark.createDataFrame(rows, "position int, eigenvalue double, factors int")


def factor_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determinant, Bartlett's sphericity test and KMO of the image features."""
    features = inputs.loading_features(spark, data_dir)
    n, _, _, R = screening.correlation_summary(_distinct_obs(spark, data_dir), features)
    a = factors.adequacy(R, n)
    rows = [(f, float(a["kmo_feature"][j]), a["kmo_overall"], n, a["log_det"], a["singular"],
             a["chi2"], a["df"], a["p_value"]) for j, f in enumerate(features)]
    schema = ("feature string, kmo_feature double, kmo_overall double, n bigint, log_det double, "
              "singular boolean, chi2 double, df int, p_value double")
    return spark.createDataFrame(rows, schema)


def given_factor_model(spark: SparkSession, data_dir: str,
                       df: DataFrame | None = None) -> factors.FactorModel:
    """The delivered loadings with scaling and correlations of complete regions."""
    loadings = inputs.read(spark, data_dir, tables.FACTOR_LOADINGS)
    feats, L = factors.loadings_matrix(loadings, FACTOR_COLUMNS)
    source = df if df is not None else _distinct_obs(spark, data_dir)
    n, means, sds, R = screening.correlation_summary(source, feats)
    return factors.given_loadings(feats, L, R, means, sds)


def given_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression scores of complete regions on the four delivered factors."""
    model = given_factor_model(spark, data_dir)
    complete = screening.complete_rows(_distinct_obs(spark, data_dir), model.features)
    return factors.factor_scores(complete, model)


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores Z inv(R) L of every complete region on the four delivered factors."""
    return given_factor_scores(spark, data_dir)


def project_external_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """External regions scored on the delivered factors with the internal scaling and R.

    The loading features the external cohort lacks are written as
    ``external_missing_loading_features``.
    """
    loadings = inputs.read(spark, data_dir, tables.FACTOR_LOADINGS)
    external = cohort.distinct_rows(inputs.external_observations(spark, data_dir))
    feats, L = factors.loadings_matrix(loadings, FACTOR_COLUMNS)
    present = [j for j, f in enumerate(feats) if f in external.columns]
    missing = [f for f in feats if f not in external.columns]
    write_result(spark.createDataFrame([(f,) for f in missing], "feature string"),
                 "external_missing_loading_features")
    sub = [feats[j] for j in present]
    n, means, sds, R = screening.correlation_summary(_distinct_obs(spark, data_dir), sub)
    model = factors.given_loadings(sub, L[present], R, means, sds)
    complete = screening.complete_rows(external, sub)
    return factors.factor_scores(complete, model)


def _fit(spark: SparkSession, data_dir: str, method: str, rotation: str | None):
    obs = _distinct_obs(spark, data_dir)
    features = usable_features(obs)
    n, means, sds, R = screening.correlation_summary(obs, features)
    return obs, factors.fit_factors(R, features, means, sds, method=method, rotation=rotation)


def _loadings(spark: SparkSession, obs: DataFrame, model: factors.FactorModel) -> DataFrame:
    """The loadings table, with a row without factor for each feature that was left out."""
    left_out = [(f,) for f in inputs.features_of(obs) if f not in model.features]
    return factors.loadings_table(spark, model).unionByName(
        spark.createDataFrame(left_out, "feature string"), allowMissingColumns=True)


def factors_ml_promax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood loadings with promax rotation; k by eigenvalues above one.

    Here and in the other extractions, features that are constant or missing in a fifth of
    the regions or more cannot take part; they are returned with NULL factor and loading.
    """
    return _loadings(spark, *_fit(spark, data_dir, "ml", "promax"))


def factors_ml_oblimin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood loadings with direct oblimin (gamma 0) rotation."""
    return _loadings(spark, *_fit(spark, data_dir, "ml", "oblimin"))


def factors_minres_promax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-residual loadings with promax rotation."""
    return _loadings(spark, *_fit(spark, data_dir, "minres", "promax"))


def factors_principal_promax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal-component loadings with promax rotation."""
    return _loadings(spark, *_fit(spark, data_dir, "principal", "promax"))


def factors_unrotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrotated maximum-likelihood loadings; posterior-mean scores written.

    The scores of complete regions are written as ``unrotated_factor_scores``.
    """
    obs, model = _fit(spark, data_dir, "ml", None)
    complete = screening.complete_rows(obs, model.features)
    scores = factors.factor_scores(complete, model, weights=factors.posterior_weights(model))
    write_result(scores, "unrotated_factor_scores")
    return _loadings(spark, obs, model)


def salient_variables(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Per factor, the delivered features whose |loading| exceeds the threshold."""
    loadings = inputs.read(spark, data_dir, tables.FACTOR_LOADINGS)
    return factors.salient_loadings(loadings, FACTOR_COLUMNS, threshold)


def salient_variables_wide(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """One ragged column of salient feature names per factor, padded with NULL."""
    long = salient_variables(spark, data_dir, threshold)
    wide = long.groupBy("position").pivot("factor", list(range(1, len(FACTOR_COLUMNS) + 1))) \
        .agg(F.first("feature"))
    return wide.select("position", *[F.col(str(i + 1)).alias(c)
                                     for i, c in enumerate(FACTOR_COLUMNS)])


def cross_loading_features(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Features salient on two or more of the delivered factors."""
    listed = profile.duplicate_values(salient_variables_wide(spark, data_dir, threshold), FACTOR_COLUMNS)
    return listed.select(F.col("value").alias("feature"), F.col("count").cast("int").alias("factors"))


def _factor_cohort(spark: SparkSession, rows: DataFrame, external: DataFrame, threshold: float):
    """Screen by correlation, fit ML + promax factors on complete labelled rows,
    and score internal and external rows with the fitted model.

    Returns None when no feature passes the screen or no row is complete on those that do.
    """
    kept = screening.survivors(
        screening.screen_correlation(rows, inputs.features_of(rows), "label", threshold))
    complete = screening.complete_rows(rows, kept)
    n, means, sds, R = screening.correlation_summary(complete, kept) if kept else (0, None, None, None)
    if not n:
        return None
    model = factors.fit_factors(R, kept, means, sds, method="ml", rotation="promax")
    keys = ("row_id", "subject_id", "label")
    internal = factors.factor_scores(complete, model, keep=keys)
    # The external cohort is scored on the features that it has.
    shared = [j for j, f in enumerate(model.features) if f in external.columns]
    if not shared:
        raise ValueError("the external cohort has none of the screened features")
    partial = replace(model, features=tuple(model.features[j] for j in shared),
                      loadings=model.loadings[shared], uniquenesses=model.uniquenesses[shared],
                      means=model.means[shared], scales=model.scales[shared],
                      correlation=model.correlation[np.ix_(shared, shared)])
    projected = factors.factor_scores(screening.complete_rows(external, partial.features), partial, keep=keys)
    names = [f"factor_{i + 1}" for i in range(model.k)]
    return model, projected, fit_one(internal, names)


def evaluate_factors(spark: SparkSession, data_dir: str, threshold: float = 0.25,
                     k: int = 5, seed: int = 42) -> DataFrame:
    """Cross-validate models on ML + promax factor scores, then test one on the external cohort.

    Each fold screens features and fits its factors on its training rows only.  Returns rows
    (scope, fold, rows, auc, accuracy) for each fold, the fold mean and the external cohort,
    whose model learns from all internal rows; that model's loadings are written as
    ``evaluate_factors_loadings``.  Where a screen keeps no feature the metrics are NULL.
    """
    rows = materialize(sampling.kfold_stratified_subjects(inputs.labelled(spark, data_dir), k=k, seed=seed))
    per = factor_folds(spark, rows, threshold).select(
        F.lit("fold").alias("scope"), "fold", F.col("test_rows").alias("rows"), "auc", "accuracy")
    per = materialize(per)
    mean = per.agg(F.lit("mean").alias("scope"), F.lit(None).cast("int").alias("fold"),
                   F.sum("rows").alias("rows"), F.avg("auc").alias("auc"),
                   F.avg("accuracy").alias("accuracy"))
    found = _factor_cohort(spark, rows.drop("fold"), inputs.labelled(spark, data_dir, external=True), threshold)
    tested = (0, None, None)
    if found:
        model, projected, final = found
        write_result(factors.loadings_table(spark, model), "evaluate_factors_loadings")
        scored = materialize(score(projected, final).select("label", "probability", "prediction"))
        values = {r["metric"]: r["value"] for r in metrics.metrics_long(scored).collect()}
        tested = (scored.count(), values.get("auc"), values.get("accuracy"))
    external = spark.createDataFrame([("external", None, *tested)], per.schema)
    return per.unionByName(mean).unionByName(external)


def external_factor_validation(spark: SparkSession, data_dir: str,
                               threshold: float = 0.25) -> DataFrame:
    """Fit factors on the screened internal cohort, train on the scores, project the
    external cohort and report seven classification metrics on it.

    All metrics are NULL when the screen keeps no feature.
    """
    found = _factor_cohort(spark, materialize(inputs.labelled(spark, data_dir)),
                           inputs.labelled(spark, data_dir, external=True), threshold)
    if found is None:
        return spark.createDataFrame([(m, None) for m in metrics.METRICS], "metric string, value double")
    _, projected, final = found
    return metrics.metrics_long(score(projected, final))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, views named as the tables) for the jobs above.
# ---------------------------------------------------------------------------

SALIENT_LOADINGS_SQL = """
WITH long AS (UNPIVOT factor_loadings ON factor_1, factor_2, factor_3, factor_4
              INTO NAME name VALUE loading)
SELECT CAST(substr(name, 8) AS INTEGER) AS factor,
       row_number() OVER (PARTITION BY name ORDER BY feature)::INTEGER AS position,
       feature, loading
FROM long WHERE abs(loading) > 0.6
"""

CROSS_LOADING_FEATURES_SQL = """
SELECT feature, count(*)::INTEGER AS factors FROM (""" + SALIENT_LOADINGS_SQL + """)
GROUP BY feature HAVING count(*) >= 2
"""
