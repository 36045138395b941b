"""What a model is worth somewhere else, or next to another one: unseen sites, factors
instead of features, and images next to what the clinic knows already."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import col
from cohortlab.operators import metrics, sampling
from cohortlab.operators.model_sets import SharedRows, TrainingSet, train_correlations
from cohortlab.operators.prepare import all_finite
from cohortlab.plans import inputs
from cohortlab.plans.factor_jobs import FACTOR_COLUMNS, given_factor_scores
from cohortlab.plans.fold_jobs import FOLDS, fit_and_score, kept_features
from cohortlab.session import materialize, run_path
from cohortlab.sources.results import read_results, write_results

_NUMERALS = {"I": 1, "II": 2, "III": 3, "IV": 4}


def validate_across_sites(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Leave out each site in turn: screen, scale and train on the others, then predict it.

    A site's own rows never reach its model.  Sites whose screen keeps no feature, or that
    have no other site to learn from, have no metrics.
    """
    features = inputs.loading_features(spark, data_dir)
    rows = materialize(inputs.labelled(spark, data_dir, attributes=("site",)).select(
        "row_id", "subject_id", "label", "site", *map(col, features)))
    within = train_correlations(rows, features, "site")
    sets = [TrainingSet(kept_features(within[site], threshold), "site", site) for site in sorted(within)]
    shared = SharedRows(rows, sorted({f for s in sets for f in s.features}), ["site"])
    _, quality = fit_and_score(shared, sets, [m for m, s in enumerate(sets) if s.features])
    complete = reduce(Column.__or__, [(F.col("site") == s.fold) & all_finite(s.features) for s in sets], F.lit(False))
    counts = {r["site"]: (r["subjects"], r["rows"]) for r in rows.where(complete).groupBy("site").agg(
        F.countDistinct("subject_id").alias("subjects"), F.count(F.lit(1)).alias("rows")).collect()}
    return spark.createDataFrame(
        [(s.fold, len(s.features), *counts.get(s.fold, (0, 0)), *quality.get(m, (None, None))) for m, s in enumerate(sets)],
        "site string, features int, subjects bigint, test_rows bigint, auc double, accuracy double")


def compare_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do four tissue factors predict the outcome as well as the features that they summarize?

    Both models see the same rows and folds.  Their fold results are saved as
    ``features_folds`` and ``factors_folds``; the comparison with a paired t-test reads them
    back by name.
    """
    features = tuple(inputs.loading_features(spark, data_dir))
    labelled = materialize(inputs.labelled(spark, data_dir))
    folds = sampling.snake_subject_folds(labelled, k=FOLDS).select("subject_id", "fold")
    scores = given_factor_scores(spark, data_dir).select("row_id", *FACTOR_COLUMNS)
    rows = labelled.join(scores, "row_id").join(folds, "subject_id")
    shared = SharedRows(rows, [*features, *FACTOR_COLUMNS], ["fold"])
    kinds = {"features": features, "factors": FACTOR_COLUMNS}
    sets = [TrainingSet(names, "fold", fold) for names in kinds.values() for fold in range(1, FOLDS + 1)]
    _, quality = fit_and_score(shared, sets, list(range(len(sets))))
    counts = {r["fold"]: r["count"] for r in shared.data.groupBy("fold").count().collect()}
    path = run_path(spark, "factor_model_comparison")
    write_results({f"{kind}_folds": spark.createDataFrame(
        [(fold, "auc", quality.get(k * FOLDS + fold - 1, (None,))[0]) for fold in range(1, FOLDS + 1) if fold in counts],
        "fold int, metric string, value double") for k, kind in enumerate(kinds)}, path)
    saved = [{r["fold"]: r["auc"] for r in read_results(spark, path, f"{kind}_folds", ["auc"], by=["fold"]).collect()}
             for kind in kinds]
    table = [(fold, counts[fold], a, b, None if a is None or b is None else b - a, None, None)
             for fold, a, b in ((fold, saved[0][fold], saved[1][fold]) for fold in sorted(counts))]
    both = [r for r in table if r[4] is not None]
    test = metrics.paired_t_test([(r[2], r[3]) for r in both])
    means = [sum(r[k] for r in both) / len(both) if both else None for k in (2, 3, 4)]
    # Equal differences leave the test without a finite statistic.
    t = test["t"] if test["t"] is not None and abs(test["t"]) != float("inf") else None
    table.append((None, sum(counts.values()), *means, t, None if t is None else test["p_value"]))
    return spark.createDataFrame(table, "fold int, test_rows bigint, auc_features double, auc_factors double, "
                                        "difference double, t double, p_value double")


def stage_number(stage: Column) -> Column:
    """1 to 4 from a stage as entered, such as 'stage IIIa'; other text is NULL."""
    plain = F.regexp_replace(F.regexp_replace(F.upper(stage), r"\s|STAGE", ""), "[ABC]$", "")
    return F.create_map(*[F.lit(x) for pair in _NUMERALS.items() for x in pair])[plain].cast("double")


def clinical_added_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold AUC of outcome models on age and stage, on image features, and on both.

    All three models see the same subjects: those with every value known.
    """
    features = inputs.loading_features(spark, data_dir)
    labelled = materialize(inputs.labelled(spark, data_dir))
    folds = sampling.snake_subject_folds(labelled, k=FOLDS).select("subject_id", "fold")
    images = sampling.subject_mean(labelled, features, zero_fill=False)
    sheet = inputs.subjects(spark, data_dir).select(
        "subject_id", "enrolled_at", F.col("age").cast("double").alias("age"), stage_number(F.col("stage")).alias("stage"))

    def first_known(name: str) -> Column:
        """The earliest known value; the greatest when several are as early."""
        return (-F.min(F.when(F.col(name).isNotNull(), F.struct("enrolled_at", (-F.col(name)).alias("v"))))["v"]).alias(name)

    known = sheet.groupBy("subject_id").agg(first_known("age"), first_known("stage"))
    clinical = ("age", "stage")
    kinds = {"clinical": clinical, "image": tuple(features), "both": (*clinical, *features)}
    rows = images.join(known, "subject_id").join(folds, "subject_id").where(all_finite(kinds["both"]))
    shared = SharedRows(rows, kinds["both"], ["fold"], keys=("subject_id",))
    sets = [TrainingSet(names, "fold", fold) for names in kinds.values() for fold in range(1, FOLDS + 1)]
    _, quality = fit_and_score(shared, sets, list(range(len(sets))))
    n, table = shared.data.count(), []
    for k, kind in enumerate(kinds):
        found = [auc for m in range(k * FOLDS, (k + 1) * FOLDS) if (auc := quality.get(m, (None,))[0]) is not None]
        table.append((kind, n, sum(found) / len(found) if found else None))
    return spark.createDataFrame(table, "model string, subjects bigint, auc double")
