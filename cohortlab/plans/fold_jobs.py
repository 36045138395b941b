"""Cross-validations whose folds choose for themselves: screens, factors and scaling that
never see the test rows, and several ways to cut the same rows into folds.

All models of a job are fitted by the same scans (:mod:`cohortlab.operators.model_sets`).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators import factors, metrics, sampling, screening
from cohortlab.operators.logistic import INTERCEPT, weights_table
from cohortlab.operators.model_sets import (Inputs, SharedRows, TrainingSet, logistic_model,
                                            train_correlations)
from cohortlab.operators.prepare import all_finite
from cohortlab.plans import inputs
from cohortlab.session import materialize, write_result

FOLDS = 5


def kept_features(correlations: dict[str, float | None], threshold: float) -> tuple[str, ...]:
    """The features whose |r| exceeds the threshold, by name."""
    return tuple(sorted(f for f, r in correlations.items() if r is not None and abs(r) > threshold))


def _counts(rows: DataFrame, sets: Sequence[TrainingSet]) -> list[int]:
    """Rows of each set's own fold that are complete on its features."""
    if not sets:
        return []
    counts = rows.agg(*[F.count_if((F.col(s.split) == s.fold) & all_finite(s.features)).alias(str(m))
                        for m, s in enumerate(sets)]).first()
    return list(counts)


def fit_and_score(shared: SharedRows, sets: list[TrainingSet], wanted: list[int]):
    """Models of the wanted sets on standardized features, and AUC and accuracy, all by number.

    Sets without training rows have neither.
    """
    chosen = [sets[m] for m in wanted]
    moments = shared.moments(chosen)
    usable = [k for k, found in enumerate(moments) if found.rows]
    chosen, wanted = [chosen[k] for k in usable], [wanted[k] for k in usable]
    moments = [moments[k] for k in usable]
    if not chosen:
        return {}, {}
    views = [Inputs.standardized(found) for found in moments]
    thetas = shared.fit(chosen, views)
    models = {m: logistic_model(*parts) for m, *parts in zip(wanted, chosen, moments, thetas)}
    quality = _quality(shared.score(chosen, views, thetas))
    return models, {m: quality.get(k, (None, None)) for k, m in enumerate(wanted)}


def _quality(scored: DataFrame) -> dict[int, tuple[float | None, float | None]]:
    """(auc, accuracy) by model number."""
    scored = materialize(scored.select("model", "label", "probability", "prediction"))
    accuracy = scored.groupBy("model").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    both = metrics.roc_auc(scored, by=["model"]).join(accuracy, "model")
    return {r["model"]: (r["auc"], r["accuracy"]) for r in both.collect()}


def compare_screen_scope(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Test AUC and accuracy per fold when features are screened on all rows or on training rows.

    Screening on all rows lets the test rows pick the features that suit them; the
    difference between both scopes is what that flatters the model by.  A fold whose screen
    keeps no feature has test rows but no model.
    """
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    rows = materialize(sampling.kfold_subjects(rows, k=FOLDS).select("row_id", "subject_id", "label", "fold", *map(
        screening.col, features)))
    overall = {r["feature"]: r["r"] for r in screening.label_correlations(rows, features).collect()}
    within = train_correlations(rows, features, "fold")
    sets, scopes = [], []
    for fold in range(1, FOLDS + 1):
        for scope, found in (("all", overall), ("train", within.get(fold, {}))):
            sets.append(TrainingSet(kept_features(found, threshold), "fold", fold))
            scopes.append(scope)
    shared = SharedRows(rows, sorted({f for s in sets for f in s.features}), ["fold"])
    _, quality = fit_and_score(shared, sets, [m for m, s in enumerate(sets) if s.features])
    return spark.createDataFrame(
        [(s.fold, scope, len(s.features), n, *quality.get(m, (None, None)))
         for m, (s, scope, n) in enumerate(zip(sets, scopes, _counts(rows, sets)))],
        "fold int, scope string, features int, test_rows bigint, auc double, accuracy double")


def compare_splitters(spark: SparkSession, data_dir: str, threshold: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """One model under row folds, size-balanced subject folds and stratified subject folds.

    Rows of one subject resemble each other, so row folds look better than they are:
    ``shared_subjects`` counts the subjects that a fold shares with its training rows.  The
    weights of every splitter's best folds, by accuracy and by AUC, are written as
    ``splitter_best_weights``.
    """
    rows = materialize(inputs.labelled(spark, data_dir))
    kept = tuple(screening.survivors(screening.screen_correlation(
        rows, inputs.features_of(rows), "label", threshold)))
    folded = rows.select("row_id", "subject_id", "label", *map(screening.col, kept))
    folds = {"rows": sampling.kfold_rows(folded, k=FOLDS, seed=seed),
             "subjects": sampling.kfold_subjects(folded, k=FOLDS),
             "stratified": sampling.kfold_stratified_subjects(folded, k=FOLDS, seed=seed)}
    for splitter, cut in folds.items():
        folded = folded.join(cut.select("row_id", F.col("fold").alias(splitter)), "row_id")
    shared = SharedRows(folded.where(all_finite(kept)), kept, list(folds))
    sets = [TrainingSet(kept, splitter, fold) for splitter in folds for fold in range(1, FOLDS + 1)]
    models, quality = fit_and_score(shared, sets, list(range(len(sets))) if kept else [])
    overlap = _shared_subjects(shared.data, list(folds))
    table = []
    for splitter in folds:
        own = [(m, s.fold, *quality.get(m, (None, None))) for m, s in enumerate(sets) if s.split == splitter]
        best = [max((o for o in own if o[k] is not None), key=lambda o: (o[k], -o[1]), default=(None,))[0]
                for k in (3, 2)]
        table += [(splitter, fold, *overlap.get((splitter, fold), (0, 0)), auc, accuracy, *(m == b for b in best))
                  for m, fold, auc, accuracy in own]
        for measure, m in zip(("accuracy", "auc"), best):
            if m is not None:
                write_result(weights_table(spark, models[m]).withColumns(
                    {"splitter": F.lit(splitter), "best_by": F.lit(measure), "fold": F.lit(sets[m].fold)}),
                    "splitter_best_weights")
    return spark.createDataFrame(table, (
        "splitter string, fold int, test_rows bigint, shared_subjects bigint, auc double, accuracy double, "
        "best_by_accuracy boolean, best_by_auc boolean"))


def _shared_subjects(rows: DataFrame, splits: list[str]) -> dict[tuple[str, int], tuple[int, int]]:
    """(rows, subjects that also have rows in another fold) by split and fold."""
    long = rows.select("subject_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(s).alias("fold")) for s in splits])).alias("_s")).select("subject_id", "_s.*")
    cells = long.groupBy("split", "subject_id", "fold").agg(F.count(F.lit(1)).alias("rows"))
    # At most one row per fold in each window.
    cells = cells.withColumn("folds", F.count(F.lit(1)).over(Window.partitionBy("split", "subject_id")))
    found = cells.groupBy("split", "fold").agg(F.sum("rows").alias("rows"), F.count_if(F.col("folds") > 1).alias("shared"))
    return {(r["split"], r["fold"]): (r["rows"], r["shared"]) for r in found.collect()}


def factor_folds(spark: SparkSession, rows: DataFrame, threshold: float) -> DataFrame:
    """Per fold: screen, factors and model learnt from the other folds' rows, then tested.

    ``rows`` needs row_id, subject_id, label and fold.  Each fold keeps the features whose
    |r| with the label exceeds the threshold in its training rows, extracts as many factors
    as their correlation matrix has eigenvalues above one (maximum likelihood, promax), and
    fits an L1 logistic model on the standardized regression scores.  Loadings and weights
    are written as ``fold_factor_loadings`` and ``fold_factor_weights``.
    """
    features = inputs.features_of(rows.drop("fold", "label"))
    within = train_correlations(rows, features, "fold")
    sets = [TrainingSet(kept_features(within.get(fold, {}), threshold), "fold", fold) for fold in range(1, FOLDS + 1)]
    shared = SharedRows(rows, sorted({f for s in sets for f in s.features}), ["fold"])
    fitted, views, wanted, counts = [], [], [], [0] * len(sets)
    for m, found in enumerate(shared.moments(sets)):
        if found.rows and len(sets[m].features):
            counts[m] = int(np.sum(factors.eigenvalues(found.correlation) > 1.0))
        if counts[m]:
            model = factors.fit_factors(found.correlation, sets[m].features, found.means, found.deviations,
                                        k=counts[m], method="ml", rotation="promax")
            weights = factors.regression_weights(model)
            # Spread of the scores over the training rows, from the same correlations.
            spread = np.sqrt(np.einsum("pf,pq,qf->f", weights, model.correlation, weights))
            views.append(Inputs(model.means, weights / model.scales[:, None] / np.where(spread > 0, spread, 1.0)))
            fitted.append(model)
            wanted.append(m)
    quality = {}
    if wanted:
        chosen = [sets[m] for m in wanted]
        thetas = shared.fit(chosen, views)
        found = _quality(shared.score(chosen, views, thetas))
        quality = {m: found.get(k, (None, None)) for k, m in enumerate(wanted)}
        loadings = [factors.loadings_table(spark, model).withColumn("fold", F.lit(s.fold)) for model, s in zip(fitted, chosen)]
        weights = [(s.fold, name, float(v)) for s, model, theta in zip(chosen, fitted, thetas)
                   for name, v in zip([INTERCEPT, *(f"factor_{i + 1}" for i in range(model.k))], theta)]
        for table in loadings[1:]:
            loadings[0] = loadings[0].unionByName(table)
        write_result(loadings[0], "fold_factor_loadings")
        write_result(spark.createDataFrame(weights, "fold int, feature string, coefficient double"), "fold_factor_weights")
    return spark.createDataFrame(
        [(s.fold, len(s.features), counts[m], n, *quality.get(m, (None, None)))
         for m, (s, n) in enumerate(zip(sets, _counts(rows, sets)))],
        "fold int, features int, factors int, test_rows bigint, auc double, accuracy double")


def evaluate_factors_train_only(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Cross-validate a model on factor scores that owes nothing to the test rows."""
    rows = materialize(sampling.kfold_subjects(inputs.labelled(spark, data_dir), k=FOLDS))
    return factor_folds(spark, rows, threshold)
