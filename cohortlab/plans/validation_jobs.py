"""Model fitting and validation workflows: L1 logistic models evaluated by
hold-out, k-fold, leave-one-subject-out and noise-augmented cross-validation.

Side results (ROC points, feature reports, fold summaries, best-fold details,
model weights) are written under the session's results folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col
from cohortlab.functions.themes import theme_of
from cohortlab.operators import metrics, prepare, sampling, screening
from cohortlab.operators.logistic import LogisticModel, score, weights_table
from cohortlab.operators.model_sets import SharedRows, TrainingSet
from cohortlab.operators.prepare import all_finite
from cohortlab.operators.validation import Augmentation, cross_validate, fit_one
from cohortlab.plans import inputs
from cohortlab.plans.fold_jobs import fit_and_score
from cohortlab.session import materialize, write_result


def screened_rows(spark: SparkSession, data_dir: str, threshold: float):
    """Labelled rows, the features passing the label-correlation screen, and the
    rows complete on those features."""
    # The cohort is scanned by the screen and again by every fitting pass:
    # store it once instead of re-deduplicating and re-joining it each time.
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    rows = materialize(rows.select("row_id", "subject_id", "label", *map(col, features)))
    kept = screening.survivors(screening.screen_correlation(rows, features, "label", threshold))
    return rows.where(all_finite(kept)), kept


def fit_l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled L1 logistic model of the label on the image features; weights saved.

    The weights table (Intercept first, then coefficient, mean and scale per
    feature) is written as ``l1_model_weights``.
    """
    features = inputs.loading_features(spark, data_dir)
    rows = inputs.labelled(spark, data_dir).where(all_finite(features))
    model = fit_one(rows, features)
    table = weights_table(spark, model)
    return write_result(table, "l1_model_weights")


def cross_validate_fixed_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold probabilities over five snake-order subject folds."""
    features = inputs.loading_features(spark, data_dir)
    rows = inputs.labelled(spark, data_dir)
    folds = sampling.snake_subject_folds(rows).select("subject_id", "fold")
    complete = rows.where(all_finite(features)).join(folds, "subject_id")
    cv = cross_validate(complete, features, "fold")
    return cv.predictions.select("row_id", "fold", "probability")


def l1_feature_screen(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Features kept by an L1 model fitted on a random 80% of rows, with odds ratios.

    Missing values take the feature mean and columns are z-scored over all
    labelled rows before the split; the model is then fitted on the training
    rows of the already standardized columns.
    """
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    imputed = prepare.impute_mean(rows, features)
    usable = list(features)
    scaled = prepare.standardize(imputed, prepare.fit_scaling(imputed, usable))
    # A feature with no finite value at all stays NULL after imputation; it
    # carries no information, so it enters the model as a zero column.
    scaled = scaled.withColumns({f: F.coalesce(col(f), F.lit(0.0)) for f in usable})
    split = sampling.holdout_rows(scaled, seed=seed)
    model = fit_one(split.where(F.col("side") == "train"), usable, scale=False)
    rows_out = [(f, float(w)) for f, w in zip(model.features, model.coefficients) if w != 0.0]
    out = spark.createDataFrame(rows_out, "feature string, coefficient double")
    out = out.withColumn("odds_ratio", F.exp("coefficient"))
    return screening.rank_by_abs(out, "coefficient").select("feature", "coefficient",
                                                            "odds_ratio", "rank")


def feature_report(spark: SparkSession, correlations: DataFrame, model: LogisticModel) -> DataFrame:
    """Screened features with r, whether the L1 model keeps them, normalized weight and theme."""
    top = max((abs(w) for w in model.coefficients), default=0.0)
    weights = spark.createDataFrame(
        [(f, float(abs(w) / top) if top > 0 and w != 0 else 0.0, w != 0.0)
         for f, w in zip(model.features, model.coefficients)],
        "feature string, l1_coefficient double, kept boolean")
    joined = correlations.join(weights, "feature", "left")
    return joined.select(
        "feature", "r",
        F.when(F.coalesce(F.col("kept"), F.lit(False)), "Yes").otherwise("No").alias("l1_selected"),
        F.coalesce(F.col("l1_coefficient"), F.lit(0.0)).alias("l1_coefficient"),
        theme_of(F.col("feature")).alias("theme"))


def theme_report(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Screened features with r, L1 selection on all labelled rows, weight and theme.

    Written as ``feature_report``.
    """
    rows = inputs.labelled(spark, data_dir)
    stats = screening.screen_correlation(rows, inputs.features_of(rows), "label", threshold)
    kept = screening.survivors(stats)
    imputed = prepare.impute_mean(rows, kept)
    model = fit_one(imputed, kept)
    report = feature_report(spark, stats.select("feature", "r"), model)
    return write_result(report, "feature_report")


def evaluate_holdout(spark: SparkSession, data_dir: str, threshold: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Screen, hold out a fifth of subjects, fit on the rest: test AUC and accuracy.

    Writes the test ROC points (``holdout_roc``) and the feature report with
    normalized weights (``holdout_feature_report``).
    """
    complete, kept = screened_rows(spark, data_dir, threshold)
    split = sampling.holdout_subjects(complete, seed=seed)
    model = fit_one(split.where(F.col("side") == "train"), kept)
    test = write_result(score(split.where(F.col("side") == "test"), model).select(
        "row_id", "subject_id", "label", "probability", "prediction"), "holdout_predictions")
    write_result(metrics.roc_curve(test), "holdout_roc")
    corr = screening.label_correlations(inputs.labelled(spark, data_dir), kept, "label")
    write_result(feature_report(spark, corr, model), "holdout_feature_report")
    auc = metrics.roc_auc(test).select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    acc = metrics.classification_metrics(test).select(F.lit("accuracy").alias("metric"),
                                                      F.col("accuracy").alias("value"))
    return auc.unionByName(acc)


def _fold_report(spark: SparkSession, predictions: DataFrame, models: dict, best_by: str,
                 prefix: str, bootstrap: bool = True) -> DataFrame:
    """Per-fold metrics; writes the summary and the best fold's ROC, confusion and weights."""
    auc = metrics.roc_auc(predictions, by=["fold"]).select("fold", "auc")
    cls = metrics.classification_metrics(predictions, by=["fold"]).select(
        "fold", "accuracy", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
        "tn", "fp", "fn", "tp")
    per = cls.join(auc, "fold", "left")
    if bootstrap:
        ci = metrics.auc_bootstrap_ci(predictions, by=["fold"]).select("fold", "ci_lower", "ci_upper")
        per = per.join(ci, "fold", "left")
    per = write_result(per, f"{prefix}_fold_metrics")
    names = ["auc", "accuracy"] + (["ci_lower", "ci_upper"] if bootstrap else [])
    write_result(metrics.metric_summary(per, names), f"{prefix}_summary")
    best = metrics.best_by(per, best_by, "fold").select("fold").first()
    if best is not None:
        fold = best["fold"]
        chosen = predictions.where(F.col("fold") == fold)
        write_result(metrics.roc_curve(chosen), f"{prefix}_best_roc")
        write_result(per.where(F.col("fold") == fold).select("fold", "tn", "fp", "fn", "tp"),
               f"{prefix}_best_confusion")
        if fold in models:
            write_result(weights_table(spark, models[fold]), f"{prefix}_best_weights")
    return per


# Ways to cut rows into folds: subjects balanced by label, subjects balanced by their
# number of rows, or single rows.
SPLITTERS = {
    "stratified": lambda rows, k, seed: sampling.kfold_stratified_subjects(rows, k=k, seed=seed),
    "balanced": lambda rows, k, seed: sampling.kfold_subjects(rows, k=k),
    "rows": lambda rows, k, seed: sampling.kfold_rows(rows, k=k, seed=seed),
}


def evaluate_kfold(spark: SparkSession, data_dir: str, threshold: float = 0.2, k: int = 5,
                   seed: int = 42, splitter: str = "stratified",
                   augment: Augmentation | None = None, best_by: str = "accuracy",
                   prefix: str = "kfold") -> DataFrame:
    """k folds: per-fold test rows, AUC with 95% bootstrap interval, and accuracy.

    ``splitter`` names one of SPLITTERS, ``augment`` adds noise copies and ``best_by``
    ('accuracy' or 'auc') picks the best fold.  The summary and the best fold's ROC points,
    confusion counts and weights are written under names that start with ``prefix``.
    """
    complete, kept = screened_rows(spark, data_dir, threshold)
    cv = cross_validate(SPLITTERS[splitter](complete, k, seed), kept, "fold", augment=augment)
    per = _fold_report(spark, cv.predictions, cv.models, best_by, prefix)
    return per.select("fold", "test_rows", "auc", "ci_lower", "ci_upper", "accuracy")


def evaluate_kfold_augmented(spark: SparkSession, data_dir: str, threshold: float = 0.25,
                             k: int = 5, seed: int = 42) -> DataFrame:
    """Stratified subject folds whose training rows get one Gaussian noise copy."""
    per = evaluate_kfold(spark, data_dir, threshold, k, seed, prefix="kfold_augmented",
                         augment=Augmentation(copies=1, std=0.01, seed=seed))
    return per.select("fold", "auc", "ci_lower", "ci_upper", "accuracy")


COMPARE_SCHEMA = T.StructType([
    T.StructField("fold", T.IntegerType()), T.StructField("auc_plain", T.DoubleType()),
    T.StructField("auc_augmented", T.DoubleType()), T.StructField("difference", T.DoubleType()),
    T.StructField("t", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
    T.StructField("significant", T.BooleanType())])


def compare_augmentation(spark: SparkSession, data_dir: str, threshold: float = 0.25,
                         k: int = 5, seed: int = 42) -> DataFrame:
    """Fold AUCs with and without noise copies on the same folds, and a paired t-test."""
    complete, kept = screened_rows(spark, data_dir, threshold)
    folded = sampling.kfold_stratified_subjects(complete, k=k, seed=seed).select(
        "row_id", "subject_id", "label", "fold", *map(col, kept))
    # One table with the noise copies serves both arms; only one of them learns from the copies.
    shared = SharedRows(sampling.augment_gaussian(folded, kept, copies=1, std=0.01, seed=seed), kept, ["fold"], copy="copy")
    sets = [TrainingSet(tuple(kept), "fold", f, max_copy) for max_copy in (0, 1) for f in range(1, k + 1)]
    _, quality = fit_and_score(shared, sets, list(range(len(sets))))
    a, b = ({f: quality.get(arm * k + f - 1, (None,))[0] for f in range(1, k + 1)} for arm in (0, 1))
    rows = []
    for f in sorted(set(a) | set(b)):
        x, y = a.get(f), b.get(f)
        diff = (y - x) if x is not None and y is not None else None
        rows.append((int(f), x, y, diff, None, None, None))
    test = metrics.paired_t_test([(a.get(f), b.get(f)) for f in sorted(set(a) | set(b))])
    rows.append((None, None, None, test["difference"], test["t"], test["p_value"],
                 test["significant"]))
    return spark.createDataFrame(rows, COMPARE_SCHEMA)


def evaluate_leave_one_out(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Leave each subject out; pool held-out probabilities into one AUC.

    Folds whose training side lacks a label are skipped.  Writes the pooled
    ROC points (``leave_one_out_roc``).
    """
    complete, kept = screened_rows(spark, data_dir, threshold)
    folded = complete.withColumn("fold", F.col("subject_id"))
    cv = cross_validate(folded, kept, "fold", keep=(), skip_one_class=True,
                        keep_models=False)
    pooled = cv.predictions
    write_result(metrics.roc_curve(pooled), "leave_one_out_roc")
    auc = metrics.roc_auc(pooled).select("auc")
    counts = pooled.agg(F.countDistinct("fold").alias("folds"), F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("_j", F.lit(0)).join(auc.withColumn("_j", F.lit(0)), "_j").select(
        "folds", "rows", "auc")


def kfold_on_factor_scores(spark: SparkSession, data_dir: str, k: int = 5,
                           seed: int = 42) -> DataFrame:
    """Stratified subject k-fold L1 evaluation on scores of the four given factors.

    Writes the best fold's (by AUC) weights as ``factor_kfold_best_weights``.
    """
    from cohortlab.plans.factor_jobs import given_factor_scores
    scores = given_factor_scores(spark, data_dir)
    labels = inputs.labelled(spark, data_dir).select("row_id", "label")
    rows = scores.join(labels, "row_id")
    factors = [c for c in scores.columns if c.startswith("factor_")]
    folded = sampling.kfold_stratified_subjects(rows, k=k, seed=seed)
    cv = cross_validate(folded, factors, "fold")
    per = _fold_report(spark, cv.predictions, cv.models, "auc", "factor_kfold", bootstrap=False)
    return per.select("fold", "test_rows", "auc", "accuracy")
