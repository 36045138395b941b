"""Jobs around a saved logistic model: scoring regions and evaluating the scores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort, metrics, sampling
from cohortlab.operators.logistic import INTERCEPT, check_features, score
from cohortlab.operators.prepare import all_finite, fit_scaling
from cohortlab.plans import inputs
from cohortlab.sources import tables


def score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and class of every distinct region; NULL when a model feature is missing."""
    model = inputs.saved_model(spark, data_dir)
    obs = cohort.distinct_rows(inputs.observations(spark, data_dir))
    return score(obs, model).select("row_id", "subject_id", "probability", "prediction")


def load_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved weights split into the intercept and a map of named coefficients."""
    w = inputs.read(spark, data_dir, tables.MODEL_WEIGHTS)
    named = F.col("feature") != F.lit(INTERCEPT)
    return w.agg(
        F.max(F.when(~named, F.col("coefficient"))).alias("intercept"),
        F.map_from_entries(F.collect_list(F.when(named, F.struct("feature", "coefficient"))))
         .alias("coefficients"),
        F.count_if(named).cast("int").alias("features"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero weights by magnitude, normalized by the largest (one row per model feature)."""
    w = inputs.read(spark, data_dir, tables.MODEL_WEIGHTS)
    return metrics_importance(w.where(F.col("feature") != F.lit(INTERCEPT)))


def metrics_importance(weights: DataFrame) -> DataFrame:
    """importance = |coefficient| / max |coefficient| over non-zero weights, ranked."""
    from pyspark.sql import Window
    nz = weights.where(F.col("coefficient") != 0)
    top = Window.partitionBy()
    ranked = nz.withColumn("importance", F.abs("coefficient") / F.max(F.abs("coefficient")).over(top))
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "feature", "coefficient", "importance", "rank")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the saved model per site, plus one overall row (site NULL)."""
    rows = inputs.scored_labelled(spark, data_dir, attributes=("site",))
    per_site = metrics.roc_auc(rows, by=["site"])
    overall = metrics.roc_auc(rows).withColumn("site", F.lit(None).cast("string"))
    return per_site.unionByName(overall).select("site", "positives", "negatives", "auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the saved model on labelled regions."""
    rows = inputs.scored_labelled(spark, data_dir)
    return metrics.roc_curve(rows).select("position", "threshold", "fpr", "tpr")


def auc_bootstrap_ci(spark: SparkSession, data_dir: str, resamples: int = 1000,
                     seed: int = 42) -> DataFrame:
    """AUC of the saved model with a 95% percentile bootstrap interval."""
    rows = inputs.scored_labelled(spark, data_dir)
    return metrics.auc_bootstrap_ci(rows, resamples=resamples, seed=seed).select(
        "auc", "ci_lower", "ci_upper", "resamples")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the saved model on the internal and external cohorts."""
    parts = []
    for name, external in (("internal", False), ("external", True)):
        rows = inputs.scored_labelled(spark, data_dir, external=external)
        counts = metrics.confusion_matrix(rows)
        parts.append(counts.select(F.lit(name).alias("cohort"), "tn", "fp", "fn", "tp"))
    return parts[0].unionByName(parts[1])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, f1, npv and specificity of the saved model per site."""
    rows = inputs.scored_labelled(spark, data_dir, attributes=("site",))
    return metrics.classification_metrics(rows, by=["site"]).select(
        "site", "accuracy", "precision", "recall", "f1", "npv", "specificity")


def site_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation over sites of the saved model's AUC and accuracy."""
    rows = inputs.scored_labelled(spark, data_dir, attributes=("site",))
    auc = metrics.roc_auc(rows, by=["site"]).select("site", "auc")
    acc = metrics.classification_metrics(rows, by=["site"]).select("site", "accuracy")
    per_site = auc.join(acc, "site", "full")
    return metrics.metric_summary(per_site, ["auc", "accuracy"]).select(
        "metric", "mean", "std", F.col("count").alias("sites"))


def best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snake-order subject fold on which the saved model is most accurate."""
    rows = inputs.labelled(spark, data_dir)
    folds = sampling.snake_subject_folds(rows).select("subject_id", "fold")
    model = inputs.saved_model(spark, data_dir)
    scored = score(rows.where(all_finite(model.features)), model).join(folds, "subject_id")
    per_fold = metrics.classification_metrics(scored, by=["fold"]).withColumn(
        "rows", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))
    return metrics.best_by(per_fold, "accuracy", "fold").select("fold", "accuracy", "rows")


def _external_rows(spark: SparkSession, data_dir: str, rescale: str) -> DataFrame:
    """Complete labelled external rows scored by the saved model; 0.5 counts as positive.

    ``rescale`` is 'training' for the saved means and deviations or 'external' for those
    of the scored rows themselves.
    """
    if rescale not in ("training", "external"):
        raise ValueError(f"rescale must be 'training' or 'external', not {rescale!r}")
    model = inputs.saved_model(spark, data_dir)
    check_features(inputs.external_observations(spark, data_dir), model, "external cohort")
    rows = inputs.labelled(spark, data_dir, external=True).where(all_finite(model.features))
    if rescale == "external":
        own = fit_scaling(rows, model.features)
        model = replace(model, means=tuple(m or 0.0 for m in own.means), scales=own.scales)
    return score(rows, model, inclusive=True)


def validate_external(spark: SparkSession, data_dir: str, rescale: str = "training") -> DataFrame:
    """Seven classification metrics of the saved model on the labelled external cohort.

    Rows are scored with the saved scaling, or with their own (``rescale='external'``); a
    probability of exactly 0.5 counts as positive.  Fails, naming them, when the cohort
    lacks model features.
    """
    return metrics.metrics_long(_external_rows(spark, data_dir, rescale))


def compare_external_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model on the external cohort under the saved scaling and under the cohort's own.

    Another lab's stain and scanner shift whole features; scaling by the cohort's own
    statistics takes such shifts out, at the price of needing many rows at once.
    """
    names = ["accuracy", "precision", "recall", "f1", "npv", "specificity"]
    parts = [_external_rows(spark, data_dir, scaling).select(
        F.lit(scaling).alias("scaling"), "label", "probability", "prediction") for scaling in ("training", "external")]
    rows = parts[0].unionByName(parts[1])
    counts = metrics.classification_metrics(rows, by=["scaling"]).join(metrics.roc_auc(rows, by=["scaling"]), "scaling")
    both = spark.range(2).select(F.when(F.col("id") == 0, "training").otherwise("external").alias("scaling"))
    # Without rows nothing is counted; the ratios that are 0 then stay 0.
    return both.join(counts, "scaling", "left").select(
        "scaling", F.coalesce(F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"), F.lit(0)).alias("rows"), "auc",
        *[F.coalesce(n, F.lit(0.0)).alias(n) if n in ("precision", "recall", "f1") else F.col(n) for n in names])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, views named as the tables) for the jobs above.
# ---------------------------------------------------------------------------

SCORED_SQL = inputs.LABELLED_ROWS_SQL + """
, scored AS (""" + inputs.scored_sql("labelled") + """),
ext_scored AS (""" + inputs.scored_sql("ext_labelled") + """),
sited AS (SELECT scored.*, sites.site, (probability > 0.5)::INTEGER AS prediction
          FROM scored JOIN sites USING (subject_id))
"""

CONFUSION_MATRIX_SQL = SCORED_SQL + """
SELECT cohort,
       count(*) FILTER (WHERE label = 0 AND p = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE label = 0 AND p = 1)::BIGINT AS fp,
       count(*) FILTER (WHERE label = 1 AND p = 0)::BIGINT AS fn,
       count(*) FILTER (WHERE label = 1 AND p = 1)::BIGINT AS tp
FROM (SELECT 'internal' AS cohort, label, (probability > 0.5)::INTEGER AS p FROM scored
      UNION ALL
      SELECT 'external', label, (probability > 0.5)::INTEGER FROM ext_scored)
GROUP BY cohort
"""

CLASSIFICATION_METRICS_SQL = SCORED_SQL + """
, c AS (SELECT site,
               count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
               count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
               count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn,
               count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp
        FROM sited GROUP BY site)
SELECT site, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity
FROM c
"""

ROC_AUC_SQL = SCORED_SQL + """
, numbered AS (SELECT site, label, probability,
                      row_number() OVER (PARTITION BY site ORDER BY probability) AS n_site,
                      row_number() OVER (ORDER BY probability) AS n_all
               FROM sited),
ranked AS (SELECT site, label,
                  avg(n_site) OVER (PARTITION BY site, probability) AS r_site,
                  avg(n_all) OVER (PARTITION BY probability) AS r_all
           FROM numbered),
per AS (SELECT site, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
               sum(r_site) FILTER (WHERE label = 1) AS rs FROM ranked GROUP BY site
        UNION ALL
        SELECT NULL, count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0),
               sum(r_all) FILTER (WHERE label = 1) FROM ranked)
SELECT site, p::BIGINT AS positives, n::BIGINT AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM per
"""

SCORE_OBSERVATIONS_SQL = """
WITH obs AS (SELECT DISTINCT ON (row_id) *, NULL::INTEGER AS label FROM observations),
scored AS (""" + inputs.scored_sql("obs") + """)
SELECT obs.row_id, obs.subject_id, s.probability, (s.probability > 0.5)::INTEGER AS prediction
FROM obs LEFT JOIN scored s USING (row_id)
"""

FEATURE_IMPORTANCE_SQL = """
WITH w AS (SELECT feature, coefficient FROM model_weights
           WHERE feature <> 'Intercept' AND coefficient <> 0)
SELECT feature, coefficient, abs(coefficient) / max(abs(coefficient)) OVER () AS importance,
       row_number() OVER (ORDER BY abs(coefficient) DESC, feature)::INTEGER AS rank
FROM w
"""

BEST_FOLD_SQL = SCORED_SQL + """
, sizes AS (SELECT subject_id, count(DISTINCT row_id) AS n FROM labelled GROUP BY subject_id),
ordered AS (SELECT subject_id, row_number() OVER (ORDER BY n DESC, subject_id) - 1 AS i FROM sizes),
folds AS (SELECT subject_id, CASE WHEN (i // 5) % 2 = 0 THEN i % 5 + 1 ELSE 5 - i % 5 END AS fold
          FROM ordered),
per AS (SELECT fold, avg(((probability > 0.5)::INTEGER = label)::INTEGER) AS accuracy,
               count(*)::BIGINT AS rows
        FROM scored JOIN folds USING (subject_id) GROUP BY fold)
SELECT fold::INTEGER AS fold, accuracy, rows FROM per
ORDER BY accuracy DESC, fold LIMIT 1
"""

COMPARE_EXTERNAL_SCALING_SQL = inputs.LABELLED_ROWS_SQL + f"""
, long AS (
  SELECT r.row_id, r.label, u.feature, u.value, w.coefficient, w.mean, w.scale
  FROM ext_labelled r
  JOIN (UNPIVOT (SELECT row_id, COLUMNS(lambda c: c NOT IN ({inputs.REGION_KEY_COLUMNS_SQL})) FROM ext_labelled)
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE value) u USING (row_id)
  JOIN model_weights w ON w.feature = u.feature WHERE isfinite(u.value)),
complete AS (SELECT * FROM long QUALIFY count(*) OVER (PARTITION BY row_id)
                 = (SELECT count(*) FROM model_weights WHERE feature <> 'Intercept')),
own AS (SELECT feature, avg(value) AS own_mean, stddev_pop(value) AS own_scale FROM complete GROUP BY feature),
scored AS (
  SELECT scaling, row_id, any_value(label) AS label,
         1 / (1 + exp(-((SELECT coefficient FROM model_weights WHERE feature = 'Intercept')
                        + sum(coefficient * CASE scaling WHEN 'training' THEN (value - mean) / scale
                              ELSE (value - own_mean) / own_scale END)))) AS probability
  FROM complete JOIN own USING (feature) CROSS JOIN (VALUES ('training'), ('external')) s(scaling)
  GROUP BY scaling, row_id),
c AS (SELECT scaling, count(*) AS rows,
             count(*) FILTER (WHERE label = 0 AND probability < 0.5) AS tn,
             count(*) FILTER (WHERE label = 0 AND probability >= 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND probability < 0.5) AS fn,
             count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS tp
      FROM scored GROUP BY scaling),
pairs AS (SELECT a.scaling, avg(CASE WHEN a.probability > b.probability THEN 1.0
                                     WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc
          FROM scored a JOIN scored b ON a.scaling = b.scaling AND a.label = 1 AND b.label = 0 GROUP BY a.scaling)
SELECT scaling, rows, auc, (tp + tn) / rows AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity
FROM c LEFT JOIN pairs USING (scaling)
"""
