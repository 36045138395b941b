"""Train on the internal cohort, test on the external one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics, screening
from cohortlab.operators.logistic import score, univariate_logit, weights_table
from cohortlab.operators.prepare import all_finite
from cohortlab.operators.validation import fit_one
from cohortlab.plans import inputs
from cohortlab.session import materialize, write_result


def train_and_validate_external(spark: SparkSession, data_dir: str, alpha: float = 0.05,
                                threshold: float = 0.2) -> DataFrame:
    """Seven metrics on the external cohort of a model that only the internal cohort shaped.

    Features that both cohorts measure must pass a univariate significance screen and a
    correlation screen on the internal rows.  They are written as ``external_model_features``
    and the model, with its scaling, as ``external_model_weights``.  Every metric is NULL
    when no feature or no row is left in a cohort.
    """
    internal = materialize(inputs.labelled(spark, data_dir))
    external = inputs.labelled(spark, data_dir, external=True)
    shared = [f for f in inputs.features_of(internal) if f in external.columns]
    significant = univariate_logit(internal, shared).where(F.col("p_value") < alpha).select("feature", "p_value")
    correlated = screening.screen_correlation(internal, shared, "label", threshold)
    features = write_result(correlated.join(significant, "feature"), "external_model_features")
    kept = screening.survivors(features)
    complete = materialize(internal.where(all_finite(kept)).select("label", *map(screening.col, kept)))
    found = {}
    if kept and not complete.isEmpty():
        model = fit_one(complete, kept)
        write_result(weights_table(spark, model), "external_model_weights")
        scored = materialize(score(external.where(all_finite(kept)), model, inclusive=True)
                             .select("label", "probability", "prediction"))
        found = {r["metric"]: r["value"] for r in metrics.metrics_long(scored).collect()}
    return spark.createDataFrame([(m, found.get(m)) for m in metrics.METRICS], "metric string, value double")
