"""Stored results, and summaries of undefined values."""

from cohortlab.operators.metrics import metric_summary
from cohortlab.operators.ordering import rank_within
from cohortlab.operators.prepare import fit_scaling
from cohortlab.session import write_result
from cohortlab.sources.results import write_csv


def test_results_of_earlier_runs_stay_readable(spark):
    first = write_result(spark.range(3), "numbers")
    second = write_result(spark.range(5), "numbers")
    assert (first.count(), second.count()) == (3, 5)


def test_csv_keeps_outer_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([(" Stage II ",)], "stage string"), str(tmp_path / "out"))
    assert {r.value for r in spark.read.text(str(tmp_path / "out")).collect()} == {"stage", " Stage II "}


def test_summary_keeps_metrics_that_are_never_defined(spark):
    rows = spark.createDataFrame([(0.5, None), (1.0, float("nan"))], "accuracy double, auc double")
    found = {r.metric: (r.mean, r["count"]) for r in metric_summary(rows, ["accuracy", "auc"]).collect()}
    assert found == {"accuracy": (0.75, 2), "auc": (None, 0)}


def test_ranks_of_the_null_group_carry_over_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(1000).selectExpr("CAST(NULL AS STRING) AS team", "id")
        ranks = [r["rank"] for r in rank_within(rows.repartition(8), ["team"], ["id"]).collect()]
    finally:
        spark.conf.unset(setting)
    assert sorted(ranks) == list(range(1, 1001))


def test_constant_column_with_filled_gaps_has_scale_one(spark):
    values = [(0.1,)] * 9 + [(sum([0.1] * 9) / 9,)]
    assert fit_scaling(spark.createDataFrame(values, "x double"), ["x"]).scales == (1.0,)
