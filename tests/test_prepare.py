"""Cleaning, scaling, parsing and theme tagging."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.columns import parse_decimal
from cohortlab.functions.themes import theme_of
from cohortlab.operators import prepare


def test_standardize_population_scale(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (5.0, 2.0)], "a double, b double")
    out = prepare.standardize(df, prepare.fit_scaling(df, ["a", "b"])).collect()
    assert [r["a"] for r in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]


def test_parse_decimal_odd_text(spark):
    # Made-up cell texts as found in spreadsheets.
    texts = [" 12.5 ", "1.2e3", "-.5", "n/a", "#DIV/0!", "", None, "12 um", "Infinity", "1.5d"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [12.5, 1200.0, -0.5, None, None, None, None, None, None, None]


def test_nonfinite_handling(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in prepare.nullify_nonfinite(df, ["x"]).collect()] == [1.0, None, None, None]
    assert [r[0] for r in prepare.fill_zero(df, ["x"]).collect()] == [1.0, 0.0, 0.0, 0.0]
    means = prepare.impute_mean(df, ["x"]).collect()
    assert all(not math.isnan(r[0]) for r in means) and means[1][0] == 1.0


def test_drop_features_ignores_unknown(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, `b.c` double")
    assert prepare.drop_features(df, ["b.c", "missing"]).columns == ["a"]


def test_themes(spark):
    names = ["ripleysk_tils_stroma", "x_stromalsuperclass", "Stroma", None, "tils_epithelial"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(theme_of(F.col("f"))).collect()]
    assert got == ["Interactions", "Stroma", "Other", "Other", "TILs"]


def test_results_round_trip(spark, tmp_path):
    from cohortlab.sources.results import read_results, write_results
    metrics = spark.createDataFrame([("auc", 0.8), ("accuracy", 0.7)], "metric string, value double")
    write_results({"metrics": metrics}, str(tmp_path))
    wide = read_results(spark, str(tmp_path), "metrics", ["auc", "accuracy"]).first()
    assert wide["auc"] == 0.8 and wide["accuracy"] == 0.7
