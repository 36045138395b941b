"""Bags, splits, folds and noise copies."""

import math

import pandas as pd
from pyspark.sql import functions as F

from cohortlab.operators import sampling


def _rows(spark, sizes):
    data = [(f"s{k}", int(k * 100 + i), 1 if k % 2 else 0, float(i))
            for k, size in enumerate(sizes) for i in range(size)]
    return spark.createDataFrame(data, "subject_id string, row_id long, label int, x double")


def test_bag_sizes(spark):
    df = _rows(spark, [7, 8, 19])
    bags = sampling.bag_assignments(df).groupBy("subject_id", "bag").count().toPandas()
    sizes = {s: sorted(g["count"], reverse=True) for s, g in bags.groupby("subject_id")}
    assert sizes["s0"] == [1] * 7
    assert sizes["s1"] == [1] * 8
    assert sizes["s2"] == [3, 3, 3, 2, 2, 2, 2, 2]
    numbered = bags[bags.subject_id == "s2"].sort_values("bag")["count"].tolist()
    assert numbered == [3, 3, 3, 2, 2, 2, 2, 2]


def test_bag_average_keeps_sums(spark):
    df = _rows(spark, [19, 5])
    bagged = sampling.bag_average(df, ["x"]).toPandas()
    total = (bagged["rows"] * bagged["x"]).groupby(bagged["subject_id"]).sum()
    assert math.isclose(total["s0"], sum(range(19)))
    assert math.isclose(total["s1"], sum(range(5)))


def test_holdout_rows_exact_size(spark):
    df = _rows(spark, [64])
    out = sampling.holdout_rows(df).toPandas()
    assert (out.side == "test").sum() == 13
    again = sampling.holdout_rows(df.repartition(5)).toPandas()
    assert set(out[out.side == "test"].row_id) == set(again[again.side == "test"].row_id)


def test_stratified_folds_balanced_and_disjoint(spark):
    df = _rows(spark, [3] * 23)
    out = sampling.kfold_stratified_subjects(df).toPandas()
    per_subject = out.groupby("subject_id")["fold"].nunique()
    assert (per_subject == 1).all()
    subjects = out.drop_duplicates("subject_id")
    for _, g in subjects.groupby("label"):
        counts = g.fold.value_counts().reindex(range(1, 6), fill_value=0)
        assert counts.max() - counts.min() <= 1


def test_snake_folds(spark):
    df = _rows(spark, [10, 9, 8, 7, 6, 5, 4])
    folds = sampling.snake_subject_folds(df).toPandas().set_index("subject_id")["fold"]
    assert list(folds.loc[[f"s{k}" for k in range(7)]]) == [1, 2, 3, 4, 5, 5, 4]


def test_augment_copies(spark):
    df = _rows(spark, [50, 50]).withColumn("x", F.when(F.col("row_id") == 3, None)
                                           .otherwise(F.col("x") * 10.0))
    out = sampling.augment_gaussian(df, ["x"], copies=2).toPandas()
    assert len(out) == 300
    base = out[out["copy"] == 0].set_index("row_id")["x"]
    orig = df.toPandas().set_index("row_id")["x"]
    pd.testing.assert_series_equal(base.sort_index(), orig.sort_index(), check_names=False)
    assert out[(out.row_id == 3)].x.isna().all()
