"""Distributed running totals and ranks against a brute-force sort."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohortlab.operators.ordering import rank_within, running_totals, sums_of_equal


def _frame(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    # One hot group holds most rows, as a skewed subject would.
    groups = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b.c", "d e"], n))
    pdf = pd.DataFrame({"id": np.arange(n), "g": groups, "u": rng.random(n),
                        "v": rng.integers(0, 5, n).astype(float)})
    return spark.createDataFrame(pdf), pdf


def test_rank_within_groups_matches_sort(spark):
    df, pdf = _frame(spark)
    got = rank_within(df.repartition(7), ["g"], ["u", "id"]).toPandas()
    pdf = pdf.sort_values(["g", "u", "id"])
    pdf["expected"] = pdf.groupby("g").cumcount() + 1
    merged = got.merge(pdf[["id", "expected"]], on="id")
    assert len(merged) == len(pdf)
    assert (merged["rank"] == merged["expected"]).all()


def test_running_sums_independent_of_partitioning(spark):
    df, pdf = _frame(spark, seed=5)
    a = running_totals(df.repartition(3), ["g"], [("u", "desc"), "id"], {"v": F.col("v")}).toPandas()
    b = running_totals(df.repartition(11), ["g"], [("u", "desc"), "id"], {"v": F.col("v")}).toPandas()
    pdf = pdf.sort_values(["g", "u", "id"], ascending=[True, False, True])
    pdf["expected"] = pdf.groupby("g")["v"].cumsum()
    for got in (a, b):
        merged = got.merge(pdf[["id", "expected"]], on="id")
        assert np.allclose(merged["cum_v"], merged["expected"])


def test_global_rank_without_groups(spark):
    df, pdf = _frame(spark, n=500)
    got = rank_within(df, [], ["u", "id"]).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, 501))
    assert list(got["id"]) == list(pdf.sort_values(["u", "id"])["id"])


def test_null_keys_and_two_group_columns_across_batches(spark):
    """NULL group keys form their own group; groups spanning Arrow batches keep counting."""
    rng = np.random.default_rng(11)
    n = 2000
    pdf = pd.DataFrame({"id": np.arange(n),
                        "g": rng.choice(["x", "y", None], n),
                        "h": rng.choice([1.0, 2.0, np.nan], n),
                        "u": rng.random(n)})
    pdf["h"] = pdf["h"].astype(object).where(pdf["h"].notna(), None)
    df = spark.createDataFrame(pdf, "id long, g string, h double, u double")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = rank_within(df.repartition(5), ["g", "h"], ["u", "id"]).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = pdf.assign(gk=pdf["g"].fillna("<null>"), hk=pdf["h"].astype(str))
    key = key.sort_values(["gk", "hk", "u", "id"])
    key["expected"] = key.groupby(["gk", "hk"]).cumcount() + 1
    merged = got.merge(key[["id", "expected"]], on="id")
    assert len(merged) == n
    assert (merged["rank"] == merged["expected"]).all()


def test_sums_of_equal_matches_grouping_without_a_hash_table(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b"], 5000), "v": rng.integers(0, 900, 5000) / 7, "n": rng.integers(0, 4, 5000)})
    # Batches this short cut many groups of equal keys.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = sums_of_equal(spark.createDataFrame(pdf), ["g", "v"], ["n"], 3)
        got = found.toPandas().sort_values(["g", "v"], ignore_index=True)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    pd.testing.assert_frame_equal(got, pdf.groupby(["g", "v"], as_index=False)["n"].sum())
    assert "HashAggregate" not in found._jdf.queryExecution().toString()
