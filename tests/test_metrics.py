"""AUC, ROC, bootstrap intervals and classification metrics."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import metrics


def _auc_brute(y, s):
    pos, neg = s[y == 1], s[y == 0]
    total = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.5), (3, 1, 0.5), (4, 1, 0.9)],
                               "row_id long, label int, probability double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.875)


def test_auc_by_group_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    n = 400
    pdf = pd.DataFrame({"row_id": np.arange(n), "g": rng.integers(0, 3, n),
                        "label": rng.integers(0, 2, n),
                        "probability": np.round(rng.random(n), 2)})
    got = {r["g"]: r["auc"] for r in metrics.roc_auc(spark.createDataFrame(pdf), by=["g"]).collect()}
    for g, part in pdf.groupby("g"):
        assert got[g] == pytest.approx(_auc_brute(part.label.values, part.probability.values))


def test_one_class_gives_null_auc_and_zero_precision(spark):
    df = spark.createDataFrame([(i, 0, 0.2, 0) for i in range(4)],
                               "row_id long, label int, probability double, prediction int")
    assert metrics.roc_auc(df).first()["auc"] is None
    m = metrics.classification_metrics(df).first()
    assert m["accuracy"] == 1.0 and m["npv"] == 1.0 and m["specificity"] == 1.0
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1"] == 0.0


def test_roc_area_equals_auc(spark):
    rng = np.random.default_rng(7)
    n = 300
    pdf = pd.DataFrame({"row_id": np.arange(n), "label": rng.integers(0, 2, n),
                        "probability": np.round(rng.random(n), 2)})
    df = spark.createDataFrame(pdf)
    pts = metrics.roc_curve(df).toPandas().sort_values("position")
    assert pts.iloc[0]["fpr"] == 0 and pts.iloc[0]["tpr"] == 0 and np.isnan(pts.iloc[0]["threshold"])
    area = np.trapezoid(pts["tpr"], pts["fpr"])
    assert area == pytest.approx(metrics.roc_auc(df).first()["auc"])
    assert list(pts["position"]) == list(range(len(pts)))


def test_bootstrap_interval_brackets_auc(spark):
    rng = np.random.default_rng(11)
    n = 300
    y = rng.integers(0, 2, n)
    pdf = pd.DataFrame({"row_id": np.arange(n), "label": y,
                        "probability": 1 / (1 + np.exp(-(y - 0.5) * 2 - rng.normal(size=n)))})
    out = metrics.auc_bootstrap_ci(spark.createDataFrame(pdf), resamples=200).first()
    assert out["ci_lower"] <= out["auc"] <= out["ci_upper"]
    assert out["resamples"] == 200


def test_paired_t_test():
    out = metrics.paired_t_test([(0, 1), (0, 2), (0, 3), (0, 4), (0, 5)])
    assert out["t"] == pytest.approx(4.242641, rel=1e-6)
    assert out["p_value"] == pytest.approx(0.013236, abs=1e-6)


def test_bootstrap_bounds_match_resampling_rows(spark):
    rng = np.random.default_rng(5)
    n = 400
    y = rng.integers(0, 2, n)
    s = np.round(1 / (1 + np.exp(-(y - 0.5) * 1.5 - rng.normal(size=n))), 3)
    pdf = pd.DataFrame({"row_id": np.arange(n), "label": y, "probability": s})
    out = metrics.auc_bootstrap_ci(spark.createDataFrame(pdf)).first()
    # Brute force: resample n rows with replacement, many times.
    order = np.argsort(s)
    aucs = []
    for _ in range(4000):
        idx = rng.integers(0, n, n)
        yy, ss = y[idx], s[idx]
        if yy.min() == yy.max():
            continue
        ranks = pd.Series(ss).rank().to_numpy()
        p = yy.sum()
        aucs.append((ranks[yy == 1].sum() - p * (p + 1) / 2) / (p * (n - p)))
    aucs = np.sort(aucs)
    m = len(aucs)
    assert abs(out["ci_lower"] - aucs[int(0.025 * m)]) < 0.02
    assert abs(out["ci_upper"] - aucs[int(0.975 * m)]) < 0.02
    assert order is not None


def test_roc_of_one_class_has_null_rates(spark):
    """A test side holding only positives has no false-positive rate; nothing fails."""
    df = spark.createDataFrame([(1, 0.9), (1, 0.4), (1, 0.4)], "label int, probability double")
    pts = metrics.roc_curve(df).orderBy("position").collect()
    assert [r["position"] for r in pts] == [0, 1, 2]
    assert pts[0]["fpr"] == 0.0 and pts[0]["tpr"] == 0.0
    assert all(r["fpr"] is None for r in pts[1:])
    assert [r["tpr"] for r in pts[1:]] == pytest.approx([1 / 3, 1.0])
