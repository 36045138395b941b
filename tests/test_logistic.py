"""L1 logistic fitting against an independent solver, and univariate fits."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators.logistic import ModelSpec, fit_l1_batch, univariate_logit


def _fista(X, y, iters=100000):
    mu, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1
    Z = np.hstack([np.ones((len(X), 1)), (X - mu) / sd])
    L = 0.25 * np.linalg.norm(Z, 2) ** 2
    x = np.zeros(Z.shape[1]); yk = x.copy(); t = 1.0
    for _ in range(iters):
        g = Z.T @ (1 / (1 + np.exp(-(Z @ yk))) - y)
        v = yk - g / L
        xn = np.sign(v) * np.maximum(np.abs(v) - 1 / L, 0)
        tn = (1 + np.sqrt(1 + 4 * t * t)) / 2
        yk = xn + (t - 1) / tn * (xn - x); x, t = xn, tn
    eta = Z @ x
    return np.sum(np.logaddexp(0, eta) - y * eta) + np.abs(x).sum()


def test_batched_folds_reach_the_optimum(spark):
    rng = np.random.default_rng(0)
    n = 300
    X = rng.normal(size=(n, 3)) * 2 + 5
    X[:, 2] = 7.0  # a constant column: scale 1, weight 0
    y = (rng.random(n) < 1 / (1 + np.exp(-(X[:, 0] - 5)))).astype(int)
    fold = rng.integers(1, 4, n)
    pdf = pd.DataFrame(X, columns=["a.b", "c d", "e"]).assign(label=y, fold=fold)
    specs = [ModelSpec(None), ModelSpec(1), ModelSpec(2)]
    models = fit_l1_batch(spark.createDataFrame(pdf), ["a.b", "c d", "e"], specs, fold_col="fold")
    for spec, m in zip(specs, models):
        mask = np.ones(n, bool) if spec.exclude is None else fold != spec.exclude
        theta = np.array([m.intercept, *m.coefficients])
        Z = np.hstack([np.ones((mask.sum(), 1)),
                       (X[mask] - np.array(m.means)) / np.array(m.scales)])
        eta = Z @ theta
        mine = np.sum(np.logaddexp(0, eta) - y[mask] * eta) + np.abs(theta).sum()
        best = _fista(X[mask], y[mask])
        assert mine <= best * (1 + 1e-6)
        assert m.coefficients[2] == 0.0


def test_univariate_fit_known_values(spark):
    df = spark.createDataFrame([(0.0, 1), (0.0, 0), (0.0, 0), (0.0, 0),
                                (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)], "x double, label int")
    r = univariate_logit(df, ["x"]).first()
    assert r["status"] == "ok"
    assert r["coefficient"] == pytest.approx(2.197225, abs=1e-6)
    assert r["odds_ratio"] == pytest.approx(9.0, rel=1e-9)
    assert r["p_value"] == pytest.approx(0.178457, abs=1e-6)


def test_separation_and_degenerate_status(spark):
    rows = [(float(i), 1 if i >= 3 else 0, 5.0, None) for i in range(6)]
    df = spark.createDataFrame(rows, "sep double, label int, flat double, empty double")
    got = {r["feature"]: r["status"] for r in univariate_logit(df, ["sep", "flat", "empty"]).collect()}
    assert got == {"sep": "failed", "flat": "degenerate", "empty": "degenerate"}


def test_many_models_match_single_fits(spark, monkeypatch):
    """Thirty fold models fitted together (a few per pass) equal the same models fitted alone."""
    import cohortlab.operators.logistic as logistic

    rng = np.random.default_rng(3)
    n = 240
    X = rng.normal(size=(n, 3)) * [1.0, 50.0, 0.01] + [0.0, 1000.0, 3.0]
    y = (rng.random(n) < 1 / (1 + np.exp(-X[:, 0]))).astype(int)
    fold = np.arange(n) % 30
    pdf = pd.DataFrame(X, columns=["a", "b", "c"]).assign(label=y, fold=fold)
    df = spark.createDataFrame(pdf)
    q = 4
    monkeypatch.setattr(logistic, "MOMENT_BUDGET", 7 * (1 + q + q * (q + 1) // 2))
    specs = [ModelSpec(k) for k in range(30)]
    together = fit_l1_batch(df, ["a", "b", "c"], specs, fold_col="fold")
    for k in (0, 13, 29):
        alone = fit_l1_batch(df, ["a", "b", "c"], [ModelSpec(k)], fold_col="fold")[0]
        assert together[k].intercept == pytest.approx(alone.intercept, abs=1e-7)
        assert np.allclose(together[k].coefficients, alone.coefficients, atol=1e-7)
        assert np.allclose(together[k].means, alone.means)


def test_constant_column_gets_unit_scale_in_every_fold(spark):
    """0.1 summed per fold need not average to exactly 0.1; the column is still constant."""
    rng = np.random.default_rng(5)
    n = 210
    x = rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-x))).astype(int)
    pdf = pd.DataFrame({"x": x, "flat": 0.1, "label": y, "fold": np.arange(n) % 7})
    specs = [ModelSpec(None)] + [ModelSpec(k) for k in range(7)]
    models = fit_l1_batch(spark.createDataFrame(pdf), ["x", "flat"], specs, fold_col="fold")
    for m in models:
        assert m.scales[1] == 1.0
        assert m.coefficients[1] == 0.0
        assert m.scales[0] > 0.5


def test_overlapping_classes_with_heavy_tails_are_fitted(spark):
    """A few far values neither stop the fit nor hide the optimum, where the gradient is zero."""
    rng = np.random.default_rng(5)
    columns, y = {}, (np.arange(60) % 2).astype(int)
    for k in range(40):
        columns[f"f{k}"] = rng.standard_t(1, 60) ** 3 + 0.5 * y
    frame = pd.DataFrame(columns | {"label": y})
    found = {r.feature: r for r in univariate_logit(spark.createDataFrame(frame), list(columns)).collect()}
    for name, x in columns.items():
        if x[y == 0].max() > x[y == 1].min() and x[y == 1].max() > x[y == 0].min():
            assert found[name].status == "ok", name
            z = (x - x.mean()) / np.ptp(x)
            slope = found[name].coefficient * np.ptp(x)
            low, high = -10 - 2 * abs(slope), 10 + 2 * abs(slope)
            for _ in range(200):  # the intercept that balances the classes
                mid = (low + high) / 2
                m = 0.5 * (1 + np.tanh((mid + slope * z) / 2))
                low, high = (mid, high) if m.sum() < y.sum() else (low, mid)
            assert abs(((y - m) * z).sum()) < 1e-5
