"""Factor extraction, rotation and adequacy on planted structure."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import factors, screening


def _planted(spark, n=2000, seed=2):
    rng = np.random.default_rng(seed)
    F_ = rng.normal(size=(n, 3))
    L = np.zeros((9, 3))
    for j in range(9):
        L[j, j // 3] = 0.8
    X = F_ @ L.T + rng.normal(size=(n, 9)) * 0.5
    cols = [f"v.{j}" for j in range(9)]
    return spark.createDataFrame(pd.DataFrame(X, columns=cols).assign(row_id=np.arange(n))), cols


def test_recovers_planted_factors(spark):
    df, cols = _planted(spark)
    n, means, sds, R = screening.correlation_summary(df, cols)
    assert factors.eigenvalues(R).sum() == pytest.approx(9.0)
    assert factors.count_factors(R) == 3
    for method in ("ml", "minres", "principal"):
        model = factors.fit_factors(R, cols, means, sds, method=method, rotation="promax")
        groups = [set(np.flatnonzero(np.abs(model.loadings[:, k]) > 0.5)) for k in range(3)]
        assert sorted(map(sorted, groups)) == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


def test_oblimin_preserves_common_part(spark):
    df, cols = _planted(spark, seed=4)
    n, means, sds, R = screening.correlation_summary(df, cols)
    L, _, _ = factors.extract_ml(R, 3)
    rotated, phi = factors.oblimin(L)
    assert np.allclose(rotated @ phi @ rotated.T, L @ L.T, atol=1e-6)


def test_duplicated_feature_is_singular(spark):
    df, cols = _planted(spark, n=300)
    df = df.withColumn("copy", df["`v.0`"])
    n, _, _, R = screening.correlation_summary(df, cols + ["copy"])
    out = factors.adequacy(R, n)
    assert out["singular"] is True and out["log_det"] is None and out["chi2"] is None
