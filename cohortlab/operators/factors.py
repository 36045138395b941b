"""Exploratory factor analysis on a correlation matrix computed by Spark.

The only work that grows with rows is one moments pass
(:func:`cohortlab.operators.screening.correlation_summary`) and one scoring
projection.  Extraction and rotation work on the p x p correlation matrix on the
driver, the same division of labour as MLlib's PCA.

Extraction methods: ``principal`` (eigenvectors of R), ``minres`` (iterated
principal axes, which minimizes the squared residual correlations; Harman and
Jones, 1966) and ``ml`` (maximum likelihood by the EM algorithm of Rubin and
Thayer, 1982).  Rotations: ``varimax`` (Kaiser-normalized), ``promax``
(Hendrickson and White, 1964; power 4) and ``oblimin`` (direct quartimin,
gamma 0, by gradient projection; Jennrich, 2002).  Each factor's sign makes its
loading sum positive, and factors are ordered by explained variance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col
from cohortlab.functions.tails import chi2_upper

UNIQUENESS_BOUNDS = (0.005, 1.0)


@dataclass(frozen=True)
class FactorModel:
    """Loadings (p x k), factor correlations (k x k) and the scaling used to score rows."""

    features: tuple[str, ...]
    loadings: np.ndarray
    phi: np.ndarray
    uniquenesses: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    correlation: np.ndarray
    method: str
    rotation: str | None
    iterations: int = 0
    converged: bool = True

    @property
    def k(self) -> int:
        return int(self.loadings.shape[1])


def eigenvalues(R: np.ndarray) -> np.ndarray:
    """Eigenvalues of a symmetric matrix in descending order."""
    return np.sort(np.linalg.eigvalsh((R + R.T) / 2.0))[::-1]


def count_factors(R: np.ndarray) -> int:
    """Kaiser's rule: the number of eigenvalues above one (at least one)."""
    return max(1, int(np.sum(eigenvalues(R) > 1.0)))


def adequacy(R: np.ndarray, n: int) -> dict:
    """Determinant, Bartlett's sphericity test and KMO measures of R."""
    p = R.shape[0]
    ev = eigenvalues(R)
    positive_definite = bool(ev[-1] > 1e-12)
    sign, logdet = np.linalg.slogdet(R)
    det = float(sign * math.exp(logdet)) if sign != 0 and logdet > -700 else 0.0
    singular = abs(det) < 1e-8
    df = p * (p - 1) // 2
    if positive_definite:
        chi2 = float(-(n - 1 - (2 * p + 5) / 6.0) * float(logdet))
        p_value = float(chi2_upper(chi2, df))
        log_det = float(logdet)
    else:
        chi2 = p_value = log_det = None
    inv = np.linalg.pinv(R)
    d = np.sqrt(np.abs(np.diag(inv)))
    d[d == 0] = 1.0
    partial = -inv / np.outer(d, d)
    off = ~np.eye(p, dtype=bool)
    r2 = np.where(off, R ** 2, 0.0)
    q2 = np.where(off, partial ** 2, 0.0)
    per = r2.sum(1) / np.where(r2.sum(1) + q2.sum(1) > 0, r2.sum(1) + q2.sum(1), 1.0)
    overall = float(r2.sum() / (r2.sum() + q2.sum())) if (r2.sum() + q2.sum()) > 0 else None
    return {"log_det": log_det, "singular": bool(singular), "chi2": chi2, "df": df,
            "p_value": p_value, "kmo_feature": per, "kmo_overall": overall}


# ---------------------------------------------------------------------------
# Extraction
# ---------------------------------------------------------------------------

def _top_eigen(S: np.ndarray, k: int):
    vals, vecs = np.linalg.eigh((S + S.T) / 2.0)
    order = np.argsort(vals)[::-1][:k]
    return vals[order], vecs[:, order]


def extract_principal(R: np.ndarray, k: int):
    vals, vecs = _top_eigen(R, k)
    return vecs * np.sqrt(np.maximum(vals, 0.0)), 0, True


def extract_minres(R: np.ndarray, k: int, max_iter: int = 5000, tol: float = 1e-9):
    lo, hi = UNIQUENESS_BOUNDS
    smc = 1.0 - 1.0 / np.clip(np.diag(np.linalg.pinv(R)), 1.0, None)
    communal = np.clip(smc, 1.0 - hi, 1.0 - lo)
    L = None
    for it in range(1, max_iter + 1):
        S = R.copy()
        np.fill_diagonal(S, communal)
        vals, vecs = _top_eigen(S, k)
        L = vecs * np.sqrt(np.maximum(vals, 0.0))
        new = np.clip((L ** 2).sum(1), 1.0 - hi, 1.0 - lo)
        if np.max(np.abs(new - communal)) < tol:
            return L, it, True
        communal = new
    return L, max_iter, False


def extract_ml(R: np.ndarray, k: int, max_iter: int = 20000, tol: float = 1e-10):
    """Maximum-likelihood loadings by EM on the correlation matrix."""
    lo, hi = UNIQUENESS_BOUNDS
    L, _, _ = extract_minres(R, k, max_iter=200)
    psi = np.clip(1.0 - (L ** 2).sum(1), lo, hi)
    prev = math.inf
    for it in range(1, max_iter + 1):
        Sigma = L @ L.T + np.diag(psi)
        beta = np.linalg.solve(Sigma, L).T               # k x p
        Ezz = np.eye(k) - beta @ L + beta @ R @ beta.T   # k x k
        L = R @ beta.T @ np.linalg.inv(Ezz)
        psi = np.clip(np.diag(R - L @ beta @ R), lo, hi)
        Sigma = L @ L.T + np.diag(psi)
        sign, logdet = np.linalg.slogdet(Sigma)
        obj = logdet + np.trace(np.linalg.solve(Sigma, R))
        if abs(prev - obj) < tol:
            return L, it, True
        prev = obj
    return L, max_iter, False


# ---------------------------------------------------------------------------
# Rotation
# ---------------------------------------------------------------------------

def varimax(L: np.ndarray, normalize: bool = True, max_iter: int = 1000, tol: float = 1e-8):
    """Kaiser's varimax; returns (rotated loadings, rotation matrix)."""
    p, k = L.shape
    if k < 2:
        return L.copy(), np.eye(k)
    h = np.sqrt((L ** 2).sum(1)) if normalize else np.ones(p)
    h[h == 0] = 1.0
    A = L / h[:, None]
    T_ = np.eye(k)
    d = 0.0
    for _ in range(max_iter):
        B = A @ T_
        u, s, vt = np.linalg.svd(A.T @ (B ** 3 - B @ np.diag((B ** 2).sum(0)) / p))
        T_ = u @ vt
        d_new = s.sum()
        if d_new < d * (1 + tol):
            break
        d = d_new
    return (A @ T_) * h[:, None], T_


def promax(L: np.ndarray, power: int = 4):
    """Promax: varimax, then a least-squares fit to the power target; returns (L, phi)."""
    k = L.shape[1]
    if k < 2:
        return L.copy(), np.eye(k)
    V, Tv = varimax(L)
    P = V * np.abs(V) ** (power - 1)
    U = np.linalg.lstsq(V, P, rcond=None)[0]
    d = np.sqrt(np.diag(np.linalg.inv(U.T @ U)))
    U = U * d[None, :]
    rotated = V @ U
    T_ = Tv @ U
    phi = np.linalg.inv(T_.T @ T_)
    return rotated, phi


def oblimin(L: np.ndarray, gamma: float = 0.0, max_iter: int = 2000, tol: float = 1e-9):
    """Direct oblimin by gradient projection (Bernaards and Jennrich, 2005); returns (L, phi)."""
    p, k = L.shape
    if k < 2:
        return L.copy(), np.eye(k)
    N = np.ones((k, k)) - np.eye(k)
    C = np.full((p, p), 1.0 / p)

    def crit(Lr):
        L2 = Lr ** 2
        X = (np.eye(p) - gamma * C) @ L2 @ N
        return float(np.sum(L2 * X) / 4.0), Lr * X

    T_ = np.eye(k)
    Lr = L @ np.linalg.inv(T_).T
    f, Gq = crit(Lr)
    G = -(Lr.T @ Gq @ np.linalg.inv(T_)).T
    alpha = 1.0
    for _ in range(max_iter):
        Gp = G - T_ @ np.diag(np.sum(T_ * G, axis=0))
        s = np.sqrt(np.sum(Gp ** 2))
        if s < tol:
            break
        alpha *= 2.0
        for _ in range(20):
            X = T_ - alpha * Gp
            Tt = X / np.sqrt(np.sum(X ** 2, axis=0))[None, :]
            Lt = L @ np.linalg.inv(Tt).T
            ft, Gqt = crit(Lt)
            if ft < f - 0.5 * s ** 2 * alpha:
                break
            alpha /= 2.0
        T_, f, Lr, Gq = Tt, ft, Lt, Gqt
        G = -(Lr.T @ Gq @ np.linalg.inv(T_)).T
    return Lr, T_.T @ T_


def _orient(L: np.ndarray, phi: np.ndarray):
    """Positive loading sums, factors ordered by explained variance (descending)."""
    signs = np.where(L.sum(0) < 0, -1.0, 1.0)
    L = L * signs
    phi = phi * np.outer(signs, signs)
    order = np.argsort(-(L ** 2).sum(0), kind="stable")
    return L[:, order], phi[np.ix_(order, order)]


def fit_factors(R: np.ndarray, features: Sequence[str], means: np.ndarray, scales: np.ndarray,
                k: int | None = None, method: str = "ml",
                rotation: str | None = "promax") -> FactorModel:
    """Extract k factors (Kaiser's rule when k is None) and rotate them."""
    k = k or count_factors(R)
    extract = {"ml": extract_ml, "minres": extract_minres, "principal": extract_principal}[method]
    L, iterations, converged = extract(R, k)
    phi = np.eye(k)
    if rotation == "promax":
        L, phi = promax(L)
    elif rotation == "oblimin":
        L, phi = oblimin(L)
    elif rotation == "varimax":
        L, _ = varimax(L)
    L, phi = _orient(L, phi)
    psi = np.clip(1.0 - np.sum((L @ phi) * L, axis=1), UNIQUENESS_BOUNDS[0], UNIQUENESS_BOUNDS[1])
    scales = np.where(scales > 0, scales, 1.0)
    return FactorModel(tuple(features), L, phi, psi, means, scales, R, method, rotation,
                       iterations, converged)


def given_loadings(features: Sequence[str], L: np.ndarray, R: np.ndarray, means: np.ndarray,
                   scales: np.ndarray) -> FactorModel:
    """A factor model from loadings delivered by another analysis."""
    scales = np.where(scales > 0, scales, 1.0)
    return FactorModel(tuple(features), L, np.eye(L.shape[1]), np.clip(1 - (L ** 2).sum(1), 0, 1),
                       means, scales, R, "given", None)


def regression_weights(model: FactorModel) -> np.ndarray:
    """Thurstone regression weights inv(R) S, with S = L Phi the structure matrix."""
    return np.linalg.pinv(model.correlation) @ (model.loadings @ model.phi)


def posterior_weights(model: FactorModel) -> np.ndarray:
    """Posterior-mean weights psi^-1 L inv(I + L' psi^-1 L) of the Gaussian factor model."""
    L = model.loadings
    pinv = 1.0 / model.uniquenesses
    return (L * pinv[:, None]) @ np.linalg.inv(np.eye(L.shape[1]) + L.T @ (L * pinv[:, None]))


def factor_scores(df: DataFrame, model: FactorModel, keep: Sequence[str] = ("row_id", "subject_id"),
                  weights: np.ndarray | None = None, prefix: str = "factor_") -> DataFrame:
    """k scores per row: sum_j (x_j - mean_j) / scale_j * W[j, f].  A projection, no shuffle."""
    W = regression_weights(model) if weights is None else weights
    cols = []
    for f in range(W.shape[1]):
        expr = F.lit(0.0)
        for j, name in enumerate(model.features):
            if W[j, f] != 0.0:
                z = (col(name) - F.lit(float(model.means[j]))) / F.lit(float(model.scales[j]))
                expr = expr + z * F.lit(float(W[j, f]))
        cols.append(expr.alias(f"{prefix}{f + 1}"))
    return df.select(*[col(c) for c in keep], *cols)


def loadings_table(spark: SparkSession, model: FactorModel) -> DataFrame:
    """Long loadings: feature, factor (1-based), loading, communality."""
    comm = np.sum((model.loadings @ model.phi) * model.loadings, axis=1)
    rows = [(f, int(k + 1), float(model.loadings[j, k]), float(comm[j]))
            for j, f in enumerate(model.features) for k in range(model.k)]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("factor", T.IntegerType()),
                           T.StructField("loading", T.DoubleType()),
                           T.StructField("communality", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def loadings_matrix(loadings: DataFrame, factor_cols: Sequence[str]):
    """(features, L) from a wide loadings table (one row per feature, bounded by p)."""
    rows = loadings.select("feature", *factor_cols).collect()
    feats = [r["feature"] for r in rows]
    L = np.array([[float(r[c]) for c in factor_cols] for r in rows])
    return feats, L


def salient_loadings(loadings: DataFrame, factor_cols: Sequence[str], threshold: float = 0.6) -> DataFrame:
    """(factor, position, feature, loading): |loading| > threshold, position by feature name."""
    pairs = [F.struct(F.lit(i + 1).alias("factor"), col(c).cast("double").alias("loading"))
             for i, c in enumerate(factor_cols)]
    long = loadings.select("feature", F.explode(F.array(*pairs)).alias("_l")).select(
        "feature", "_l.factor", "_l.loading")
    hits = long.where(F.abs(F.col("loading")) > F.lit(threshold))
    from pyspark.sql import Window
    w = Window.partitionBy("factor").orderBy("feature")
    return hits.withColumn("position", F.row_number().over(w).cast("int")).select(
        F.col("factor").cast("int"), "position", "feature", "loading")
