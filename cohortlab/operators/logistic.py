"""Logistic models: scoring, batched L1 fitting and univariate screening fits.

L1 fitting
----------
The objective of one model is

    C * sum_i logloss(y_i, b + z_i . w) + |b| + sum_j |w_j|

on features z-scored with the population statistics of that model's own
training rows (a constant column gets scale 1).  The intercept is penalized.

Many models are fitted together: every fold of a cross-validation (or every
left-out subject, or every arm of a comparison) is one model whose training
rows are "all rows except fold f" (optionally without noise copies).  One Spark
scan per proximal Newton step computes, for every model at once, the loss,
gradient and Hessian over its training rows; partitions reduce their partial
sums on the executors, and only (models x features^2) numbers reach the driver,
which solves each model's L1-penalized quadratic step by coordinate descent
(Friedman, Hastie and Tibshirani, 2010; Lee, Sun and Saunders, 2014) with a
backtracking line search on the true objective.  The table is never replicated
per fold.

Univariate fits
---------------
The significance screen fits y ~ b0 + b1 * x separately for every feature.
All features advance together: one aggregate per Newton step carries the five
sums of every feature still iterating.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col, finite_or_null
from cohortlab.functions.tails import normal_two_sided
from cohortlab.operators.prepare import all_finite
from cohortlab.session import materialize

INTERCEPT = "Intercept"

# Numbers per fitting pass (models x (1 + q + q(q+1)/2)), about 32 MB of doubles.
MOMENT_BUDGET = 4_000_000


# ---------------------------------------------------------------------------
# A fitted model and its scoring expressions
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class LogisticModel:
    """Coefficients on standardized features plus the standardization itself."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    converged: bool = True

    def raw_coefficients(self) -> tuple[float, list[float]]:
        """Intercept and slopes on the raw (unscaled) features."""
        w = [c / s for c, s in zip(self.coefficients, self.scales)]
        b = self.intercept - sum(wi * m for wi, m in zip(w, self.means))
        return b, w

    def linear_predictor(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, c, m, s in zip(self.features, self.coefficients, self.means, self.scales):
            if c != 0.0:
                expr = expr + F.lit(float(c)) * ((col(f) - F.lit(float(m))) / F.lit(float(s)))
        return expr

    def probability(self) -> Column:
        """1 / (1 + exp(-eta)); NULL when any model feature is missing or non-finite."""
        prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))
        return F.when(all_finite(self.features), prob)

    def weights_rows(self) -> list[tuple]:
        rows = [(INTERCEPT, float(self.intercept), None, None)]
        rows += [(f, float(c), float(m), float(s))
                 for f, c, m, s in zip(self.features, self.coefficients, self.means, self.scales)]
        return rows


WEIGHTS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("coefficient", T.DoubleType(), False),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("scale", T.DoubleType(), True),
])


def weights_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """The model as a weights table: an Intercept row, then one row per feature."""
    return spark.createDataFrame(model.weights_rows(), WEIGHTS_SCHEMA)


def model_from_weights(weights: DataFrame) -> LogisticModel:
    """Read a weights table (feature, coefficient, mean, scale); p + 1 rows reach the driver."""
    rows = weights.select("feature", "coefficient", "mean", "scale").collect()
    intercepts = [r for r in rows if r["feature"] == INTERCEPT]
    if len(intercepts) != 1:
        raise ValueError(f"weights table needs exactly one {INTERCEPT!r} row")
    rest = [r for r in rows if r["feature"] != INTERCEPT]
    return LogisticModel(
        features=tuple(r["feature"] for r in rest),
        intercept=float(intercepts[0]["coefficient"]),
        coefficients=tuple(float(r["coefficient"]) for r in rest),
        means=tuple(float(r["mean"]) if r["mean"] is not None else 0.0 for r in rest),
        scales=tuple(float(r["scale"]) if r["scale"] not in (None, 0.0) else 1.0 for r in rest))


def check_features(df: DataFrame, model: LogisticModel, what: str = "table") -> None:
    """Fail early, naming every model feature the table lacks."""
    missing = [f for f in model.features if f not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks model feature(s): {missing}")


def score(df: DataFrame, model: LogisticModel, threshold: float = 0.5,
          inclusive: bool = False) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 when probability > threshold,
    or >= with ``inclusive``); both NULL when a model feature is missing."""
    check_features(df, model)
    prob = model.probability()
    hit = prob >= F.lit(threshold) if inclusive else prob > F.lit(threshold)
    return (df.withColumn("probability", prob)
              .withColumn("prediction", F.when(prob.isNotNull(), hit.cast("int"))))


# ---------------------------------------------------------------------------
# Batched L1 fitting
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class ModelSpec:
    """One model of a batch: trained on rows whose fold code differs from
    ``exclude`` (all rows when None) and whose copy number is <= ``max_copy``."""

    exclude: int | None = None
    max_copy: int = 0


@dataclass
class _State:
    theta: np.ndarray
    objective: float = math.inf
    grad: np.ndarray | None = None
    hess: np.ndarray | None = None
    direction: np.ndarray | None = None
    decrease: float = 0.0
    step: float = 1.0
    trial: np.ndarray | None = None
    done: bool = False
    passes: int = 0


def _moment_pass(features: Sequence[str], label: str, fold_col: str | None,
                 copy_col: str | None, specs: list[ModelSpec], active: list[int],
                 means: np.ndarray, scales: np.ndarray, thetas: np.ndarray):
    """Arrow pass: per model, loss, gradient and Hessian over its training rows.

    All models advance together as matrix products.  A model's coefficients on
    its own standardized features map to raw-space coefficients, so one product
    gives every model's linear predictor; rows outside a model's training set
    get weight 0.  Gradient and Hessian sums are taken on raw features, centred
    by a common shift for accuracy, and mapped back to each model's
    standardized space at the end (an affine change of basis per model).
    """
    q = len(features) + 1
    iu = np.triu_indices(q)
    n_models = len(active)
    specs_active = [specs[m] for m in active]
    exclude = np.array([s.exclude if s.exclude is not None else 0 for s in specs_active],
                       dtype=np.int64)
    excludes = np.array([s.exclude is not None for s in specs_active])
    max_copy = np.array([s.max_copy for s in specs_active], dtype=np.int64)
    shift = means.mean(axis=0) if n_models else np.zeros(q - 1)
    w_raw = thetas[:, 1:] / scales
    b_raw = thetas[:, 0] - np.sum(w_raw * (means - shift), axis=1)
    # za = basis @ xa maps a shifted raw row [1, x - shift] to a model's [1, (x - mean) / scale].
    basis = np.zeros((n_models, q, q))
    basis[:, 0, 0] = 1.0
    basis[:, 1:, 0] = -(means - shift) / scales
    idx = np.arange(1, q)
    basis[:, idx, idx] = 1.0 / scales
    # Rows per block: keeps the (rows x models) and (rows x q^2) work arrays small.
    block = int(max(16, min(4096, 4_000_000 // (4 * n_models + len(iu[0]) + 1))))
    # Few models: one q x q product per model.  Many models: one product of the
    # rows' outer products with all models' weights, which costs the same for
    # any number of models.
    per_model = n_models <= 24

    def run(batches):
        loss = np.zeros(n_models)
        grad_raw = np.zeros((q, n_models))
        hess_raw = np.zeros((len(iu[0]), n_models))
        hess_each = np.zeros((n_models, q, q))
        for rb in batches:
            if rb.num_rows == 0:
                continue
            X = np.column_stack([rb.column(f).to_numpy(zero_copy_only=False).astype(float)
                                 for f in features]) if features else np.zeros((rb.num_rows, 0))
            y = rb.column(label).to_numpy(zero_copy_only=False).astype(float)
            fold = (rb.column(fold_col).to_numpy(zero_copy_only=False).astype(np.int64)
                    if fold_col else None)
            copy = (rb.column(copy_col).to_numpy(zero_copy_only=False).astype(np.int64)
                    if copy_col else None)
            for lo in range(0, rb.num_rows, block):
                hi = min(lo + block, rb.num_rows)
                xa = np.hstack([np.ones((hi - lo, 1)), X[lo:hi] - shift])
                yy = y[lo:hi, None]
                eta = b_raw[None, :] + xa[:, 1:] @ w_raw.T
                keep = np.ones((hi - lo, n_models))
                if fold is not None:
                    keep *= ~(excludes[None, :] & (fold[lo:hi, None] == exclude[None, :]))
                if copy is not None:
                    keep *= copy[lo:hi, None] <= max_copy[None, :]
                prob = 0.5 * (1.0 + np.tanh(0.5 * eta))
                loss += ((np.logaddexp(0.0, eta) - yy * eta) * keep).sum(axis=0)
                grad_raw += xa.T @ ((prob - yy) * keep)
                weight = prob * (1.0 - prob) * keep
                if per_model:
                    for a in range(n_models):
                        hess_each[a] += xa.T @ (xa * weight[:, a:a + 1])
                else:
                    hess_raw += (xa[:, iu[0]] * xa[:, iu[1]]).T @ weight
        if per_model:
            full = hess_each
        else:
            full = np.zeros((n_models, q, q))
            full[:, iu[0], iu[1]] = hess_raw.T
            full = full + np.transpose(np.triu(full, 1), (0, 2, 1))
        grad = np.einsum("aij,ja->ai", basis, grad_raw)
        hess = np.einsum("aij,ajk,alk->ail", basis, full, basis)
        flat = np.concatenate([loss[:, None], grad, hess[:, iu[0], iu[1]]], axis=1)
        if n_models:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(n_models, dtype=np.int32), flat.shape[1])),
                 pa.array(np.tile(np.arange(flat.shape[1], dtype=np.int32), n_models)),
                 pa.array(flat.ravel())], names=["m", "i", "v"])

    return run


PASS_SCHEMA = T.StructType([T.StructField("m", T.IntegerType()),
                             T.StructField("i", T.IntegerType()),
                             T.StructField("v", T.DoubleType())])


def _prox_newton_direction(theta: np.ndarray, grad: np.ndarray, hess: np.ndarray, c: float,
                           penalty: np.ndarray, sweeps: int = 500, tol: float = 1e-13):
    """Coordinate descent on C*(g.d + d'Hd/2) + sum pen*|theta + d|, for many models at once.

    theta, grad: (K, q); hess: (K, q, q).  Returns d (K, q).
    """
    K, q = theta.shape
    d = np.zeros_like(theta)
    Hd = np.zeros_like(theta)  # H @ d, kept current
    diag = np.einsum("kjj->kj", hess) * c
    diag = np.where(diag > 1e-300, diag, 1e-300)
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(q):
            cj = c * (grad[:, j] + Hd[:, j] - hess[:, j, j] * d[:, j])
            a = diag[:, j]
            t = a * theta[:, j] - cj
            z = np.sign(t) * np.maximum(np.abs(t) - penalty[j], 0.0) / a
            new = z - theta[:, j]
            delta = new - d[:, j]
            if np.any(delta != 0.0):
                d[:, j] = new
                Hd += hess[:, :, j] * delta[:, None]
                biggest = max(biggest, float(np.max(np.abs(delta))))
        if biggest < tol:
            break
    return d


def fit_l1_batch(rows: DataFrame, features: Sequence[str], specs: Sequence[ModelSpec],
                 label: str = "label", fold_col: str | None = None, copy_col: str | None = None,
                 c: float = 1.0, penalize_intercept: bool = True, max_passes: int = 100,
                 tol: float = 1e-10, scale: bool = True,
                 init: tuple[float, Sequence[float]] | None = None) -> list[LogisticModel]:
    """Fit one L1 logistic model per spec over ``rows`` (all features finite).

    Returns models in spec order, each with the scaling of its training rows
    (or the identity scaling when ``scale`` is false and the features are
    already standardized).  ``init`` gives raw-space starting coefficients
    (intercept, slopes), e.g. a pooled fit, which shortens the Newton path of
    every model.
    """
    features = list(features)
    specs = list(specs)
    p = len(features)
    q = p + 1
    need = [label] + ([fold_col] if fold_col else []) + ([copy_col] if copy_col else [])
    # Arrow passes address columns by position-safe names: feature names may
    # contain dots, which the Arrow map cannot take.
    safe = [f"_x{i}" for i in range(p)]
    data = rows.select(*[col(f).cast("double").alias(s) for f, s in zip(features, safe)],
                       *[col(n) for n in need])
    if scale and features:
        means, scales = _training_scaling(data, safe, specs, fold_col, copy_col)
    else:
        means, scales = np.zeros((len(specs), p)), np.ones((len(specs), p))
    start = np.zeros((len(specs), q))
    if init is not None:
        b_raw, w_raw = float(init[0]), np.asarray(init[1], dtype=float)
        start[:, 0] = b_raw + means @ w_raw
        start[:, 1:] = w_raw * scales
    iu = np.triu_indices(q)

    def evaluate(active: list[int], thetas: np.ndarray):
        run = _moment_pass(safe, label, fold_col, copy_col, specs, active,
                           means[active], scales[active], thetas)
        flat = collect_sums(data.mapInArrow(run, PASS_SCHEMA), len(active), 1 + q + len(iu[0]))
        hess = np.zeros((len(active), q, q))
        hess[:, iu[0], iu[1]] = flat[:, 1 + q:]
        return flat[:, 0], flat[:, 1:1 + q], hess + np.transpose(np.triu(hess, 1), (0, 2, 1))

    # Models per pass, so that each task's sums and the rows the driver
    # collects stay within a fixed budget however many folds there are.
    thetas, done = minimize_l1(evaluate, start, c, penalize_intercept, max_passes, tol,
                               max(1, MOMENT_BUDGET // (1 + q + len(iu[0]))))
    return [LogisticModel(tuple(features), float(theta[0]), tuple(theta[1:].tolist()),
                          tuple(means[m].tolist()), tuple(scales[m].tolist()), bool(done[m]))
            for m, theta in enumerate(thetas)]


def collect_sums(parts: DataFrame, models: int, size: int) -> np.ndarray:
    """Add up the (m, i, v) rows of all tasks on the executors; returns models x size numbers."""
    sums = parts.groupBy("m", "i").agg(F.sum("v").alias("v")).toArrow()
    total = np.zeros((models, size))
    total[sums["m"].to_numpy(), sums["i"].to_numpy()] = sums["v"].to_numpy()
    return total


def minimize_l1(evaluate, start: np.ndarray, c: float = 1.0, penalize_intercept: bool = True,
                max_passes: int = 100, tol: float = 1e-10, per_pass: int | None = None):
    """Minimize C * loss + sum |theta| for many models by proximal Newton steps.

    ``evaluate(active, thetas)`` returns loss, gradient and Hessian of the numbered models
    at the given coefficients; at most ``per_pass`` models are asked for at once.  Returns
    the coefficients (one row per model) and which models converged within ``max_passes``.
    """
    penalty = np.ones(start.shape[1])
    if not penalize_intercept:
        penalty[0] = 0.0
    states = [_State(theta=theta.copy(), trial=theta.copy()) for theta in start]
    while True:
        active = [m for m, s in enumerate(states) if not s.done and s.passes < max_passes]
        active = active[:per_pass]
        if not active:
            break
        loss, grads, hess = evaluate(active, np.array([states[m].trial for m in active]))
        accepted = []
        for a, m in enumerate(active):
            s = states[m]
            s.passes += 1
            obj = c * loss[a] + float(np.sum(penalty * np.abs(s.trial)))
            first = s.grad is None
            if first or obj <= s.objective + 1e-4 * s.step * s.decrease:
                s.theta, s.objective, s.grad, s.hess = s.trial.copy(), obj, grads[a], hess[a]
                accepted.append(m)
            elif s.step < 1e-12:
                s.done = True
            else:
                s.step /= 2.0
                s.trial = s.theta + s.step * s.direction
        if accepted:
            th = np.array([states[m].theta for m in accepted])
            gr = np.array([states[m].grad for m in accepted])
            he = np.array([states[m].hess for m in accepted])
            d = _prox_newton_direction(th, gr, he, c, penalty)
            for k, m in enumerate(accepted):
                s = states[m]
                s.direction = d[k]
                s.decrease = (c * float(gr[k] @ d[k])
                              + float(np.sum(penalty * (np.abs(th[k] + d[k]) - np.abs(th[k])))))
                s.step = 1.0
                s.trial = s.theta + d[k]
                if np.max(np.abs(d[k])) < tol or -s.decrease <= 1e-14 * max(1.0, abs(s.objective)):
                    s.done = True
    thetas = np.array([np.where(np.abs(s.theta) < 1e-15, 0.0, s.theta) for s in states]).reshape(start.shape)
    return thetas, [s.done for s in states]


def _training_scaling(data: DataFrame, features: Sequence[str], specs: Sequence[ModelSpec],
                      fold_col: str | None, copy_col: str | None):
    """Per-model means and population deviations of the training rows.

    One aggregate gives count, mean and variance per (fold, copy) cell; the
    number of cells is bounded by folds x copies.  On the driver, cells pool
    into totals per copy limit and per fold (parallel-variance formula), and a
    model's statistics are the totals minus its own fold, so the work grows
    with the number of cells, not with models x cells.  A feature whose
    minimum equals its maximum is constant and gets scale 1.
    """
    keys = [k for k in (fold_col, copy_col) if k]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.avg(col(f)).alias(f"a{i}"), F.var_pop(col(f)).alias(f"v{i}"),
                 F.min(col(f)).alias(f"l{i}"), F.max(col(f)).alias(f"h{i}")]
    cells = data.groupBy(*keys).agg(*aggs).collect()
    p = len(features)
    count = np.array([float(r["_n"]) for r in cells])
    avg = np.array([[r[f"a{i}"] for i in range(p)] for r in cells], dtype=float).reshape(-1, p)
    var = np.array([[r[f"v{i}"] for i in range(p)] for r in cells], dtype=float).reshape(-1, p)
    low = np.array([[r[f"l{i}"] for i in range(p)] for r in cells], dtype=float).reshape(-1, p)
    high = np.array([[r[f"h{i}"] for i in range(p)] for r in cells], dtype=float).reshape(-1, p)
    fold = np.array([r[fold_col] for r in cells]) if fold_col else np.zeros(len(cells))
    copy = np.array([r[copy_col] for r in cells]) if copy_col else np.zeros(len(cells))
    constant = (low.min(axis=0) == high.max(axis=0)) if len(cells) else np.ones(p, dtype=bool)

    def pool(n, mean, m2, groups):
        """Pool cells per group: (group keys, n, mean, m2)."""
        keys_, index = np.unique(groups, return_inverse=True)
        tot = np.zeros(len(keys_))
        np.add.at(tot, index, n)
        centre = np.zeros((len(keys_), p))
        np.add.at(centre, index, n[:, None] * mean)
        centre = centre / np.where(tot > 0, tot, 1.0)[:, None]
        spread = np.zeros((len(keys_), p))
        np.add.at(spread, index, m2 + n[:, None] * (mean - centre[index]) ** 2)
        return keys_, tot, centre, spread

    means = np.zeros((len(specs), p))
    scales = np.ones((len(specs), p))
    for limit in sorted({spec.max_copy for spec in specs}):
        use = copy <= limit if copy_col else np.ones(len(cells), dtype=bool)
        n_c, a_c, m2_c = count[use], avg[use], var[use] * count[use][:, None]
        _, n_all, mean_all, m2_all = pool(n_c, a_c, m2_c, np.zeros(len(n_c)))
        folds, n_f, mean_f, m2_f = pool(n_c, a_c, m2_c, fold[use])
        row_of = {k: i for i, k in enumerate(folds.tolist())}
        for m, spec in enumerate(specs):
            if spec.max_copy != limit:
                continue
            if not len(n_all):
                raise ValueError(f"model {m} has no training rows")
            n_tot, mean, m2 = float(n_all[0]), mean_all[0], m2_all[0]
            j = row_of.get(spec.exclude) if spec.exclude is not None and fold_col else None
            if j is not None:
                n_rest = n_tot - n_f[j]
                if n_rest > 0:
                    mean_rest = (n_tot * mean - n_f[j] * mean_f[j]) / n_rest
                    m2 = m2 - m2_f[j] - n_rest * n_f[j] / n_tot * (mean_rest - mean_f[j]) ** 2
                    mean = mean_rest
                n_tot = n_rest
            if n_tot <= 0:
                raise ValueError(f"model {m} has no training rows")
            means[m] = mean
            sd = np.sqrt(np.maximum(m2 / n_tot, 0.0))
            scales[m] = np.where((sd > 0) & ~constant, sd, 1.0)
    return means, scales


def models_table(spark: SparkSession, models: Sequence[LogisticModel], keys: Sequence,
                 key_name: str, key_type: T.DataType) -> DataFrame:
    """Raw-space coefficients of many models: (key, _b, _w array), one row per model."""
    rows = []
    for k, model in zip(keys, models):
        b, w = model.raw_coefficients()
        rows.append((k, float(b), [float(v) for v in w]))
    schema = T.StructType([T.StructField(key_name, key_type), T.StructField("_b", T.DoubleType()),
                           T.StructField("_w", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame(rows, schema)


def score_by_model(df: DataFrame, features: Sequence[str], table: DataFrame, key: str,
                   threshold: float = 0.5) -> DataFrame:
    """Score each row with the model matching its ``key`` (e.g. its fold).

    The model table holds one row per model, bounded by the number of folds, and
    is broadcast; the dot product runs as array functions inside the scan.
    """
    x = F.array(*[col(f).cast("double") for f in features]).cast("array<double>")
    joined = df.join(F.broadcast(table), key)
    eta = F.col("_b") + F.aggregate(F.zip_with(x, F.col("_w"), lambda a, b: a * b),
                                    F.lit(0.0), lambda acc, v: acc + v)
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return (joined.withColumn("probability", prob)
                  .withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int"))
                  .drop("_b", "_w"))


# ---------------------------------------------------------------------------
# Univariate fits for the significance screen
# ---------------------------------------------------------------------------

UNIVARIATE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType(), False),
    T.StructField("n", T.LongType(), True),
    T.StructField("coefficient", T.DoubleType(), True),
    T.StructField("odds_ratio", T.DoubleType(), True),
    T.StructField("z", T.DoubleType(), True),
    T.StructField("p_value", T.DoubleType(), True),
    T.StructField("status", T.StringType(), False),
])


def univariate_logit(df: DataFrame, features: Sequence[str], label: str = "label",
                     max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """One unpenalized logistic fit of ``label`` on each feature, rows where it is finite.

    status 'degenerate' when no rows remain or the feature is constant there;
    'failed' when the likelihood has no finite maximum (one class only, or the
    feature separates the classes, completely or quasi-completely); both leave
    every statistic NULL.  Else 'ok' with n, the slope in raw units, its odds
    ratio, the Wald z from the observed information and the two-sided normal
    p-value.
    """
    features = list(features)
    # Every Newton step scans the input again: start each scan from stored
    # files holding just the label and the features.
    safe = [f"_x{i}" for i in range(len(features))]
    df = materialize(df.select(col(label).alias("_y"),
                               *[col(f).cast("double").alias(s) for f, s in zip(features, safe)]))
    names, features, label = features, safe, "_y"
    stats = _univariate_stats(df, features, label)

    def sums(order: list[int], coef: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
        run = _univariate_pass([features[i] for i in order], label, coef, centre, spread)
        return collect_sums(df.mapInArrow(run, PASS_SCHEMA), len(order), 6)

    rows = [(name, *row) for name, row in zip(names, _newton_each(len(names), stats, sums, max_iter, tol))]
    return df.sparkSession.createDataFrame(rows, UNIVARIATE_SCHEMA)


def univariate_logit_long(df: DataFrame, label: str = "label", max_iter: int = 100,
                          tol: float = 1e-10) -> DataFrame:
    """The fits of :func:`univariate_logit` over long rows: feature, value and a known label.

    The features are those that the rows name, whatever files or tables they come from.
    ``n`` counts a feature's finite values, also when it has no fit.
    """
    data = materialize(df.select("feature", F.coalesce(finite_or_null(F.col("value").cast("double")), F.lit(math.nan))
                                 .alias("x"), col(label).cast("double").alias("y")))
    x = F.when(~F.isnan("x"), F.col("x"))
    found = data.groupBy("feature").agg(
        F.count(x).alias("n"), F.avg(x).alias("m"), F.sum(F.when(x.isNotNull(), F.col("y"))).cast("int").alias("y"),
        *[how(F.when(F.col("y") == k, x)).alias(f"{name}{k}") for k in (0, 1)
          for name, how in (("a", F.min), ("A", F.max))]).orderBy("feature").collect()
    names = [r["feature"] for r in found]
    # One entry per feature and statistic, under the names that the Newton steps use.
    stats = {f"{k}{i}": r[k] for i, r in enumerate(found) for k in ("n", "m", "y", "a0", "A0", "a1", "A1")}

    def sums(order: list[int], coef: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
        run = _long_pass([names[i] for i in order], coef, centre, spread)
        return collect_sums(data.mapInArrow(run, PASS_SCHEMA), len(order), 6)

    rows = [(r["feature"], r["n"], *row[1:]) for r, row in zip(found, _newton_each(len(names), stats, sums, max_iter, tol))]
    return df.sparkSession.createDataFrame(rows, UNIVARIATE_SCHEMA)


def _newton_each(p: int, stats: dict, sums, max_iter: int, tol: float) -> list[tuple]:
    """(n, coefficient, odds_ratio, z, p_value, status) of features 0 to p - 1.

    ``stats`` is as :func:`_univariate_stats` returns it.  ``sums(order, coef, centre, spread)``
    returns the six sums of one Newton step for the features that still iterate.
    """
    result: dict[int, tuple] = {}
    live: dict[int, list[float]] = {}
    # Each feature is centred by its mean and scaled by its range while
    # iterating; z and p do not depend on that scale, and the slope is
    # reported back in raw units.  A zero range means a constant feature.
    spread: dict[int, float] = {}
    for i in range(p):
        n = stats[f"n{i}"]
        lows = [v for v in (stats[f"a0{i}"], stats[f"a1{i}"]) if v is not None]
        highs = [v for v in (stats[f"A0{i}"], stats[f"A1{i}"]) if v is not None]
        spread[i] = (max(highs) - min(lows)) if n and lows and highs else 0.0
        if not n or not spread[i] > 0.0:
            result[i] = (*[None] * 5, "degenerate")
            continue
        n1 = stats[f"y{i}"]
        a0, A0, a1, A1 = (stats[f"a0{i}"], stats[f"A0{i}"], stats[f"a1{i}"], stats[f"A1{i}"])
        if n1 in (0, n) or A0 is None or A1 is None or A0 <= a1 or A1 <= a0:
            result[i] = (*[None] * 5, "failed")
            continue
        ybar = n1 / n
        live[i] = [math.log(ybar / (1 - ybar)), 0.0]
    taken: dict[int, tuple[float, float, float]] = {}
    for _ in range(max_iter):
        if not live:
            break
        order = sorted(live)
        acc = sums(order, np.array([live[i] for i in order]), np.array([stats[f"m{i}"] for i in order]),
                   np.array([spread[i] for i in order]))
        for a, i in enumerate(order):
            b0, b1 = live[i]
            g0, g1, h0, h1, h2, loss = (float(v) for v in acc[a])
            if i in taken:
                # A step that made the fit worse was too long: go back half of it.
                best, s0, s1 = taken[i]
                if not loss <= best + 1e-10 * abs(best):
                    live[i] = [b0 - s0 / 2, b1 - s1 / 2]
                    taken[i] = (best, s0 / 2, s1 / 2)
                    continue
            det = h0 * h2 - h1 * h1
            if not det > 0 or not math.isfinite(det):
                result[i] = (*[None] * 5, "failed")
                del live[i]
                continue
            d0 = (h2 * g0 - h1 * g1) / det
            d1 = (h0 * g1 - h1 * g0) / det
            # Centre by the weighted mean: few far values would cancel the determinant.
            shift = h1 / h0
            stats[f"m{i}"] += shift * spread[i]
            live[i] = [b0 + d0 + (b1 + d1) * shift, b1 + d1]
            taken[i] = (loss, d0 + d1 * shift, d1)
            if max(abs(d0), abs(d1)) < tol * max(1.0, abs(b0), abs(b1)):
                result[i] = _finished(int(stats[f"n{i}"]), spread[i], live.pop(i), h0, det)
    return [result.get(i, (*[None] * 5, "failed")) for i in range(p)]


_STATS_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("sx", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("lo0", T.DoubleType()), T.StructField("hi0", T.DoubleType()),
    T.StructField("lo1", T.DoubleType()), T.StructField("hi1", T.DoubleType())])


def _univariate_stats(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Per feature, over rows where it is finite and the label known: count (n{i}),
    mean (m{i}), label sum (y{i}) and the minimum and maximum within each class
    (a0{i}, A0{i}, a1{i}, A1{i}; NULL when the class has no such rows).

    Partitions summarize their rows with NumPy; one small aggregate per feature
    merges the summaries on the executors.
    """
    names = list(features)

    def run(batches):
        p = len(names)
        n = np.zeros(p, dtype=np.int64)
        sx = np.zeros(p)
        sy = np.zeros(p)
        lo = np.full((2, p), np.inf)
        hi = np.full((2, p), -np.inf)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            y = rb.column(label).to_numpy(zero_copy_only=False).astype(float)
            for j, name in enumerate(names):
                x = rb.column(name).to_numpy(zero_copy_only=False).astype(float)
                ok = np.isfinite(x) & np.isfinite(y)
                xs, ys = x[ok], y[ok]
                n[j] += xs.size
                sx[j] += xs.sum()
                sy[j] += ys.sum()
                for c in (0, 1):
                    part = xs[ys == c]
                    if part.size:
                        lo[c, j] = min(lo[c, j], part.min())
                        hi[c, j] = max(hi[c, j], part.max())

        def bound(v):
            return pa.array(np.where(np.isfinite(v), v, np.nan), from_pandas=True)

        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(p, dtype=np.int32)), pa.array(n), pa.array(sx), pa.array(sy),
             bound(lo[0]), bound(hi[0]), bound(lo[1]), bound(hi[1])],
            schema=pa.schema([(f.name, pa.int32() if f.name == "i" else
                               pa.int64() if f.name == "n" else pa.float64())
                              for f in _STATS_SCHEMA.fields]))

    merged = (df.mapInArrow(run, _STATS_SCHEMA).groupBy("i")
                .agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
                     F.min("lo0").alias("lo0"), F.max("hi0").alias("hi0"),
                     F.min("lo1").alias("lo1"), F.max("hi1").alias("hi1"))
                .collect())
    stats = {}
    for j in range(len(names)):
        stats.update({f"n{j}": 0, f"m{j}": None, f"y{j}": None,
                      f"a0{j}": None, f"A0{j}": None, f"a1{j}": None, f"A1{j}": None})
    for r in merged:
        j, n = r["i"], int(r["n"] or 0)
        stats[f"n{j}"] = n
        if n:
            stats[f"m{j}"] = r["sx"] / n
            stats[f"y{j}"] = int(round(r["sy"]))
        for k, column in (("a0", "lo0"), ("A0", "hi0"), ("a1", "lo1"), ("A1", "hi1")):
            stats[f"{k}{j}"] = r[column]
    return stats


def _univariate_pass(names: Sequence[str], label: str, coef: np.ndarray, centre: np.ndarray,
                     spread: np.ndarray):
    """Arrow pass: the five Newton sums and the loss of every feature still iterating."""

    def run(batches):
        acc = np.zeros((len(names), 6))
        for rb in batches:
            if rb.num_rows == 0:
                continue
            y = rb.column(label).to_numpy(zero_copy_only=False).astype(float)
            for a, name in enumerate(names):
                x = rb.column(name).to_numpy(zero_copy_only=False).astype(float)
                ok = np.isfinite(x) & np.isfinite(y)
                xs = (x[ok] - centre[a]) / spread[a]
                eta = coef[a, 0] + coef[a, 1] * xs
                m = 0.5 * (1.0 + np.tanh(0.5 * eta))
                w = m * (1.0 - m)
                r = y[ok] - m
                loss = np.logaddexp(0.0, eta) - y[ok] * eta
                acc[a] += [r.sum(), (r * xs).sum(), w.sum(), (w * xs).sum(), (w * xs * xs).sum(), loss.sum()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(names), dtype=np.int32), 6)),
             pa.array(np.tile(np.arange(6, dtype=np.int32), len(names))),
             pa.array(acc.ravel())], names=["m", "i", "v"])

    return run


def _long_pass(names: Sequence[str], coef: np.ndarray, centre: np.ndarray, spread: np.ndarray):
    """Arrow pass over long rows: the sums of :func:`_univariate_pass` for every named feature."""
    known = pa.array(names, pa.string())

    def run(batches):
        acc = np.zeros((len(names), 6))
        for rb in batches:
            at = pc.index_in(rb.column("feature"), value_set=known)
            x = rb.column("x").to_numpy(zero_copy_only=False)
            ok = np.asarray(pc.is_valid(at)) & np.isfinite(x)
            f = at.fill_null(0).to_numpy(zero_copy_only=False)[ok]
            y = rb.column("y").to_numpy(zero_copy_only=False)[ok]
            xs = (x[ok] - centre[f]) / spread[f]
            eta = coef[f, 0] + coef[f, 1] * xs
            m = 0.5 * (1.0 + np.tanh(0.5 * eta))
            w = m * (1.0 - m)
            parts = [y - m, (y - m) * xs, w, w * xs, w * xs * xs, np.logaddexp(0.0, eta) - y * eta]
            acc += np.column_stack([np.bincount(f, weights=v, minlength=len(names)) for v in parts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(names), dtype=np.int32), 6)),
             pa.array(np.tile(np.arange(6, dtype=np.int32), len(names))),
             pa.array(acc.ravel())], names=["m", "i", "v"])

    return run


def _finished(n, scale, coef, h0, det) -> tuple:
    """An 'ok' fit: slope in raw units, odds ratio, Wald z and p-value."""
    b1 = coef[1]
    se = math.sqrt(h0 / det)
    z = b1 / se
    slope = b1 / scale
    try:
        odds = math.exp(slope)
    except OverflowError:
        odds = math.inf
    return n, slope, odds, z, normal_two_sided(z), "ok"
