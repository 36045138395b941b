"""Predictions for very many small folds, each from an L1 model of all other rows.

A model that lacks one small fold differs little from the pooled one.  The loss of all rows
is therefore expanded around the pooled coefficients, up to the fourth power of the
difference, with sums that one scan of the table gives for every fold.  A fold's model
minimizes that loss less the loss of the fold's own rows, which is computed as it is.  So
the work grows with the rows and with the folds, not with their product.

The terms left out are bounded for each fold: with H the pooled Hessian, d the difference
and h the largest x' H^-1 x of any row, no row's linear predictor moves by more than
r = sqrt(h * d' H d), and the error is of the order r^4 / 24.  Folds that may exceed TOLERANCE,
such as those with a large share of the rows, get no prediction here.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col
from cohortlab.operators.logistic import PASS_SCHEMA, LogisticModel, collect_sums, minimize_l1

# Largest error of a linear predictor.
TOLERANCE = 1e-7
# A fold's rows are held in one task; larger folds are left to the caller.
FOLD_ROWS = 20_000
BLOCK_ROWS = 2048


def _matrix(batch: pa.RecordBatch, names: Sequence[str], model: LogisticModel) -> np.ndarray:
    """[1, z] of each row, z standardized as the pooled model does it."""
    x = np.ones((batch.num_rows, len(names) + 1))
    for i, name in enumerate(names):
        x[:, i + 1] = (batch.column(name).to_numpy(zero_copy_only=False) - model.means[i]) / model.scales[i]
    return x


class Expansion:
    """The loss of all rows as a polynomial in the difference from the pooled coefficients."""

    def __init__(self, rows: DataFrame, names: Sequence[str], label: str, model: LogisticModel):
        q = len(names) + 1
        self.theta = theta = np.array([model.intercept, *model.coefficients])
        i, j = np.triu_indices(q)
        pairs = len(i)
        upper = np.triu_indices(pairs)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, second = np.zeros(q), np.zeros(pairs)
            third, fourth = np.zeros((pairs, q)), np.zeros((pairs, pairs))
            count, squares = 0, np.zeros(q)
            for batch in batches:
                for low in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(low, BLOCK_ROWS)
                    x = _matrix(part, names, model)
                    p = 0.5 * (1.0 + np.tanh(0.5 * (x @ theta)))
                    w = p * (1.0 - p)
                    products = x[:, i] * x[:, j]
                    first += (p - part.column(label).to_numpy(zero_copy_only=False)) @ x
                    second += w @ products
                    third += products.T @ (x * (w * (1.0 - 2.0 * p))[:, None])
                    fourth += products.T @ (products * (w * (1.0 - 6.0 * w))[:, None])
                    count, squares = count + len(x), squares + (x * x).sum(axis=0)
            if count:
                flat = np.concatenate([squares, first, second, third.ravel(), fourth[upper]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(len(flat), np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)),
                     pa.array(flat)], names=["m", "i", "v"])

        sizes = np.cumsum([q, q, pairs, pairs * q])
        found = collect_sums(rows.mapInArrow(sums, PASS_SCHEMA), 1, sizes[-1] + len(upper[0]))[0]
        self.squares, self.first, second, third, fourth = np.split(found, sizes)
        # Where each of the q x q products stands among the pairs.
        at = np.zeros((q, q), dtype=int)
        at[i, j] = at[j, i] = np.arange(pairs)
        at = at.ravel()
        square = np.zeros((pairs, pairs))
        square[upper] = square.T[upper] = fourth
        self.second = second[at].reshape(q, q)
        self.third = third.reshape(pairs, q)[at].T
        self.fourth = square[at][:, at]
        self.inverse = inverse = np.linalg.pinv(self.second, hermitian=True)

        def leverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch, names, model)
                yield pa.RecordBatch.from_arrays([pa.array(np.einsum("ij,ij->i", x @ inverse, x).max(initial=0.0, keepdims=True))],
                                                 names=["h"])

        self.leverage = rows.mapInArrow(leverage, "h double").agg(F.max("h")).first()[0] or 0.0

    def at(self, d: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Loss (less that of the pooled model), gradient and Hessian at each difference d."""
        k, q = d.shape
        third = (d @ self.third).reshape(k, q, q)
        fourth = ((d[:, :, None] * d[:, None, :]).reshape(k, q * q) @ self.fourth).reshape(k, q, q)
        by_second, by_third, by_fourth = d @ self.second, np.einsum("kij,kj->ki", third, d), np.einsum("kij,kj->ki", fourth, d)
        loss = d @ self.first + np.sum(d * (by_second / 2 + by_third / 6 + by_fourth / 24), axis=1)
        return loss, self.first + by_second + by_third / 2 + by_fourth / 6, self.second + third + fourth / 2


def _solve(all_rows: Expansion, own: list[tuple[np.ndarray, np.ndarray]], c: float,
           scale: bool) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients on pooled [1, z] of the model without each fold, and whether they are within TOLERANCE."""
    q = len(all_rows.theta)
    # basis turns pooled [1, z] into [1, z standardized over the fold's training rows].
    basis = np.tile(np.eye(q), (len(own), 1, 1))
    if scale:
        rest = all_rows.squares[0] - np.array([[len(y)] for _, y in own])
        mean = -np.array([x[:, 1:].sum(axis=0) for x, _ in own]) / rest
        var = (all_rows.squares[1:] - np.array([(x[:, 1:] ** 2).sum(axis=0) for x, _ in own])) / rest - mean ** 2
        spread = np.sqrt(np.where(var > 1e-12, var, 1.0))
        basis[:, 1:, 0] = -mean / spread
        basis[:, np.arange(1, q), np.arange(1, q)] = 1.0 / spread

    def evaluate(active: list[int], thetas: np.ndarray):
        u = np.einsum("kij,ki->kj", basis[active], thetas)
        loss, grad, hess = all_rows.at(u - all_rows.theta)
        for k, m in enumerate(active):
            x, y = own[m]
            eta = x @ u[k]
            p = 0.5 * (1.0 + np.tanh(0.5 * eta))
            loss[k] -= np.sum(np.logaddexp(0.0, eta) - y * eta)
            grad[k] -= (p - y) @ x
            hess[k] -= x.T @ (x * (p * (1.0 - p))[:, None])
        b = basis[active]
        return loss, np.einsum("kij,kj->ki", b, grad), b @ hess @ b.transpose(0, 2, 1)

    start = np.linalg.solve(basis.transpose(0, 2, 1), np.tile(all_rows.theta, (len(own), 1))[:, :, None])[:, :, 0]
    thetas, done = minimize_l1(evaluate, start, c)
    u = np.einsum("kij,ki->kj", basis, thetas)
    d = u - all_rows.theta
    moved = np.sqrt(all_rows.leverage * np.maximum(np.einsum("ki,ij,kj->k", d, all_rows.second, d), 0.0))
    # The share of the curvature that goes with the fold: what stays must hold the model.
    share = np.array([np.einsum("ij,ij->", x @ all_rows.inverse, x) / 4 for x, _ in own])
    return u, np.array(done) & (moved ** 4 / 12 <= TOLERANCE) & (share <= 0.5)


def _whole_folds(batches: Iterator[pa.RecordBatch], code: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by fold, cut only where a fold ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        codes = batch.column(code).to_numpy()
        if not len(codes):
            continue
        cut = int(np.searchsorted(codes, codes[-1]))
        if cut or held and held[-1].column(code)[-1].as_py() != codes[0]:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def predict_small_folds(rows: DataFrame, features: Sequence[str], keep: Sequence[str], code: str, label: str,
                        pooled: LogisticModel, c: float = 1.0, scale: bool = True) -> DataFrame:
    """The columns code and keep, probability and prediction of the rows of folds that can be solved here.

    ``code`` numbers the folds; rows below 0 are trained on but not predicted.  ``pooled`` is the
    model of all rows.  ``scale`` standardizes the features over each fold's training rows.
    """
    names = [f"_x{i}" for i in range(len(features))]
    columns = list(dict.fromkeys([code, label, *keep]))
    data = rows.select(*[col(k) for k in columns], *[col(f).cast("double").alias(n) for f, n in zip(features, names)])
    all_rows = rows.sparkSession.sparkContext.broadcast(Expansion(data.select(label, *names), names, label, pooled))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_folds(batches, code):
            x, y = _matrix(batch, names, pooled), batch.column(label).to_numpy(zero_copy_only=False).astype(float)
            _, starts, sizes = np.unique(batch.column(code).to_numpy(), return_index=True, return_counts=True)
            u, good = _solve(all_rows.value, [(x[a:a + n], y[a:a + n]) for a, n in zip(starts, sizes)], c, scale)
            p = 0.5 * (1.0 + np.tanh(0.5 * np.einsum("ij,ij->i", x, np.repeat(u, sizes, axis=0))))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in columns], pa.array(p), pa.array((p > 0.5).astype(np.int32))],
                names=[*columns, "probability", "prediction"]).filter(pa.array(np.repeat(good, sizes)))

    large = data.groupBy(code).count().where(F.col("count") > FOLD_ROWS).select(code)
    small = data.where(col(code) >= 0).join(F.broadcast(large), code, "left_anti").select(*data.columns)
    schema = T.StructType([*[data.schema[k] for k in columns], T.StructField("probability", T.DoubleType()),
                           T.StructField("prediction", T.IntegerType())])
    return small.repartition(code).sortWithinPartitions(code).mapInArrow(predict, schema)
