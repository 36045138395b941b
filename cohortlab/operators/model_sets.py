"""Several logistic models with rows and inputs of their own, fitted by the same scans.

A cross-validation that screens or reduces features inside each fold has models that
differ in their features, their fold assignment and the rows that are complete for them.
Each is described by a :class:`TrainingSet`.  The rows are stored once; every scan then
serves all models at once, and what a model learns depends on its training rows alone:
centring, scaling and starting values never see the rows of the fold it is tested on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col, finite_or_null
from cohortlab.operators.logistic import PASS_SCHEMA, LogisticModel, collect_sums, minimize_l1
from cohortlab.session import materialize


@dataclass(frozen=True)
class TrainingSet:
    """A model's features and rows: those complete on the features, outside ``fold`` of
    column ``split`` (all folds when None), and with a copy number up to ``max_copy``."""

    features: tuple[str, ...]
    split: str
    fold: int | str | None
    max_copy: int = 0


@dataclass(frozen=True)
class Moments:
    """Training rows of a model: count, positives, means, population deviations, correlations."""

    rows: int
    positives: int
    means: np.ndarray
    deviations: np.ndarray
    correlation: np.ndarray


@dataclass(frozen=True)
class Inputs:
    """What a model sees of a row: (x - centre) @ weights."""

    centre: np.ndarray
    weights: np.ndarray

    @staticmethod
    def standardized(moments: Moments) -> Inputs:
        """One input per feature, z-scored with the training rows; constants get scale 1."""
        scale = np.where(moments.deviations > 0, moments.deviations, 1.0)
        return Inputs(moments.means, np.diag(1.0 / scale))


class SharedRows:
    """Rows stored once, with label and split columns, for many models."""

    def __init__(self, rows: DataFrame, features: Sequence[str], splits: Sequence[str],
                 keys: Sequence[str] = ("row_id", "subject_id"), label: str = "label",
                 copy: str | None = None):
        # Names may hold dots, which Arrow passes cannot take: features go by position.
        self.features = list(features)
        self.splits = list(splits)
        self.keys = list(keys)
        self.copy = copy
        self._place = {f: i for i, f in enumerate(self.features)}
        self.data = materialize(rows.select(
            *keys, col(label).cast("int").alias("label"), *splits, *([copy] if copy else []),
            *[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(self.features)]))

    def _scan(self, sets: Sequence[TrainingSet], held_out: bool = False):
        """A function from an Arrow batch to (model number, row mask, x, y) of each set."""
        places = [np.array([self._place[f] for f in s.features], dtype=int) for s in sets]
        width, copy = len(self.features), self.copy

        def each(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
            def column(name):
                return batch.column(name).to_numpy(zero_copy_only=False)

            x = np.column_stack([column(f"_x{i}").astype(float) for i in range(width)]) if width \
                else np.zeros((batch.num_rows, 0))
            finite, y = np.isfinite(x), column("label")
            for m, s in enumerate(sets):
                rows = finite[:, places[m]].all(axis=1)
                if held_out:
                    rows &= column(s.split) == s.fold
                elif s.fold is not None:
                    rows &= column(s.split) != s.fold
                if copy:
                    rows &= column(copy) <= (0 if held_out else s.max_copy)
                yield m, rows, x[np.ix_(rows, places[m])], y[rows].astype(float)

        return each

    def _sums(self, sets: Sequence[TrainingSet], size: int, add) -> np.ndarray:
        """Add up ``add(m, x, y)`` (a flat array for model m) over each set's training rows."""
        each = self._scan(sets)

        def run(batches):
            total = np.zeros((len(sets), size))
            for batch in batches:
                for m, _, x, y in each(batch):
                    if len(y):
                        part = add(m, x, y)
                        total[m, :len(part)] += part
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(sets), dtype=np.int32), size)),
                 pa.array(np.tile(np.arange(size, dtype=np.int32), len(sets))), pa.array(total.ravel())],
                names=["m", "i", "v"])

        return collect_sums(self.data.mapInArrow(run, PASS_SCHEMA), len(sets), size)

    def moments(self, sets: Sequence[TrainingSet]) -> list[Moments]:
        """Moments of every set's training rows, in two scans (means, then products around them)."""
        widest = max((len(s.features) for s in sets), default=0)
        first = self._sums(sets, 2 + widest, lambda m, x, y: np.concatenate([[len(y), y.sum()], x.sum(axis=0)]))
        count = np.maximum(first[:, :1], 1.0)
        means = [f[2:2 + len(s.features)] / n for f, n, s in zip(first, count, sets)]

        def products(m, x, y):
            z = x - means[m]
            return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

        second = self._sums(sets, widest + widest * widest, products)
        found = []
        for f, total, n, mean, s in zip(first, second, count, means, sets):
            p = len(s.features)
            rest = total[:p] / n
            cov = total[p:p + p * p].reshape(p, p) / n - np.outer(rest, rest)
            # Rounding leaves a trace of variance in a constant column.
            variance = np.diag(cov)
            deviations = np.sqrt(np.where(variance > 1e-24 * np.maximum(mean * mean, 1e-300), variance, 0.0))
            scale = np.where(deviations > 0, deviations, np.inf)
            correlation = cov / np.outer(scale, scale)
            np.fill_diagonal(correlation, 1.0)
            found.append(Moments(int(f[0]), int(f[1]), mean + rest, deviations, correlation))
        return found

    def fit(self, sets: Sequence[TrainingSet], inputs: Sequence[Inputs], c: float = 1.0) -> np.ndarray:
        """L1 logistic coefficients of every model: the intercept, then one per input (zeros to fill)."""
        q = 1 + max((i.weights.shape[1] for i in inputs), default=0)

        def evaluate(active: list[int], thetas: np.ndarray):
            chosen = [inputs[m] for m in active]

            def newton(a, x, y):
                z = np.hstack([np.ones((len(y), 1)), (x - chosen[a].centre) @ chosen[a].weights])
                k = z.shape[1]
                eta = z @ thetas[a, :k]
                p = 0.5 * (1.0 + np.tanh(0.5 * eta))
                grad, hess = np.zeros(q), np.zeros((q, q))
                grad[:k] = z.T @ (p - y)
                hess[:k, :k] = z.T @ (z * (p * (1.0 - p))[:, None])
                return np.concatenate([[(np.logaddexp(0.0, eta) - y * eta).sum()], grad, hess.ravel()])

            flat = self._sums([sets[m] for m in active], 1 + q + q * q, newton)
            return flat[:, 0], flat[:, 1:1 + q], flat[:, 1 + q:].reshape(-1, q, q)

        thetas, done = minimize_l1(evaluate, np.zeros((len(sets), q)), c)
        if not all(done):
            raise RuntimeError(f"{len(done) - sum(done)} of {len(done)} models did not converge")
        return thetas

    def score(self, sets: Sequence[TrainingSet], inputs: Sequence[Inputs], thetas: np.ndarray,
              threshold: float = 0.5) -> DataFrame:
        """Score each set's own fold: keys, label, model (its number), probability, prediction.

        A row is listed once for every model whose fold it lies in, if it is complete there.
        """
        each, keys = self._scan(sets, held_out=True), self.keys

        def run(batches):
            for batch in batches:
                for m, rows, x, y in each(batch):
                    eta = thetas[m, 0] + (x - inputs[m].centre) @ inputs[m].weights @ \
                        thetas[m, 1:1 + inputs[m].weights.shape[1]]
                    p = 0.5 * (1.0 + np.tanh(0.5 * eta))
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(k).filter(pa.array(rows)) for k in keys), pa.array(y.astype(np.int32)),
                         pa.array(np.full(len(y), m, dtype=np.int32)), pa.array(p),
                         pa.array((p > threshold).astype(np.int32))],
                        names=[*keys, "label", "model", "probability", "prediction"])

        fields = [self.data.schema[k] for k in keys]
        return self.data.mapInArrow(run, T.StructType([*fields, *(T.StructField(n, t) for n, t in (
            ("label", T.IntegerType()), ("model", T.IntegerType()), ("probability", T.DoubleType()),
            ("prediction", T.IntegerType())))]))


def logistic_model(training: TrainingSet, moments: Moments, theta: np.ndarray) -> LogisticModel:
    """A model on standardized features as a value that can be saved and applied."""
    p = len(training.features)
    scale = np.where(moments.deviations > 0, moments.deviations, 1.0)
    return LogisticModel(training.features, float(theta[0]), tuple(theta[1:1 + p].tolist()),
                         tuple(moments.means.tolist()), tuple(scale.tolist()))


def train_correlations(rows: DataFrame, features: Sequence[str], split: str,
                       label: str = "label") -> dict[int | str, dict[str, float | None]]:
    """For each fold, the Pearson r of every feature with the label over the other folds' rows.

    One scan sums moments per fold, each fold around its own means; a fold's training
    moments are those of the others put together, so its own rows cannot touch them.
    Every r uses the rows where the feature is finite and is None when either side is
    constant there.
    """
    features = list(features)
    p = len(features)
    data = rows.select(F.col(split).alias("fold"), col(label).cast("double").alias("_y"),
                       *[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)])
    centres = {r["fold"]: np.array([0.0 if v is None else v for v in r[1:]]) for r in data.groupBy("fold").agg(
        *[F.avg(finite_or_null(F.col(f"_x{i}"))).alias(f"_x{i}") for i in range(p)]).collect()}
    folds = sorted(centres)

    def run(batches):
        # Per fold and feature: n, sums of x, y, xx, yy and xy.
        total = np.zeros((len(folds), 6, p))
        for batch in batches:
            x = np.column_stack([batch.column(f"_x{i}").to_numpy(zero_copy_only=False).astype(float)
                                 for i in range(p)]) if p else np.zeros((batch.num_rows, 0))
            y = batch.column("_y").to_numpy(zero_copy_only=False).astype(float)
            of = batch.column("fold").to_numpy(zero_copy_only=False)
            for k, fold in enumerate(folds):
                mine = of == fold
                here = np.isfinite(x[mine])
                z = np.where(here, x[mine] - centres[fold], 0.0)
                label_here = here * y[mine][:, None]
                total[k] += [here.sum(axis=0), z.sum(axis=0), label_here.sum(axis=0), (z * z).sum(axis=0),
                             (label_here * label_here).sum(axis=0), (z * label_here).sum(axis=0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(folds), dtype=np.int32), 6 * p)),
             pa.array(np.tile(np.arange(6 * p, dtype=np.int32), len(folds))), pa.array(total.ravel())],
            names=["m", "i", "v"])

    sums = collect_sums(data.mapInArrow(run, PASS_SCHEMA), len(folds), 6 * p).reshape(-1, 6, p)
    return {fold: _pooled_correlations(features, [(sums[j], centres[g]) for j, g in enumerate(folds) if g != fold])
            for fold in folds}


def _pooled_correlations(features: list[str], parts: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, float | None]:
    """r of each feature with the label from the moments of several groups of rows."""
    found: dict[str, float | None] = dict.fromkeys(features)
    if not parts:
        return found
    n = sum(s[0] for s, _ in parts)
    rows = np.maximum(n, 1.0)
    mean = sum(s[1] + s[0] * c for s, c in parts) / rows
    sxx = sum(s[3] + 2.0 * (c - mean) * s[1] + s[0] * (c - mean) ** 2 for s, c in parts)
    sxy = sum(s[5] + (c - mean) * s[2] for s, c in parts)
    sy = sum(s[2] for s, _ in parts)
    syy = sum(s[4] for s, _ in parts) - sy * sy / rows
    for i, feature in enumerate(features):
        if n[i] >= 2 and sxx[i] > 1e-24 * n[i] * max(mean[i] ** 2, 1e-300) and syy[i] > 0:
            found[feature] = float(np.clip(sxy[i] / np.sqrt(sxx[i] * syy[i]), -1.0, 1.0))
    return found
