"""Leave-one-out predictions with one L1 model per row, solved where the rows are dealt.

Leaving single rows out gives as many models as rows, each of which learns from nearly
all of them.  Instead of scanning the table once per step for all models, every task gets
the standardized rows once and solves its own share of the left-out ones; only
predictions come back.  That needs the rows to fit into a task's memory, which is checked;
larger tables are fitted in blocks of folds by scans over the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col
from cohortlab.operators.logistic import minimize_l1
from cohortlab.operators.validation import cross_validate
from cohortlab.session import materialize

SHARED_BYTES = 64 << 20
MODELS_AT_ONCE = 64


def leave_one_out(rows: DataFrame, features: Sequence[str], key: str = "subject_id",
                  label: str = "label", c: float = 1.0) -> DataFrame:
    """(key, label, probability) of every row from a model of all other rows.

    ``rows`` has one row per key, every feature finite and already standardized.
    """
    features = list(features)
    rows = materialize(rows.select(key, col(label).cast("int").alias("label"),
                                   *[col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)]))
    names = [f"_x{i}" for i in range(len(features))]
    n = rows.count()
    if 8 * n * (len(features) + 2) > SHARED_BYTES:
        numbered = rows.withColumn("fold", F.col(key))
        return cross_validate(numbered, names, "fold", row_key=key, keep=(), c=c, scale=False,
                              keep_models=False).predictions.select(key, "label", "probability")
    table = rows.orderBy(key).toArrow()
    x = np.column_stack([np.ones(n), *(table[name].to_numpy() for name in names)])
    y = table["label"].to_numpy().astype(float)
    shared = rows.sparkSession.sparkContext.broadcast((table[key].combine_chunks(), x, y))

    def solve(batches):
        keys, x, y = shared.value
        pooled, _ = minimize_l1(lambda active, thetas: _newton(x, y, thetas, None), np.zeros((1, x.shape[1])), c)
        for batch in batches:
            left_out = batch.column(0).to_numpy()
            for low in range(0, len(left_out), MODELS_AT_ONCE):
                mine = left_out[low:low + MODELS_AT_ONCE]
                thetas, done = minimize_l1(lambda active, thetas: _newton(x, y, thetas, mine[active]),
                                           np.repeat(pooled, len(mine), axis=0), c)
                if not all(done):
                    raise RuntimeError("a leave-one-out model did not converge")
                eta = np.einsum("mq,mq->m", x[mine], thetas)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(mine)), pa.array(y[mine].astype(np.int32)),
                     pa.array(0.5 * (1.0 + np.tanh(0.5 * eta)))], names=[key, "label", "probability"])

    numbers = rows.sparkSession.range(n)
    return numbers.mapInArrow(solve, T.StructType([
        rows.schema[key], T.StructField("label", T.IntegerType()), T.StructField("probability", T.DoubleType())]))


def _newton(x: np.ndarray, y: np.ndarray, thetas: np.ndarray, left_out: np.ndarray | None):
    """Loss, gradient and Hessian of each model over all rows but its own left-out one."""
    eta = x @ thetas.T
    p = 0.5 * (1.0 + np.tanh(0.5 * eta))
    loss = np.logaddexp(0.0, eta) - y[:, None] * eta
    rest, weight = p - y[:, None], p * (1.0 - p)
    if left_out is not None:
        at = (left_out, np.arange(len(left_out)))
        loss[at] = rest[at] = weight[at] = 0.0
    hess = np.array([x.T @ (x * weight[:, m:m + 1]) for m in range(len(thetas))])
    return loss.sum(axis=0), rest.T @ x, hess
