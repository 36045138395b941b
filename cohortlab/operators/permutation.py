"""Chance levels of feature-label correlations, from labels that mean nothing.

Every subject's label is drawn anew many times with the cohort's share of positives, which
is what shuffling amounts to but needs no order of the subjects.  Draws are keyed by subject
and repetition, so one scan sums all repetitions at once and a rerun gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import col, finite_or_null
from cohortlab.operators.logistic import PASS_SCHEMA, collect_sums


def _correlations(n, x, xx, y, xy) -> np.ndarray:
    """r of a feature and a 0/1 label from their sums; NaN when either is constant."""
    rows = np.maximum(n, 1)
    vx, vy = xx - x * x / rows, y - y * y / rows
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where((vx > 1e-12 * xx) & (vy > 1e-12), (xy - x * y / rows) / np.sqrt(vx * vy), np.nan)


def permutation_levels(subjects: DataFrame, features: Sequence[str], key: str = "subject_id", label: str = "label",
                       repeats: int = 1000, seed: int = 42) -> DataFrame:
    """(feature, n, r, p_value, p_family) from one row per subject.

    p_value is the share of repetitions in which the feature's own |r| reaches its true one,
    p_family the share in which that of any feature does.  All three are NULL when the
    feature or the label is constant over the subjects that have the feature.
    """
    features = list(features)
    p = len(features)
    data = subjects.select(F.xxhash64(F.lit(seed), key).alias("draw"), col(label).cast("double").alias("y"),
                           *[finite_or_null(col(f).cast("double")).alias(f"_x{i}") for i, f in enumerate(features)])
    means = data.agg(F.avg("y"), *[F.avg(f"_x{i}") for i in range(p)]).first()
    share = means[0] or 0.0
    centre = np.array([m or 0.0 for m in means[1:]])

    def run(batches):
        # Per feature: n, x, xx; then y and xy with the true labels and with each repetition's.
        once, drawn = np.zeros((3, p)), np.zeros((2, p, 1 + repeats))
        steps = np.arange(1, repeats + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            x = np.column_stack([batch.column(f"_x{i}").to_numpy(zero_copy_only=False).astype(float) for i in range(p)])
            here = np.isfinite(x).astype(float)
            x = np.where(here > 0, x - centre, 0.0)
            once += [here.sum(axis=0), x.sum(axis=0), (x * x).sum(axis=0)]
            h = batch.column("draw").to_numpy().view(np.uint64)[:, None] + steps
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            labels = np.column_stack([batch.column("y").to_numpy(), (h >> np.uint64(11)) * 2.0 ** -53 < share])
            drawn += [here.T @ labels, x.T @ labels]
        flat = np.concatenate([once.ravel(), drawn.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(flat), dtype=np.int32)),
                                          pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], names=["m", "i", "v"])

    flat = collect_sums(data.mapInArrow(run, PASS_SCHEMA), 1, p * (3 + 2 * (1 + repeats)))[0]
    n, x, xx = flat[:3 * p].reshape(3, p, 1)
    y, xy = flat[3 * p:].reshape(2, p, 1 + repeats)
    r = _correlations(n, x, xx, y, xy)
    true, chance = r[:, 0], np.nan_to_num(np.abs(r[:, 1:]), nan=-1.0)
    most = chance.max(axis=0) if p else chance
    rows = [(f, int(n[i, 0]), *((None, None, None) if np.isnan(true[i]) else (
        float(true[i]), float((chance[i] >= abs(true[i])).mean()), float((most >= abs(true[i])).mean()))))
        for i, f in enumerate(features)]
    return subjects.sparkSession.createDataFrame(rows, "feature string, n bigint, r double, p_value double, p_family double")
