"""Feature screening by correlation, and pairwise correlation matrices.

Correlations use masked moments: values are centred by their means (one cheap
aggregate), then an Arrow pass with NumPy sums, per partition, the counts,
sums, squares and cross-products of every needed pair over the rows where both
values are finite.  The partial sums merge per matrix cell on the executors;
only p (label screens) or p x p (matrices) sums come back, and rows are never
shuffled.  A single SQL aggregate with hundreds of ``regr_*`` expressions would
do the same work but outgrows generated code at this width.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col, finite_or_null, is_finite


def label_correlations(df: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """(feature, n, r): Pearson r of each feature with the label where both are present.

    NaN and infinities count as missing; r is NULL when either side is constant
    or fewer than two rows remain.  One cheap aggregate gives the means used to
    centre the values, then one Arrow pass sums the masked moments of every
    (feature, label) pair per partition; the sums merge on the executors.
    """
    features = list(features)
    if not features:
        return df.sparkSession.createDataFrame([], "feature string, n bigint, r double")
    safe = [f"_x{i}" for i in range(len(features))]
    data = df.select(col(label).cast("double").alias("_y"),
                     *[col(f).cast("double").alias(s) for f, s in zip(features, safe)])
    means = data.agg(*[F.avg(finite_or_null(F.col(s))).alias(s) for s in ["_y", *safe]]).first()
    shifts = np.array([means[s] if means[s] is not None else 0.0 for s in ["_y", *safe]])
    sums = (data.mapInArrow(_moment_partition(["_y", *safe], shifts, against_first=True),
                            _MOMENT_SCHEMA)
                .groupBy("i", "j")
                .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]))
    names = F.create_map(*[x for k, nm in enumerate(features) for x in (F.lit(k + 1), F.lit(nm))])
    corr = _correlation_columns(sums)
    return corr.where(F.col("i") == 0).select(names[F.col("j")].alias("feature"), "n", "r")


def _correlation_columns(sums: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """n and r from summed centred moments; r NULL when n < 2 or a side is constant."""
    n = F.col("n")
    rows = F.when(n > 0, n)
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / rows
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / rows
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / rows
    eps = F.lit(1e-12)
    ok = (n >= 2) & (cxx > eps * F.greatest(F.col("sxx"), F.lit(1e-300))) \
        & (cyy > eps * F.greatest(F.col("syy"), F.lit(1e-300)))
    r = F.when(ok, cxy / F.sqrt(cxx * cyy))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    return sums.select("i", "j", n.cast("long").alias("n"), r.alias("r"), *keep)


def screen_correlation(df: DataFrame, features: Sequence[str], label: str = "label",
                       threshold: float = 0.2) -> DataFrame:
    """Features whose |r| with the label exceeds the threshold; NULL r never passes."""
    return label_correlations(df, features, label).where(F.abs(F.col("r")) > F.lit(threshold))


def rank_by_abs(stats: DataFrame, value: str = "r", name: str = "rank",
                key: str = "feature") -> DataFrame:
    """Rank rows by |value| descending, NULL last, ties by key (binary order).

    The input has one row per feature, so this window is bounded by the
    number of features.
    """
    w = Window.orderBy(F.abs(F.col(value)).desc_nulls_last(), F.col(key).asc())
    return stats.withColumn(name, F.row_number().over(w).cast("int"))


def rank_ascending(stats: DataFrame, value: str, name: str = "rank",
                   key: str = "feature") -> DataFrame:
    """Rank rows by value ascending, NULL last, ties by key (one row per feature)."""
    w = Window.orderBy(F.col(value).asc_nulls_last(), F.col(key).asc())
    return stats.withColumn(name, F.row_number().over(w).cast("int"))


def survivors(stats: DataFrame, key: str = "feature") -> list[str]:
    """Names of screened features, in name order (bounded by the feature count)."""
    return sorted(r[key] for r in stats.select(key).collect())


# ---------------------------------------------------------------------------
# Pairwise moments
# ---------------------------------------------------------------------------

_MOMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("i", T.IntegerType()), ("j", T.IntegerType()), ("n", T.DoubleType()),
    ("sx", T.DoubleType()), ("sy", T.DoubleType()), ("sxx", T.DoubleType()),
    ("syy", T.DoubleType()), ("sxy", T.DoubleType())]])


def _moment_partition(names: Sequence[str], shifts: np.ndarray, against_first: bool = False):
    """Masked moments of column pairs; all pairs i <= j, or only (0, j) pairs."""
    p = len(names)
    iu = (np.zeros(p - 1, dtype=int), np.arange(1, p)) if against_first else np.triu_indices(p)

    def run(batches):
        N = np.zeros((p, p))
        SX = np.zeros((p, p))
        SXX = np.zeros((p, p))
        SXY = np.zeros((p, p))
        seen = False
        for rb in batches:
            if rb.num_rows == 0:
                continue
            seen = True
            X = np.column_stack([rb.column(c).to_numpy(zero_copy_only=False).astype(float)
                                 for c in names])
            M = np.isfinite(X)
            A = M.astype(float)
            Xc = np.where(M, X - shifts, 0.0)
            if against_first:
                a0, x0 = A[:, :1], Xc[:, :1]
                N[:1] += a0.T @ A
                SX[:1] += x0.T @ A
                SX[:, :1] += Xc.T @ a0
                SXX[:1] += (x0 * x0).T @ A
                SXX[:, :1] += (Xc * Xc).T @ a0
                SXY[:1] += x0.T @ Xc
            else:
                N += A.T @ A
                SX += Xc.T @ A          # SX[i, j]: sum of x_i over rows where i and j are finite
                SXX += (Xc * Xc).T @ A
                SXY += Xc.T @ Xc
        if not seen:
            return
        ii, jj = iu
        yield pa.RecordBatch.from_arrays([
            pa.array(ii.astype(np.int32)), pa.array(jj.astype(np.int32)),
            pa.array(N[ii, jj]), pa.array(SX[ii, jj]), pa.array(SX[jj, ii]),
            pa.array(SXX[ii, jj]), pa.array(SXX[jj, ii]), pa.array(SXY[ii, jj])],
            schema=pa.schema([(f.name, pa.int32() if f.name in "ij" else pa.float64())
                              for f in _MOMENT_SCHEMA.fields]))

    return run


def pairwise_correlations(df: DataFrame, features: Sequence[str],
                          names: Sequence[str] | None = None) -> DataFrame:
    """(feature_a, feature_b, n, r) for every ordered pair, diagonal included.

    Each pair uses the rows where both values are finite; r is NULL when
    n < 2 or either variable is constant on those rows.  Values are shifted by
    the feature means (one cheap aggregate) before the moment pass, which keeps
    the sums well conditioned.
    """
    features = list(features)
    names = list(names or features)
    _, sums = _pair_sums(df, features)
    upper = _correlation_columns(sums)
    lower = upper.where(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "n", "r")
    label_map = F.create_map(*[x for k, nm in enumerate(names) for x in (F.lit(k), F.lit(nm))])
    both = upper.unionByName(lower)
    return both.select(label_map[F.col("i")].alias("feature_a"),
                       label_map[F.col("j")].alias("feature_b"), "n", "r")


def _pair_sums(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, DataFrame]:
    """Shifts (the feature means) and the summed masked moments of every pair i <= j."""
    safe = [f"_x{i}" for i in range(len(features))]
    data = df.select(*[col(f).cast("double").alias(s) for f, s in zip(features, safe)])
    means = data.agg(*[F.avg(finite_or_null(F.col(s))).alias(s) for s in safe]).first()
    shifts = np.array([means[s] if means[s] is not None else 0.0 for s in safe])
    sums = (data.mapInArrow(_moment_partition(safe, shifts), _MOMENT_SCHEMA)
                .groupBy("i", "j")
                .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]))
    return shifts, sums


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows where every listed feature is finite."""
    cond = F.lit(True)
    for f in features:
        cond = cond & is_finite(col(f))
    return df.where(cond)


def correlation_summary(df: DataFrame, features: Sequence[str]):
    """n, means, population deviations and the Pearson matrix R of complete rows.

    One moment pass: its diagonal cells hold each feature's count, shifted sum
    and shifted sum of squares, from which n, the means and the deviations
    follow; the p x p result is returned to the driver as NumPy arrays.
    """
    features = list(features)
    p = len(features)
    shifts, sums = _pair_sums(complete_rows(df, features), features)
    cells = _correlation_columns(sums, keep=("sx", "sxx")).collect()
    n = 0
    means = np.zeros(p)
    sds = np.zeros(p)
    R = np.eye(p)
    for r in cells:
        a, b = int(r["i"]), int(r["j"])
        if r["r"] is not None:
            R[a, b] = R[b, a] = r["r"]
        if a == b and r["n"]:
            n = int(r["n"])
            centred = r["sx"] / r["n"]
            means[a] = shifts[a] + centred
            sds[a] = float(np.sqrt(max(r["sxx"] / r["n"] - centred * centred, 0.0)))
    return n, means, sds, R
