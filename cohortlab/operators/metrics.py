"""Evaluation of scored rows: AUC, ROC points, bootstrap intervals, confusion
counts, classification metrics and paired comparisons.

Every operator takes ``by`` columns so that one job covers all folds, sites,
arms or bootstrap replicates.  AUC and ROC need a sweep over scores in order;
that sweep uses the distributed running totals, after collapsing rows into one
row per distinct score, so no task ever holds a whole score column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import col
from cohortlab.functions.tails import t_two_sided
from cohortlab.operators.ordering import rank_within, running_totals
from cohortlab.session import materialize

METRICS = ("auc", "accuracy", "precision", "recall", "f1", "npv", "specificity")


def _levels(df: DataFrame, label: str, score: str, by: Sequence[str],
            weight: str | None = None) -> DataFrame:
    w = col(weight) if weight else F.lit(1)
    return (df.groupBy(*by, score)
              .agg(F.sum(F.when(col(label) == 1, w).otherwise(0)).cast("double").alias("pos"),
                   F.sum(F.when(col(label) == 0, w).otherwise(0)).cast("double").alias("neg")))


def roc_auc(df: DataFrame, label: str = "label", score: str = "probability",
            by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Exact AUC per group: P(random positive outscores random negative), ties half.

    Returns by..., positives, negatives, auc (NULL when a class is absent).
    Optional ``weight`` counts each row that many times (used by the bootstrap).
    """
    levels = _levels(df.where(col(score).isNotNull()), label, score, by, weight)
    return _auc_from_levels(levels, score, by, weight)


def _auc_from_levels(levels: DataFrame, score: str, by: Sequence[str],
                     weight: str | None = None) -> DataFrame:
    """AUC per group from one row per (group, distinct score) with pos and neg counts."""
    swept = running_totals(levels, list(by), [score], {"neg": F.col("neg")})
    contrib = F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0)
    agg = swept.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                 F.sum(contrib).alias("_u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives") * F.col("negatives")))
    cast = "double" if weight else "bigint"
    return agg.select(*by, F.col("positives").cast(cast).alias("positives"),
                      F.col("negatives").cast(cast).alias("negatives"), auc.alias("auc"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "probability",
              by: Sequence[str] = (), drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: position, threshold, fpr, tpr.

    Thresholds are the distinct scores, descending; tp and fp count rows with
    score >= threshold.  With ``drop_intermediate`` an inner point is kept only
    where the second difference of tp or fp is non-zero, i.e. where the counts
    added at this threshold differ from those added at the next one.  A first
    point (threshold NULL, 0, 0) is prepended.  A rate whose class is absent
    from the group is NULL.
    """
    df, groups = _grouped(df, by)
    levels = _levels(df.where(col(score).isNotNull()), label, score, groups)
    # The sweep feeds the neighbour join, the totals and the final numbering:
    # store it once (one row per distinct score) instead of sorting three times.
    swept = materialize(running_totals(
        levels, groups, [(score, "desc")],
        {"tp": F.col("pos"), "fp": F.col("neg"), "idx": F.lit(1)}, prefix=""))
    totals = swept.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"),
                                        F.count(F.lit(1)).alias("_L"))
    nxt = swept.select(*groups, (F.col("idx") - 1).alias("idx"), F.col("pos").alias("_npos"),
                       F.col("neg").alias("_nneg"))
    pts = swept.join(nxt, [*groups, "idx"], "left").join(totals, groups)
    if drop_intermediate:
        keep = ((F.col("idx") == 1) | (F.col("idx") == F.col("_L"))
                | (F.col("pos") != F.col("_npos")) | (F.col("neg") != F.col("_nneg")))
        pts = pts.where(keep)
    pts = pts.select(*groups, F.col(score).alias("threshold"),
                     F.when(F.col("_N") > 0, F.col("fp") / F.col("_N")).alias("fpr"),
                     F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("tpr"))
    ranked = rank_within(pts, groups, [("threshold", "desc")], name="position")
    origin = totals.select(*groups, F.lit(0).cast("long").alias("position"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    out = (ranked.select(*groups, "position", "threshold", "fpr", "tpr")
                 .unionByName(origin)
                 .withColumn("position", F.col("position").cast("int")))
    return out if by else out.drop(_ALL)


_ALL = "_all"


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Operators always group; without ``by`` every row joins one constant group."""
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _score_cells(levels: DataFrame, score: str, groups: list[str], bins: int) -> DataFrame:
    """Score levels collapsed to (groups, bin, pos, neg): distinct scores cut into
    at most ``bins`` quantile bins of consecutive scores, ties always in one bin."""
    ranked = rank_within(levels, groups, [score], name="_lvl")
    count = levels.groupBy(*groups).agg(F.count(F.lit(1)).alias("_L"))
    binned = ranked.join(count, groups).withColumn(
        "_bin", F.floor((F.col("_lvl") - 1) * F.lit(bins) / F.col("_L")).cast("int"))
    return binned.groupBy(*groups, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))


def _bootstrap_group(groups: list[str], resamples: int, seed: int, alpha: float):
    """Per group: replicate AUCs from Poisson cell weights, then percentile bounds."""
    import zlib

    import numpy as np
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bin")
        key = "|".join(str(pdf[g].iloc[0]) for g in groups)
        rng = np.random.default_rng([seed, zlib.crc32(key.encode())])
        pos = rng.poisson(pdf["pos"].to_numpy(float), size=(resamples, len(pdf)))
        neg = rng.poisson(pdf["neg"].to_numpy(float), size=(resamples, len(pdf)))
        below = np.cumsum(neg, axis=1) - neg
        P, N = pos.sum(1), neg.sum(1)
        ok = (P > 0) & (N > 0)
        auc = np.sort(((pos * (below + neg / 2.0)).sum(1)[ok]) / (P[ok] * N[ok]).astype(float))
        m = len(auc)
        out = {g: [pdf[g].iloc[0]] for g in groups}
        if m:
            out["ci_lower"] = [float(auc[int(alpha / 2 * m)])]
            out["ci_upper"] = [float(auc[min(int((1 - alpha / 2) * m), m - 1)])]
        else:
            out["ci_lower"] = [None]
            out["ci_upper"] = [None]
        out["resamples"] = [m]
        return pd.DataFrame(out)

    return run


def auc_bootstrap_ci(df: DataFrame, label: str = "label", score: str = "probability",
                     row_key: str = "row_id", by: Sequence[str] = (), resamples: int = 1000,
                     seed: int = 42, level: float = 0.95, bins: int = 2000) -> DataFrame:
    """AUC with a percentile bootstrap interval per group.

    Resampling n rows with replacement is done with independent Poisson(1)
    weights per row (Hanley and MacGibbon).  Rows matter to the AUC only
    through their (score bin, label) cell, and a sum of c independent
    Poisson(1) weights is Poisson(c), so each replicate draws one Poisson count
    per cell.  Distinct scores are cut into at most ``bins`` quantile bins
    (ties always together); with fewer distinct scores than bins every score is
    its own cell and the replicate AUCs are exact, otherwise two scores in one
    bin count as a tie, which moves a replicate AUC by about 1/bins.  Each
    group's work is then bounded by ``bins`` x ``resamples`` whatever its size.

    With m valid replicates (both classes drawn), the bounds are the sorted
    replicate AUCs at 0-based positions int(alpha/2 * m) and
    int((1 - alpha/2) * m), not interpolated.  The point AUC is exact.
    Returns by..., auc, ci_lower, ci_upper, resamples (= m).
    """
    alpha = 1.0 - level
    df, groups = _grouped(df, by)
    # One row per (group, distinct score), stored once: the cells and the
    # point AUC both start from it.
    levels = materialize(_levels(df.where(col(score).isNotNull()), label, score, groups))
    cells = _score_cells(levels, score, groups, bins)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields
                        if f.name in groups]
                       + ["ci_lower double", "ci_upper double", "resamples int"])
    bounds = cells.groupBy(*groups).applyInPandas(
        _bootstrap_group(groups, resamples, seed, alpha), schema)
    point = _auc_from_levels(levels, score, groups).select(*groups, "auc")
    out = point.join(bounds, groups, "left")
    return out if by else out.drop(_ALL)


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp per group."""
    y, p = col(label), col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, f1, npv and specificity from tn/fp/fn/tp columns.

    Precision, recall and f1 are 0 when their denominator is 0; npv and
    specificity are NULL then.
    """
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def ratio(num, den, zero):
        return F.when(den > 0, num / den).otherwise(F.lit(zero).cast("double"))

    return counts.withColumns({
        "accuracy": F.when(total > 0, (tp + tn) / total),
        "precision": ratio(tp, tp + fp, 0.0),
        "recall": ratio(tp, tp + fn, 0.0),
        "f1": ratio(2 * tp, 2 * tp + fp + fn, 0.0),
        "npv": ratio(tn, tn + fn, None),
        "specificity": ratio(tn, tn + fp, None),
    })


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                           by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision, recall, f1, npv and specificity per group."""
    return metrics_from_counts(confusion_matrix(df, label, prediction, by))


def metric_summary(metrics: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean, population deviation and count of each metric over rows where it is defined.

    A metric that no row defines has a count of 0 and no mean.
    """
    pairs = [F.struct(F.lit(n).alias("metric"), col(n).cast("double").alias("value"))
             for n in names]
    long = metrics.select(*by, F.explode(F.array(*pairs)).alias("_m")).select(
        *by, "_m.metric", F.when(~F.isnan("_m.value"), F.col("_m.value")).alias("value"))
    return (long.groupBy(*by, "metric")
                .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                     F.count("value").alias("count")))


def best_by(metrics: DataFrame, by: str, key: str = "fold") -> DataFrame:
    """The row with the highest ``by`` metric, the lowest ``key`` winning ties.

    ``metrics`` holds one row per fold or arm, so this window is bounded by the
    number of folds.
    """
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col(key).asc())
    return metrics.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def paired_t_test(pairs: list[tuple[float, float]], alpha: float = 0.05) -> dict:
    """Two-sided paired t-test of b - a over (a, b) pairs with both defined."""
    diffs = [b - a for a, b in pairs
             if a is not None and b is not None and not math.isnan(a) and not math.isnan(b)]
    n = len(diffs)
    if n < 2:
        return {"difference": (diffs[0] if diffs else None), "t": None, "p_value": None,
                "significant": None, "n": n}
    mean = sum(diffs) / n
    sd = math.sqrt(sum((d - mean) ** 2 for d in diffs) / (n - 1))
    if sd == 0:
        t = math.inf if mean != 0 else math.nan
        p = 0.0 if mean != 0 else None
    else:
        t = mean / (sd / math.sqrt(n))
        p = t_two_sided(t, n - 1)
    return {"difference": mean, "t": (None if t is not None and math.isnan(t) else t),
            "p_value": p, "significant": (None if p is None else p < alpha), "n": n}


def welch_t_test(a: tuple, b: tuple) -> tuple[float | None, float | None]:
    """t and two-sided p-value for groups given as (count, mean, sample variance).

    Variances may differ.  Both are None when a group has under two members or neither varies.
    """
    if a[0] < 2 or b[0] < 2 or not a[2] + b[2] > 0:
        return None, None
    u, v = a[2] / a[0], b[2] / b[0]
    t = (a[1] - b[1]) / math.sqrt(u + v)
    return t, t_two_sided(t, (u + v) ** 2 / (u * u / (a[0] - 1) + v * v / (b[0] - 1)))


def metrics_long(df: DataFrame, label: str = "label", score: str = "probability",
                 prediction: str = "prediction") -> DataFrame:
    """(metric, value): auc, accuracy, precision, recall, f1, npv and specificity."""
    df, groups = _grouped(df, ())
    auc = roc_auc(df, label, score, groups).select(*groups, "auc")
    cls = classification_metrics(df, label, prediction, groups)
    both = cls.join(auc, groups, "left")
    pairs = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
             for n in METRICS]
    return both.select(F.explode(F.array(*pairs)).alias("_m")).select("_m.metric", "_m.value")
