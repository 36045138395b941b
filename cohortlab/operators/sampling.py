"""Splits, folds, bags and resampling.

Randomness is keyed: every draw is a function of (seed, purpose, key), so a
rerun, a different partitioning or a recomputation after a lost executor gives
the same split.  Exact sizes (ceil(0.2 n) test rows, folds that differ by at
most one) come from distributed ranks (:mod:`cohortlab.operators.ordering`),
never from a window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import col, finite_or_zero, keyed_gaussian, keyed_uniform, is_finite
from cohortlab.operators.cohort import SHARES
from cohortlab.operators.ordering import rank_within


def bag_assignments(df: DataFrame, key: str = "subject_id", row_key: str = "row_id",
                    bags: int = 8, seed: int = 42) -> DataFrame:
    """Add ``bag`` (1..b) and ``bag_count`` b = min(bags, rows of the subject).

    Each subject's rows are put in a seeded random order and dealt round-robin,
    so bag sizes differ by at most one and larger bags have lower numbers.  Bags
    are worked out on the keys alone, where a subject with a huge share of the
    rows is spread over many tasks, and join the wide rows once, by row key.
    """
    keys = df.select(key, row_key)
    ranked = _ranked_keys(keys, [key], row_key, seed, "bag")
    # As with labels, every subject's count goes to SHARES shares of its rows.
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = (ranked.withColumn("_share", F.pmod(F.hash(row_key), F.lit(SHARES))).join(counts, [key, "_share"])
             .withColumn("bag_count", F.least(F.col("_rows"), F.lit(bags)).cast("int")))
    return df.join(dealt.select(row_key, "bag_count", (F.pmod(F.col("_rank") - 1, F.col("bag_count")) + 1)
                                .cast("int").alias("bag")), row_key)


def _random_rank(df: DataFrame, groups: Sequence[str], row_key: str, seed: int,
                 purpose: str) -> DataFrame:
    """``df`` with ``_rank``: 1-based position within its group in a keyed random order.

    Only the keys are sorted and stored by the ranker; the rank joins back by
    the row key (unique per row), which the rows are usually partitioned by
    already, so wide rows are neither sorted nor stored.
    """
    ranked = _ranked_keys(df.select(*groups, row_key), groups, row_key, seed, purpose)
    return df.join(ranked.select(row_key, "_rank"), row_key)


def _ranked_keys(keys: DataFrame, groups: Sequence[str], row_key: str, seed: int, purpose: str) -> DataFrame:
    u = keyed_uniform(seed, purpose, row_key)
    return rank_within(keys.withColumn("_u", u), list(groups), ["_u", row_key], name="_rank").drop("_u")


def bag_average(df: DataFrame, features: Sequence[str], key: str = "subject_id",
                label: str = "label", row_key: str = "row_id", bags: int = 8,
                seed: int = 42) -> DataFrame:
    """Zero-fill features and average each subject's random bags (wide form).

    Returns one row per (subject, bag): key, label, bag, rows and the mean of
    each zero-filled feature.  Aggregation is partial per partition before the
    shuffle, so a subject with many rows costs no more than its bag count.
    """
    assigned = bag_assignments(df, key, row_key, bags, seed)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.avg(finite_or_zero(col(f))).alias(f) for f in features]
    return assigned.groupBy(key, label, "bag").agg(*aggs)


def subject_mean(df: DataFrame, features: Sequence[str], key: str = "subject_id",
                 label: str = "label", zero_fill: bool = True) -> DataFrame:
    """One averaged row per subject (the one-bag cohort).

    With ``zero_fill`` missing values count as 0; otherwise each mean is over
    the subject's finite values only (NULL when there are none).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in features:
        v = finite_or_zero(col(f)) if zero_fill else F.when(is_finite(col(f)), col(f))
        aggs.append(F.avg(v).alias(f))
    return df.groupBy(key, label).agg(*aggs)


def holdout_rows(df: DataFrame, row_key: str = "row_id", test_size: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Add ``side``: exactly ceil(test_size * n) rows are 'test', chosen at random."""
    ranked = _random_rank(df, [], row_key, seed, "holdout")
    n = df.count()
    n_test = _ceil_fraction(test_size, n)
    return (ranked.withColumn("side", F.when(F.col("_rank") <= n_test, "test").otherwise("train"))
                  .drop("_rank"))


def holdout_subjects(df: DataFrame, key: str = "subject_id", test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``side`` per subject: exactly ceil(test_size * s) of the s subjects are 'test'."""
    subjects = df.select(key).distinct()
    u = keyed_uniform(seed, "holdout_subject", key)
    ranked = rank_within(subjects.withColumn("_u", u), [], ["_u", key], name="_rank")
    n_test = _ceil_fraction(test_size, subjects.count())
    sides = ranked.select(key, F.when(F.col("_rank") <= n_test, "test").otherwise("train")
                          .alias("side"))
    return df.join(sides, key)


def kfold_rows(df: DataFrame, row_key: str = "row_id", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 1..k: rows in seeded random order dealt round-robin (sizes differ by <= 1)."""
    ranked = _random_rank(df, [], row_key, seed, "kfold")
    return (ranked.withColumn("fold", (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int"))
                  .drop("_rank"))


def stratified_subject_folds(subjects: DataFrame, key: str = "subject_id",
                             label: str = "label", k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded subject folds balanced by label: (key, fold).

    Subjects are ordered by (label, random draw) and dealt round-robin, so
    within each label the fold counts differ by at most one, and so do totals.
    """
    u = keyed_uniform(seed, "stratified_fold", key)
    ranked = rank_within(subjects.select(key, label).withColumn("_u", u), [],
                         [label, "_u", key], name="_rank")
    return ranked.select(key, (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int").alias("fold"))


def kfold_stratified_subjects(df: DataFrame, key: str = "subject_id", label: str = "label",
                              k: int = 5, seed: int = 42) -> DataFrame:
    """Add a seeded, label-stratified subject ``fold`` to every row of ``df``."""
    subjects = df.select(key, label).distinct()
    return df.join(stratified_subject_folds(subjects, key, label, k, seed), key)


def snake_subject_folds(df: DataFrame, key: str = "subject_id", row_key: str = "row_id",
                        k: int = 5) -> DataFrame:
    """Unshuffled subject folds balanced by row count: (key, fold).

    Subjects ordered by row count descending, then key ascending, are dealt in
    snake order: 1..k, then k..1, and so on.
    """
    sizes = df.groupBy(key).agg(F.countDistinct(row_key).alias("_rows"))
    ranked = rank_within(sizes, [], [("_rows", "desc"), key], name="_rank")
    i = F.col("_rank") - 1
    forward = F.pmod(i, F.lit(k)) + 1
    backward = F.lit(k) - F.pmod(i, F.lit(k))
    fold = F.when(F.pmod(F.floor(i / k), F.lit(2)) == 0, forward).otherwise(backward)
    return ranked.select(key, fold.cast("int").alias("fold"), F.col("_rows").alias("rows"))


def kfold_subjects(df: DataFrame, key: str = "subject_id", row_key: str = "row_id",
                   k: int = 5) -> DataFrame:
    """Add the snake-order subject ``fold`` to every row of ``df``."""
    return df.join(snake_subject_folds(df, key, row_key, k).select(key, "fold"), key)


def augment_gaussian(df: DataFrame, features: Sequence[str], row_key: str = "row_id",
                     copies: int = 1, std: float = 0.01, seed: int = 42) -> DataFrame:
    """Original rows (copy 0) plus ``copies`` noisy copies.

    Each finite feature value of a copy gets independent N(0, std^2) noise drawn
    from (seed, row, copy, feature); missing values stay as they are.  Keys and
    labels repeat.  The table grows by exactly ``copies`` times its size.
    """
    exploded = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies))))
    exploded = exploded.withColumn("copy", F.col("copy").cast("int"))
    noisy = {}
    for f in features:
        noise = keyed_gaussian(seed, "noise", F.col(row_key), F.col("copy"), F.lit(f)) * F.lit(std)
        noisy[f] = F.when((F.col("copy") > 0) & is_finite(col(f)), col(f) + noise).otherwise(col(f))
    return exploded.withColumns(noisy)


def _ceil_fraction(fraction: float, n: int) -> int:
    """ceil(fraction * n) without float surprises such as ceil(0.2 * 5) = 2."""
    from fractions import Fraction
    exact = Fraction(str(fraction)) * n
    return int(-(-exact.numerator // exact.denominator))
