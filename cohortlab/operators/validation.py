"""Cross-validation of L1 logistic models over fold assignments.

Folds are numbered in a Spark table and taken in blocks of FOLD_BLOCK.  A block's models
are fitted together by :func:`fit_l1_batch` (one scan per Newton step for all of them);
held-out rows are then scored by their own fold's model through a broadcast table of that
block's models.  Any number of folds works, and the driver holds one block at a time.

When only predictions are wanted of many folds, those that are small beside the table are
solved by :mod:`cohortlab.operators.left_out` instead, without a scan per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col
from cohortlab.operators.left_out import predict_small_folds
from cohortlab.operators.logistic import (LogisticModel, ModelSpec, fit_l1_batch, models_table,
                                          score_by_model)
from cohortlab.operators.ordering import rank_within
from cohortlab.operators.sampling import augment_gaussian
from cohortlab.session import materialize, run_path

FOLD_CODE = "_fold_code"
FOLD_BLOCK = 4096
# From this number on, most folds are small beside the table.
MANY_FOLDS = 512


@dataclass(frozen=True)
class Augmentation:
    """Gaussian noise copies added to training rows (and to test rows with side='both')."""

    copies: int = 1
    std: float = 0.01
    seed: int = 42
    side: str = "train"


@dataclass
class CrossValidation:
    predictions: DataFrame           # held-out rows: keys, fold, label, probability, prediction
    models: dict                     # fold key -> LogisticModel; empty with keep_models=False


def fold_codes(rows: DataFrame, fold: str, label: str, skip_one_class: bool = False) -> DataFrame:
    """(fold, code): the fold keys numbered 0, 1, ... in order.

    With ``skip_one_class``, folds whose training side lacks a label get no number.
    """
    folds = rows.groupBy(fold).agg(F.count_if(col(label) == 1).alias("pos"),
                                   F.count_if(col(label) == 0).alias("neg"))
    if skip_one_class:
        total = rows.agg(F.count_if(col(label) == 1).alias("pos"),
                         F.count_if(col(label) == 0).alias("neg")).first()
        folds = folds.where((F.col("pos") < total["pos"]) & (F.col("neg") < total["neg"]))
    ranked = rank_within(folds.select(fold), [], [fold], name="_rank")
    return ranked.select(fold, (F.col("_rank") - 1).cast("int").alias(FOLD_CODE))


def cross_validate(rows: DataFrame, features: Sequence[str], fold: str = "fold",
                   label: str = "label", row_key: str = "row_id",
                   augment: Augmentation | None = None, c: float = 1.0,
                   keep: Sequence[str] = ("subject_id",), skip_one_class: bool = False,
                   keep_models: bool = True, scale: bool = True) -> CrossValidation:
    """Fit one model per fold on the other folds' rows and score the fold's rows.

    ``rows`` must have every feature finite; without features the models have an
    intercept only.  With ``augment``, training rows get noise copies (test rows too when
    side='both').  With ``skip_one_class``, folds whose training side lacks a label are
    skipped.  ``keep_models=False`` suits very many folds: only predictions are kept.
    ``scale=False`` takes the features as already standardized.
    """
    features = list(features)
    spark = rows.sparkSession
    codes = fold_codes(rows, fold, label, skip_one_class)
    coded = rows.join(codes, fold, "left").withColumn(FOLD_CODE, F.coalesce(FOLD_CODE, F.lit(-1)))
    data = coded.select(row_key, *keep, fold, FOLD_CODE, label, *[col(f) for f in features])
    copy_col, max_copy = None, 0
    if augment is not None:
        data = augment_gaussian(data, features, row_key, augment.copies, augment.std, augment.seed)
        copy_col, max_copy = "copy", augment.copies
    # The solver scans the table once per Newton step: cut the lineage first.
    data = materialize(data)
    test = data
    if copy_col and augment.side != "both":
        test = data.where(F.col("copy") == 0)
    out_cols = [row_key, *(["copy"] if copy_col else []), *keep, fold, label, "probability", "prediction"]
    # Each model differs from the pooled fit by little: starting there saves whole passes.
    pooled = fit_l1_batch(data, features, [ModelSpec(None, max_copy)], label=label,
                          copy_col=copy_col, c=c, scale=scale)[0]
    path = run_path(spark, "fold_predictions")
    models = {}
    n_folds = codes.count()
    if n_folds >= MANY_FOLDS and not keep_models and augment is None:
        solved = predict_small_folds(data, features, [row_key, *keep, fold], FOLD_CODE, label, pooled, c, scale)
        solved.select(*out_cols).write.parquet(f"{path}/block=-1")
        done = spark.read.parquet(f"{path}/block=-1").select(fold).distinct()
        # The other folds are numbered anew; all rows stay in the table to be trained on.
        codes = materialize(rank_within(codes.join(done, fold, "left_anti").select(fold), [], [fold], name="_rank")
                            .select(fold, (F.col("_rank") - 1).cast("int").alias(FOLD_CODE)))
        data = test = materialize(data.drop(FOLD_CODE).join(codes, fold, "left")
                                  .withColumn(FOLD_CODE, F.coalesce(FOLD_CODE, F.lit(-1))))
        n_folds = codes.count()
    # One block at least, so that a table without folds gives an empty result.
    for start in range(0, max(n_folds, 1), FOLD_BLOCK):
        block = range(start, min(start + FOLD_BLOCK, n_folds))
        fitted = fit_l1_batch(data, features, [ModelSpec(k, max_copy) for k in block], label=label,
                              fold_col=FOLD_CODE, copy_col=copy_col, c=c, scale=scale,
                              init=pooled.raw_coefficients()) if block else []
        table = models_table(spark, fitted, block, FOLD_CODE, T.IntegerType())
        scored = score_by_model(test, features, table, FOLD_CODE).select(*out_cols)
        scored.write.parquet(f"{path}/block={start}")
        if keep_models and block:
            keys = codes.where(F.col(FOLD_CODE).between(block[0], block[-1])).collect()
            models.update({r[fold]: fitted[r[FOLD_CODE] - start] for r in keys})
    predictions = spark.read.schema(scored.schema).parquet(f"{path}/block=*")
    return CrossValidation(predictions, models)


def fit_one(rows: DataFrame, features: Sequence[str], label: str = "label", c: float = 1.0,
            scale: bool = True) -> LogisticModel:
    """A single L1 model on all rows (features finite)."""
    data = materialize(rows.select(label, *[col(f) for f in features]))
    return fit_l1_batch(data, features, [ModelSpec()], label=label, c=c, scale=scale)[0]
