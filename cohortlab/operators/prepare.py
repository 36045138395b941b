"""Projections, filters and cleaning of wide feature tables.

All of these are narrow projections or filters that stay inside whole-stage
code generation.  Fitted statistics (means, deviations) are computed in one
aggregate pass; only one number per feature returns to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import (col, finite_or_null, finite_or_zero, is_finite,
                                         numeric_columns, parse_decimal, quote)


def numeric_features(df: DataFrame, keep: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Keep the kept key columns plus every numeric column, in table order."""
    numeric = set(numeric_columns(df))
    chosen = [c for c in df.columns if c in numeric or c in keep]
    return df.select(*[col(c) for c in chosen])


def select_features(df: DataFrame, names: Iterable[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project onto key columns and a list of feature names (names are never paths)."""
    return df.select(*[col(c) for c in [*keep, *names]])


def drop_features(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop listed columns by exact name; names the table lacks are ignored."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse text columns as decimal numbers; unparseable text becomes NULL."""
    return df.withColumns({c: parse_decimal(col(c)) for c in columns})


def nullify_nonfinite(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """NaN and infinities become NULL."""
    return df.withColumns({f: finite_or_null(col(f)) for f in features})


def fill_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """NULL, NaN and infinities become 0.0."""
    return df.withColumns({f: finite_or_zero(col(f)) for f in features})


def all_finite(features: Sequence[str]):
    """Predicate: every listed feature is finite."""
    cond = F.lit(True)
    for f in features:
        cond = cond & is_finite(col(f))
    return cond


def drop_incomplete(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep rows where every listed feature is finite."""
    return df.where(all_finite(features))


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and population deviations fitted on one table."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float, ...]

    def as_dict(self) -> dict[str, tuple[float | None, float]]:
        return {f: (m, s) for f, m, s in zip(self.features, self.means, self.scales)}


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Means and population deviations over finite values, one aggregate pass.

    A constant column has scale 1 and so maps to 0, also when its gaps were filled
    with a mean that rounding moved off the constant.
    """
    if not features:
        return Scaling((), (), ())
    aggs = []
    for i, f in enumerate(features):
        v = finite_or_null(col(f))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    means, scales = [], []
    for i in range(len(features)):
        m, s = row[f"m{i}"], row[f"s{i}"]
        means.append(m)
        low, high = row[f"lo{i}"], row[f"hi{i}"]
        varies = s is not None and high - low > 1e-12 * max(abs(low), abs(high))
        scales.append(s if varies and s > 0 else 1.0)
    return Scaling(tuple(features), tuple(means), tuple(scales))


def standardize(df: DataFrame, scaling: Scaling, keep_nonfinite: bool = False) -> DataFrame:
    """z = (x - mean) / scale for finite x; other values become NULL."""
    out = {}
    for f, m, s in zip(scaling.features, scaling.means, scaling.scales):
        x = col(f) if keep_nonfinite else finite_or_null(col(f))
        out[f] = (x - F.lit(m)) / F.lit(s) if m is not None else F.lit(None).cast("double")
    return df.withColumns(out)


def impute_mean(df: DataFrame, features: Sequence[str],
                fit_on: DataFrame | None = None) -> DataFrame:
    """Missing (NULL, NaN, infinite) values become the feature's mean over finite values."""
    scaling = fit_scaling(fit_on if fit_on is not None else df, features)
    out = {}
    for f, m in zip(scaling.features, scaling.means):
        fill = F.lit(m).cast("double")
        out[f] = F.when(is_finite(col(f)), col(f)).otherwise(fill)
    return df.withColumns(out)


def text_key(df: DataFrame, key: str = "row_id", alias: str = "row_key") -> DataFrame:
    """Add the key written as base-10 text, so it joins with text-keyed sheets."""
    return df.withColumn(alias, col(key).cast("string"))


__all__ = ["numeric_features", "select_features", "drop_features", "coerce_numeric",
           "nullify_nonfinite", "fill_zero", "drop_incomplete", "all_finite", "Scaling",
           "fit_scaling", "standardize", "impute_mean", "text_key", "quote"]
