"""Named result tables: save several tables under one folder and reload them.

Each named table becomes one Parquet dataset ``<path>/<name>``, overwritten on
save.  A metrics table in long form (metric, value) can be reloaded with
chosen metrics as columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_results(tables: Mapping[str, DataFrame], path: str) -> list[str]:
    """Write every named table under ``path``; returns the written locations."""
    out = []
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        out.append(target)
    return out


def read_results(spark: SparkSession, path: str, name: str,
                 metrics: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Reload a named table; with ``metrics``, pivot a (metric, value) table to columns."""
    df = spark.read.parquet(f"{path.rstrip('/')}/{name}")
    if metrics is None:
        return df
    return df.groupBy(*by).pivot("metric", list(metrics)).agg(F.first("value"))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row and no index column; text keeps its outer spaces."""
    df.write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
