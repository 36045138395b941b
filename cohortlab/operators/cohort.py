"""Labelling and joining: how observations meet the subject sheet.

Observation tables may carry whole-row copies (same ``row_id``); they count
once.  The subject sheet may list a subject twice, or re-enter it later with an
unknown label; a subject's label is the non-null label of its earliest-enrolled
row that has one, and its other attributes come from its earliest row.

Joins here are plain equi-joins on exact keys.  The subject-level side holds one
row per subject; Spark broadcasts it when its measured size is under the
broadcast threshold and otherwise shuffles, with adaptive execution splitting
the partition of a subject that holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import col, require_columns


# Parts into which the rows of each subject are cut for the join with its label.
SHARES = 32


def distinct_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per key; copies of a row (same key) count once."""
    return df.dropDuplicates([key])


def checked_labels(subjects: DataFrame, key: str = "subject_id",
                   label: str = "label") -> DataFrame:
    """The subject sheet with its label validated as 0, 1 or NULL.

    The check runs inside the scan that reads the sheet, so it costs no extra
    job: any other label value fails the job with its value in the message.
    """
    require_columns(subjects, [key, label], "subject sheet")
    lab = col(label)
    ok = lab.isNull() | lab.isin(0, 1)
    checked = F.when(ok, lab.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("label must be 0, 1 or null, found "),
                               lab.cast("string"))).cast("int"))
    return subjects.withColumn(label, checked)


def subject_labels(subjects: DataFrame, key: str = "subject_id", label: str = "label",
                   order: str = "enrolled_at", attributes: Sequence[str] = ("site",)) -> DataFrame:
    """One row per subject of the sheet: label, entry count and first-row attributes.

    ``label`` is the non-null label of the earliest row (by ``order``) that has
    one, 1 when several rows of that time differ; ``attributes`` come from the
    earliest row, the smallest value on ties.
    """
    sheet = checked_labels(subjects, key, label)
    first_known = F.min(F.when(col(label).isNotNull(),
                               F.struct(col(order).alias("o"), (-col(label)).alias("v"))))
    aggs = [(-first_known["v"]).alias(label), F.count(F.lit(1)).alias("entries")]
    for a in attributes:
        aggs.append(F.min(F.struct(col(order).alias("o"), col(a).alias("v")))["v"].alias(a))
    return sheet.groupBy(col(key)).agg(*aggs)


def labelled_rows(observations: DataFrame, subjects: DataFrame, key: str = "subject_id",
                  label: str = "label", row_key: str = "row_id",
                  attributes: Sequence[str] = ()) -> DataFrame:
    """Distinct observations of subjects with a known label, with that label attached.

    Each subject's label is given to SHARES shares of its rows.  A shuffled join then
    spreads a subject with very many rows over as many tasks, and a later aggregation by
    subject combines rows before its own shuffle.
    """
    share = F.pmod(F.hash(col(row_key)), F.lit(SHARES))
    labels = subject_labels(subjects, key, label, attributes=attributes)
    labels = labels.where(col(label).isNotNull()).select(
        key, label, *attributes, F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    return (distinct_rows(observations, row_key).withColumn("_share", share)
            .join(labels, [key, "_share"], "inner").drop("_share"))


def attach_labels(observations: DataFrame, subjects: DataFrame, key: str = "subject_id",
                  columns: Sequence[str] = ("label", "cohort"),
                  row_key: str = "row_id") -> DataFrame:
    """Inner join of distinct observations to every matching subject-sheet row.

    A subject listed twice yields two rows per observation, as an inner join does.
    """
    sheet = subjects.select(key, *columns)
    return distinct_rows(observations, row_key).join(sheet, key, "inner")


def filter_subjects(df: DataFrame, subjects: DataFrame, key: str = "subject_id") -> DataFrame:
    """Rows whose subject is in a set; a repeated set member never duplicates a row."""
    return df.join(subjects.select(key), key, "left_semi")


def lookup_columns(df: DataFrame, mapping: DataFrame, key: str,
                   columns: Sequence[str]) -> DataFrame:
    """Left join to a projected map; a key mapped twice fans out, NULL keys never match."""
    return df.join(mapping.select(key, *columns), key, "left")


def join_summaries(left: DataFrame, right: DataFrame, key: str,
                   suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner join two per-key tables; clashing column names get the two suffixes."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lsel = [col(c).alias(c + suffixes[0]) if c in clash else col(c) for c in left.columns]
    rsel = [col(c).alias(c + suffixes[1]) if c in clash else col(c)
            for c in right.columns if c != key]
    return left.select(*lsel).join(right.select(key, *rsel), key, "inner")


def stack_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name; columns a table lacks become NULL."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
