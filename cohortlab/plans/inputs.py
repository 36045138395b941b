"""Inputs shared by the study's jobs: which columns are features, which rows
are labelled, and rows scored by the saved model.

Jobs take the folder holding the study's tables as an argument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import double_columns
from cohortlab.operators import cohort
from cohortlab.operators.logistic import LogisticModel, model_from_weights, score
from cohortlab.operators.prepare import all_finite
from cohortlab.sources import tables
from cohortlab.sources.tables import OBSERVATION_KEYS


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, tables.OBSERVATIONS)


def external_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, tables.EXTERNAL_OBSERVATIONS)


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, tables.SUBJECTS)


def features_of(df: DataFrame) -> list[str]:
    """The measured features of an observation table: its double columns."""
    return double_columns(df, exclude=OBSERVATION_KEYS)


def loading_features(spark: SparkSession, data_dir: str) -> list[str]:
    """The image features named by the delivered factor loadings, in table order."""
    rows = read(spark, data_dir, tables.FACTOR_LOADINGS).select("feature").collect()
    return [r["feature"] for r in rows]


def labelled(spark: SparkSession, data_dir: str, external: bool = False,
             attributes: Sequence[str] = ()) -> DataFrame:
    """Distinct observations whose subject has a known label, with the label."""
    obs = external_observations(spark, data_dir) if external else observations(spark, data_dir)
    return cohort.labelled_rows(obs, subjects(spark, data_dir), attributes=attributes)


def saved_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    return model_from_weights(read(spark, data_dir, tables.MODEL_WEIGHTS))


def scored_labelled(spark: SparkSession, data_dir: str, external: bool = False,
                    attributes: Sequence[str] = (), inclusive: bool = False) -> DataFrame:
    """Labelled rows with every model feature finite, scored by the saved model."""
    model = saved_model(spark, data_dir)
    rows = labelled(spark, data_dir, external, attributes)
    return score(rows.where(all_finite(model.features)), model, inclusive=inclusive)


# Reference SQL (DuckDB) for the shared inputs, used by the jobs' reference
# queries: each subject's label and first site, distinct regions, and labelled
# regions.  Views are named as the tables.
LABELLED_ROWS_SQL = """
WITH labels AS (
  SELECT subject_id, label FROM (
    SELECT subject_id, label,
           row_number() OVER (PARTITION BY subject_id ORDER BY enrolled_at, label DESC) AS rn
    FROM subjects WHERE label IS NOT NULL) WHERE rn = 1),
sites AS (
  SELECT subject_id, site FROM (
    SELECT subject_id, site,
           row_number() OVER (PARTITION BY subject_id ORDER BY enrolled_at, site) AS rn
    FROM subjects) WHERE rn = 1),
obs AS (SELECT DISTINCT ON (row_id) * FROM observations),
ext AS (SELECT DISTINCT ON (row_id) * FROM external_observations),
labelled AS (SELECT obs.*, labels.label FROM obs JOIN labels USING (subject_id)),
ext_labelled AS (SELECT ext.*, labels.label FROM ext JOIN labels USING (subject_id))
"""

# Columns of the region tables that are not features.
REGION_KEY_COLUMNS_SQL = ("'row_id', 'subject_id', 'slide_id', 'roi', 'source_file', 'captured_at', "
                          "'ingested_at', 'region_area_raw', 'stain_batch', 'label'")


def scored_sql(table: str) -> str:
    """SQL of (row_id, subject_id, label, probability): regions of a labelled CTE with
    every saved-model feature finite, scored with the saved weights."""
    return f"""
  SELECT r.row_id, any_value(r.subject_id) AS subject_id, any_value(r.label) AS label,
         1.0 / (1.0 + exp(-((SELECT coefficient FROM model_weights WHERE feature = 'Intercept')
                + sum(w.coefficient * (u.value - w.mean) / w.scale)))) AS probability
  FROM {table} r
  JOIN (UNPIVOT (SELECT row_id, COLUMNS(lambda c: c NOT IN ({REGION_KEY_COLUMNS_SQL})) FROM {table})
        ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE value) u USING (row_id)
  JOIN model_weights w ON w.feature = u.feature
  WHERE isfinite(u.value)
  GROUP BY r.row_id
  HAVING count(*) = (SELECT count(*) FROM model_weights WHERE feature <> 'Intercept')
"""
