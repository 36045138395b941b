"""Cohort assembly, cleaning and profiling jobs over the study's tables.

Each job takes (spark, data_dir) and returns a DataFrame; jobs that keep a
result for later steps also write it under the session's results folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import col, long_form
from cohortlab.operators import cohort, prepare, profile, sampling
from cohortlab.plans import inputs
from cohortlab.session import write_result, run_path
from cohortlab.sources import tables

# Columns of the region table that a cleaning job may list as unwanted.
UNWANTED_COLUMNS = ("scanner_gain", "collagen_alignment_stroma_max", "region_area_raw",
                    "no_such_feature")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct region joined to every subject-sheet row of its subject."""
    obs = inputs.observations(spark, data_dir)
    out = cohort.attach_labels(obs, inputs.subjects(spark, data_dir), columns=("label", "cohort"))
    return out.select("row_id", "subject_id", "label", "cohort")


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects that have regions, with their distinct region counts."""
    obs = inputs.observations(spark, data_dir)
    return obs.groupBy("subject_id").agg(F.countDistinct("row_id").alias("rows"))


def subject_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per subject with regions: the first known label in enrolment order."""
    ids = inputs.observations(spark, data_dir).select("subject_id").distinct()
    labels = cohort.subject_labels(inputs.subjects(spark, data_dir), attributes=())
    return (ids.join(labels, "subject_id", "left")
               .select("subject_id", "label",
                       F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries")))


def upsert_subjects(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the subject sheet into the subject table; one current row per subject.

    ``table`` is the folder of the lasting subject table; without it a new one is begun.
    """
    path = table or run_path(spark, "subject_table")
    profile.merge_subject_table(spark, path, inputs.subjects(spark, data_dir))
    return profile.read_subject_table(spark, path)


def match_slide_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slide keys for each subject-sheet row through its trial key (left join)."""
    key_map = inputs.read(spark, data_dir, tables.KEY_MAP)
    sheet = inputs.subjects(spark, data_dir).select("subject_id", "trial_id")
    return cohort.lookup_columns(sheet, key_map, "trial_id", ["slide_id"]).select(
        "subject_id", "trial_id", "slide_id")


def filter_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions of subjects whose trial key is in the key map."""
    key_map = inputs.read(spark, data_dir, tables.KEY_MAP).select("trial_id")
    mapped = inputs.subjects(spark, data_dir).join(key_map, "trial_id", "left_semi")
    obs = cohort.distinct_rows(inputs.observations(spark, data_dir))
    return cohort.filter_subjects(obs, mapped).select("row_id", "subject_id")


def stack_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal and external regions stacked by column name, in long form."""
    internal = inputs.observations(spark, data_dir)
    external = inputs.external_observations(spark, data_dir)
    features = inputs.features_of(internal)
    for f in inputs.features_of(external):
        if f not in features:
            features.append(f)
    parts = []
    for name, df in (("internal", internal), ("external", external)):
        df = cohort.distinct_rows(df)
        for f in features:
            if f not in df.columns:
                df = df.withColumn(f, F.lit(None).cast("double"))
        parts.append(long_form(df, ["row_id", "subject_id"], features)
                     .withColumn("cohort", F.lit(name)))
    return cohort.stack_tables(parts).select("cohort", "row_id", "subject_id", "feature", "value")


def key_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region key written as text, for joins with text-keyed sheets."""
    obs = inputs.observations(spark, data_dir)
    return prepare.text_key(obs, "row_id", "row_key").select("row_key", "subject_id")


def coerce_area_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text area column parsed as a number; unparseable text becomes NULL."""
    obs = cohort.distinct_rows(inputs.observations(spark, data_dir))
    return prepare.coerce_numeric(obs.select("row_id", F.col("region_area_raw").alias("area_text"),
                                             F.col("region_area_raw").alias("area")), ["area"])


def nullify_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN and infinite feature values replaced by NULL (copies stay)."""
    obs = inputs.observations(spark, data_dir)
    features = inputs.features_of(obs)
    return prepare.nullify_nonfinite(obs, features).select("row_id", "subject_id",
                                                          *[col(f) for f in features])


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and non-finite feature values replaced by zero (copies stay)."""
    obs = inputs.observations(spark, data_dir)
    features = inputs.features_of(obs)
    return prepare.fill_zero(obs, features).select("row_id", "subject_id",
                                                  *[col(f) for f in features])


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region table reduced to the subject key and its numeric columns."""
    return prepare.numeric_features(inputs.observations(spark, data_dir), keep=("subject_id",))


def drop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region table without the unwanted columns; unknown names are ignored."""
    return prepare.drop_features(inputs.observations(spark, data_dir), UNWANTED_COLUMNS)


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region table projected onto the saved model's features."""
    model = inputs.saved_model(spark, data_dir)
    return prepare.select_features(inputs.observations(spark, data_dir), model.features,
                                   keep=("row_id", "subject_id"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions with every saved-model feature finite."""
    model = inputs.saved_model(spark, data_dir)
    obs = cohort.distinct_rows(inputs.observations(spark, data_dir))
    return prepare.select_features(prepare.drop_incomplete(obs, model.features),
                                   model.features, keep=("row_id", "subject_id"))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions with each missing feature value replaced by the feature mean."""
    obs = cohort.distinct_rows(inputs.observations(spark, data_dir))
    features = inputs.features_of(obs)
    return prepare.impute_mean(obs, features).select("row_id", "subject_id",
                                                    *[col(f) for f in features])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """External regions z-scored with means and deviations of the internal regions."""
    internal = cohort.distinct_rows(inputs.observations(spark, data_dir))
    external = cohort.distinct_rows(inputs.external_observations(spark, data_dir))
    ext_features = set(inputs.features_of(external))
    features = [f for f in inputs.features_of(internal) if f in ext_features]
    features += [f for f in inputs.features_of(external) if f not in features]
    scaling = prepare.fit_scaling(internal, features)
    return prepare.standardize(external, scaling).select("row_id", *[col(f) for f in features])


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, and each column's type and non-null count of the region table."""
    return profile.table_profile(inputs.observations(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and rate per feature over distinct regions."""
    obs = cohort.distinct_rows(inputs.observations(spark, data_dir))
    return profile.missing_profile(obs, inputs.features_of(obs))


def screen_missing(spark: SparkSession, data_dir: str, limit: float = 0.2) -> DataFrame:
    """Features whose missing rate is strictly below the limit."""
    return (missing_profile(spark, data_dir).where(F.col("rate") < F.lit(limit))
            .select("feature", "rate"))


def top_missing(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features with the highest missing rate, ties by name."""
    return profile.top_missing(missing_profile(spark, data_dir), k)


def degenerate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features empty or constant on labelled regions."""
    rows = inputs.labelled(spark, data_dir)
    return profile.degenerate_features(rows, inputs.features_of(rows))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which saved-model features each cohort table has."""
    model = inputs.saved_model(spark, data_dir)
    internal = set(inputs.observations(spark, data_dir).columns)
    external = set(inputs.external_observations(spark, data_dir).columns)
    rows = [(f, f in internal, f in external) for f in model.features]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("in_internal", T.BooleanType()),
                           T.StructField("in_external", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def subject_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-bag cohort: each labelled subject's zero-filled regions averaged."""
    rows = inputs.labelled(spark, data_dir)
    features = inputs.features_of(rows)
    return sampling.subject_mean(rows, features).select(
        "subject_id", "label", "rows", *[col(f) for f in features])


def bagged_cohort(spark: SparkSession, data_dir: str, bags: int = 8, seed: int = 42,
                  write: bool = True) -> DataFrame:
    """The bagged cohort (wide): labelled regions zero-filled and averaged in random bags.

    Written to the results folder as ``bagged_cohort`` and read back, so later
    steps start from the stored table rather than recomputing the bags.
    """
    obs = inputs.observations(spark, data_dir)
    sheet = inputs.subjects(spark, data_dir)
    cohort_rows = cohort.labelled_rows(obs, sheet)
    features = inputs.features_of(obs)
    bagged = sampling.bag_average(cohort_rows, features, bags=bags, seed=seed)
    bagged = bagged.select("subject_id", "label", "bag", "rows", *[col(f) for f in features])
    if not write:
        return bagged
    return write_result(bagged, "bagged_cohort")


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bagged cohort in long form: one row per subject, bag and feature."""
    bagged = bagged_cohort(spark, data_dir)
    features = [f for f in bagged.columns if f not in ("subject_id", "label", "bag", "rows")]
    return long_form(bagged, ["subject_id", "label", "bag", "rows"], features).select(
        "subject_id", "label", "bag", "rows", "feature", "value")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, views named as the tables) for the jobs above.
# ---------------------------------------------------------------------------

ATTACH_LABELS_SQL = """
WITH obs AS (SELECT DISTINCT ON (row_id) * FROM observations)
SELECT obs.row_id, obs.subject_id, s.label, s.cohort
FROM obs JOIN subjects s ON s.subject_id = obs.subject_id
"""

DISTINCT_SUBJECTS_SQL = """
SELECT subject_id, count(DISTINCT row_id)::BIGINT AS rows FROM observations GROUP BY subject_id
"""

SUBJECT_LABELS_SQL = inputs.LABELLED_ROWS_SQL + """
, entries AS (SELECT subject_id, count(*) AS n FROM subjects GROUP BY subject_id)
SELECT o.subject_id, l.label, coalesce(e.n, 0)::BIGINT AS entries
FROM (SELECT DISTINCT subject_id FROM observations) o
LEFT JOIN labels l USING (subject_id) LEFT JOIN entries e USING (subject_id)
"""

MATCH_SLIDE_IDS_SQL = """
SELECT s.subject_id, s.trial_id, k.slide_id
FROM subjects s LEFT JOIN key_map k ON k.trial_id = s.trial_id
"""

FILTER_SUBJECTS_SQL = """
WITH obs AS (SELECT DISTINCT ON (row_id) * FROM observations)
SELECT row_id, subject_id FROM obs
WHERE subject_id IN (SELECT s.subject_id FROM subjects s
                     WHERE s.trial_id IN (SELECT trial_id FROM key_map WHERE trial_id IS NOT NULL))
"""

KEY_AS_TEXT_SQL = """
SELECT CAST(row_id AS VARCHAR) AS row_key, subject_id FROM observations
"""

COERCE_AREA_TEXT_SQL = """
WITH obs AS (SELECT DISTINCT ON (row_id) * FROM observations)
SELECT row_id, region_area_raw AS area_text,
       CASE WHEN regexp_full_match(trim(region_area_raw),
                                   '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(region_area_raw) AS DOUBLE))
            THEN TRY_CAST(trim(region_area_raw) AS DOUBLE) END AS area
FROM obs
"""

MISSING_PROFILE_SQL = """
WITH obs AS (SELECT DISTINCT ON (row_id) * FROM observations),
sel AS (SELECT row_id, COLUMNS(lambda c: c NOT IN ('row_id', 'subject_id', 'slide_id', 'roi',
               'source_file', 'captured_at', 'ingested_at', 'region_area_raw')) FROM obs),
long AS (SELECT * FROM sel UNPIVOT INCLUDE NULLS
         (value FOR feature IN (COLUMNS(* EXCLUDE (row_id)))))
SELECT feature, count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value))::BIGINT AS missing,
       count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) / count(*) AS rate
FROM long GROUP BY feature
"""

TOP_MISSING_SQL = """
SELECT feature, rate, rank::INTEGER AS rank FROM (
  SELECT feature, rate, row_number() OVER (ORDER BY rate DESC, feature) AS rank
  FROM (""" + MISSING_PROFILE_SQL + """)) WHERE rank <= 10
"""

DEGENERATE_FEATURES_SQL = inputs.LABELLED_ROWS_SQL + """
, sel AS (SELECT row_id, COLUMNS(lambda c: c NOT IN (""" + inputs.REGION_KEY_COLUMNS_SQL + """))
             FROM labelled),
long AS (SELECT * FROM sel UNPIVOT INCLUDE NULLS
         (value FOR feature IN (COLUMNS(* EXCLUDE (row_id)))))
SELECT feature, CASE WHEN count(v) = 0 THEN 'empty' ELSE 'constant' END AS reason
FROM (SELECT feature, CASE WHEN isfinite(value) THEN value END AS v FROM long)
GROUP BY feature HAVING count(v) = 0 OR min(v) = max(v)
"""
