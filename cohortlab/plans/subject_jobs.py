"""What the saved model says about whole subjects, and which data reach it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import col, double_columns, is_finite, long_form
from cohortlab.functions.themes import theme_of
from cohortlab.operators import cohort, metrics
from cohortlab.operators.logistic import check_features
from cohortlab.operators.ordering import running_totals, sums_of_equal
from cohortlab.operators.prepare import all_finite
from cohortlab.plans import inputs, saved_model_jobs
from cohortlab.plans.factor_jobs import FACTOR_COLUMNS, given_factor_scores
from cohortlab.session import materialize, write_result
from cohortlab.sources import clinical_xml, tables
from cohortlab.sources.tables import OBSERVATION_KEYS

STAGES = ("stored", "distinct", "known", "labelled", "complete")
MARKERS = ("er_status", "pr_status", "her2_status")
# A sorted value takes about 100 bytes of a task's memory.
VALUES_PER_TASK = 3_000_000


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subject_id, label) of every subject of the sheet; the label may be NULL."""
    return cohort.subject_labels(inputs.subjects(spark, data_dir), attributes=()).select("subject_id", "label")


def predict_subjects(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """One prediction per subject: the mean probability of its scored regions.

    ``auc`` is that of the subjects' predictions, so each subject counts once however many
    regions it has; it is the same on every row.
    """
    pooled = saved_model_jobs.score_observations(spark, data_dir).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("regions"), F.count("probability").alias("scored"),
        F.avg("probability").alias("probability"))
    found = materialize(pooled.join(_labels(spark, data_dir), "subject_id", "left"))
    auc = metrics.roc_auc(found.where("label IS NOT NULL AND probability IS NOT NULL")).first()
    return found.select("subject_id", F.col("label").cast("int").alias("label"), "regions", "scored", "probability",
                        (F.col("probability") > threshold).cast("int").alias("prediction"),
                        F.lit(auc["auc"] if auc else None).cast("double").alias("auc"))


def cohort_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions and subjects left after each stage from stored rows to rows a model can use.

    Every region is given the last stage that it reaches in one scan; its copies are lost at
    'distinct'.  Regions dropped later are written as ``cohort_flow_dropped`` with the stage
    that dropped them.
    """
    model = inputs.saved_model(spark, data_dir)
    labels = _labels(spark, data_dir).withColumn("known", F.lit(True))
    parts = []
    for name, regions in (("internal", inputs.observations(spark, data_dir)),
                          ("external", inputs.external_observations(spark, data_dir))):
        check_features(regions, model, f"{name} cohort")
        distinct = regions.groupBy("row_id").agg(
            F.count(F.lit(1)).alias("copies"), F.first("subject_id").alias("subject_id"),
            F.first(all_finite(model.features)).alias("complete"))
        parts.append(distinct.withColumn("cohort", F.lit(name)))
    reached = (F.when(F.col("known").isNull(), 2).when(F.col("label").isNull(), 3)
               .when(~F.col("complete"), 4).otherwise(5))
    regions = materialize(parts[0].unionByName(parts[1]).join(labels, "subject_id", "left").select(
        "cohort", "row_id", "subject_id", "copies", reached.alias("reached")))
    write_result(regions.where(F.col("reached") < 5).select(
        "cohort", "row_id", "subject_id", F.element_at(F.array(*map(F.lit, STAGES)), F.col("reached") + 1).alias("stage")),
        "cohort_flow_dropped")
    by_subject = regions.groupBy("cohort", "subject_id").agg(
        F.sum("copies").alias("rows1"), F.count(F.lit(1)).alias("rows2"),
        *[F.count_if(F.col("reached") >= k).alias(f"rows{k}") for k in (3, 4, 5)])
    totals = {r["cohort"]: r for r in by_subject.groupBy("cohort").agg(
        *[F.sum(f"rows{k}").alias(f"rows{k}") for k in range(1, 6)],
        *[F.count_if(F.col(f"rows{k}") > 0).alias(f"subjects{k}") for k in range(1, 6)]).collect()}
    table = []
    for name in ("internal", "external"):
        counts = [tuple(totals[name][f"{what}{k}"] if name in totals else 0 for what in ("rows", "subjects"))
                  for k in range(1, 6)]
        for k, (stage, now, before) in enumerate(zip(STAGES, counts, [counts[0], *counts]), 1):
            table.append((name, k, stage, *now, before[0] - now[0], before[1] - now[1]))
    return spark.createDataFrame(table, "cohort string, position int, stage string, rows bigint, subjects bigint, "
                                        "lost_rows bigint, lost_subjects bigint")


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def receptor_subtype(er: Column, pr: Column, her2: Column) -> Column:
    """Subtype of a clinical record by its receptor statuses, case and outer spaces aside."""
    def is_(status: Column, value: str) -> Column:
        return F.coalesce(_plain(status) == value, F.lit(False))

    return (F.when(is_(er, "negative") & is_(pr, "negative") & is_(her2, "negative"), "triple_negative")
            .when(is_(her2, "positive"), "her2_positive").otherwise("other"))


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clinical record per subject: the latest one with its key, case and outer spaces aside.

    ``_key`` is that plain key; the receptor statuses are as written.
    """
    files = inputs.read(spark, data_dir, tables.CLINICAL_RECORDS)
    records = clinical_xml.parse_records(files).where(~F.col("rejected")).select(
        _plain(F.col("patient_id")).alias("_key"), "file_path", "record", *MARKERS)
    order = F.struct("modified_at", "file_path", "record")
    return records.join(files.select("file_path", "modified_at"), "file_path").groupBy("_key").agg(
        F.max_by(F.struct(*MARKERS), order).alias("_r")).select("_key", "_r.*")


def subtype_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rate and the saved model's AUC for each receptor subtype.

    Subjects without a clinical record are 'unknown'.
    """
    latest = latest_records(spark, data_dir).select("_key", receptor_subtype(
        F.col("er_status"), F.col("pr_status"), F.col("her2_status")).alias("subtype"))
    scored = saved_model_jobs.score_observations(spark, data_dir).select("subject_id", "probability")
    known = _labels(spark, data_dir).where("label IS NOT NULL").withColumn("_key", _plain(F.col("subject_id")))
    subjects = known.join(latest, "_key", "left").select(
        "subject_id", "label", F.coalesce("subtype", F.lit("unknown")).alias("subtype"))
    rows = materialize(scored.join(subjects, "subject_id"))
    by_subject = rows.groupBy("subtype", "subject_id").agg(F.first("label").alias("label"), F.count("probability").alias("rows"))
    counts = by_subject.groupBy("subtype").agg(F.count(F.lit(1)).alias("subjects"), F.avg("label").alias("response_rate"),
                                               F.sum("rows").alias("rows"))
    auc = metrics.roc_auc(rows.where("probability IS NOT NULL"), by=["subtype"]).select("subtype", "auc")
    return counts.join(auc, "subtype", "left")


def cohort_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by how differently the external and the internal cohort distribute them.

    ``ks`` is the largest distance between both cohorts' cumulative shares, exact, from one
    ordered sweep over the values of all features.
    """
    tables_read = inputs.observations(spark, data_dir), inputs.external_observations(spark, data_dir)
    internal, external = map(cohort.distinct_rows, tables_read)
    shared = [f for f in double_columns(internal, exclude=OBSERVATION_KEYS) if f in double_columns(external)]
    values = long_form(internal.withColumn("outside", F.lit(0)), ["outside"], shared).unionByName(
        long_form(external.withColumn("outside", F.lit(1)), ["outside"], shared)).where(is_finite(F.col("value")))
    inside, outside = F.col("outside") == 0, F.col("outside") == 1
    # Measured values hardly repeat, so there are nearly as many levels as values.
    parts = max(spark.sparkContext.defaultParallelism,
                sum(t.count() for t in tables_read) * len(shared) // VALUES_PER_TASK + 1)
    levels = materialize(sums_of_equal(
        values.select("feature", "value", inside.cast("long").alias("n_internal"), outside.cast("long").alias("n_external")),
        ["feature", "value"], ["n_internal", "n_external"], parts))
    # Weighted by their counts, the distinct values give the same moments as the rows.
    centres = levels.groupBy("feature").agg(
        F.sum("n_internal").alias("n_in"), F.sum("n_external").alias("n_out"),
        (F.try_divide(F.sum(F.col("value") * F.col("n_internal")), F.sum("n_internal"))).alias("mean_in"),
        (F.try_divide(F.sum(F.col("value") * F.col("n_external")), F.sum("n_external"))).alias("mean_out"))
    swept = running_totals(levels, ["feature"], ["value"], {"in": F.col("n_internal"), "out": F.col("n_external")},
                           partitions=parts)
    both = swept.join(F.broadcast(centres), "feature")
    distance = F.abs(F.try_divide("cum_in", "n_in") - F.try_divide("cum_out", "n_out"))
    measured = F.when(F.col("n_internal") > 0, F.col("value"))
    spread = F.when(F.min(measured) < F.max(measured), F.sqrt(F.sum(
        F.col("n_internal") * (F.col("value") - F.col("mean_in")) ** 2) / F.first("n_in")))
    found = both.groupBy("feature").agg(
        F.first("n_in").alias("n_internal"), F.first("n_out").alias("n_external"),
        F.try_divide(F.first(F.col("mean_out") - F.col("mean_in")), spread).alias("shift"), F.max(distance).alias("ks"))
    every = spark.createDataFrame([(f,) for f in shared], "feature string")
    # One row per feature.
    order = Window.orderBy(F.desc_nulls_last("ks"), "feature")
    return every.join(found, "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_internal", "n_external")], "shift", "ks",
        F.row_number().over(order).cast("int").alias("rank"))


def explain_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the saved model leans one way for a subject: its score split by tissue theme.

    Contributions are averages over the subject's scored regions; positive ones speak for
    label 1, and together with the intercept they make up the average log odds.
    """
    model = inputs.saved_model(spark, data_dir)
    regions = inputs.observations(spark, data_dir)
    check_features(regions, model, "cohort")
    rows = cohort.distinct_rows(regions).where(all_finite(model.features))
    means = rows.groupBy("subject_id").agg(*[F.avg(col(f)).alias(f"_x{i}") for i, f in enumerate(model.features)])
    parts = [F.struct(F.lit(f).alias("feature"), (F.lit(c) * (F.col(f"_x{i}") - m) / s).alias("part"))
             for i, (f, c, m, s) in enumerate(zip(model.features, model.coefficients, model.means, model.scales))]
    long = means.select("subject_id", F.explode(F.array(*parts)).alias("_p")).select("subject_id", "_p.*")
    # The least of (-size, name) is the largest part, the first name winning ties.
    themes = long.groupBy("subject_id", theme_of(F.col("feature")).alias("theme")).agg(
        F.sum("part").alias("contribution"), F.min(F.struct(-F.abs("part"), "feature"))["feature"].alias("top_feature"))
    order = Window.partitionBy("subject_id").orderBy(F.abs("contribution").desc(), "theme")
    return themes.withColumn("rank", F.row_number().over(order).cast("int"))


def relate_factors_to_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do subjects with a positive receptor status score differently on the tissue factors?

    Each subject counts once, with the mean of its regions' scores.  One row per marker and
    factor with Welch's t-test of both groups.
    """
    scores = given_factor_scores(spark, data_dir).groupBy("subject_id").agg(*[F.avg(f).alias(f) for f in FACTOR_COLUMNS])
    known = scores.withColumn("_key", _plain(F.col("subject_id"))).join(latest_records(spark, data_dir), "_key")
    pairs = F.array(*[F.struct(F.lit(m).alias("marker"), _plain(F.col(m)).alias("status"), F.lit(f).alias("factor"),
                               F.col(f).alias("score")) for m in MARKERS for f in FACTOR_COLUMNS])
    groups = {(r["marker"], r["factor"], r["status"]): (r["n"], r["mean"], r["variance"]) for r in
              known.select(F.explode(pairs).alias("_p")).select("_p.*").where("status IN ('positive', 'negative')")
              .groupBy("marker", "factor", "status").agg(F.count("score").alias("n"), F.avg("score").alias("mean"),
                                                         F.var_samp("score").alias("variance")).collect()}
    table = []
    for marker in MARKERS:
        for factor in FACTOR_COLUMNS:
            a, b = (groups.get((marker, factor, status), (0, None, None)) for status in ("positive", "negative"))
            table.append((marker, factor, a[0], b[0], a[1] - b[1] if a[0] and b[0] else None, *metrics.welch_t_test(a, b)))
    return spark.createDataFrame(table, "marker string, factor string, positives bigint, negatives bigint, "
                                        "difference double, t double, p_value double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, views named as the tables) for the jobs above.
# ---------------------------------------------------------------------------

PREDICT_SUBJECTS_SQL = inputs.LABELLED_ROWS_SQL + """
, scored AS (""" + inputs.scored_sql("(SELECT *, NULL AS label FROM obs)") + """),
pooled AS (SELECT obs.subject_id, count(*) AS regions, count(probability) AS scored,
                  avg(probability) AS probability
           FROM obs LEFT JOIN scored USING (row_id) GROUP BY obs.subject_id),
known AS (SELECT * FROM pooled LEFT JOIN labels USING (subject_id)),
pairs AS (SELECT avg(CASE WHEN a.probability > b.probability THEN 1.0
                          WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc
          FROM known a JOIN known b ON a.label = 1 AND b.label = 0
          WHERE a.probability IS NOT NULL AND b.probability IS NOT NULL)
SELECT subject_id, label, regions, scored, probability, (probability > 0.5)::INTEGER AS prediction, auc
FROM known, pairs
"""

COHORT_FLOW_SQL = inputs.LABELLED_ROWS_SQL + """
, complete AS (
  SELECT row_id FROM (""" + inputs.scored_sql("(SELECT *, NULL AS label FROM obs)") + """)
  UNION ALL SELECT row_id FROM (""" + inputs.scored_sql("(SELECT *, NULL AS label FROM ext)") + """)),
regions AS (SELECT 'internal' AS cohort, row_id, subject_id FROM obs
            UNION ALL SELECT 'external', row_id, subject_id FROM ext),
staged AS (
  SELECT 'internal' AS cohort, 1 AS position, subject_id FROM observations
  UNION ALL SELECT 'external', 1, subject_id FROM external_observations
  UNION ALL SELECT cohort, 2, subject_id FROM regions
  UNION ALL SELECT cohort, 3, subject_id FROM regions SEMI JOIN subjects USING (subject_id)
  UNION ALL SELECT cohort, 4, subject_id FROM regions SEMI JOIN labels USING (subject_id)
  UNION ALL SELECT cohort, 5, subject_id FROM regions SEMI JOIN labels USING (subject_id)
            SEMI JOIN complete USING (row_id)),
counts AS (
  SELECT c.cohort, s.position, s.stage, count(subject_id) AS rows, count(DISTINCT subject_id) AS subjects
  FROM (VALUES ('internal'), ('external')) c(cohort)
  CROSS JOIN (VALUES (1, 'stored'), (2, 'distinct'), (3, 'known'), (4, 'labelled'), (5, 'complete')) s(position, stage)
  LEFT JOIN staged ON staged.cohort = c.cohort AND staged.position = s.position
  GROUP BY ALL)
SELECT *, coalesce(lag(rows) OVER w - rows, 0) AS lost_rows,
       coalesce(lag(subjects) OVER w - subjects, 0) AS lost_subjects
FROM counts WINDOW w AS (PARTITION BY cohort ORDER BY position)
"""

COHORT_SHIFT_SQL = inputs.LABELLED_ROWS_SQL + f"""
, long AS (
  SELECT feature, value, side FROM (
    SELECT *, 0 AS side FROM (UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ({inputs.REGION_KEY_COLUMNS_SQL})) FROM obs)
                              ON COLUMNS(*) INTO NAME feature VALUE value)
    UNION ALL
    SELECT *, 1 FROM (UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ({inputs.REGION_KEY_COLUMNS_SQL})) FROM ext)
                      ON COLUMNS(*) INTO NAME feature VALUE value))
  WHERE isfinite(value)),
shared AS (SELECT feature, count(*) FILTER (WHERE side = 0) AS n_internal, count(*) FILTER (WHERE side = 1) AS n_external,
                (avg(value) FILTER (WHERE side = 1) - avg(value) FILTER (WHERE side = 0))
                / nullif(stddev_pop(value) FILTER (WHERE side = 0), 0) AS shift
         FROM long GROUP BY feature HAVING n_internal > 0 AND n_external > 0),
steps AS (SELECT feature, value,
                 sum((side = 0)::INTEGER) OVER (PARTITION BY feature ORDER BY value) AS below_internal,
                 sum((side = 1)::INTEGER) OVER (PARTITION BY feature ORDER BY value) AS below_external
          FROM long),
distances AS (SELECT feature, max(abs(below_internal / n_internal - below_external / n_external)) AS ks
              FROM steps JOIN shared USING (feature) GROUP BY feature)
SELECT feature, n_internal, n_external, shift, ks,
       row_number() OVER (ORDER BY ks DESC, feature)::INTEGER AS rank
FROM shared JOIN distances USING (feature)
"""
