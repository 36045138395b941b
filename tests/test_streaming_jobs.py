"""Streams store late regions once and replace files that are uploaded again.  Rows are made up."""

from datetime import datetime

from cohortlab.session import run_path
from cohortlab.sources import uploads
from cohortlab.streaming import jobs

REGIONS = "row_id long, subject_id string, ingested_at timestamp, x double"
LATE = datetime(2024, 1, 1)
ON_TIME = datetime(2024, 3, 1)


def _arrive(spark, base, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/source")


def test_late_regions_count_once(spark):
    base = run_path(spark, "late-regions")
    batches = [[(1, "a", ON_TIME, 1.0), (1, "a", ON_TIME, 1.0), (2, "b", ON_TIME, None)],
               [(3, "a", LATE, 4.0), (2, "b", ON_TIME, None)], [(1, "a", ON_TIME, 1.0)]]
    for rows in batches:
        _arrive(spark, base, rows, REGIONS)
        schema = spark.read.parquet(f"{base}/source").schema
        jobs.ingest_observations(spark, f"{base}/source", f"{base}/table", f"{base}/progress", schema)
        jobs.subject_means(spark, f"{base}/source", f"{base}/means", f"{base}/means-progress", schema, ["x"])
    stored = jobs.read_table(spark, f"{base}/table")
    assert sorted(r["row_id"] for r in stored.collect()) == [1, 2, 3]
    means = jobs.read_subject_means(spark, f"{base}/means", ["x"]).collect()
    assert sorted(map(tuple, means)) == [("a", "x", 2, 2.5), ("b", "x", 0, None)]


def test_a_new_version_without_rows_removes_the_old_rows(spark):
    base = run_path(spark, "file-versions")
    versions = [("s1_HE.csv", LATE, "roi,x\n1,5\n"), ("s2_HE.csv", ON_TIME, "roi,x\n1,6\n"),
                ("s1_HE.csv", ON_TIME, "roi,x\n"), ("s2_HE.csv", LATE, "roi,x\n1,7\n")]
    for name, modified, body in versions:
        _arrive(spark, base, [(name, modified, len(body), body)], uploads.LISTING_SCHEMA)
        jobs.ingest_files(spark, f"{base}/source", f"{base}/table", f"{base}/progress")
    rows = jobs.read_current_files(spark, f"{base}/table").collect()
    assert list(map(tuple, rows)) == [("s2", "s2_HE.csv", 1, "x", 6.0)]
