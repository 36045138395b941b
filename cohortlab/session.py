"""Spark session settings and the shared work folder.

Results that a job writes (bagged cohorts, screening tables, ROC points, model
weights) go under one shared folder.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir`` (or ``cohortlab.results.dir`` when a
separate location is wanted); the library never invents a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RESULTS_CONF = "cohortlab.results.dir"

# Settings that suit the library's plans: adaptive execution re-plans joins and
# splits skewed partitions at runtime, which matters because one subject can
# hold a large share of all observations.  The keys that streams remember lie on
# disk, and a batch saves only what it changed of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "cohortlab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return found.rstrip("/")


def results_dir(spark: SparkSession) -> str:
    """Folder for written result tables: cohortlab.results.dir, else under the checkpoint folder."""
    explicit = spark.conf.get(RESULTS_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark) + "/cohortlab-results"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the results folder for one run's state."""
    return f"{results_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def write_result(df: DataFrame, name: str) -> DataFrame:
    """Write a named result table into a fresh folder and return it as stored.

    Each run has a folder of its own, so tables that earlier runs returned stay readable.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write a DataFrame to the shared checkpoint folder and cut its lineage.

    Iterative jobs scan their input many times; a reliable checkpoint lets each
    scan start from stored files, and survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
