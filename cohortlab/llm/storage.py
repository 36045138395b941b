"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import run_path

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query inside the block as soon as it ends."""
    return _settings(spark, {_CLEAN_UP: "true"})


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Hand Python workers about 4 MB at a time: each holds its batch and what it makes of it in memory."""
    return _settings(spark, {_BATCH_BYTES: "4m"})


class Scratch:
    """Tables that one operator writes, rereads and may remove when it is done.

    They lie in a fresh folder of the shared checkpoint folder, so they outlive the
    executors that wrote them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.folder = run_path(spark, name)

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read from its files."""
        path = f"{self.folder}/{name}"
        with short_lived_shuffles(self._spark), small_arrow_batches(self._spark):
            frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that store() wrote."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
