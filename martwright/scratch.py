"""Materialization and caching of reused intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from martwright.folder import TemporaryFolder
from martwright.session import temporary_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the shared checkpoint directory, kept until the application ends."""
    return _create_temp_dir(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory as Parquet and read it back.

    This truncates the lineage and freezes values that depend on partitioning. It also gives the
    planner accurate size statistics, so the result is broadcast only if it is small.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IntermediateTables:
    """Track a long job's intermediate tables so that only those still needed use disk space.

    Tables that are not discarded are kept until the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _create_temp_dir(spark, "steps")
        self._paths: dict[DataFrame, str] = {}

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as in :func:`materialize` and delete their shuffle files immediately."""
        path = self._folder.new_path()
        with temporary_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`write`. They must not be read again."""
        for table in tables:
            self._folder.release(self._paths.pop(table))

    def finish(self, rows: DataFrame) -> DataFrame:
        """Write the job's final result and discard all intermediate tables."""
        intermediates = list(self._paths)
        result = self.write(rows)
        self.discard(*intermediates)
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but disk-only, so large DataFrames do not take up execution memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_dir(spark: SparkSession, purpose: str) -> TemporaryFolder:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return TemporaryFolder(spark, checkpoint_dir, f"martwright-{purpose}")
