"""Storage for the jobs' tables, models and streaming checkpoints."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from martwright.folder import Folder
from martwright.scratch import is_local_mode, create_scratch_dir
from martwright.session import apply_default_settings
from martwright.sinks.table import (
    Partitioning,
    Table,
    partition_by_hash,
    partition_by_id_range,
)


class Warehouse:
    """A directory of tables named ``schema.table``, on storage shared by all executors.

    ``buckets`` is the partition count for streaming state and for tables that are updated by key.
    It is fixed for each at creation, and the default depends on the cluster size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = apply_default_settings(spark)
        self.folder = Folder(spark, path)
        self.buckets = buckets or _get_default_bucket_count(spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, kept until the application ends."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def create_schemas(self, *names: str) -> None:
        """Create the given schemas if they do not exist."""
        for name in names:
            self.folder.make(name)

    def table(self, name: str) -> Table:
        """Return a handle to ``schema.table``, whether or not it exists yet."""
        if not re.fullmatch(r"\w+\.\w+", name):
            raise ValueError(f"Expected a name of the form schema.table, got {name!r}")
        return Table(self.spark, self.folder / name.lower().replace(".", "/"))

    def table_names(self) -> list[str]:
        """List the names of all existing tables."""
        names = [
            f"{schema}.{table}"
            for schema in self.folder.names("[a-z]*")
            for table in self.folder.names(f"{schema}/*")
        ]
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from a DataFrame, and return the stored rows."""
        return self.table(name).replace(df).read()

    def by_key(self, column: str) -> Partitioning:
        """Return hash partitioning for a new table that is updated by ``column``."""
        return partition_by_hash(column, self.buckets)

    def by_id(self, column: str) -> Partitioning:
        """Return ID range partitioning for a new table that is updated by an increasing ID."""
        return partition_by_id_range(column, self.buckets)

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, alongside the tables it writes to."""
        return self.folder / f"_progress/{stream_name}"


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view, without materializing it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _get_default_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count if configured on a cluster, otherwise the core count.

    The setting takes precedence because a cluster may still be scaling up.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    if shuffle_partitions and not is_local_mode(spark):
        return int(shuffle_partitions)
    return spark.sparkContext.defaultParallelism
