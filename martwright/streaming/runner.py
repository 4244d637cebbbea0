"""Helpers for reading file streams and running queries with the ``availableNow`` trigger.

A job processes all available data in micro-batches and stops; a scheduler restarts it. Spark
retries an interrupted batch on restart, so every batch function here is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from martwright.folder import Folder
from martwright.operators.frames import union_by_name
from martwright.scratch import cached, create_scratch_dir
from martwright.session import temporary_settings, get_unset_settings
from martwright.sinks.table import Partitioning, Table
from martwright.sinks.warehouse import Warehouse
from martwright.sources.schemas import RAW_TABLES
from martwright.sources.tables import read_source

REPLAY_BATCHES = 3

# Late rows must not be dropped, so state never expires and needs a disk-backed state store.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to ``files_per_batch`` new files per batch."""
    # By default Spark silently skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``<inbox_dir>/<name>`` using that raw table's schema."""
    reader = create_stream_reader(spark, files_per_batch)
    return reader.schema(RAW_TABLES[name]).parquet(f"{inbox_dir}/{name}")


def replay(
    spark: SparkSession, data_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a full raw table as a stream of unordered micro-batches for a backfill."""
    source_df = read_source(spark, data_dir, name)
    inbox = Folder(spark, create_scratch_dir(spark, "inbox"))
    source_df.write.option(
        "maxRecordsPerFile", math.ceil(source_df.count() / batches)
    ).parquet(inbox / name)
    return read_inbox_stream(
        spark, inbox.path, name, math.ceil(inbox.count(f"{name}/*.parquet") / batches)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    Spark shuffles all duplicates of a row to the single task that holds its state, so each task
    deduplicates locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).distinct()


def process_available(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Pass all new rows to ``process_batch``, with a batch ID that is stable across retries."""

    def process_cached_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df):
            process_batch(batch_df, f"{name}-{epoch_id}")

    _create_stream_writer(warehouse, name, stream_df).foreachBatch(
        process_cached_batch
    ).start().awaitTermination()


def process_available_by_key(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    key: str,
    partition_by: Partitioning,
    process_batch: Callable[[DataFrame, DataFrame, set[int], str], object],
) -> None:
    """Like :func:`process_available`, but also pass the batch's repeated keys and their partitions.

    A key is repeated once it has appeared in more than one row of the stream; the batch's other
    keys have no rows in earlier batches. Keyed state tracks each key's row count and partitions, so
    a time-partitioned table can be updated by key without a full scan. Even a hot key takes only
    one small row of state.
    """
    partitions_agg = F.collect_set(F.expr(partition_by.expression)).alias("_partitions")
    combined_df = union_by_name(
        [
            stream_df,
            stream_df.groupBy(key).agg(partitions_agg, F.count("*").alias("_rows")),
        ]
    )

    def process_keyed_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df):
            incoming_df = batch_df.filter("_rows IS NULL").drop("_partitions", "_rows")
            repeated_keys_df = batch_df.filter("_rows > 1")
            partition_rows = (
                repeated_keys_df.select(F.explode("_partitions")).distinct().collect()
            )
            partitions = {partition for (partition,) in partition_rows}
            process_batch(
                incoming_df,
                repeated_keys_df.select(key),
                partitions,
                f"{name}-{epoch_id}",
            )

    writer = _create_stream_writer(warehouse, name, combined_df).outputMode("update")
    _run_stateful_query(warehouse, writer.foreachBatch(process_keyed_batch))


def write_streaming_counts(
    warehouse: Warehouse, name: str, counts_df: DataFrame
) -> DataFrame:
    """Overwrite ``analytics.<name>`` with a low-cardinality streaming aggregate on each batch."""
    table = warehouse.table(f"analytics.{name}").create(counts_df.schema)
    writer = _create_stream_writer(warehouse, name, counts_df).outputMode("complete")
    _run_stateful_query(
        warehouse, writer.foreachBatch(lambda totals_df, _: table.overwrite(totals_df))
    )
    return table.read()


def append_batch(
    warehouse: Warehouse, name: str, batch_df: DataFrame, batch_id: str
) -> Table:
    """Append a batch exactly once, creating the table if it does not exist."""
    return (
        warehouse.table(name)
        .create(batch_df.schema.toNullable())
        .append(batch_df, batch_id)
    )


def _create_stream_writer(
    warehouse: Warehouse, name: str, stream_df: DataFrame
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.progress_folder(name)
    )
    return writer.trigger(availableNow=True)


def _run_stateful_query(warehouse: Warehouse, writer: DataStreamWriter) -> None:
    spark = warehouse.spark
    # State is never repartitioned, and every partition writes files in every batch.
    shuffle_settings = {"spark.sql.shuffle.partitions": str(warehouse.buckets)}
    with temporary_settings(
        spark, get_unset_settings(spark, _STATE_STORE_SETTINGS) | shuffle_settings
    ):
        query = writer.start()
    query.awaitTermination()
