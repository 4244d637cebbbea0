"""Read CSV lines from the ``csv_lines`` table or from a landing directory.

A landing directory has one ``feed=<name>`` subdirectory per feed, holding that feed's CSV files.
Both sources provide the columns ``file_name``, ``is_header`` and ``line``. A landed file is named
by its path relative to the feed directory, so same-named files in different subdirectories remain
distinct.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from martwright.folder import Folder
from martwright.functions.text import percent_decode
from martwright.scratch import create_scratch_dir

LINES_PER_CHUNK = 250_000

# Spark generates its own output file names, so each chunk's source file name is encoded in its
# partition directory, as "piece=<number>-<escaped name>".
_CHUNK_PATH_PATTERN = r"^piece=\d+-([^/]*)/"
_NON_FIRST_SPLIT = 0


def get_feed_dir(landing: str, feed: str) -> str:
    """Return the directory that holds a feed's files."""
    return f"{landing}/feed={feed}"


def get_table_lines(csv_lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Return the lines of one feed, or of all feeds, from the ``csv_lines`` table."""
    lines_df = csv_lines if feed is None else csv_lines.filter(F.col("feed") == feed)
    return lines_df.selectExpr(
        "feed", "file_name", "line_id", "line_no = 1 AS is_header", "line"
    )


def write_landing_files(
    csv_lines: DataFrame,
    feeds: Sequence[str],
    landing: str | None = None,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> str:
    """Write the given feeds as CSV files to a new landing directory, and return its path.

    Large files are split into chunks that each start with the header, so that no single task has
    to write the whole file. The readers in this module reassemble the chunks.
    """
    spark = csv_lines.sparkSession
    landing = landing or f"{create_scratch_dir(spark, 'landing')}/files"
    lines_df = csv_lines.filter(F.col("feed").isin(*feeds)).withColumn(
        "number", F.expr(f"line_no DIV {lines_per_piece}")
    )
    files_df = lines_df.groupBy("feed", "file_name").agg(
        F.expr("coalesce(min(line) FILTER (WHERE line_no = 1), '') AS line"),
        F.collect_set("number").alias("numbers"),
    )
    headers_df = files_df.selectExpr(
        "feed", "file_name", "explode(numbers) AS number", "1 AS line_no", "line"
    )
    chunks_df = headers_df.union(
        lines_df.filter("line_no <> 1").select(*headers_df.columns)
    ).selectExpr("feed", "concat(number, '-', file_name) AS piece", "line_no", "line")
    sorted_df = chunks_df.repartition(
        _get_writer_task_count(spark), "feed", "piece"
    ).sortWithinPartitions("feed", "piece", "line_no")
    sorted_df.drop("line_no").write.partitionBy("feed", "piece").text(
        landing, lineSep="\r\n"
    )
    for feed in feeds:
        Folder(spark, get_feed_dir(landing, feed)).make()
    return landing


def read_file_lines(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """Read the lines of a feed's files from a landing directory."""
    return mark_headers(scan_files(spark.read, landing, feed))


def scan_files(
    reader: DataFrameReader | DataStreamReader, landing: str, feed: str
) -> DataFrame:
    """Scan a feed's files as a batch or a stream. Pass each batch to :func:`mark_headers`."""
    text_df = reader.text(
        get_feed_dir(landing, feed), lineSep="\n", recursiveFileLookup=True
    )
    return text_df.selectExpr(
        f"substring_index(_metadata.file_path, '{get_feed_dir('', feed)}/', -1) AS path",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def mark_headers(scan_df: DataFrame) -> DataFrame:
    """Flag each file's first line as its header. Repeated headers are treated as data records.

    A single task reads a file's first input split contiguously and in order, so the header is the
    row where that task encounters a new file. No shuffle is needed.
    """

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_id = _NON_FIRST_SPLIT
        for batch in filter(len, batches):
            file_ids = batch["opening"].to_numpy()
            is_header = (file_ids != _NON_FIRST_SPLIT) & (
                np.diff(file_ids, prepend=prev_id) != 0
            )
            prev_id = file_ids[-1]
            yield batch.set_column(1, "is_header", pa.array(is_header))

    source_name = percent_decode(
        percent_decode(F.regexp_extract("path", _CHUNK_PATH_PATTERN, 1))
    )
    file_name = F.when(F.col("path").rlike(_CHUNK_PATH_PATTERN), source_name).otherwise(
        percent_decode(F.col("path"))
    )
    first_split_id = F.when(F.col("split_start") == 0, F.xxhash64("path")).otherwise(
        _NON_FIRST_SPLIT
    )
    lines_df = scan_df.select(
        file_name.alias("file_name"), first_split_id.alias("opening"), "line"
    )
    return lines_df.mapInArrow(
        mark_batches, "file_name string, is_header boolean, line string"
    )


def _get_writer_task_count(spark: SparkSession) -> int:
    """Return a fixed task count, as creating many small files is slow regardless of data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
