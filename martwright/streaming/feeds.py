"""Exactly-once ingestion of CSV feed files.

Files are tracked by path, including rejected ones, so a corrected file must land under a new name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from martwright.operators.frames import union_with_label
from martwright.reporting import log
from martwright.scratch import cached
from martwright.session import run_concurrently
from martwright.sinks.warehouse import Warehouse
from martwright.sources import csv_feeds
from martwright.sources.landing import mark_headers, scan_files
from martwright.sources.schemas import FEEDS, get_raw_feed_schema
from martwright.streaming.runner import (
    append_batch,
    process_available,
    create_stream_reader,
)

SESSION_FEEDS = ("user_session_channel", "session_timestamp")


def load_session_files(warehouse: Warehouse, landing: str) -> DataFrame:
    """Load new valid files from both session feeds, and return the union of their raw tables."""
    loads = [
        partial(load_whole_files, warehouse, landing, feed) for feed in SESSION_FEEDS
    ]
    return union_with_label(
        "feed", dict(zip(SESSION_FEEDS, run_concurrently(warehouse.spark, *loads)))
    )


def load_whole_files(warehouse: Warehouse, landing: str, feed: str) -> DataFrame:
    """Append new files with no invalid records, and record rejected files with a reason.

    All new files form one batch, so the chunks of a large file are always validated together.
    """

    def reject_invalid_files(parsed_df: DataFrame, batch_id: str) -> DataFrame:
        invalid_df = csv_feeds.summarize_file_validation(parsed_df).filter(
            "bad_records > 0"
        )
        rejected_df = append_batch(
            warehouse, f"audit.{feed}_refused", invalid_df, batch_id
        ).read()
        log.info("Files of %s refused so far: %d", feed, rejected_df.count())
        return parsed_df.join(rejected_df, "file_name", "left_anti")

    return _load_feed(warehouse, landing, feed, reject_invalid_files)


def load_records(
    warehouse: Warehouse, landing: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append valid records from new files, and quarantine the rejected lines."""

    def quarantine_rejected_lines(parsed_df: DataFrame, batch_id: str) -> DataFrame:
        append_batch(
            warehouse,
            f"quarantine.{feed}",
            csv_feeds.get_rejected_lines(parsed_df),
            batch_id,
        )
        return parsed_df

    return _load_feed(
        warehouse, landing, feed, quarantine_rejected_lines, files_per_batch
    )


def _load_feed(
    warehouse: Warehouse,
    landing: str,
    feed: str,
    handle_rejects: Callable[[DataFrame, str], DataFrame],
    files_per_batch: int | None = None,
) -> DataFrame:
    schema = get_raw_feed_schema(feed)
    table = warehouse.table(f"raw.{feed}").create(schema)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        parsed_df = csv_feeds.parse_lines(mark_headers(batch_df), FEEDS[feed])
        with cached(csv_feeds.apply_column_rules(parsed_df, schema)) as validated_df:
            valid_df = csv_feeds.get_valid_records(
                handle_rejects(validated_df, batch_id)
            )
            table.append(valid_df.select(*schema.names), batch_id)

    stream_df = scan_files(
        create_stream_reader(warehouse.spark, files_per_batch), landing, feed
    )
    process_available(warehouse, f"load_{feed}", stream_df, process_batch)
    return table.read()
