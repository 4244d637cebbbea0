"""CSV ingestion queries, each run on the ``csv_lines`` table in a temporary warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.frames import (
    ensure_parallelism,
    union_by_name,
    union_with_label,
)
from martwright.plans.feeds import jobs
from martwright.scratch import cached
from martwright.sinks.warehouse import Warehouse
from martwright.sources import csv_feeds, csv_inference
from martwright.sources.landing import write_landing_files, get_table_lines
from martwright.sources.schemas import FEEDS
from martwright.sources.tables import read_source
from martwright.streaming.feeds import (
    SESSION_FEEDS,
    load_session_files,
    load_whole_files,
)


def session_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw session tables from landing files, rejecting any file with a bad record."""
    landing = write_landing_files(_read_csv_lines(spark, data_dir), SESSION_FEEDS)
    return load_session_files(Warehouse.temporary(spark), landing)


def reloaded_session_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session timestamp load twice on the same directory and count rows per file."""
    landing = write_landing_files(
        _read_csv_lines(spark, data_dir), ["session_timestamp"]
    )
    run_load = partial(
        load_whole_files, Warehouse.temporary(spark), landing, "session_timestamp"
    )
    run_load()
    return run_load().groupBy("file_name").agg(F.count("*").alias("n_rows"))


def session_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which session files pass strict validation, with the reason for each rejection."""
    summaries = {}
    for feed in SESSION_FEEDS:
        validated = csv_feeds.apply_column_rules(
            _parse_feed(spark, data_dir, feed), FEEDS[feed]
        )
        summaries[feed] = csv_feeds.summarize_file_validation(validated)
    return union_with_label("feed", summaries)


def csv_load_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the address feed and return typed valid records plus rejected lines with a reason."""
    with cached(_parse_feed(spark, data_dir, "address")) as parsed:
        loaded, rejected = jobs.load_with_quarantine(
            Warehouse.temporary(spark), parsed, "address"
        )
    results = [
        loaded.withColumn("status", F.lit("loaded")),
        rejected.withColumnsRenamed({"reason": "status", "line": "raw_line"}),
    ]
    return union_by_name(results).select(
        "file_name", "status", *FEEDS["address"].names, "raw_line"
    )


def csv_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from its header and all its records."""
    return csv_inference.infer_columns(
        ensure_parallelism(get_table_lines(_read_csv_lines(spark, data_dir)))
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in landing files whose name or type differs from the feed's declared schema."""
    return csv_inference.detect_schema_drift(csv_read_inferred(spark, data_dir))


def session_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed channel record with the column rule it violates, if any."""
    feed = "user_session_channel"
    records = csv_feeds.get_valid_records(_parse_feed(spark, data_dir, feed))
    validated = jobs.append_valid_records(Warehouse.temporary(spark), records, feed)
    return validated.select("line_id", *FEEDS[feed].names, "defaulted", "violation")


def customer_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into the customer table by id and return the result."""
    return _merged(spark, data_dir, "customer", "individual_id").drop(
        "social_security_number"
    )


def merged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming records into the address table by id and return the result."""
    return _merged(spark, data_dir, "address", "address_id")


def typed_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming demographic records cast to the declared types."""
    return _read_valid_records(spark, data_dir, "demographic")


def delivered_termination_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming terminations with their parsed date and an ISO month label."""
    month_label = F.date_format("acct_suspd_date", "yyyy-MM")
    return _read_valid_records(spark, data_dir, "termination").withColumn(
        "month_label", month_label
    )


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "csv_lines")


def _parse_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return csv_feeds.parse_lines(
        get_table_lines(_read_csv_lines(spark, data_dir), feed), FEEDS[feed]
    )


def _read_valid_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    records = csv_feeds.parse_feed_records(_read_csv_lines(spark, data_dir), feed)
    return records.select("line_id", *FEEDS[feed].names)


def _merged(spark: SparkSession, data_dir: str, feed: str, key: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    existing = read_source(spark, data_dir, f"{feed}_staging")
    table = (
        warehouse.table(f"raw.{feed}")
        .create(existing.schema, warehouse.by_id(key))
        .overwrite(existing)
    )
    return jobs.upsert_records(table, _read_valid_records(spark, data_dir, feed), key)
