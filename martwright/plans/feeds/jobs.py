"""Jobs that load CSV feeds into raw tables and quarantine rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.column_rules import violation
from martwright.operators.frames import union_by_name
from martwright.operators.ordering import top_n_per_key
from martwright.scratch import cached
from martwright.sinks.loads import merge_into
from martwright.sinks.table import Table
from martwright.sinks.warehouse import Warehouse
from martwright.sources.csv_feeds import (
    get_valid_records,
    parse_lines,
    get_rejected_lines,
)
from martwright.sources.landing import read_file_lines
from martwright.sources.schemas import FEEDS, get_raw_feed_schema


def load_with_quarantine(
    warehouse: Warehouse, parsed: DataFrame, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite a feed's raw table with valid records and its quarantine table with the rest.

    The raw table is written last, so any failure leaves it unchanged. Returns both tables' rows.
    """
    rejected = warehouse.publish(f"quarantine.{feed}", get_rejected_lines(parsed))
    valid_records = get_valid_records(parsed).select(*get_raw_feed_schema(feed).names)
    return warehouse.publish(f"raw.{feed}", valid_records), rejected


def reload_feed(warehouse: Warehouse, landing: str, feed: str) -> DataFrame:
    """Reload a feed from its landing files and return one row of counts from the written tables."""
    schema = FEEDS[feed]
    with cached(
        parse_lines(read_file_lines(warehouse.spark, landing, feed), schema)
    ) as parsed:
        file_count = parsed.select("file_name").distinct().count()
        loaded, rejected = load_with_quarantine(warehouse, parsed, feed)
    null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in schema.names)
    row_stats = loaded.selectExpr(
        f"`{schema.names[0]}` AS id", f"{null_count_expr} AS n_nulls"
    )
    return union_by_name([row_stats, rejected]).selectExpr(
        f"{file_count}L AS files",
        "count(*) AS records",
        "count(n_nulls) AS loaded",
        "count(reason) AS rejected",
        "count(DISTINCT id) AS distinct_ids",
        "coalesce(sum(n_nulls), 0) AS null_values",
    )


def append_valid_records(
    warehouse: Warehouse, records: DataFrame, feed: str
) -> DataFrame:
    """Append records that pass the feed's column rules to its raw table, creating it if needed.

    Returns all input records with a ``violation`` column, which is null for appended records.
    """
    schema = get_raw_feed_schema(feed)
    validated = records.withColumn("violation", violation(schema))
    table = warehouse.table(f"raw.{feed}").create(schema)
    table.append(validated.filter("violation IS NULL").select(*schema.names))
    return validated


def upsert_records(table: Table, records: DataFrame, key: str) -> DataFrame:
    """Upsert records into a table, deduplicating non-null keys by highest ``line_id``.

    Returns the table's rows with an ``action`` column giving the merge outcome for each.
    """
    with cached(records):
        deduplicated = top_n_per_key(
            records.filter(F.isnotnull(key)), [key], [F.desc("line_id")]
        )
        source = union_by_name([deduplicated, records.filter(F.isnull(key))])
        return merge_into(table, source, [key])
