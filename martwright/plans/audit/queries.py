"""Audit queries that run against a directory of raw tables, using a temporary warehouse."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.checks import NotNull
from martwright.operators.frames import union_with_label
from martwright.plans.audit import jobs
from martwright.sinks.warehouse import Warehouse
from martwright.sources.schemas import RAW_TABLES
from martwright.sources.tables import read_source


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the session and insurance tables, flagging conflicting rows."""
    return jobs.audit_repeated_keys(
        Warehouse.temporary(spark), _cached_reader(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags and ages in the insurance tables that fall outside the accepted values."""
    return jobs.audit_values(
        Warehouse.temporary(spark), _cached_reader(spark, data_dir)
    )


def undated_terminations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminations that fail the not-null check on the termination date."""
    check = NotNull("termination_staging", "acct_suspd_date")
    return check.failures(read_source(spark, data_dir, check.model))


def key_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the not-null and uniqueness checks on all declared keys."""
    return jobs.check_keys(Warehouse.temporary(spark), _cached_reader(spark, data_dir))


def stored_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key checks' audit table, with the value and row count of each duplicate key."""
    warehouse = Warehouse.temporary(spark)
    jobs.check_keys(warehouse, _cached_reader(spark, data_dir))
    parsed_failure = F.from_json("failure", "value string, n_rows bigint")
    failures = warehouse.read("audit.keys_failures").withColumn(
        "failure", parsed_failure
    )
    return failures.select("model", "check_name", "failure.*")


def duplicate_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary-key and duplicate-row check results for the raw tables, with top keys."""
    return jobs.duplicate_gates(_cached_reader(spark, data_dir))


def primary_key_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's maximum row count per key, including null keys, and the check result."""
    return duplicate_gates(spark, data_dir).selectExpr(
        "table_name",
        "greatest(top_count, null_keys) AS max_count",
        "key_passed AS passed",
    )


def duplicate_row_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and distinct row counts of each keyed table, and whether they match."""
    return duplicate_gates(spark, data_dir).selectExpr(
        "table_name", "total_rows", "distinct_rows", "rows_passed AS passed"
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each join's row loss from unmatched keys and fan-out from duplicate keys."""
    return jobs.join_coverage(_cached_reader(spark, data_dir))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users, addresses and cities that account for at least 1% of their table's rows."""
    return jobs.heavy_keys(_cached_reader(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays of prices, session times and terminations to size lookback windows."""
    return jobs.arrival_delays(_cached_reader(spark, data_dir))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, counts and range of each price, session and insurance table column."""
    return jobs.publish_catalog(
        Warehouse.temporary(spark), _cached_reader(spark, data_dir)
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table."""
    read_table = _cached_reader(spark, data_dir)
    counts = {
        table: read_table(table).selectExpr("count(*) AS n_rows")
        for table in RAW_TABLES
    }
    return union_with_label("table_name", counts)


def distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stock price rows, treating nulls as equal."""
    return (
        read_source(spark, data_dir, "stock_price")
        .distinct()
        .selectExpr("count(*) AS n_rows")
    )


def _cached_reader(spark: SparkSession, data_dir: str) -> jobs.TableReader:
    return cache(partial(read_source, spark, data_dir))
