"""Data quality expectations for the raw tables, and the audit jobs that validate them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import keys
from martwright.operators.checks import AcceptedValues, NotNull, Unique, within_range
from martwright.operators.frames import union_by_name, union_with_label
from martwright.operators.profile import profile_columns
from martwright.sinks.audits import run_checks
from martwright.sinks.warehouse import Warehouse

# Returns a raw table by name.
TableReader = Callable[[str], DataFrame]

PRIMARY_KEYS = {
    "user_session_channel": "sessionid",
    "session_timestamp": "sessionid",
    "address_staging": "address_id",
    "customer_staging": "individual_id",
    "demographic_staging": "individual_id",
    "autoinsurance_churn_staging": "individual_id",
}
KEY_CHECKS = [
    check_cls(table, key)
    for table, key in PRIMARY_KEYS.items()
    for check_cls in (NotNull, Unique)
]

CATALOG_TABLES = ("stock_price", "termination_staging", *PRIMARY_KEYS)

VALUE_CHECKS = [
    AcceptedValues("autoinsurance_churn_staging", "churn", (0, 1)),
    AcceptedValues("demographic_staging", "has_children", (0, 1)),
    AcceptedValues("demographic_staging", "home_owner", (0, 1)),
    AcceptedValues("demographic_staging", "college_degree", (0, 1)),
    AcceptedValues("demographic_staging", "good_credit", (0, 1)),
    within_range("customer_staging", "age_in_years", 0, 100),
]

# Joins used by the models, as (left table, right table, join key).
JOINS = [
    ("user_session_channel", "session_timestamp", "sessionid"),
    ("session_timestamp", "user_session_channel", "sessionid"),
    ("customer_staging", "address_staging", "address_id"),
    ("customer_staging", "demographic_staging", "individual_id"),
    ("termination_staging", "customer_staging", "individual_id"),
    ("termination_staging", "autoinsurance_churn_staging", "individual_id"),
]

# Join and grouping columns used by the models that may contain hot keys.
SKEW_PRONE_COLUMNS = {
    "user_session_channel": "userid",
    "customer_staging": "address_id",
    "address_staging": "city",
}

# The (event time, ingestion time) columns of each table that arrives incrementally.
EVENT_AND_ARRIVAL_COLUMNS = {
    "stock_price": ("date", "fetched_at"),
    "session_timestamp": ("ts", "loaded_on"),
    "termination_staging": ("acct_suspd_date", "loaded_on"),
}


def check_keys(warehouse: Warehouse, read_table: TableReader) -> DataFrame:
    """Check that every primary key is non-null and unique, and store the failures."""
    return run_checks(
        warehouse,
        "keys",
        {table: read_table(table) for table in PRIMARY_KEYS},
        KEY_CHECKS,
    )


def audit_repeated_keys(warehouse: Warehouse, read_table: TableReader) -> DataFrame:
    """Publish all duplicate keys. Rows that differ only in ``loaded_on`` count as exact duplicates."""
    duplicates_by_table = {
        table: keys.repeated_keys(read_table(table), key, ignore=["loaded_on"])
        for table, key in PRIMARY_KEYS.items()
    }
    return warehouse.publish(
        "audit.repeated_keys", union_with_label("table_name", duplicates_by_table)
    )


def audit_values(warehouse: Warehouse, read_table: TableReader) -> DataFrame:
    """Publish every value outside its accepted list or range, with its row count."""
    failures_df = union_by_name(
        check.failures(read_table(check.model)).select(*check.labels(), "*")
        for check in VALUE_CHECKS
    )
    report_df = failures_df.drop("check_name").withColumnRenamed("model", "table_name")
    return warehouse.publish("audit.unaccepted_values", report_df)


def publish_catalog(
    warehouse: Warehouse,
    read_table: TableReader,
    tables: Sequence[str] = CATALOG_TABLES,
) -> DataFrame:
    """Overwrite the catalog with the type, counts and value range of each column in ``tables``."""
    profiles = {table: profile_columns(read_table(table)) for table in tables}
    return warehouse.publish("audit.catalog", union_with_label("table_name", profiles))


def duplicate_gates(read_table: TableReader) -> DataFrame:
    """Report whether each keyed table would pass the duplicate checks of an audited publish."""
    profiles = {
        table: keys.profile_duplicates(read_table(table), key)
        for table, key in PRIMARY_KEYS.items()
    }
    return union_with_label("table_name", profiles)


def join_coverage(read_table: TableReader) -> DataFrame:
    """Report how many rows each join used by the models drops or fans out."""
    return union_by_name(
        keys.profile_join(read_table(left), read_table(right), key).selectExpr(
            f"'{left}' AS left_table", f"'{right}' AS right_table", "*"
        )
        for left, right, key in JOINS
    )


def heavy_keys(read_table: TableReader, min_share: float = 0.01) -> DataFrame:
    """Find values that account for at least ``min_share`` of each skew-prone column's non-null rows."""
    heavy_hitters = {
        table: keys.find_heavy_hitters(read_table(table), key, min_share)
        for table, key in SKEW_PRONE_COLUMNS.items()
    }
    return union_with_label("table_name", heavy_hitters)


def arrival_delays(read_table: TableReader) -> DataFrame:
    """Return row counts by arrival delay in days, with the cumulative share of rows arrived.

    That share is what an incremental load would capture with a lookback window of that many days.
    """
    delays_by_table = {
        table: read_table(table).selectExpr(
            f"datediff(date({arrival_col}), date({event_col})) AS delay_days"
        )
        for table, (event_col, arrival_col) in EVENT_AND_ARRIVAL_COLUMNS.items()
    }
    grouped = (
        union_with_label("table_name", delays_by_table)
        .dropna()
        .groupBy("table_name", "delay_days")
    )
    return grouped.agg(F.count("*").alias("n_rows")).selectExpr(
        "*",
        """sum(n_rows) OVER (PARTITION BY table_name ORDER BY delay_days)
           / sum(n_rows) OVER (PARTITION BY table_name) AS share_arrived""",
    )
