"""Jobs that publish the session summary and maintain its SCD Type 2 history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Row

from martwright.operators.checks import NotNull, Unique
from martwright.plans.sessions import models
from martwright.sinks.audits import audit_and_publish, run_checks
from martwright.sinks.loads import take_snapshot
from martwright.sinks.warehouse import Warehouse

SUMMARY_TABLE = "analytics.session_summary"
SUMMARY_CHECKS = [
    Unique("session_summary", "sessionid"),
    NotNull("session_summary", "sessionid"),
]


def build_summary(
    warehouse: Warehouse, channels: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Replace the summary table, then check its key. Failures are reported without a rollback."""
    summary = warehouse.publish(
        SUMMARY_TABLE, models.session_summary(channels, timestamps)
    )
    run_checks(
        warehouse, "session_summary", {"session_summary": summary}, SUMMARY_CHECKS
    )
    return summary


def publish_summary(warehouse: Warehouse, summary: DataFrame) -> Row:
    """Replace the summary table, or raise if ``summary`` has duplicate session IDs or rows."""
    return audit_and_publish(
        warehouse.table(SUMMARY_TABLE), summary, primary_key="sessionid"
    )


def snapshot_summary(
    warehouse: Warehouse,
    channels: DataFrame,
    timestamps: DataFrame,
    run_at: date | datetime,
) -> DataFrame:
    """Snapshot each session's latest state, closing hard-deleted sessions at ``run_at``."""
    history = warehouse.table("snapshot.session_summary")
    source = models.get_latest_sessions(channels, timestamps)
    return take_snapshot(history, source, ["sessionid"], "ts", deleted_at=run_at).read()
