"""Data quality checks and write-audit-publish for stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from martwright.operators.checks import Check, count_failures, find_failures
from martwright.operators.keys import profile_duplicates
from martwright.reporting import log, log_summary
from martwright.sinks.table import Table
from martwright.sinks.warehouse import Warehouse


class CheckError(RuntimeError):
    """Raised when a required data quality check fails. ``findings`` has the details."""

    def __init__(self, message: str, findings: Sequence[Row]):
        super().__init__(f"{message}: {[finding.asDict() for finding in findings]}")
        self.findings = list(findings)


def run_checks(
    warehouse: Warehouse,
    suite: str,
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    must_pass: bool = False,
) -> DataFrame:
    """Run every check, replace ``audit.<suite>_failures``, and log and return the failure counts.

    With ``must_pass``, any failure raises :class:`CheckError` once all checks have run.
    """
    failures = warehouse.publish(
        f"audit.{suite}_failures", find_failures(models, checks)
    )
    counts = count_failures(failures, checks)
    failed_checks = [
        result
        for result in log_summary(f"{suite} checks", counts)
        if result.should_error
    ]
    if must_pass and failed_checks:
        raise CheckError(f"{suite} failed its checks", failed_checks)
    if failed_checks:
        log.warning(
            "Failed checks: %d; see audit.%s_failures", len(failed_checks), suite
        )
    return counts


def audit_and_publish(
    table: Table, df: DataFrame, primary_key: str | None = None
) -> Row:
    """Stage ``df`` and replace the table with it only if it has no duplicate rows or primary keys.

    Returns the :func:`profile_duplicates` result for the staged data. A failed audit raises
    :class:`CheckError` with that profile and leaves the table unchanged, or empty if it is new.
    """
    profiles: list[Row] = []

    def check_no_duplicates(staged: DataFrame) -> None:
        profiles.extend(
            log_summary("staged rows", profile_duplicates(staged, primary_key))
        )
        if not (profiles[0].key_passed and profiles[0].rows_passed):
            raise CheckError("The staged rows hold duplicates", profiles)

    table.create(df.schema.toNullable()).replace(df, audit=check_no_duplicates)
    return profiles[0]
