"""Queries that run the session jobs and analyses on raw tables, using a temporary warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.column_rules import violation
from martwright.operators.frames import union_by_name, union_with_label
from martwright.plans.sessions import analysis, jobs, models
from martwright.plans.sessions.models import read_sessions
from martwright.sinks.audits import CheckError
from martwright.sinks.loads import incremental_load, take_snapshot
from martwright.sinks.table import partition_by_month
from martwright.sinks.warehouse import Warehouse
from martwright.sources.schemas import FEEDS
from martwright.sources.tables import (
    filter_loaded_before,
    filter_loaded_between,
    read_source,
)

# Monthly run dates replayed by the snapshot queries, and the simulated source's retention period.
RUNS = [date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1), date(2025, 5, 1)]
RETENTION = timedelta(days=35)


def session_channel_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel rows with a non-null session ID."""
    return models.clean_channels(_read_channels(spark, data_dir))


def session_timestamp_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamp rows with a non-null session ID."""
    return models.clean_times(_read_timestamps(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session summary as a lazy query, without materializing it."""
    return models.session_summary(*read_sessions(spark, data_dir))


def joined_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session summary, including rows with a null timestamp."""
    return models.session_summary(*read_sessions(spark, data_dir), require_ts=False)


def all_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each session's channel rows to its timestamps."""
    timestamps = session_timestamp_clean(spark, data_dir)
    return session_channel_clean(spark, data_dir).join(timestamps, "sessionid", "left")


def rows_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per channel, without normalizing channel names."""
    return (
        _read_channels(spark, data_dir)
        .groupBy("channel")
        .agg(F.count("*").alias("n_rows"))
    )


def busiest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most channel rows, breaking ties by lowest user ID."""
    counts = (
        _read_channels(spark, data_dir)
        .groupBy("userid")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.orderBy(F.desc("n_rows"), "userid").limit(1)


def session_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the session summary, run its data quality checks and return it."""
    return jobs.build_summary(
        Warehouse.temporary(spark), *read_sessions(spark, data_dir)
    )


def audited_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the summary of unambiguous sessions for duplicates, then publish and return it."""
    warehouse = Warehouse.temporary(spark)
    jobs.publish_summary(
        warehouse, models.get_unambiguous_summary(*read_sessions(spark, data_dir))
    )
    return warehouse.read(jobs.SUMMARY_TABLE)


def session_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the screened summary, then the raw one, and return both audit results."""
    warehouse = Warehouse.temporary(spark)
    summaries = {
        "screened": models.get_unambiguous_summary(*read_sessions(spark, data_dir)),
        "raw": joined_sessions(spark, data_dir),
    }
    results = {
        name: _try_publish(warehouse, summary) for name, summary in summaries.items()
    }
    return union_with_label("attempt", results)


def session_summary_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's SCD Type 2 history after four runs, the last with no load cutoff."""
    warehouse = Warehouse.temporary(spark)
    sources = read_sessions(spark, data_dir)
    for run_date, cutoff in zip(RUNS, [*RUNS[:-1], None]):
        loaded_sources = (filter_loaded_before(source, cutoff) for source in sources)
        history = jobs.snapshot_summary(warehouse, *loaded_sources, run_at=run_date)
    return history.select(
        "sessionid", "userid", "channel", "ts", "valid_from", "valid_to"
    )


def snapshot_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of session timestamps from a source with 35-day retention."""
    history = Warehouse.temporary(spark).table("snapshot.session_timestamp")
    events = models.filter_timestamped_events(_read_timestamps(spark, data_dir))
    for run_date in RUNS:
        retained_events = filter_loaded_between(events, run_date - RETENTION, run_date)
        source = retained_events.groupBy("sessionid").agg(F.max("ts").alias("ts"))
        take_snapshot(history, source, ["sessionid"], "ts", deleted_at=run_date)
    return history.read().select("sessionid", "version", "ts", "valid_from", "valid_to")


def session_times_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load session timestamps incrementally, using ``loaded_on`` as the cursor column."""
    timestamps = _read_timestamps(spark, data_dir)
    table = Warehouse.temporary(spark).table("raw.session_timestamp")
    table.create(timestamps.schema, partition_by_month("loaded_on"))
    for cutoff in (RUNS[0], None):
        incremental_load(table, filter_loaded_before(timestamps, cutoff), "loaded_on")
    return table.read()


def judged_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid channel rows and return all rows, each with any column rule it violates.

    A null channel stays null: the default applies only when the input omits the column.
    """
    schema = FEEDS["user_session_channel"]
    validated = _read_channels(spark, data_dir).select(
        *schema.names, violation(schema).alias("violation")
    )
    table = Warehouse.temporary(spark).table("raw.user_session_channel").create(schema)
    table.append(validated.filter("violation IS NULL").drop("violation"))
    return union_by_name([table.read(), validated.filter("violation IS NOT NULL")])


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users and sessions per week, by channel and overall."""
    return analysis.weekly_active_users(*read_sessions(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new users that is active in each later week."""
    return analysis.compute_cohort_retention(*read_sessions(spark, data_dir))


def rolling_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 30-day active users."""
    return analysis.estimate_rolling_active_users(*read_sessions(spark, data_dir))


def user_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-touch, last-touch and most frequent channel."""
    return analysis.compute_channel_attribution(
        models.get_first_sessions(*read_sessions(spark, data_dir))
    )


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate channel transitions between each user's consecutive sessions."""
    return analysis.channel_transitions(
        models.get_first_sessions(*read_sessions(spark, data_dir))
    )


def _read_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "user_session_channel")


def _read_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "session_timestamp")


def _try_publish(warehouse: Warehouse, summary: DataFrame) -> DataFrame:
    """Try to publish; return one row with the duplicate profile, status and table row count."""
    try:
        profile, published = jobs.publish_summary(warehouse, summary), True
    except CheckError as error:
        profile, published = error.findings[0], False
    return warehouse.read(jobs.SUMMARY_TABLE).agg(
        F.lit(profile.total_rows).cast("bigint").alias("total_rows"),
        F.lit(profile.distinct_rows).cast("bigint").alias("distinct_rows"),
        F.lit(profile.top_key).cast("string").alias("top_sessionid"),
        F.lit(profile.top_count).cast("bigint").alias("top_count"),
        F.lit(published).alias("published"),
        F.count("*").alias("table_rows"),
    )
