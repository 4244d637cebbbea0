"""User activity metrics. Sessions may be heavily skewed to one user, such as a guest account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import seconds_between, week_start
from martwright.operators.ordering import with_lag
from martwright.plans.sessions.models import clean_channels, filter_timestamped_events

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def weekly_active_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Compute exact distinct user and session counts per week, by channel and overall."""
    activity = _get_activity_by_period(
        channels, timestamps, week_start("ts").alias("week_start")
    )
    return (
        activity.groupingSets(
            [["week_start", "channel"], ["week_start"]], "week_start", "channel"
        )
        .agg(
            F.when(F.grouping("channel") == 1, "all")
            .otherwise("channel")
            .alias("scope"),
            F.count_distinct("userid").alias("active_users"),
            F.count_distinct("sessionid").alias("sessions"),
        )
        .select("week_start", "scope", "channel", "active_users", "sessions")
    )


def compute_cohort_retention(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week.

    Map-side aggregation reduces each user to a small set of distinct weeks, which limits skew.
    """
    activity = _get_activity_by_period(
        channels, timestamps, week_start("ts").alias("week")
    )
    user_weeks = activity.groupBy("userid").agg(F.collect_set("week").alias("weeks"))
    cohort_activity = (
        user_weeks.selectExpr(
            "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_users", cohort_size).withColumn(
        "retention", F.expr("active_users / cohort_users")
    )


def estimate_rolling_active_users(
    channels: DataFrame, timestamps: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over trailing windows ending on each day with activity.

    Builds one HyperLogLog sketch per day and merges the sketches for each window, so each row is
    aggregated only once, regardless of how many windows include it.
    """
    daily_sketches = (
        _get_activity_by_period(channels, timestamps, F.expr("date(ts) AS day"))
        .groupBy("day")
        .agg(
            F.sum("n_times").alias("joined_rows"),
            F.hll_sketch_agg("userid", _HLL_PRECISION).alias("users"),
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE age < {n})) AS users_{n}d"
        )
        for n in window_days
    ]
    return (
        exploded.groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.expr("max(joined_rows) FILTER (WHERE age = 0) AS joined_rows"), *estimates
        )
        .filter("joined_rows IS NOT NULL")
    )


def compute_channel_attribution(sessions: DataFrame) -> DataFrame:
    """Find each user's first, last and most used channel, aggregating to avoid a per-user sort."""
    session = F.struct("ts", "sessionid", "channel")
    by_channel = sessions.groupBy("userid", "channel").agg(
        F.count("*").alias("uses"),
        F.min(session).alias("first"),
        F.max(session).alias("last"),
    )
    by_user = by_channel.groupBy("userid").agg(
        F.sum("uses").alias("sessions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.expr("min(struct(-uses, channel)) FILTER (WHERE channel IS NOT NULL) AS top"),
    )
    return by_user.selectExpr(
        "userid",
        "sessions",
        "first.ts AS first_ts",
        "first.channel AS first_channel",
        "last.ts AS last_ts",
        "last.channel AS last_channel",
        "top.channel AS top_channel",
    )


def channel_transitions(sessions: DataFrame) -> DataFrame:
    """Count channel transitions between users' consecutive sessions, with the mean time gap."""
    lagged = with_lag(
        sessions, ["userid"], ["ts", "sessionid"], F.struct("ts", "channel"), "previous"
    )
    transitions = lagged.filter("previous IS NOT NULL").select(
        F.col("previous.channel").alias("from_channel"),
        F.col("channel").alias("to_channel"),
        "userid",
        seconds_between(F.col("previous.ts"), F.col("ts")).alias("gap"),
    )
    return transitions.groupBy("from_channel", "to_channel").agg(
        F.count("*").alias("transitions"),
        F.count_distinct("userid").alias("users"),
        F.expr("double(sum(gap)) / count(*) AS mean_gap_seconds"),
    )


def _get_activity_by_period(
    channels: DataFrame, timestamps: DataFrame, period: Column
) -> DataFrame:
    """Join each channel row to its session's active periods, with the event count as ``n_times``.

    Timestamps are pre-aggregated by period to limit fan-out from duplicate join keys on both sides.
    """
    session_periods = (
        filter_timestamped_events(timestamps)
        .groupBy("sessionid", period)
        .agg(F.count("*").alias("n_times"))
    )
    return clean_channels(channels).join(session_periods, "sessionid")
