"""Session models that join each session's user and channel to its timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.ordering import top_n_per_key
from martwright.sources.tables import read_source

SUMMARY_COLUMNS = ["userid", "sessionid", "channel", "ts"]


def read_sessions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw channel and timestamp tables from ``data_dir``."""
    channels = read_source(spark, data_dir, "user_session_channel")
    return channels, read_source(spark, data_dir, "session_timestamp")


def clean_channels(channels: DataFrame) -> DataFrame:
    """Return channel rows with a non-null session ID."""
    return channels.filter("sessionid IS NOT NULL").select(
        "userid", "sessionid", "channel"
    )


def clean_times(timestamps: DataFrame) -> DataFrame:
    """Return timestamp rows with a non-null session ID."""
    return timestamps.filter("sessionid IS NOT NULL").select("sessionid", "ts")


def filter_timestamped_events(timestamps: DataFrame) -> DataFrame:
    """Return rows with a non-null session ID and timestamp, keeping all columns."""
    return timestamps.filter("sessionid IS NOT NULL AND ts IS NOT NULL")


def session_summary(
    channels: DataFrame, timestamps: DataFrame, require_ts: bool = True
) -> DataFrame:
    """Inner join channels to timestamps on session ID. Duplicate join keys fan out."""
    joined = (
        clean_channels(channels)
        .join(clean_times(timestamps), "sessionid")
        .select(*SUMMARY_COLUMNS)
    )
    return joined.filter("ts IS NOT NULL") if require_ts else joined


def get_unambiguous_summary(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return summary rows whose session ID occurs exactly once, keeping null timestamps."""
    unique_dfs = [
        _filter_single_row_sessions(df)
        for df in (clean_channels(channels), clean_times(timestamps))
    ]
    return session_summary(*unique_dfs, require_ts=False)


def get_latest_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return one row per session with its most recently loaded channel row and timestamp."""
    latest_timestamps = top_n_per_key(
        filter_timestamped_events(timestamps),
        ["sessionid"],
        [F.desc("loaded_on"), F.desc("ts")],
    )
    return session_summary(
        _deduplicate_channels(channels, F.desc("loaded_on")), latest_timestamps
    )


def get_first_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return one row per session with its first-loaded channel row and earliest timestamp."""
    earliest_timestamps = (
        filter_timestamped_events(timestamps)
        .groupBy("sessionid")
        .agg(F.min("ts").alias("ts"))
    )
    return session_summary(
        _deduplicate_channels(channels, F.asc("loaded_on")), earliest_timestamps
    )


def _deduplicate_channels(channels: DataFrame, load_order: Column) -> DataFrame:
    order_by = [load_order, F.asc_nulls_last("userid"), F.asc_nulls_last("channel")]
    return top_n_per_key(
        channels.filter("sessionid IS NOT NULL"), ["sessionid"], order_by
    )


def _filter_single_row_sessions(df: DataFrame) -> DataFrame:
    agg_exprs = [
        F.first(name).alias(name) for name in df.columns if name != "sessionid"
    ]
    return (
        df.groupBy("sessionid")
        .agg(F.count("*").alias("n_rows"), *agg_exprs)
        .filter("n_rows = 1")
    )
