"""Streaming session tables. No watermark is set, so late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import hour_start
from martwright.operators.frames import union_by_name
from martwright.operators.history import build_validity_intervals
from martwright.operators.merge import key_list
from martwright.plans.sessions import models
from martwright.scratch import cached, cached_on_disk
from martwright.sinks.table import IdempotentLoad, partition_by_month
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import (
    process_available_by_key,
    deduplicate_stream,
    write_streaming_counts,
)

_HISTORY_SCHEMA = "sessionid string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def join_sessions(
    warehouse: Warehouse, channels: DataFrame, times: DataFrame
) -> DataFrame:
    """Join two streams into a deduplicated summary, regardless of which side arrives first.

    Distinct rows from both sides are stored in one append-only table partitioned by arrival month.
    Each batch reads the partitions of its repeated sessions, joins their rows, and appends pairs
    with at least one new row. A stream-stream join could not split a hot session across tasks.
    """
    combined_df = union_by_name(
        [
            channels.filter("sessionid IS NOT NULL"),
            models.filter_timestamped_events(times),
        ]
    )
    output_schema = combined_df.drop("loaded_on").schema
    # A batch spans few arrival months, so its rows are written without a shuffle.
    partitioning = partition_by_month("loaded_on")._replace(gather=False)
    state_table = warehouse.table("raw.distinct_session_rows").create(
        combined_df.schema, partitioning
    )
    summary_table = warehouse.table("analytics.distinct_sessions").create(output_schema)

    def join_batch(
        batch_df: DataFrame,
        repeated_keys_df: DataFrame,
        months: set[int],
        batch_id: str,
    ) -> None:
        existing_df = state_table.read(months)
        if months & state_table.partitions():
            existing_df = existing_df.join(
                key_list(repeated_keys_df, ["sessionid"]), "sessionid", "left_semi"
            )
        grouped = union_by_name(
            [existing_df.withColumn("stored", F.lit(True)), batch_df]
        ).groupBy(*output_schema.names)
        first_seen_aggs = F.expr("count(stored) = 0 AS new"), F.min("loaded_on").alias(
            "loaded_on"
        )
        with cached(grouped.agg(*first_seen_aggs)) as distinct_df:
            channels_df = distinct_df.filter("ts IS NULL").drop("ts")
            timestamps_df = distinct_df.filter("ts IS NOT NULL").selectExpr(
                "sessionid", "ts", "new AS new_ts"
            )
            joined_df = channels_df.join(timestamps_df, "sessionid").filter(
                "new OR new_ts"
            )
            # Write the summary first: after a failure between appends, the rows are still new on retry.
            summary_table.append(joined_df.select(*output_schema.names), batch_id)
            state_table.append(distinct_df.filter("new").drop("new"), batch_id)

    process_available_by_key(
        warehouse,
        "distinct_sessions",
        combined_df,
        "sessionid",
        partitioning,
        join_batch,
    )
    return summary_table.read()


def count_hourly(
    warehouse: Warehouse, times: DataFrame, grace_days: int = 3
) -> DataFrame:
    """Count distinct events per hour of event time, as on time or late by their earliest arrival.

    An event is on time if any of its rows is. Every row emits a ``seen`` marker, on-time rows also
    emit a ``timely`` marker, and the late count is the difference. Markers are never retracted,
    so the counts are independent of the order in which rows are read.
    """
    on_time_condition = f"datediff(loaded_on, date(ts)) <= {grace_days}"
    markers_df = models.filter_timestamped_events(times).selectExpr(
        "sessionid",
        "ts",
        f"explode(if({on_time_condition}, array('seen', 'timely'), array('seen'))) AS mark",
    )
    counts_df = (
        deduplicate_stream(markers_df)
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(
            F.expr("count_if(mark = 'timely') AS on_time_events"),
            F.expr(
                "count_if(mark = 'seen') - count_if(mark = 'timely') AS late_events"
            ),
        )
    )
    return write_streaming_counts(warehouse, "hourly_sessions", counts_df)


def keep_history(warehouse: Warehouse, times: DataFrame) -> DataFrame:
    """Maintain SCD Type 2 history of session timestamps, inserting late rows between versions.

    A session with a single row is inserted directly as the current version. For its other sessions,
    each batch rebuilds the validity intervals and overwrites only the affected month partitions.
    """
    partitioning = partition_by_month("valid_from")
    table = warehouse.table("snapshot.session_times").create(
        _HISTORY_SCHEMA, partitioning
    )

    def merge_batch(
        batch_df: DataFrame,
        repeated_keys_df: DataFrame,
        months: set[int],
        batch_id: str,
    ) -> None:
        affected_keys_df = key_list(repeated_keys_df, ["sessionid"]).withColumn(
            "touched", F.lit(True)
        )
        versions_df = union_by_name(
            [table.read(months), batch_df.withColumn("is_current", F.lit(True))]
        )
        with cached_on_disk(
            versions_df.join(affected_keys_df, "sessionid", "left")
        ) as flagged_df:
            changes_df = (
                flagged_df.filter("touched").select(*batch_df.columns).distinct()
            )
            unaffected_df = flagged_df.filter("touched IS NULL").drop("touched")
            rebuilt_df = build_validity_intervals(changes_df, ["sessionid"])
            IdempotentLoad(table, batch_id).overwrite(
                union_by_name([unaffected_df, rebuilt_df]), months
            )

    events_df = models.filter_timestamped_events(times).selectExpr(
        "sessionid", "ts AS valid_from"
    )
    process_available_by_key(
        warehouse, "session_times", events_df, "sessionid", partitioning, merge_batch
    )
    return table.read()
