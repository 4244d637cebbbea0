"""Incrementally update churn counts from a stream of terminations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.plans.churn import staging
from martwright.plans.churn.staging import Staged
from martwright.scratch import materialize
from martwright.sinks.warehouse import Warehouse
from martwright.streaming.runner import deduplicate_stream, write_streaming_counts


def count_churn(
    warehouse: Warehouse, terminations: DataFrame, staged: Staged
) -> DataFrame:
    """Count the distinct terminations of known customers by month and state.

    A customer with multiple addresses is counted in the state that sorts first. Customers and
    addresses are static, so the lookup is materialized once rather than in every micro-batch.
    """
    min_state = F.min("state").alias("state")
    address_states_df = materialize(
        staged.addresses.groupBy("address_id").agg(min_state)
    )
    joined_df = staged.customers.join(address_states_df, "address_id", "left")
    customer_states_df = joined_df.groupBy("individual_id").agg(min_state)
    events_df = deduplicate_stream(staging.termination(terminations).dropna())
    counts_df = (
        events_df.join(materialize(customer_states_df), "individual_id")
        .groupBy(month_start("churn_date").alias("month"), "state")
        .agg(F.count("*").alias("churn_count"))
    )
    return write_streaming_counts(warehouse, "churn_counts", counts_df)
