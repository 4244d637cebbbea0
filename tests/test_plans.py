"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from martwright.catalog import QUERIES
from martwright.operators.checks import find_failures
from martwright.operators.column_rules import enforce_schema
from martwright.plans.churn import marts
from martwright.plans.churn.staging import Staged
from martwright.plans.market.jobs import DELIVERY_CHECKS
from martwright.sources.landing import read_file_lines
from martwright.sources.schemas import FEEDS


@pytest.fixture(autouse=True)
def large_tables(configure):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_executed_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "stock_indicators",
        "rsi_smoothed",
        "trend_runs",
        "forecast_backtest",
        "forecast_trend",
    ],
)
def test_series_queries_shuffle_once_for_deduplication_and_once_for_windows(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("Exchange") == 2
    assert not re.search("Join|Python|Arrow", physical_plan)
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,date:date,close:double>"
        in physical_plan
    )


def test_lookback_filter_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,2024-10-03", plan("quote_history")
    )


def test_churn_breakdowns_share_one_scan_per_table(plan):
    physical_plan = plan("churn_metrics")
    assert physical_plan.count("FileScan") == 5
    assert not re.search(
        "Broadcast|social_security_number|street_address", physical_plan
    )


@pytest.mark.parametrize("name", ["churn_metrics", "churn_by_state", "churn_by_age"])
def test_customers_are_preaggregated_before_address_join(plan, name):
    join_subplan = plan(name).partition("SortMergeJoin [address_id")[2]
    assert re.search(r"HashAggregate\(keys=\[address_id.*partial_sum", join_subplan)


def test_header_detection_does_not_shuffle(spark, tmp_path):
    (tmp_path / "feed=termination").mkdir()
    (tmp_path / "feed=termination" / "a.csv").write_text("id,day")
    lines_df = read_file_lines(spark, tmp_path, "termination")
    assert not re.search("Exchange|Sort|Window", get_executed_plan(lines_df))


def test_stock_analytics_does_not_rescan_raw_prices(plan):
    assert "stock_price" not in plan("stock_analytics")


def test_row_level_checks_share_one_scan_per_table(spark, sample_dir):
    models = {"stock_table": QUERIES["keyed_deliveries"](spark, sample_dir)}
    scans = re.findall(
        "ReadSchema: (.*)", get_executed_plan(find_failures(models, DELIVERY_CHECKS))
    )
    assert len(scans) == 2 and "struct<symbol:string,date:date>" in scans


def test_rows_are_partially_deduplicated_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("user_channel_attribution"))


def test_csv_line_is_split_once_for_all_fields(plan):
    assert plan("stg_turning_movement").count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name", ["vector_top_k", "churn_nearest_intersection", "stock_analytics"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(name))


@pytest.mark.parametrize("key", ["individual_id", "address_id"])
def test_fact_churn_splits_skewed_join_key_across_tasks(spark, configure, key):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )

    def generate_feed(feed):
        df = spark.range(0, 60_000, 1, 8).selectExpr(
            "id AS individual_id", "id AS address_id"
        )
        if feed == "customer":
            df = df.withColumn("days_tenure", F.xxhash64(key))
            df = df.withColumn(key, F.expr(f"if({key} % 3 = 0, 0, {key})"))
        return enforce_schema(
            df.select(*set(df.columns) & set(FEEDS[feed].names)), FEEDS[feed]
        )

    fact_df = marts.fact_churn(Staged(generate_feed))
    assert len(fact_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(fact_df)
