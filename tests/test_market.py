"""Test indicators on series with known results, and the idempotency of the market jobs."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from martwright.plans.market import analysis, indicators, jobs, queries
from martwright.plans.market.bars import current_bars, filter_fetched_before, read_bars
from martwright.sinks.audits import CheckError
from martwright.sources.schemas import RAW_TABLES
from martwright.sources.tables import read_source
from tests.comparing import assert_rows, collect_sorted_rows
from tests.series import create_daily_bars

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


def column(df, name):
    return [value for (value,) in df.orderBy("symbol", "date").select(name).collect()]


def test_indicators_match_known_values(spark):
    result_df = indicators.compute_indicators(
        create_daily_bars(spark, A=[10, 11, 10.5, 12])
    )
    assert column(result_df, "ma_5") == [10, 10.5, 10.5, 10.875]
    assert column(result_df, "trend") == ["sideways"] * 4
    assert column(result_df, "rsi") == pytest.approx([100, 100, 200 / 3, 250 / 3])
    assert column(result_df, "daily_price_return") == pytest.approx(
        [None, 0.1, -1 / 22, 1 / 7]
    )


def test_simple_rsi_variants_differ_without_losses(spark):
    bars_df = create_daily_bars(spark, FLAT=[5] * 20, RISING=range(20))
    assert set(column(indicators.with_rsi(bars_df), "rsi")) == {100}
    rsi_after_warmup = column(indicators.with_rsi_after_warmup(bars_df), "rsi_14d")
    assert rsi_after_warmup == [None] * 14 + [0] * 6 + [None] * 14 + [50] * 6


def test_late_starting_symbol_skips_rsi_warmup(spark):
    late_start_df = create_daily_bars(spark, start=date(2025, 1, 31), LATE=[1, 2])
    bars_df = create_daily_bars(spark, EARLY=[1]).union(late_start_df)
    assert column(indicators.with_rsi_after_warmup(bars_df), "rsi_14d")[:2] == [None, 0]


def test_trading_halt_nulls_trend_and_zero_close_nulls_return(spark):
    result_df = indicators.compute_indicators(
        create_daily_bars(spark, A=[0, 5, *[None] * 5])
    )
    assert column(result_df, "daily_price_return") == [None] * 7
    assert column(result_df, "ma_20")[-2:] == [2.5, None]
    assert column(result_df, "trend")[-2:] == ["uptrend", None]


@pytest.mark.parametrize("count", [2, 14])
def test_wilder_smoothing_matches_recurrence_on_long_series(spark, count):
    rng = random.Random(count)
    closes = [rng.uniform(1, 500) for _ in range(9000)]
    losses = [max(prev_close - close, 0) for prev_close, close in pairwise(closes)]
    expected = [sum(losses[:count]) / count]
    for loss in losses[count:]:
        expected.append(((count - 1) * expected[-1] + loss) / count)
    smoothed_df = indicators.with_smoothed_rsi(
        create_daily_bars(spark, A=closes), count
    )
    avg_losses = column(smoothed_df, "avg_loss")
    assert avg_losses[:count] == [None] * count
    assert avg_losses[count:] == pytest.approx(expected, rel=1e-10)


def compute_adjusted_closes(spark, closes, *notices) -> list[float]:
    """Return split-adjusted closes starting on January 1, given ``(day, ratio)`` split notices."""
    rows = [
        (n, "A", date(2025, 1, day), ratio) for n, (day, ratio) in enumerate(notices)
    ]
    notices_df = spark.createDataFrame(rows, RAW_TABLES["split_notices"])
    result_df = analysis.adjust_for_splits(
        create_daily_bars(spark, A=closes), notices_df
    )
    return column(result_df, "adjusted_close")


def test_earlier_closes_are_adjusted_for_splits(spark):
    closes = [100, 102, 0, 51, 50, 52, 510, 500]
    adjusted = compute_adjusted_closes(
        spark, closes, (3, 3.0), (3, 2.0), (7, 0.1), (20, 2.0)
    )
    assert adjusted == pytest.approx([500, 510, 510, 500, 520, 510, 500])


@pytest.mark.parametrize(
    ("closes", "notices"),
    [
        ([100, 13.3, 13.3, 0.92], []),
        ([100, 47, 104], [(2, 2.0)]),
        ([100, 50, 50], [(2, 2.0), (2, None)]),
        ([100, 99, 98], [(2, 1.1)]),
    ],
    ids=["crashes", "bad tick", "withdrawn", "never happened"],
)
def test_closes_are_unchanged_without_confirmed_split(spark, closes, notices):
    assert compute_adjusted_closes(spark, closes, *notices) == closes


def test_indicator_job_publishes_derived_tables(spark, warehouse):
    jobs.build_indicators(warehouse, create_daily_bars(spark, A=[1, *[None] * 5]))
    assert warehouse.read("analytics.stock_trend").count() == 5
    assert warehouse.read("analytics.stock_rsi").count() == 6


def test_indicator_job_fails_on_duplicate_key(spark, warehouse):
    bars_df = create_daily_bars(spark, A=[1])
    with pytest.raises(CheckError, match="unique_symbol_date_key"):
        jobs.build_indicators(warehouse, bars_df.union(bars_df))
    assert (
        "A_2025-01-01"
        in warehouse.read("audit.stock_indicators_failures").first().failure
    )


def test_quote_load_preserves_other_symbols_and_audits_malformed_payloads(
    spark, warehouse, odd_dir
):
    payloads_df = read_source(spark, odd_dir, "quote_payloads")
    all_rows = collect_sorted_rows(jobs.load_recent_quotes(warehouse, payloads_df))
    assert_rows(
        jobs.load_recent_quotes(warehouse, payloads_df.filter("symbol = 'UP'")),
        all_rows,
    )
    assert_rows(warehouse.read("audit.broken_payloads"), [(1, "UP")])


def test_idempotency_check_fails_when_row_counts_change(spark):
    with pytest.raises(CheckError):
        jobs.verify_idempotent_load(
            create_daily_bars(spark, A=[1]), lambda: create_daily_bars(spark, A=[1, 2])
        )


def test_price_load_deletes_requested_symbol_without_bars(spark, warehouse, odd_dir):
    raw_prices_df = read_source(spark, odd_dir, "stock_price")
    jobs.load_prices(warehouse, raw_prices_df, ["UP", "DELISTED", "UNKNOWN"], MARCH)
    stored_df = jobs.load_prices(warehouse, raw_prices_df, ["DELISTED"], APRIL, days=30)
    assert_rows(
        stored_df.groupBy("symbol").agg({"date": "max"}), [("UP", MARCH - timedelta(1))]
    )


def test_snapshot_is_idempotent(spark, warehouse, odd_dir):
    raw_prices_df = read_source(spark, odd_dir, "stock_price")
    jobs.snapshot_indicators(warehouse, raw_prices_df, MARCH)
    history = collect_sorted_rows(
        jobs.snapshot_indicators(warehouse, raw_prices_df, APRIL)
    )
    assert_rows(jobs.snapshot_indicators(warehouse, raw_prices_df, APRIL), history)


def test_restatement_matches_full_rebuild_and_is_idempotent(spark, warehouse, odd_dir):
    raw_prices_df = read_source(spark, odd_dir, "stock_price")
    jobs.build_moving_averages(
        warehouse, current_bars(filter_fetched_before(raw_prices_df, MARCH))
    )
    jobs.restate_moving_averages(warehouse, raw_prices_df, MARCH)
    replayed_df = jobs.restate_moving_averages(warehouse, raw_prices_df, MARCH)
    rebuilt_df = jobs.build_moving_averages(warehouse, read_bars(spark, odd_dir))
    assert_rows(
        replayed_df, [(*row, "kept") for row in collect_sorted_rows(rebuilt_df)]
    )


def test_dated_indicators_are_sorted_across_files(
    spark, warehouse, odd_dir, many_partitions
):
    files = sorted(
        jobs.build_dated_indicators(warehouse, read_bars(spark, odd_dir)).inputFiles()
    )
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (row["date"], row["symbol"]))
