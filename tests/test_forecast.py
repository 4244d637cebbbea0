"""Test the forecasting models on series with known results and on held-out closing prices."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.plans.forecast import automatic, drift, jobs, pooled, queries, series
from martwright.plans.market.expected_sql import BARS_CTE
from martwright.sinks.warehouse import Warehouse
from martwright.sources.tables import read_source
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.series import create_daily_bars


def create_observations(spark, **closes):
    return series.to_observations(create_daily_bars(spark, **closes))


def test_drift_forecast_matches_manual_calculation(spark):
    (row,) = drift.predict(
        drift.fit(create_observations(spark, A=[10, 11, 10.5, 12])), periods=1
    ).collect()
    assert row.ts == date(2025, 1, 5)
    assert row[2:] == pytest.approx((12.6667, 10.3111, 15.0223), abs=1e-4)


def test_untrainable_series_are_skipped_or_abort_job(spark):
    observations_df = create_observations(
        spark, OK=[1, None, 2, 3], SHORT=[1, 2], TWICE=[1, 2, 3]
    )
    observations_df = observations_df.union(create_observations(spark, TWICE=[4]))
    assert_rows(
        drift.fit(observations_df).select("series", "status"),
        [("OK", "fitted"), ("SHORT", "skipped"), ("TWICE", "skipped")],
    )
    with pytest.raises(PySparkException, match="Cannot train"):
        drift.fit(observations_df, on_error="abort").collect()


def test_predict_requires_only_persisted_model(spark, warehouse):
    jobs.build_market_forecast(warehouse, create_daily_bars(spark, FLAT=[0.1] * 12))
    assert warehouse.read("audit.forecast_metrics").count() == 5
    reopened = Warehouse(spark.newSession(), warehouse.folder.path)
    assert collect_sorted_rows(jobs.predict(reopened, periods=1)) == [
        ("FLAT", date(2025, 1, 13), 0.1, 0.1, 0.1)
    ]


def test_watchlist_publishes_only_its_symbols_and_preserves_other_prices(
    spark, warehouse, odd_dir
):
    raw_prices_df = read_source(spark, odd_dir, "stock_price")
    as_of = date(2025, 4, 1)
    jobs.forecast_watchlist(warehouse, raw_prices_df, ["FLAT"], as_of)
    first_run, second_run = (
        collect_sorted_rows(
            jobs.forecast_watchlist(
                warehouse, raw_prices_df, ['"UP"', "UNKNOWN"], as_of
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run and {symbol for symbol, *_ in first_run} == {"UP"}
    stored_symbols_df = warehouse.read("raw.stock_price").select("symbol").distinct()
    assert collect_sorted_rows(stored_symbols_df) == [("FLAT",), ("UP",)]


def test_auto_model_selects_trend_and_seasonality_only_when_present(spark):
    days = np.arange(207)
    random_walk = 100 + np.random.default_rng(1).normal(0, 0.1, len(days)).cumsum()
    seasonality = 5.0 * (days % 7 == 2)
    actuals = {
        "noise": random_walk,
        "trend": random_walk + days,
        "season": random_walk + seasonality,
    }
    actuals |= {
        "both": random_walk + days + seasonality,
        "flat": np.full(len(days), 0.1),
    }
    train_df = create_observations(
        spark, **{name: values[:200] for name, values in actuals.items()}
    )
    forecasts = automatic.predict(automatic.fit(train_df)).toPandas().sort_values("ts")
    assert set(forecasts.series) == set(actuals)
    for name, rows in forecasts.groupby("series"):
        assert set(rows.has_trend) == {name in ("trend", "both")}
        assert set(rows.has_season) == {name in ("season", "both")}
        assert rows.forecast.to_numpy() == pytest.approx(actuals[name][200:], abs=0.7)
        assert ((rows.lower_bound < rows.upper_bound) == (name != "flat")).all()


def test_auto_model_handles_edge_case_series(spark, odd_dir):
    forecasts = queries.forecast_auto_model(spark, odd_dir).toPandas()
    assert set(forecasts.groupby("series").size()) == {7} and "TWO" not in set(
        forecasts.series
    )
    assert forecasts.forecast.between(
        forecasts.lower_bound, forecasts.upper_bound
    ).all()
    assert set(forecasts.series[[day.weekday() > 4 for day in forecasts.ts]]) == {
        "WEEKEND"
    }


@pytest.mark.parametrize("forecaster", [drift, automatic])
def test_prediction_intervals_cover_held_out_closes(
    spark, large_sample_dir, forecaster
):
    row_number = F.row_number().over(series.ordered_series_window())
    points_df = series.points(
        queries.closing_series(spark, large_sample_dir)
    ).withColumn(
        "step", row_number - F.count("*").over(series.full_series_window()) + 7
    )
    model = forecaster.fit(points_df.where("step <= 0").drop("step"))
    backtest = (
        forecaster.predict(model)
        .withColumn("step", row_number)
        .join(points_df.drop("ts"), ["series", "step"])
        .join(
            points_df.where("step = 0").selectExpr("series", "value AS naive"), "series"
        )
        .toPandas()
    )
    assert len(backtest) >= 2000
    in_interval = backtest.value.between(backtest.lower_bound, backtest.upper_bound)
    assert 0.85 <= in_interval.mean() <= 0.995
    errors = (
        backtest[["forecast", "naive"]]
        .div(backtest.value, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.forecast <= 1.25 * errors.naive


def test_pooled_model_beats_zero_return_baseline(spark, large_sample_dir):
    result = queries.forecast_pooled_model(spark, large_sample_dir).toPandas()
    actual = result.actual_return
    predicted = result.predicted_return
    assert len(result) >= 5000 and actual.corr(predicted) > 0
    assert ((actual - predicted) ** 2).mean() < (actual**2).mean()


def test_pooled_features_have_no_same_day_leakage(spark):
    history = [10, 11, 9, 12, 12.5, 11]
    examples_df = pooled.build_examples(
        create_daily_bars(spark, UP=[*history, 20], DOWN=[*history, 1])
    )
    up, down = examples_df.where("date = '2025-01-07'").collect()
    assert up.features == down.features and up.actual_return != down.actual_return


def test_pooled_model_predicts_unseen_symbols_and_is_deterministic(spark, odd_dir):
    first_run = collect_sorted_rows(queries.forecast_pooled_model(spark, odd_dir))
    assert "WEEKEND" in {
        row[0] for row in first_run
    }, "a symbol first listed after training"
    assert all(math.isfinite(row[3]) for row in first_run)
    rerun_df = queries.forecast_pooled_model(spark, odd_dir)
    assert_rows(rerun_df, first_run)
    returns_sql = f"""
        WITH {BARS_CTE}
        SELECT symbol, date, close / lag(close) OVER w - 1 AS actual_return
        FROM bars WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
        QUALIFY actual_return IS NOT NULL AND date >= DATE '2025-03-01'"""
    assert_matches_sql(rerun_df.drop("predicted_return"), returns_sql, odd_dir)
