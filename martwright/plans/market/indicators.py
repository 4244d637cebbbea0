"""Technical indicators computed from price bars.

All indicators use trailing windows partitioned by symbol and ordered by date. They share that
window instead of using self-joins, so any combination costs a single shuffle and sort. Window
frames count rows, not calendar days, and partial frames at the start of a series are included.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.numbers import clamp
from martwright.plans.market.bars import BAR_KEY, symbol_date_key

FAST_MA_PERIOD = 5
SLOW_MA_PERIOD = 20
RSI_PERIOD = 14
WARMUP_DAYS = 14

# Treat moving averages within this tolerance as equal, to allow for floating-point rounding error.
TREND_TOLERANCE = 1e-9


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def last_bars(period: int) -> WindowSpec:
    """Return a window over a symbol's last ``period`` bars, including the current row."""
    return symbol_date_window().rowsBetween(1 - period, 0)


def moving_average(period: int) -> Column:
    """Return the average of the non-null closes over the last ``period`` bars."""
    return F.avg("close").over(last_bars(period))


def with_price_change(bars: DataFrame) -> DataFrame:
    """Add ``price_diff`` and ``daily_price_return``, a fraction that is null after a zero close."""
    return (
        bars.withColumn("_previous", F.lag("close").over(symbol_date_window()))
        .selectExpr(
            "*",
            "close - _previous AS price_diff",
            "try_divide(close - _previous, _previous) AS daily_price_return",
        )
        .drop("_previous")
    )


def with_trend(
    bars: DataFrame,
    fast_period: int = FAST_MA_PERIOD,
    slow_period: int = SLOW_MA_PERIOD,
) -> DataFrame:
    """Add fast and slow ``ma_<period>`` columns and ``trend``; all are null if the fast one is."""
    averages = {
        f"ma_{fast_period}": moving_average(fast_period),
        f"ma_{slow_period}": F.when(
            moving_average(fast_period).isNotNull(), moving_average(slow_period)
        ),
    }
    trend = F.expr(f"""
        CASE
            WHEN ma_{fast_period} - ma_{slow_period} > {TREND_TOLERANCE} THEN 'uptrend'
            WHEN ma_{slow_period} - ma_{fast_period} > {TREND_TOLERANCE} THEN 'downtrend'
            WHEN ma_{fast_period} IS NOT NULL THEN 'sideways'
        END""")
    return bars.withColumns(averages).withColumn("trend", trend)


def with_rsi(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add the price change, the simple moving averages ``avg_gain`` and ``avg_loss``, and ``rsi``.

    A null change counts as zero. The RSI is 100 if the average loss is zero, even for a flat series.
    """
    averages = {
        name: F.avg(change).over(last_bars(period))
        for name, change in _gain_loss_columns().items()
    }
    return with_price_change(bars).withColumns(averages).withColumn("rsi", _rsi())


def with_rsi_after_warmup(
    bars: DataFrame, period: int = RSI_PERIOD, warmup_days: int = WARMUP_DAYS
) -> DataFrame:
    """Add ``rsi_<period>d``, the RSI variant used in the analytics table.

    An average loss of zero is replaced with one, so a flat series has an RSI of 0. The value is
    null during the warm-up period.
    """
    raw_rsi = F.expr("100 - 100 / (1 + avg_gain / if(avg_loss = 0, 1, avg_loss))")
    rsi = F.when(is_past_warmup(bars, warmup_days), clamp(raw_rsi, 0, 100))
    return with_rsi(bars, period).select(*bars.columns, rsi.alias(f"rsi_{period}d"))


def is_past_warmup(bars: DataFrame, days: int = WARMUP_DAYS) -> Column:
    """Check if a bar is at least ``days`` calendar days after the earliest date across all symbols."""
    return F.col("date") >= bars.select(F.date_add(F.min("date"), days)).scalar()


def with_smoothed_rsi(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``avg_gain``, ``avg_loss`` and ``rsi`` using Wilder's smoothing. Closes must be non-null.

    The averages are seeded with the simple average of the first ``period`` changes. Each later
    value is ``(previous * (period - 1) + change) / period``.
    """
    if period < 2:
        raise ValueError("Smoothing needs at least two bars")
    indexed_df = with_price_change(bars).withColumn(
        "_age", F.row_number().over(symbol_date_window()) - (period + 1)
    )
    step = F.expr("greatest(_age, 0)")
    averages = {
        name: F.when(
            F.expr("_age >= 0"), _decayed_sum(change / period, step, 1 - 1 / period)
        )
        for name, change in _gain_loss_columns().items()
    }
    return indexed_df.withColumns(averages).select(
        *bars.columns, *averages, _rsi().alias("rsi")
    )


def compute_indicators(bars: DataFrame) -> DataFrame:
    """Return the key, close, moving averages, trend, RSI and daily return for each bar."""
    return with_trend(with_rsi(bars)).select(
        symbol_date_key().alias("symbol_date_key"),
        *BAR_KEY,
        "close",
        "ma_5",
        "ma_20",
        "trend",
        "avg_gain",
        "avg_loss",
        "rsi",
        "daily_price_return",
    )


def analytics(bars: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compute the 7- and 14-bar moving averages and post-warm-up RSI, then left join forecasts."""
    forecasts = timeline.filter("forecast IS NOT NULL").selectExpr(
        "series AS symbol", "date", "forecast", "lower_bound", "upper_bound"
    )
    indicators_df = with_rsi_after_warmup(bars).select(
        *BAR_KEY,
        "close",
        moving_average(7).alias("moving_avg_7d"),
        moving_average(14).alias("moving_avg_14d"),
        "rsi_14d",
    )
    return indicators_df.join(forecasts, BAR_KEY, "left")


def with_moving_averages(bars: DataFrame) -> DataFrame:
    """Add ``ma_5`` and ``ma_20``; each is null only if all closes in its window frame are null."""
    return bars.withColumns(
        {f"ma_{n}": moving_average(n) for n in (FAST_MA_PERIOD, SLOW_MA_PERIOD)}
    )


def restated_averages(existing_df: DataFrame, revised_bars: DataFrame) -> DataFrame:
    """Return the moving-average rows that revised bars add or may change, with an ``action``.

    A bar with no existing row is ``inserted``. An existing row is ``refreshed`` if its longest
    window frame contains a new bar or a changed close. Only symbols with revised bars are recomputed.
    """
    affected_df = existing_df.join(
        revised_bars.select("symbol").distinct(), "symbol", "left_semi"
    )
    joined_df = affected_df.selectExpr(*BAR_KEY, "struct(close) AS old").join(
        revised_bars.selectExpr(*BAR_KEY, "struct(close) AS new"), BAR_KEY, "full"
    )
    bars = joined_df.withColumn("close", F.expr("coalesce(new, old).close"))
    is_changed = F.expr("old IS NULL OR NOT (close <=> old.close)")
    action = F.when(F.isnull("old"), "inserted").when(
        F.max(is_changed).over(last_bars(SLOW_MA_PERIOD)), "refreshed"
    )
    restated_df = with_moving_averages(bars).withColumn("action", action)
    return restated_df.filter("action IS NOT NULL").select(
        *existing_df.columns, "action"
    )


def _gain_loss_columns() -> dict[str, Column]:
    return {
        "avg_gain": F.expr("greatest(0D, price_diff)"),
        "avg_loss": F.expr("greatest(0D, -price_diff)"),
    }


def _rsi() -> Column:
    return F.expr("if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss))")


def _decayed_sum(value: Column, step: Column, decay: float) -> Column:
    """Return the running sum of non-negative values, exponentially decayed by ``decay`` per step.

    Dividing the values by ``decay ** step`` turns the recurrence into a cumulative sum. That
    scaling would overflow on a long series, so the steps are split into blocks. The scale resets
    to one in each block, and the sums of completed blocks are carried forward.
    """
    block_size = int(-200 / math.log(decay))
    offset = step % block_size
    scale = F.pow(F.lit(decay), offset)
    block_window = Window.partitionBy("symbol", F.floor(step / block_size)).orderBy(
        "date"
    )
    partial_sum = F.sum(value / scale).over(block_window) * scale
    preceding_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    block_sums = F.collect_list(F.when(offset == block_size - 1, partial_sum)).over(
        preceding_window
    )
    carried_sum = F.aggregate(
        block_sums, F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    return partial_sum + carried_sum * scale * decay
