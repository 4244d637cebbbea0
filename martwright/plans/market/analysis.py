"""Market analytics and data quality checks on daily price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.numbers import is_finite
from martwright.operators.frames import union_by_name
from martwright.operators.median import exact_median
from martwright.operators.ordering import get_latest_records
from martwright.plans.market.bars import BAR_KEY, closes, current_bars
from martwright.plans.market.indicators import (
    RSI_PERIOD,
    symbol_date_window,
    with_price_change,
    with_rsi,
    with_trend,
)
from martwright.scratch import materialize


def trend_runs(bars: DataFrame) -> DataFrame:
    """Return one row per run of consecutive bars with the same trend, ignoring null-trend bars."""
    trend_bars = with_trend(bars).filter("trend IS NOT NULL")
    lagged_bars = trend_bars.withColumn(
        "previous_trend", F.lag("trend").over(symbol_date_window())
    )
    run_id = F.count_if(F.expr("trend <> previous_trend")).over(symbol_date_window())
    return (
        lagged_bars.withColumn("run", run_id)
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.min_by("trend", "date").alias("trend"),
            F.min_by("previous_trend", "date").alias("previous_trend"),
            F.count("*").alias("n_bars"),
            F.min_by("close", "date").alias("start_close"),
            F.max_by("close", "date").alias("end_close"),
        )
        .drop("run")
    )


def rsi_signal_returns(
    bars: DataFrame, horizon: int = 5, oversold: float = 30, overbought: float = 70
) -> DataFrame:
    """Aggregate ``horizon``-bar forward returns by month and RSI zone, excluding the RSI warm-up."""
    rounded_rsi = F.round("rsi", 6)
    zone = F.when(rounded_rsi < oversold, "oversold").when(
        rounded_rsi > overbought, "overbought"
    )
    signals = with_rsi(bars).select(
        month_start("date").alias("month"),
        zone.otherwise("neutral").alias("zone"),
        "close",
        F.lead("close", horizon).over(symbol_date_window()).alias("later"),
        F.row_number().over(symbol_date_window()).alias("number"),
    )
    return (
        signals.filter(f"number > {RSI_PERIOD} AND close > 0 AND later > 0")
        .withColumn("forward", F.expr("later / close - 1"))
        .groupBy("month", "zone")
        .agg(
            F.count("*").alias("n_signals"),
            F.avg("forward").alias("mean_return"),
            F.expr("avg(int(forward > 0))").alias("share_up"),
        )
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, exact median return, top gainer and advance-decline line.

    Returns within 1e-12 of the maximum are tied, and the symbol that sorts first is selected.
    """
    returns = materialize(_with_returns(bars).select(*BAR_KEY, "change").dropna())
    daily_stats = materialize(
        returns.groupBy("date").agg(
            F.expr("count_if(change > 0) AS risers"),
            F.expr("count_if(change < 0) AS fallers"),
            F.expr("count_if(change = 0) AS unchanged"),
            F.max("change").alias("best_return"),
        )
    )
    top_gainers = (
        returns.join(daily_stats, "date")
        .filter("best_return - change <= 1e-12")
        .groupBy(*daily_stats.columns)
        .agg(F.min("symbol").alias("best_symbol"))
    )
    # An unpartitioned window is safe here: there is only one row per trading day.
    running_breadth = F.sum(F.expr("risers - fallers")).over(Window.orderBy("date"))
    return top_gainers.join(exact_median(returns, "date", "change"), "date").select(
        "date",
        "risers",
        "fallers",
        "unchanged",
        F.col("median").alias("median_return"),
        "best_symbol",
        "best_return",
        running_breadth.alias("running_breadth"),
    )


def symbol_risk(bars: DataFrame) -> DataFrame:
    """Compute volatility, beta and maximum drawdown for symbols with at least two returns.

    Beta is measured against the equal-weighted mean return of all symbols.
    """
    drawdown = 1 - F.col("close") / F.max("close").over(symbol_date_window())
    returns = materialize(
        _with_returns(bars)
        .select(*BAR_KEY, "change", drawdown.alias("drawdown"))
        .dropna()
    )
    market_returns = returns.groupBy("date").agg(F.avg("change").alias("market"))
    # Market returns are small enough to broadcast: one row per trading day.
    return (
        returns.join(F.broadcast(market_returns), "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_returns"),
            F.stddev_samp("change").alias("volatility"),
            F.regr_slope("change", "market").alias("beta"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter("n_returns >= 2")
    )


def adjust_for_splits(
    bars: DataFrame,
    notices: DataFrame,
    tolerance: float = 0.15,
    median_window_size: int = 3,
) -> DataFrame:
    """Return the positive closes with a split-adjusted ``adjusted_close``.

    A split must be both announced and confirmed by the prices. The latest notice per symbol and
    date applies to the first close on or after that date; ratios for the same close are multiplied.
    Both that close and the median of the ``median_window_size`` closes on either side must have
    moved by the ratio, within ``tolerance``. ``split`` then holds the new shares per old share.
    Price crashes without a notice and bad ticks that revert do not trigger an adjustment.
    """
    latest_notices = get_latest_records(
        notices.dropna(subset=BAR_KEY), BAR_KEY, "notice_id"
    )
    valid_notices = latest_notices.filter(
        is_finite("ratio") & (F.col("ratio") > 0)
    ).drop("notice_id")
    date_desc_window = Window.partitionBy("symbol").orderBy(F.desc("date"))
    next_close_date = F.min(F.when(F.isnotnull("close"), F.col("date"))).over(
        date_desc_window
    )
    closes_with_ratios = (
        union_by_name([closes(bars).filter("close > 0"), valid_notices])
        .withColumn("date", next_close_date)
        .filter("date IS NOT NULL")
        .groupBy(*BAR_KEY)
        .agg(F.max("close").alias("close"), F.product("ratio").alias("ratio"))
    )

    def median_close(start: int, end: int) -> Column:
        return F.percentile("close", 0.5).over(
            symbol_date_window().rowsBetween(start, end)
        )

    def matches_split_ratio(price_ratio: Column) -> Column:
        relative_error = F.abs(F.try_divide(price_ratio, "ratio") - 1)
        return (relative_error <= tolerance) & (relative_error < F.abs(price_ratio - 1))

    close_matches = matches_split_ratio(
        F.lag("close").over(symbol_date_window()) / F.col("close")
    )
    median_matches = matches_split_ratio(
        median_close(-median_window_size, -1) / median_close(0, median_window_size - 1)
    )
    adjustment_factor = F.product("split").over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    closes_with_splits = closes_with_ratios.select(
        *BAR_KEY,
        "close",
        F.when(close_matches & median_matches, F.col("ratio")).alias("split"),
    )
    return closes_with_splits.withColumn(
        "adjusted_close", F.col("close") / F.coalesce(adjustment_factor, F.lit(1))
    )


def missing_trading_days(deliveries: DataFrame) -> DataFrame:
    """Find ranges of trading days with no close within each symbol's history.

    A trading day is any date present in the deliveries. Gaps are detected by comparing the
    calendar indexes of consecutive closes, which avoids a cross join of symbols and dates.
    """
    # An unpartitioned window is safe here: the calendar has only one row per trading day.
    date_window = Window.orderBy("date")
    calendar = (
        deliveries.select("date")
        .dropna()
        .distinct()
        .select(
            "date",
            F.row_number().over(date_window).alias("day"),
            F.lag("date").over(date_window).alias("day_before"),
            F.lead("date").over(date_window).alias("day_after"),
        )
    )
    indexed_closes = closes(current_bars(deliveries)).join(
        F.broadcast(calendar), "date"
    )
    gaps = indexed_closes.select(
        "symbol",
        F.lag("day_after").over(symbol_date_window()).alias("first_missing"),
        F.col("day_before").alias("last_missing"),
        (F.col("day") - F.lag("day").over(symbol_date_window()) - 1)
        .cast("bigint")
        .alias("missing_days"),
    )
    return gaps.filter("missing_days > 0")


def join_source_closes(
    quoted_bars: DataFrame, delivered_bars: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each ``quoted_close`` to the second vendor's ``delivered_close`` on symbol and date."""
    return quoted_bars.selectExpr(*BAR_KEY, "close AS quoted_close").join(
        delivered_bars.selectExpr(
            *BAR_KEY, "close AS delivered_close", "true AS delivered"
        ),
        BAR_KEY,
        how,
    )


def reconcile_sources(
    quoted_bars: DataFrame, delivered_bars: DataFrame, tolerance: float = 1e-5
) -> DataFrame:
    """Reconcile quotes with the second vendor: missing, null, mismatched and equal days per symbol."""
    difference = F.expr("abs(quoted_close - delivered_close)")
    joined_closes = join_source_closes(quoted_bars, delivered_bars).withColumn(
        "difference", difference
    )
    is_mismatch = F.col("difference") > tolerance
    return joined_closes.groupBy("symbol").agg(
        F.count("*").alias("quoted_days"),
        F.expr("count_if(delivered IS NULL) AS missing_days"),
        F.expr("count_if(delivered AND difference IS NULL) AS null_days"),
        F.count_if(is_mismatch).alias("differing_days"),
        F.count_if(~is_mismatch).alias("equal_days"),
        F.max(F.when(is_mismatch, F.col("difference"))).alias("max_difference"),
    )


def _with_returns(bars: DataFrame) -> DataFrame:
    """Filter to positive closes and add the return since the previous one as ``change``."""
    return with_price_change(bars.filter("close > 0")).withColumnRenamed(
        "daily_price_return", "change"
    )
