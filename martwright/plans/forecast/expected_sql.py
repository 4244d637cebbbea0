"""Expected results of the forecast queries, in DuckDB SQL. Each constant is named after its query."""

from martwright.plans.market.expected_sql import BARS_CTE

# Rolling-origin drift forecasts, one to seven steps ahead of each origin.
_STEPS_CTE = f"""{BARS_CTE},
    origins AS (
        SELECT *, avg(change) OVER w AS drift, stddev_samp(change) OVER w AS sigma,
               count(*) OVER (PARTITION BY symbol) AS total
        FROM points WINDOW w AS (PARTITION BY symbol ORDER BY date)),
    steps AS (
        SELECT *, close + h * drift AS forecast,
               1.959964 * sigma * sqrt(h * (1 + h / (n - 1))) AS margin
        FROM (SELECT *, unnest(range(1, 8))::INT AS h FROM origins WHERE n >= 3)),
    compared AS (
        SELECT s.*, p.close AS actual, abs(actual - forecast) AS error,
               (error <= margin + 1e-9)::INT AS covered
        FROM steps s JOIN points p ON p.symbol = s.symbol AND p.n = s.n + s.h)"""

_FORECAST_COLUMNS = (
    "forecast, forecast - margin AS lower_bound, forecast + margin AS upper_bound"
)
_NTH_WEEKDAY_EXPR = (
    "[date + d::INT FOR d IN range(1, 12) IF isodow(date + d::INT) <= 5][h]"
)
_ACTUALS_SQL = """
    SELECT symbol, date, close AS actual, NULL::DOUBLE AS forecast, NULL::DOUBLE AS lower_bound,
           NULL::DOUBLE AS upper_bound
    FROM bars"""

CLOSING_SERIES = (
    f"WITH {BARS_CTE} SELECT symbol AS series, date AS ts, close AS value FROM bars"
)

TRAINING_VIEW = f"WITH {BARS_CTE} SELECT date, close, symbol FROM bars"

SERIES_LABELS = f"""
    WITH {BARS_CTE}
    SELECT DISTINCT symbol AS series, replace(symbol, '"', '') AS symbol FROM bars"""

ACTUALS_TIMELINE = f"WITH {BARS_CTE} {_ACTUALS_SQL}"

_UNQUOTED_PRICES_SQL = (
    """SELECT * REPLACE (replace(symbol, '"', '') AS symbol) FROM main.stock_price"""
)

# Continues a WITH clause that has already defined a stock_price CTE.
_TIMELINE_SQL = f"""{_STEPS_CTE},
    ahead AS (
        SELECT symbol, last_bar + h AS day, day - date AS days, close + days * drift AS forecast,
               1.959964 * sigma * sqrt(days * (1 + days / (n - 1))) AS margin
        FROM steps JOIN (SELECT symbol, max(date) AS last_bar FROM bars GROUP BY 1) USING (symbol)
        WHERE n = total)
    {_ACTUALS_SQL} UNION ALL SELECT symbol, day, NULL, {_FORECAST_COLUMNS} FROM ahead"""

MARKET_FORECAST_BUILD = f"WITH stock_price AS ({_UNQUOTED_PRICES_SQL}), {_TIMELINE_SQL}"

WATCHLIST_LOAD_TO_FORECAST = f"""
    WITH stock_price AS (
        FROM ({_UNQUOTED_PRICES_SQL})
        WHERE symbol IN (SELECT replace(symbol, '"', '') FROM quote_payloads)
          AND fetched_at::DATE <= '2025-03-25' AND DATE '2025-03-25' - date BETWEEN 1 AND 180),
    {_TIMELINE_SQL}"""

FORECAST_TIMELINE = f"""
    WITH {_STEPS_CTE} {_ACTUALS_SQL} UNION ALL
    SELECT replace(symbol, '"', ''), {_NTH_WEEKDAY_EXPR}, NULL, {_FORECAST_COLUMNS} FROM steps WHERE n = total"""

FORECAST_FIT = f"""
    WITH {_STEPS_CTE}
    SELECT symbol, if(n >= 3, 'fitted', 'skipped') AS status, coalesce(n, 0) AS n_points,
           if(n >= 3, date, NULL) AS last_date, if(n >= 3, close, NULL) AS last_close,
           if(n >= 3, drift, NULL) AS drift, if(n >= 3, sigma, NULL) AS sigma
    FROM (SELECT DISTINCT symbol FROM stock_price WHERE symbol IS NOT NULL)
    LEFT JOIN (FROM origins WHERE n = total) USING (symbol)"""

TRAINING_STATUS = f"""
    WITH {BARS_CTE}
    SELECT symbol AS series, if(count(close) >= 3, 'fitted', 'skipped') AS status
    FROM bars GROUP BY symbol"""

FORECAST_PREDICT = f"""
    WITH {_STEPS_CTE}
    SELECT symbol AS series, date + h AS ts, {_FORECAST_COLUMNS} FROM steps WHERE n = total"""

FORECAST_EVALUATE = f"""
    WITH {_STEPS_CTE}
    SELECT symbol AS series, unnest(['mae', 'mse', 'mape', 'smape', 'coverage']) AS metric,
           unnest([avg(error), avg(error * error), avg(error / nullif(abs(actual), 0)),
                   avg(2 * error / nullif(abs(actual) + abs(forecast), 0)), avg(covered)]) AS value
    FROM compared WHERE n = total - 7 GROUP BY symbol"""

FORECAST_BACKTEST = f"""
    WITH {_STEPS_CTE}
    SELECT symbol, h AS step, count(*) AS n_origins, avg(error) AS mae,
           avg(abs(actual - close)) AS naive_mae, avg(covered) AS coverage
    FROM compared WHERE n >= 20 GROUP BY ALL"""

FORECAST_TREND = f"""
    WITH {BARS_CTE},
    lines AS (
        SELECT symbol, count(*) AS total, max(date) AS date, regr_slope(close, n) AS slope,
               regr_intercept(close, n) AS intercept
        FROM points GROUP BY symbol HAVING count(*) >= 3),
    residuals AS (
        SELECT symbol, sum((close - intercept - slope * n) ** 2) AS squares
        FROM points JOIN lines USING (symbol) GROUP BY symbol),
    ahead AS (
        SELECT *, intercept + slope * (total + h) AS forecast,
               1.959964 * sqrt(squares / (total - 2)) * sqrt(
                   1 + 1 / total
                   + (total + h - (total + 1) / 2) ** 2 / (total * (total ** 2 - 1) / 12)) AS margin
        FROM (SELECT *, unnest(range(1, 8)) AS h FROM lines JOIN residuals USING (symbol)))
    SELECT symbol AS series, {_NTH_WEEKDAY_EXPR} AS ts, {_FORECAST_COLUMNS} FROM ahead"""

FORECAST_SMOOTHING = f"""
    WITH RECURSIVE {BARS_CTE},
    runs AS (
        SELECT symbol, n, unnest(range(1, 21)) / 20 AS alpha, close AS level, 0::DOUBLE AS errors
        FROM points WHERE n = 1
        UNION ALL
        SELECT p.symbol, p.n, alpha, level + alpha * (close - level), errors + (close - level) ** 2
        FROM runs r JOIN points p ON p.symbol = r.symbol AND p.n = r.n + 1),
    ends AS (FROM runs WHERE n >= 3 QUALIFY n = max(n) OVER (PARTITION BY symbol)),
    best AS (FROM ends QUALIFY errors <= min(errors) OVER (PARTITION BY symbol) * (1 + 1e-9))
    SELECT symbol, n AS n_points, alpha, level AS forecast, sqrt(errors / (n - 1)) AS rmse
    FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY symbol)"""
