"""Expected results of the market queries, in DuckDB SQL. Each constant is named after its query."""

BARS_CTE = """
    latest AS (
        SELECT * FROM stock_price WHERE symbol IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id DESC) = 1),
    versioned_bars AS (
        SELECT symbol, date, if(isfinite(open), open, NULL) AS open,
               if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low,
               if(isfinite(close), close, NULL) AS close, volume, bar_id
        FROM latest),
    bars AS (SELECT * EXCLUDE (bar_id) FROM versioned_bars),
    points AS (
        SELECT symbol, date, close, row_number() OVER w AS n, close - lag(close) OVER w AS change
        FROM bars WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date))"""

INDICATORS_CTE = f"""{BARS_CTE},
    changes AS (
        SELECT *, symbol || '_' || date AS symbol_date_key, row_number() OVER w AS n,
               close - lag(close) OVER w AS price_diff, lead(close, 5) OVER w AS later,
               (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS daily_price_return
        FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
    means AS (
        SELECT *, avg(close) OVER (w ROWS 4 PRECEDING) AS ma_5,
               avg(close) OVER (w ROWS 6 PRECEDING) AS ma_7,
               avg(close) OVER (w ROWS 13 PRECEDING) AS ma_14,
               avg(close) OVER (w ROWS 19 PRECEDING) AS mean_20,
               avg(if(price_diff > 0, price_diff, 0)) OVER (w ROWS 13 PRECEDING) AS avg_gain,
               avg(if(price_diff < 0, -price_diff, 0)) OVER (w ROWS 13 PRECEDING) AS avg_loss
        FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY date)),
    indicators AS (
        SELECT *, if(ma_5 IS NULL, NULL, mean_20) AS ma_20,
               CASE WHEN ma_5 IS NULL THEN NULL WHEN ma_5 - mean_20 > 1e-9 THEN 'uptrend'
                    WHEN mean_20 - ma_5 > 1e-9 THEN 'downtrend' ELSE 'sideways' END AS trend,
               if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) AS rsi,
               if(date < (SELECT min(date) + 14 FROM bars), NULL,
                  100 - 100 / (1 + avg_gain / if(avg_loss = 0, 1, avg_loss))) AS rsi_14d
        FROM means)"""

QUOTES_CTE = r"""
    bodies AS (
        SELECT payload_id, symbol, if(json_valid(body), body, 'null')::JSON AS body
        FROM quote_payloads),
    series AS (SELECT *, body -> '$."Time Series (Daily)"' AS days FROM bodies),
    listed AS (
        SELECT payload_id, symbol, unnest(json_keys(days)) AS day, unnest(days -> '$.*') AS bar,
               generate_subscripts(json_keys(days), 1) AS place
        FROM series WHERE json_type(days) = 'OBJECT'),
    entries AS (
        SELECT payload_id, symbol,
               if(regexp_full_match(day, '\d{4}-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS date,
               [bar ->> '$."1. open"', bar ->> '$."2. high"', bar ->> '$."3. low"',
                bar ->> '$."4. close"'] AS prices,
               bar ->> '$."5. volume"' AS volume
        FROM listed
        QUALIFY row_number() OVER (PARTITION BY payload_id, day ORDER BY place DESC) = 1),
    broken AS (
        SELECT payload_id FROM bodies WHERE json_type(body) <> 'OBJECT'
        UNION
        SELECT payload_id FROM entries
        WHERE date IS NULL OR NOT regexp_full_match(volume, '-?\d+')
           OR len([p FOR p IN prices IF NOT regexp_full_match(p, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                                        OR isinf(try_cast(p AS DOUBLE))]) > 0),
    quoted AS (
        SELECT symbol, date, try_cast(prices[1] AS DOUBLE) AS open,
               try_cast(prices[2] AS DOUBLE) AS high, try_cast(prices[3] AS DOUBLE) AS low,
               try_cast(prices[4] AS DOUBLE) AS close, try_cast(volume AS BIGINT) AS volume,
               payload_id
        FROM entries ANTI JOIN broken USING (payload_id)),
    quoted_days AS (
        SELECT * FROM quoted
        QUALIFY payload_id = max(payload_id) OVER (PARTITION BY symbol, date))"""

_RETURNS_CTE = f"""{BARS_CTE},
    returns AS (
        SELECT symbol, date, (close - lag(close) OVER w) / lag(close) OVER w AS change,
               1 - close / max(close) OVER w AS drawdown
        FROM bars WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
        QUALIFY change IS NOT NULL)"""

_ZERO_FILLED_COLUMNS = """
    symbol, date, coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low,
    coalesce(close, 0) AS close, coalesce(volume, 0) AS volume"""
_KEYED_COLUMNS = "symbol || '_' || date AS symbol_date_key, date, symbol, open, high, low, close, volume"


def _filtered_bars_sql(condition: str) -> str:
    filtered_cte = BARS_CTE.replace(
        "FROM stock_price WHERE", f"FROM stock_price WHERE {condition} AND"
    )
    return f"(WITH {filtered_cte} SELECT * FROM bars)"


def _trailing_bars_sql(as_of: str, days: int, fetched_at_op: str = "<=") -> str:
    as_of_sql = f"DATE '{as_of}'"
    return _filtered_bars_sql(
        f"fetched_at::DATE {fetched_at_op} {as_of_sql} AND date >= {as_of_sql} - {days} AND date < {as_of_sql}"
    )


QUOTES_FROM_JSON = f"""
    WITH {QUOTES_CTE}
    SELECT payload_id, p.symbol,
           CASE WHEN payload_id IN (FROM broken) THEN 'broken'
                WHEN date IS NULL THEN 'empty' ELSE 'ok' END AS status,
           date, open, high, low, close, volume
    FROM quote_payloads p LEFT JOIN quoted USING (payload_id)"""

QUOTE_RECENT_LOAD = f"""
    WITH {QUOTES_CTE}
    SELECT * EXCLUDE (payload_id) FROM quoted
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY symbol)
        AND row_number() OVER (PARTITION BY payload_id ORDER BY date DESC) <= 90"""

QUOTE_FULL_REFRESH = f"""
    WITH {QUOTES_CTE}
    SELECT {_ZERO_FILLED_COLUMNS} FROM quoted WHERE payload_id IN (
        SELECT max(payload_id) FROM quote_payloads ANTI JOIN broken USING (payload_id)
        GROUP BY symbol)"""

QUOTE_HISTORY = f"""
    FROM {_trailing_bars_sql("2025-04-01", 180)} WHERE symbol IN (SELECT symbol FROM quote_payloads)"""

STOCK_PRICE_LOAD = f"""
    FROM {_trailing_bars_sql("2025-01-01", 180)} WHERE symbol NOT IN (SELECT symbol FROM quote_payloads)
    UNION ALL {QUOTE_HISTORY}"""

STOCK_INPUT_LOAD = (
    f"SELECT {_KEYED_COLUMNS} FROM {_trailing_bars_sql('2025-04-01', 90)}"
)

STOCK_INDICATORS = f"""
    WITH {INDICATORS_CTE}
    SELECT symbol_date_key, symbol, date, close, ma_5, ma_20, trend, avg_gain, avg_loss, rsi,
           daily_price_return
    FROM indicators"""

STOCK_INDICATORS_BUILD = f"SELECT * EXCLUDE (date) FROM ({STOCK_INDICATORS})"

STOCK_INDICATORS_DATED = f"""
    WITH {INDICATORS_CTE}
    SELECT row_number() OVER (ORDER BY date, symbol) AS position, date, symbol, close,
           daily_price_return, ma_5, ma_20, trend, avg_gain, avg_loss, rsi
    FROM indicators WHERE ma_5 IS NOT NULL"""

STOCK_ANALYTICS = f"""
    WITH {INDICATORS_CTE},
    models AS (
        SELECT symbol, max(date) AS last_date, arg_max(close, date) AS last_close,
               avg(change) AS drift, stddev_samp(change) AS sigma, count(*) AS n
        FROM points WHERE date <= DATE '2025-03-24' GROUP BY symbol HAVING count(*) >= 3),
    forecasts AS (
        SELECT symbol, DATE '2025-03-24' + ahead::INT AS date, date - last_date AS h,
               last_close + h * drift AS forecast,
               1.959964 * sigma * sqrt(h * (1 + h / (n - 1))) AS margin
        FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM models))
    SELECT symbol, date, close, ma_7 AS moving_avg_7d, ma_14 AS moving_avg_14d, rsi_14d, forecast,
           forecast - margin AS lower_bound, forecast + margin AS upper_bound
    FROM indicators LEFT JOIN forecasts USING (symbol, date)"""

STOCK_ANALYTICS_BUILD = STOCK_ANALYTICS

_SNAPSHOT_RUNS = ["2025-02-01", "2025-03-01", "2025-04-01"]
_SNAPSHOT_SOURCES = " UNION ALL ".join(
    f"SELECT TIMESTAMP '{run}' AS run, * FROM {_trailing_bars_sql(run, 90, '<')}"
    for run in _SNAPSHOT_RUNS
)
STOCK_INDICATORS_SNAPSHOT = f"""
    WITH sources AS (
        SELECT *, avg(close) OVER (PARTITION BY run, symbol ORDER BY date ROWS 4 PRECEDING) AS ma_5
        FROM ({_SNAPSHOT_SOURCES})),
    seen AS (
        SELECT symbol, date, first(close ORDER BY run) AS close, first(ma_5 ORDER BY run) AS ma_5,
               max(run) AS last_run
        FROM sources GROUP BY ALL)
    SELECT symbol, date, close, ma_5, date::TIMESTAMP AS valid_from,
           [run FOR run IN {_SNAPSHOT_RUNS}::TIMESTAMP[] IF run > last_run][1] AS valid_to
    FROM seen"""

STOCK_INDICATORS_RESTATE = f"""
    WITH {INDICATORS_CTE},
    compared AS (
        SELECT i.*, earlier.date IS NULL AS is_new,
               is_new OR earlier.close IS DISTINCT FROM i.close AS changed
        FROM indicators i LEFT JOIN {_filtered_bars_sql("fetched_at < DATE '2025-03-01'")} earlier
            ON i.symbol = earlier.symbol AND i.date = earlier.date)
    SELECT symbol, date, close, ma_5, mean_20 AS ma_20,
           CASE WHEN is_new THEN 'inserted'
                WHEN bool_or(changed) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
                THEN 'refreshed' ELSE 'kept' END AS action
    FROM compared"""

STOCK_CHECK_REPORT = """
    WITH keyed AS (SELECT *, symbol || '_' || date AS key FROM stock_price)
    SELECT check_name, (SELECT count(*) FROM keyed) AS rows_checked, failures,
           failures > 0 AS should_warn, failures > 0 AS should_error
    FROM (VALUES
        ('not_null_symbol', (SELECT count(*) FROM keyed WHERE symbol IS NULL)),
        ('not_null_date', (SELECT count(*) FROM keyed WHERE date IS NULL)),
        ('not_null_close', (SELECT count(*) FROM keyed WHERE close IS NULL)),
        ('not_null_key', (SELECT count(*) FROM keyed WHERE key IS NULL)),
        ('unique_key', (SELECT count(key) FROM (
            SELECT key FROM keyed GROUP BY key HAVING count(*) > 1)))) t(check_name, failures)"""

CHECK_IDEMPOTENT = f"""
    WITH march AS (SELECT symbol, count(*) AS n FROM {_trailing_bars_sql("2025-03-01", 180)} GROUP BY 1),
         april AS (SELECT symbol, count(*) AS n FROM {_trailing_bars_sql("2025-04-01", 180)} GROUP BY 1)
    SELECT 'refresh' AS reload, symbol, coalesce(march.n, 0) AS n_before,
           coalesce(april.n, 0) AS n_after, n_before = n_after AS same
    FROM march FULL JOIN april USING (symbol)
    UNION ALL SELECT 'rerun', symbol, n, n, true FROM april"""

QUOTE_SOURCE_RECONCILE = f"""
    WITH {QUOTES_CTE}, {BARS_CTE},
    paired AS (
        SELECT q.symbol, b.date IS NULL AS missing, abs(q.close - b.close) AS gap
        FROM quoted_days q LEFT JOIN bars b ON q.symbol = b.symbol AND q.date = b.date)
    SELECT symbol, count(*) AS quoted_days, count(*) FILTER (missing) AS missing_days,
           count(*) FILTER (NOT missing AND gap IS NULL) AS null_days,
           count(*) FILTER (gap > 0.00001) AS differing_days,
           count(*) FILTER (gap <= 0.00001) AS equal_days,
           max(gap) FILTER (gap > 0.00001) AS max_difference
    FROM paired GROUP BY symbol"""

MISSING_TRADING_DAYS = f"""
    WITH {BARS_CTE},
    spans AS (
        SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS since, date AS until
        FROM points)
    SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
    FROM spans JOIN (SELECT DISTINCT date AS day FROM stock_price) ON day > since AND day < until
    GROUP BY symbol, since"""

TREND_RUNS = f"""
    WITH {INDICATORS_CTE},
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
                  - row_number() OVER (PARTITION BY symbol, trend ORDER BY date) AS island
        FROM indicators WHERE ma_5 IS NOT NULL)
    SELECT symbol, min(date) AS start_date, max(date) AS end_date, trend,
           lag(trend) OVER (PARTITION BY symbol ORDER BY min(date)) AS previous_trend,
           count(*) AS n_bars, first(close ORDER BY date) AS start_close,
           last(close ORDER BY date) AS end_close
    FROM islands GROUP BY symbol, trend, island"""

RSI_SIGNAL_RETURNS = f"""
    WITH {INDICATORS_CTE}
    SELECT date_trunc('month', date)::DATE AS month,
           CASE WHEN round(rsi, 6) < 30 THEN 'oversold' WHEN round(rsi, 6) > 70 THEN 'overbought'
                ELSE 'neutral' END AS zone,
           count(*) AS n_signals, avg(later / close - 1) AS mean_return,
           avg((later / close - 1 > 0)::INT) AS share_up
    FROM indicators WHERE n >= 15 AND close > 0 AND later > 0 GROUP BY ALL"""

RSI_SMOOTHED = f"""
    WITH RECURSIVE {BARS_CTE},
    smoothed AS (
        SELECT symbol, 15::BIGINT AS n, avg(greatest(change, 0)) AS avg_gain,
               avg(greatest(-change, 0)) AS avg_loss
        FROM points WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
        UNION ALL
        SELECT p.symbol, p.n, (13 * avg_gain + greatest(change, 0)) / 14,
               (13 * avg_loss + greatest(-change, 0)) / 14
        FROM smoothed s JOIN points p ON p.symbol = s.symbol AND p.n = s.n + 1)
    SELECT symbol, date, close, avg_gain, avg_loss,
           if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) AS rsi
    FROM points LEFT JOIN smoothed USING (symbol, n)"""

MARKET_BREADTH = f"""
    WITH {_RETURNS_CTE},
    days AS (
        SELECT date, count(*) FILTER (change > 0) AS risers,
               count(*) FILTER (change < 0) AS fallers, count(*) FILTER (change = 0) AS unchanged,
               median(change) AS median_return,
               min(symbol) FILTER (change >= best - 1e-12) AS best_symbol,
               max(change) AS best_return
        FROM (SELECT *, max(change) OVER (PARTITION BY date) AS best FROM returns) GROUP BY date)
    SELECT *, sum(risers - fallers) OVER (ORDER BY date)::BIGINT AS running_breadth FROM days"""

SYMBOL_RISK = f"""
    WITH {_RETURNS_CTE}
    SELECT symbol, count(*) AS n_returns, stddev_samp(change) AS volatility,
           covar_pop(change, market) / nullif(var_pop(market), 0) AS beta,
           max(drawdown) AS max_drawdown
    FROM (SELECT *, avg(change) OVER (PARTITION BY date) AS market FROM returns)
    GROUP BY symbol HAVING count(*) >= 2"""

SPLIT_ADJUSTED_CLOSES = f"""
    WITH {BARS_CTE},
    notices AS (
        FROM split_notices QUALIFY notice_id = max(notice_id) OVER (PARTITION BY symbol, date)),
    moves AS (
        SELECT symbol, date, close, lag(date) OVER w AS since,
               [lag(close) OVER w / close,
                median(close) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
                / median(close) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)] AS drops
        FROM bars WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)),
    announced AS (
        SELECT *, (SELECT product(ratio) FROM notices n
                   WHERE n.symbol = m.symbol AND n.date > m.since AND n.date <= m.date
                     AND isfinite(ratio) AND ratio > 0) AS ratio
        FROM moves m),
    splits AS (
        SELECT symbol, date, close,
               if(len([d FOR d IN drops IF abs(d / ratio - 1) <= 0.15
                                       AND abs(d / ratio - 1) < abs(d - 1)]) = 2, ratio, NULL) split
        FROM announced)
    SELECT *, close / (SELECT coalesce(product(split), 1) FROM splits later
                       WHERE later.symbol = s.symbol AND later.date > s.date) AS adjusted_close
    FROM splits s"""

PRICE_DELIVERIES = "FROM stock_price"

KEYED_DELIVERIES = "SELECT *, symbol || '_' || date AS key FROM stock_price"

DELIVERED_PERIOD = (
    "SELECT min(date) AS first_date, max(date) AS last_date FROM stock_price"
)

STOCK_INPUT = f"WITH {BARS_CTE} SELECT {_KEYED_COLUMNS} FROM bars"

NUMBERED_BARS = f"""
    WITH {BARS_CTE} SELECT *, row_number() OVER (ORDER BY symbol, date) AS position FROM bars"""

NEWEST_BARS = f"""
    WITH {BARS_CTE}
    FROM bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 90"""

COMPLETE_BARS = f"WITH {BARS_CTE} FROM bars WHERE open + high + low + close IS NOT NULL"

IMPLAUSIBLE_BARS = (
    f"WITH {BARS_CTE} FROM bars WHERE high < low OR volume < 0 OR close <= 0"
)

ZERO_FILLED_BARS = f"WITH {BARS_CTE} SELECT {_ZERO_FILLED_COLUMNS} FROM bars"

WARMED_UP_BARS = (
    f"WITH {BARS_CTE} FROM bars WHERE date >= (SELECT min(date) + 14 FROM bars)"
)

INTRADAY_MOVES = f"""
    WITH {BARS_CTE}
    SELECT symbol, date, abs(close - open) AS move, high - low AS spread,
           (high + low) / 2 AS midpoint
    FROM bars"""

PRICE_CHANGE = (
    f"WITH {INDICATORS_CTE} SELECT symbol, date, close, price_diff FROM changes"
)

DAILY_RETURN = (
    f"WITH {INDICATORS_CTE} SELECT symbol, date, close, daily_price_return FROM changes"
)

MOVING_AVERAGE = f"""
    WITH {INDICATORS_CTE}
    SELECT symbol, date, close, ma_5, ma_7, ma_14, mean_20 AS ma_20 FROM means"""

AVG_GAIN_LOSS = (
    f"WITH {INDICATORS_CTE} SELECT symbol, date, avg_gain, avg_loss FROM means"
)

STOCK_RSI = f"""
    WITH {INDICATORS_CTE}
    SELECT symbol_date_key, symbol, close, avg_gain, avg_loss, rsi FROM indicators"""

STOCK_RSI_14D = (
    f"WITH {INDICATORS_CTE} SELECT symbol, date, close, rsi_14d FROM indicators"
)

STOCK_TREND = f"""
    WITH {INDICATORS_CTE}
    SELECT symbol_date_key, symbol, close, ma_5, ma_20, trend FROM indicators
    WHERE ma_5 IS NOT NULL"""

BARS_OF_BOTH_SOURCES = f"""
    WITH {QUOTES_CTE}, {BARS_CTE}
    SELECT 'quoted' AS source, * FROM quoted UNION ALL SELECT 'delivered', *, NULL FROM bars"""

QUOTED_CLOSES = f"""
    WITH {QUOTES_CTE}, {BARS_CTE}
    SELECT symbol, date, q.close AS quoted_close, b.close AS delivered_close
    FROM quoted_days q LEFT JOIN bars b USING (symbol, date)"""

SHARED_CLOSES = QUOTED_CLOSES.replace("LEFT JOIN bars", "JOIN bars")

QUOTE_ARCHIVE = f"WITH {QUOTES_CTE} FROM quoted"

PREFERRED_PRICES = f"""
    WITH {QUOTES_CTE}, {BARS_CTE}
    FROM bars WHERE symbol NOT IN (SELECT symbol FROM quoted)
    UNION ALL SELECT * EXCLUDE (payload_id) FROM quoted_days"""

CLOSE_HISTORY = f"""
    WITH seen AS (
        FROM (SELECT *, unnest({_SNAPSHOT_RUNS}::TIMESTAMP[]) AS run FROM stock_price)
        WHERE symbol IS NOT NULL AND date IS NOT NULL AND fetched_at < run
        QUALIFY row_number() OVER (PARTITION BY run, symbol, date ORDER BY bar_id DESC) = 1),
    newer AS (
        FROM seen
        QUALIFY coalesce(fetched_at > max(fetched_at) OVER (
            PARTITION BY symbol, date ORDER BY run
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    SELECT symbol, date, if(isfinite(close), close, NULL) AS close,
           row_number() OVER w::INT AS version, fetched_at AS valid_from,
           lead(fetched_at) OVER w AS valid_to
    FROM newer WINDOW w AS (PARTITION BY symbol, date ORDER BY run)"""

LAST_BARS_EXPORT = (
    f"WITH {BARS_CTE} FROM bars QUALIFY date = max(date) OVER (PARTITION BY symbol)"
)
