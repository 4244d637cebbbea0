"""Expected results of the streaming jobs, in DuckDB SQL. Each constant is named after its query."""

from martwright.plans.feeds.expected_sql import valid_records_sql
from martwright.plans.market.expected_sql import BARS_CTE, INDICATORS_CTE, QUOTES_CTE
from martwright.plans.search.expected_sql import SCORES_CTE
from martwright.plans.sessions.expected_sql import SESSION_SUMMARY

_EVENTS = """(
    SELECT sessionid, ts, min(loaded_on) - ts::DATE AS delay FROM session_timestamp
    WHERE sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY sessionid, ts)"""

STREAM_CSV_LOAD_ONCE = f"""
    SELECT file_name, sessionid, ts FROM {valid_records_sql("session_timestamp")}
    WHERE sessionid IS NULL OR length(sessionid) <= 32"""

STREAM_QUOTE_INGEST = f"WITH {QUOTES_CTE} FROM quoted_days"

STREAM_BAR_UPSERT = f"WITH {BARS_CTE} FROM versioned_bars"

STREAM_LATEST_INDICATORS = f"""
    WITH {INDICATORS_CTE}
    SELECT symbol, date, close, ma_5, ma_20, trend, rsi FROM indicators
    QUALIFY date = max(date) OVER (PARTITION BY symbol)"""

STREAM_SESSION_SUMMARY = f"SELECT DISTINCT * FROM ({SESSION_SUMMARY})"

STREAM_HOURLY_SESSIONS = f"""
    SELECT date_trunc('hour', ts) AS hour_start, count(*) FILTER (delay <= 3) AS on_time_events,
           count(*) FILTER (delay > 3) AS late_events
    FROM {_EVENTS} GROUP BY hour_start"""

STREAM_SESSION_HISTORY = f"""
    SELECT sessionid, ts AS valid_from,
           lead(ts) OVER (PARTITION BY sessionid ORDER BY ts) AS valid_to,
           valid_to IS NULL AS is_current
    FROM {_EVENTS}"""

STREAM_CHURN_COUNTS = """
    SELECT date_trunc('month', acct_suspd_date)::DATE AS month, state, count(*) AS churn_count
    FROM (
        SELECT individual_id, acct_suspd_date, min(state) AS state
        FROM termination_staging JOIN customer_staging USING (individual_id)
        LEFT JOIN address_staging USING (address_id)
        WHERE acct_suspd_date IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""

STREAM_STANDING_SEARCH = f"""
    WITH {SCORES_CTE}
    SELECT query_id, article_id, record_id, score FROM scores WHERE score >= 0.75"""
