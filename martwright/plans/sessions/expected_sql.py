"""DuckDB SQL for the expected results of the session queries. Constants are named after queries."""

SESSION_CHANNEL_CLEAN = """
    SELECT userid, sessionid, channel FROM user_session_channel WHERE sessionid IS NOT NULL"""

SESSION_TIMESTAMP_CLEAN = (
    "SELECT sessionid, ts FROM session_timestamp WHERE sessionid IS NOT NULL"
)

JOINED_SESSIONS = """
    SELECT userid, sessionid, channel, ts
    FROM user_session_channel JOIN session_timestamp USING (sessionid)"""

SESSION_SUMMARY = f"{JOINED_SESSIONS} WHERE ts IS NOT NULL"

SESSION_SUMMARY_BUILD = SESSION_SUMMARY

ALL_CHANNEL_ROWS = """
    SELECT sessionid, userid, channel, ts
    FROM user_session_channel LEFT JOIN session_timestamp USING (sessionid)
    WHERE sessionid IS NOT NULL"""

ROWS_PER_CHANNEL = (
    "SELECT channel, count(*) AS n_rows FROM user_session_channel GROUP BY channel"
)

BUSIEST_USER = """
    SELECT userid, count(*) AS n_rows FROM user_session_channel
    GROUP BY userid ORDER BY n_rows DESC, userid LIMIT 1"""

AUDITED_SUMMARY = (
    f"{JOINED_SESSIONS} QUALIFY count(*) OVER (PARTITION BY sessionid) = 1"
)

SESSION_SUMMARY_PUBLISH = f"""
    WITH staged AS (
        SELECT 'screened' AS attempt, * FROM ({AUDITED_SUMMARY})
        UNION ALL SELECT 'raw', * FROM ({JOINED_SESSIONS})),
    top AS (
        SELECT attempt, sessionid, count(*) AS n FROM staged GROUP BY attempt, sessionid
        QUALIFY row_number() OVER (PARTITION BY attempt ORDER BY n DESC, sessionid) = 1),
    attempts AS (
        SELECT a.attempt,
               (SELECT count(*) FROM staged s WHERE s.attempt = a.attempt) AS total_rows,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM staged) s
                WHERE s.attempt = a.attempt) AS distinct_rows,
               sessionid AS top_sessionid, coalesce(n, 0) AS top_count
        FROM (VALUES ('screened'), ('raw')) a(attempt) LEFT JOIN top USING (attempt))
    SELECT *, top_count <= 1 AND total_rows = distinct_rows AS published,
           if(published, total_rows, min(total_rows) OVER ()) AS table_rows
    FROM attempts"""

SESSION_SUMMARY_SNAPSHOT = """
    WITH runs AS (
        SELECT unnest(['2025-02-01', '2025-03-01', '2025-04-01', 'infinity']::DATE[]) AS run),
    channels AS (
        FROM user_session_channel JOIN runs ON loaded_on < run
        QUALIFY row_number() OVER (
            PARTITION BY run, sessionid ORDER BY loaded_on DESC, userid, channel NULLS LAST) = 1),
    times AS (
        FROM session_timestamp JOIN runs ON loaded_on < run WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY run, sessionid ORDER BY loaded_on DESC, ts DESC) = 1),
    versions AS (
        SELECT sessionid, userid, channel, ts FROM channels JOIN times USING (run, sessionid)
        QUALIFY coalesce(ts > max(ts) OVER (
            PARTITION BY sessionid ORDER BY run
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    SELECT *, ts AS valid_from, lead(ts) OVER (PARTITION BY sessionid ORDER BY ts) AS valid_to
    FROM versions"""

SNAPSHOT_HARD_DELETES = """
    WITH RECURSIVE runs AS (
        SELECT n, TIMESTAMP '2025-01-01' + to_months(n::INT) AS run_at FROM range(1, 5) t(n)),
    sources AS (
        SELECT n, sessionid, max(ts) AS seen
        FROM session_timestamp
        JOIN runs ON loaded_on < run_at AND loaded_on >= run_at - INTERVAL 35 DAY
        WHERE sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
    states AS (
        SELECT DISTINCT 0::BIGINT AS n, sessionid, 0 AS version, NULL::TIMESTAMP AS ts,
               NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS deleted_at
        FROM sources
        UNION ALL
        SELECT next, sessionid, version + opens::INT, if(opens, seen, ts),
               if(opens, greatest(seen, coalesce(deleted_at, valid_from)), valid_from),
               if(seen IS NULL AND version > 0,
                  coalesce(deleted_at, greatest(run_at, valid_from)), NULL)
        FROM (
            SELECT s.*, r.n AS next, run_at, seen,
                   seen IS NOT NULL
                   AND (version = 0 OR deleted_at IS NOT NULL OR seen > ts) AS opens
            FROM states s JOIN runs r ON r.n = s.n + 1
            LEFT JOIN sources o ON o.n = r.n AND o.sessionid = s.sessionid))
    SELECT sessionid, version, ts, valid_from,
           coalesce(max(deleted_at),
                    lead(valid_from) OVER (PARTITION BY sessionid ORDER BY version)) AS valid_to
    FROM states WHERE version > 0 GROUP BY sessionid, version, ts, valid_from"""

SESSION_TIMES_BY_ARRIVAL = "FROM session_timestamp"

VALIDATED_CHANNEL_ROWS = """
    SELECT userid, sessionid, channel,
           CASE WHEN userid IS NULL THEN 'userid_null'
                WHEN length(sessionid) > 32 THEN 'sessionid_too_long'
                WHEN length(channel) > 32 THEN 'channel_too_long' END AS violation
    FROM user_session_channel"""

_SESSIONS_WITH_WEEK = (
    f"SELECT *, date_trunc('week', ts)::DATE AS week_start FROM ({SESSION_SUMMARY})"
)

WEEKLY_ACTIVE_USERS = f"""
    SELECT week_start, scope, if(scope = 'all', NULL, channel) AS channel,
           count(DISTINCT userid) AS active_users, count(DISTINCT sessionid) AS sessions
    FROM (SELECT *, unnest(['channel', 'all']) AS scope FROM ({_SESSIONS_WITH_WEEK})) GROUP BY 1, 2, 3"""

USER_COHORT_RETENTION = f"""
    WITH active AS (SELECT DISTINCT userid, week_start FROM ({_SESSIONS_WITH_WEEK})),
    cohorts AS (SELECT userid, min(week_start) AS cohort_week FROM active GROUP BY userid),
    sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
    SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later,
           count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
    FROM active JOIN cohorts USING (userid) JOIN sizes USING (cohort_week)
    GROUP BY cohort_week, week_start, cohort_users"""

_FIRST_SESSIONS = """
    SELECT sessionid, userid, channel, ts
    FROM user_session_channel
    JOIN (SELECT sessionid, min(ts) AS ts FROM session_timestamp GROUP BY 1) USING (sessionid)
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sessionid ORDER BY loaded_on, userid, channel NULLS LAST) = 1"""

USER_CHANNEL_ATTRIBUTION = f"""
    SELECT userid, count(*) AS sessions, min(ts) AS first_ts,
           first(channel ORDER BY ts, sessionid) AS first_channel, max(ts) AS last_ts,
           last(channel ORDER BY ts, sessionid) AS last_channel,
           first(channel ORDER BY channel IS NULL, uses DESC, channel) AS top_channel
    FROM (SELECT *, count(*) OVER (PARTITION BY userid, channel) AS uses FROM ({_FIRST_SESSIONS}))
    GROUP BY userid"""

CHANNEL_TRANSITIONS = f"""
    WITH moves AS (
        SELECT userid, lag(channel) OVER w AS from_channel, channel AS to_channel,
               epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap
        FROM ({_FIRST_SESSIONS}) WINDOW w AS (PARTITION BY userid ORDER BY ts, sessionid))
    SELECT from_channel, to_channel, count(*) AS transitions, count(DISTINCT userid) AS users,
           avg(gap) / 1e6 AS mean_gap_seconds
    FROM moves WHERE gap IS NOT NULL GROUP BY ALL"""
