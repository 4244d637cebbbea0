"""Expected results of the audit queries, in DuckDB SQL. Each constant is named after its query."""

from martwright.plans.audit.jobs import JOINS, PRIMARY_KEYS
from martwright.sources.schemas import RAW_TABLES


def _union_keyed_tables(template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({template.format(table=table, key=key)})"
        for table, key in PRIMARY_KEYS.items()
    )


CHECK_UNIQUE = _union_keyed_tables("""
    SELECT {key}::VARCHAR AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_variants
    FROM (SELECT COLUMNS(lambda c: c <> 'loaded_on') FROM {table}) t
    WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1""")

CHECK_ACCEPTED_VALUES = """
    SELECT table_name, column_name, value, count(*) AS n_rows FROM (
        SELECT 'autoinsurance_churn_staging' AS table_name, 'churn' AS column_name, churn AS value
        FROM autoinsurance_churn_staging WHERE churn NOT IN (0, 1)
        UNION ALL
        SELECT 'demographic_staging', name, value
        FROM (UNPIVOT demographic_staging ON has_children, home_owner, college_degree, good_credit)
        WHERE value NOT IN (0, 1)
        UNION ALL
        SELECT 'customer_staging', 'age_in_years', age_in_years FROM customer_staging
        WHERE age_in_years < 0 OR age_in_years > 100 OR isnan(age_in_years))
    GROUP BY ALL"""

UNDATED_TERMINATIONS = "FROM termination_staging WHERE acct_suspd_date IS NULL"

_KEY_FAILURES = _union_keyed_tables("""
    SELECT 'unique_{key}' AS check_name, {key}::VARCHAR AS value, count(*) AS n_rows FROM {table}
    WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    UNION ALL SELECT 'not_null_{key}', NULL, NULL FROM {table} WHERE {key} IS NULL""")

STORED_KEY_FAILURES = f"SELECT * RENAME (table_name AS model) FROM ({_KEY_FAILURES})"

_KEY_COUNTS = _union_keyed_tables("""
    SELECT unnest(['not_null_{key}', 'unique_{key}']) AS check_name, '{key}' AS column_name,
           unnest([count(*) - count({key}), count(DISTINCT {key}) FILTER (copies > 1)]) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM {table})""")

KEY_CHECK_REPORT = f"""
    SELECT * RENAME (table_name AS model), failures > 0 AS should_warn, failures > 0 AS should_error
    FROM ({_KEY_COUNTS})"""

DUPLICATE_GATES = _union_keyed_tables("""
    WITH top AS (
        SELECT {key} AS key, count(*) AS n FROM {table} WHERE {key} IS NOT NULL
        GROUP BY {key} ORDER BY n DESC, key LIMIT 1)
    SELECT *, top_count <= 1 AND null_keys <= 1 AS key_passed,
           total_rows = distinct_rows AS rows_passed
    FROM (
        SELECT count(*) AS total_rows, count(DISTINCT t) AS distinct_rows,
               (SELECT key::VARCHAR FROM top) AS top_key,
               coalesce((SELECT n FROM top), 0) AS top_count, count(*) - count({key}) AS null_keys
        FROM {table} t)""")

PRIMARY_KEY_GATES = _union_keyed_tables("""
    SELECT coalesce(max(n), 0) AS max_count, max_count <= 1 AS passed
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})""")

DUPLICATE_ROW_GATES = f"""
    SELECT table_name, total_rows, distinct_rows, rows_passed AS passed FROM ({DUPLICATE_GATES})"""

JOIN_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{left}' AS left_table, '{right}' AS right_table, count(*) AS left_rows,
           count(*) - count({key}) AS null_keys, count({key}) - count(n) AS unmatched,
           count(*) FILTER (n = 1) AS matched_once, count(*) FILTER (n > 1) AS matched_many,
           (SELECT count(*) FROM {left} JOIN {right} USING ({key})) AS joined_rows
    FROM {left} LEFT JOIN (SELECT {key}, count(*) AS n FROM {right} GROUP BY 1) USING ({key})"""
    for left, right, key in JOINS
)

ARRIVAL_DELAYS = """
    WITH delays(table_name, delay_days) AS (
        SELECT 'stock_price', fetched_at::DATE - date FROM stock_price
        UNION ALL SELECT 'session_timestamp', loaded_on - ts::DATE FROM session_timestamp
        UNION ALL
        SELECT 'termination_staging', loaded_on - acct_suspd_date FROM termination_staging)
    SELECT DISTINCT table_name, delay_days::INT AS delay_days,
           count(*) OVER (PARTITION BY table_name, delay_days) AS n_rows,
           cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS share_arrived
    FROM delays WHERE delay_days IS NOT NULL"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in RAW_TABLES
)

DISTINCT_DELIVERIES = (
    "SELECT count(*) AS n_rows FROM (SELECT DISTINCT * FROM stock_price)"
)
