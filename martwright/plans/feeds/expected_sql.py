"""Expected results of the CSV queries, in DuckDB SQL. Each constant is named after its query."""

from martwright.sources.schemas import FEEDS

# Split each line into fields. The array is null if the tokens do not cover the whole line.
_SPLIT_LINES_SQL = """(
    SELECT *, if(array_to_string(cuts, '') = line || ',',
                 [nullif(if(cut[1] = '"', replace(cut[2:-3], '""', '"'), left(cut, -1)), '')
                  FOR cut IN cuts], NULL) AS fields
    FROM (SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*)?,') AS cuts
          FROM csv_lines WHERE line <> ''))"""

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TYPE_PATTERNS = {
    "bigint": ("BIGINT", r"-?\d+(\.0)?"),
    "double": ("DOUBLE", r"-?\d+(\.\d+)?"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
}


def _try_cast_sql(expr: str, type_name: str) -> str:
    if type_name == "string":
        return expr
    sql_type, pattern = _TYPE_PATTERNS[type_name]
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


def parsed_records_sql(feed: str) -> str:
    """Build a subquery for a feed's records, with their ``status`` and typed fields."""
    schema = FEEDS[feed]
    cast_exprs = [
        _try_cast_sql(f"cells[{i + 1}]", f.dataType.simpleString())
        for i, f in enumerate(schema)
    ]
    parsed_count_expr = " + ".join(f"({expr} IS NOT NULL)::INT" for expr in cast_exprs)
    select_list = ", ".join(
        f'{expr} AS "{name}"' for expr, name in zip(cast_exprs, schema.names)
    )
    return f"""(
        SELECT file_name, line_id, line, defaulted, {select_list},
               CASE WHEN fields IS NULL THEN 'bad_quote'
                    WHEN len(cells) <> {len(schema)} THEN 'field_count'
                    WHEN {parsed_count_expr} < list_count(cells) THEN 'bad_value'
                    ELSE 'loaded' END AS status
        FROM (SELECT *, if(defaulted, fields || ['direct'], fields) AS cells FROM (
            SELECT *, feed = 'user_session_channel' AND count(*) FILTER (
                line_no = 1 AND len(fields) = 2) OVER (PARTITION BY file_name) > 0 AS defaulted
            FROM {_SPLIT_LINES_SQL} WHERE feed = '{feed}'))
        WHERE line_no > 1)"""


def valid_records_sql(feed: str) -> str:
    """Build a subquery for a feed's valid records."""
    return f"(FROM {parsed_records_sql(feed)} WHERE status = 'loaded')"


def _merged(feed: str, key: str, columns: list[str]) -> str:
    select_list = ", ".join(columns)
    return f"""
        WITH source AS (
            FROM {valid_records_sql(feed)}
            QUALIFY {key} IS NULL OR line_id = max(line_id) OVER (PARTITION BY {key}))
        SELECT {select_list}, 'kept' AS action FROM {feed}_staging ANTI JOIN source USING ({key})
        UNION ALL
        SELECT {select_list}, 'updated' FROM source JOIN (SELECT {key} FROM {feed}_staging) USING ({key})
        UNION ALL
        SELECT {select_list}, 'inserted' FROM source ANTI JOIN {feed}_staging USING ({key})"""


_VIOLATION_EXPR = """
    CASE WHEN feed = 'user_session_channel' AND userid IS NULL THEN 'userid_null'
         WHEN length(sessionid) > 32 THEN 'sessionid_too_long'
         WHEN length(channel) > 32 THEN 'channel_too_long' END"""

_SESSION_RECORDS = f"""(
    SELECT *, {_VIOLATION_EXPR} AS violation, if(status = 'loaded', violation, status) AS fault FROM (
        SELECT 'user_session_channel' AS feed, * FROM {parsed_records_sql("user_session_channel")}
        UNION ALL BY NAME
        SELECT 'session_timestamp' AS feed, * FROM {parsed_records_sql("session_timestamp")}))"""

SESSION_CSV_LOAD = f"""
    SELECT feed, file_name, userid, sessionid, channel, ts FROM {_SESSION_RECORDS}
    QUALIFY count(fault) OVER (PARTITION BY feed, file_name) = 0"""

RELOADED_SESSION_TIMES = f"""
    SELECT file_name, count(*) AS n_rows FROM ({SESSION_CSV_LOAD})
    WHERE feed = 'session_timestamp' GROUP BY file_name"""

SESSION_FILE_VERDICTS = f"""
    SELECT feed, file_name, count(status) AS records, count(fault) AS bad_records,
           min(fault) AS reason
    FROM (SELECT DISTINCT feed, file_name FROM csv_lines WHERE contains(feed, 'session'))
    LEFT JOIN {_SESSION_RECORDS} USING (feed, file_name) GROUP BY feed, file_name"""

SESSION_COLUMN_CONTRACT = f"""
    SELECT line_id, userid, sessionid, channel, defaulted, violation FROM {_SESSION_RECORDS}
    WHERE feed = 'user_session_channel' AND status = 'loaded'"""

CSV_LOAD_TOLERANT = f"""
    SELECT file_name, status, {", ".join(FEEDS["address"].names)} FROM {valid_records_sql("address")}
    UNION ALL BY NAME
    SELECT file_name, status, line AS raw_line FROM {parsed_records_sql("address")}
    WHERE status <> 'loaded'"""

CSV_READ_INFERRED = f"""
    WITH cells AS (
        SELECT feed, file_name, line_no, len(fields) AS width, unnest(fields) AS cell,
               generate_subscripts(fields, 1)::INT AS position
        FROM {_SPLIT_LINES_SQL})
    SELECT feed, file_name, position, header.cell AS column_name,
           CASE count(r.cell)
               WHEN 0 THEN 'string'
               WHEN count({_try_cast_sql("r.cell", "bigint")}) FILTER (r.cell NOT LIKE '%.%') THEN 'bigint'
               WHEN count({_try_cast_sql("r.cell", "double")}) THEN 'double'
               WHEN count({_try_cast_sql("r.cell", "date")}) THEN 'date'
               WHEN count({_try_cast_sql("r.cell", "timestamp_ntz")}) THEN 'timestamp'
               ELSE 'string' END AS inferred_type,
           count(r.cell) AS n_values, count(r.line_no) - count(r.cell) AS n_nulls
    FROM (FROM cells WHERE line_no = 1) header
    LEFT JOIN (FROM cells WHERE line_no > 1) r USING (feed, file_name, width, position)
    GROUP BY feed, file_name, position, header.cell"""

_DECLARED_SCHEMA_VALUES = ", ".join(
    str(
        (feed, position, field.name, field.dataType.simpleString().removesuffix("_ntz"))
    )
    for feed, schema in FEEDS.items()
    for position, field in enumerate(schema, start=1)
)
CSV_SCHEMA_DRIFT = f"""
    WITH declared(feed, position, declared_name, declared_type) AS (VALUES {_DECLARED_SCHEMA_VALUES})
    SELECT feed, file_name, position,
           CASE WHEN declared_name IS NULL THEN 'undeclared'
                WHEN lower(column_name) IS DISTINCT FROM declared_name THEN 'renamed'
                WHEN n_values > 0 AND declared_type <> 'string'
                     AND replace(declared_type, 'bigint', 'double')
                         <> replace(inferred_type, 'bigint', 'double') THEN 'retyped' END AS issue,
           column_name, inferred_type, declared_name, declared_type
    FROM ({CSV_READ_INFERRED}) LEFT JOIN declared USING (feed, position)
    WHERE feed IN (SELECT feed FROM declared) AND issue IS NOT NULL"""

CUSTOMER_MERGE_UPSERT = _merged(
    "customer", "individual_id", FEEDS["customer"].names[:-1]
)

MERGED_ADDRESSES = _merged("address", "address_id", FEEDS["address"].names)

TYPED_DEMOGRAPHICS = f"""
    SELECT line_id, {", ".join(FEEDS["demographic"].names)} FROM {valid_records_sql("demographic")}"""

DELIVERED_TERMINATION_DATES = f"""
    SELECT line_id, individual_id, acct_suspd_date,
           strftime(acct_suspd_date, '%Y-%m') AS month_label
    FROM {valid_records_sql("termination")}"""
