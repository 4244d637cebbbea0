"""Schema inference for CSV files, and drift detection against the declared schemas."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.csv_text import parse_field, split_fields
from martwright.functions.evaluation import eval_once
from martwright.sources.schemas import FEEDS

# Candidate types for inference, narrowest first, mapped to their reported names.
INFERRED_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp_ntz": "timestamp",
}


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column names, narrowest types and value/null counts, without sampling.

    Records with unclosed quotes, or whose field count differs from their header's, are ignored.
    Fields are aggregated by file, field count and position before being matched to headers, so
    only the counts are shuffled.
    """
    split_df = lines_df.select(
        "*", eval_once(F.expr(split_fields("line"))).alias("fields")
    )
    cells_df = split_df.filter("line <> ''").selectExpr(
        "*", "size(fields) AS width", "posexplode(fields) AS (at, cell)"
    )
    group_keys = ["feed", "file_name", "width", "at"]
    counts_df = cells_df.groupBy(
        *group_keys, F.expr("if(is_header, cell, NULL) AS column_name")
    ).agg(
        F.expr("count_if(NOT is_header AND cell <> '') AS n_values"),
        F.expr("count_if(NOT is_header AND cell = '') AS n_nulls"),
        *(
            F.expr(f"count_if(NOT is_header AND {_build_type_check_sql(t)}) AS fit_{t}")
            for t in INFERRED_TYPES
        ),
    )
    count_cols = [
        "n_values",
        "n_nulls",
        *(f"fit_{type_name}" for type_name in INFERRED_TYPES),
    ]
    column_stats_df = counts_df.groupBy(*group_keys).agg(
        F.min("column_name").alias("column_name"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    type_cases = " ".join(
        f"WHEN fit_{type_name} = n_values THEN '{label}'"
        for type_name, label in INFERRED_TYPES.items()
    )
    return column_stats_df.filter("column_name IS NOT NULL").selectExpr(
        "feed",
        "file_name",
        "at + 1 AS position",
        "nullif(column_name, '') AS column_name",
        f"CASE WHEN n_values = 0 THEN 'string' {type_cases} ELSE 'string' END AS inferred_type",
        "n_values",
        "n_nulls",
    )


def detect_schema_drift(inferred_df: DataFrame) -> DataFrame:
    """Return inferred columns that differ from their feed's declared schema, with an ``issue``.

    Columns are loaded by position, so a ``renamed`` column may actually have moved. An
    ``undeclared`` or ``retyped`` column causes records to be rejected. Integers and doubles are
    treated as compatible in both directions, because feeds may write 12 as 12.0.
    """
    declared_schemas = {
        feed: [
            {
                "name": f.name,
                "type": INFERRED_TYPES.get(f.dataType.simpleString(), "string"),
            }
            for f in schema
        ]
        for feed, schema in FEEDS.items()
    }
    schemas_by_feed = F.from_json(
        F.lit(json.dumps(declared_schemas)),
        "map<string, array<struct<name: string, type: string>>>",
    )
    comparison_df = inferred_df.filter(F.col("feed").isin(*FEEDS)).withColumn(
        "declared", F.try_element_at(schemas_by_feed[F.col("feed")], "position")
    )
    issue = """
        CASE
            WHEN declared IS NULL THEN 'undeclared'
            WHEN NOT lower(column_name) <=> declared.name THEN 'renamed'
            WHEN n_values = 0 OR declared.type IN ('string', inferred_type) THEN NULL
            WHEN declared.type NOT IN ('bigint', 'double')
              OR inferred_type NOT IN ('bigint', 'double') THEN 'retyped'
        END"""
    return comparison_df.selectExpr(
        "feed",
        "file_name",
        "position",
        f"{issue} AS issue",
        "column_name",
        "inferred_type",
        "declared.name AS declared_name",
        "declared.type AS declared_type",
    ).filter("issue IS NOT NULL")


def _build_type_check_sql(type_name: str) -> str:
    """Build SQL checking that ``cell`` parses as a type. Inference rejects 12.0 as a bigint."""
    is_parseable = f"{parse_field('cell', type_name)} IS NOT NULL"
    return (
        f"NOT contains(cell, '.') AND {is_parseable}"
        if type_name == "bigint"
        else is_parseable
    )
