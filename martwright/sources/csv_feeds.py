"""Parse CSV feed lines into typed records, with a validation status for each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martwright.functions.csv_text import parse_field, split_fields
from martwright.functions.evaluation import eval_once
from martwright.operators.column_rules import violation
from martwright.scratch import materialize
from martwright.sources.landing import get_table_lines
from martwright.sources.schemas import FEEDS

_REJECTED_CONDITION = "status NOT IN ('header', 'loaded')"


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``status`` and the schema's typed columns to every header and non-empty line.

    The status is ``header``, or the first of ``bad_quote``, ``field_count`` and ``bad_value`` that
    applies, or ``loaded``. Only loaded lines have values. A file may omit trailing columns that
    have a default, by omitting them from its header; its lines are then marked ``defaulted``.
    """
    split_df = _add_expected_field_count(
        lines_df.filter("is_header OR line <> ''"), schema
    ).select("*", eval_once(F.expr(split_fields("line"))).alias("_fields"))
    exprs = {
        field.name: f"get(_fields, {position})" for position, field in enumerate(schema)
    }
    typed_df = split_df.selectExpr(
        "*",
        *(
            f"{parse_field(exprs[f.name], f.dataType.simpleString())} AS `{f.name}`"
            for f in schema
        ),
    )
    cast_failed = " OR ".join(
        f"({expr} <> '' AND `{name}` IS NULL)" for name, expr in exprs.items()
    )
    status = F.expr(f"""
        CASE
            WHEN is_header THEN 'header'
            WHEN _fields IS NULL THEN 'bad_quote'
            WHEN size(_fields) <> _width THEN 'field_count'
            WHEN {cast_failed} THEN 'bad_value'
            ELSE 'loaded'
        END""")
    return typed_df.select("*", eval_once(status).alias("status")).selectExpr(
        *lines_df.columns,
        "status",
        f"_width < {len(schema)} AS defaulted",
        *(
            _build_typed_column_sql(field, position)
            for position, field in enumerate(schema)
        ),
    )


def apply_column_rules(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Set the status of each well-formed record that violates a column rule to that rule."""
    violated_rule = F.when(F.col("status") == "loaded", violation(schema))
    return parsed_df.withColumn("status", F.coalesce(violated_rule, "status"))


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed lines to the valid records."""
    return parsed_df.filter("status = 'loaded'")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines in the quarantine schema: ``file_name``, ``reason`` and ``line``."""
    return parsed_df.filter(_REJECTED_CONDITION).selectExpr(
        "file_name", "status AS reason", "line"
    )


def summarize_file_validation(parsed_df: DataFrame) -> DataFrame:
    """Count total and rejected records per file, with one ``reason`` if any were rejected."""
    return parsed_df.groupBy("file_name").agg(
        F.expr("count_if(status <> 'header') AS records"),
        F.expr(f"count_if({_REJECTED_CONDITION}) AS bad_records"),
        F.expr(f"min(status) FILTER (WHERE {_REJECTED_CONDITION}) AS reason"),
    )


def parse_feed_records(csv_lines: DataFrame, feed: str) -> DataFrame:
    """Parse a declared feed from the ``csv_lines`` table and return its well-formed records."""
    return get_valid_records(parse_lines(get_table_lines(csv_lines, feed), FEEDS[feed]))


def _add_expected_field_count(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``_width``, the expected field count for records in each line's file."""
    max_fields = len(schema)
    min_fields = 1 + max(
        i for i, field in enumerate(schema) if "default" not in field.metadata
    )
    if min_fields == max_fields:
        return lines_df.withColumn("_width", F.lit(max_fields))
    header_width = eval_once(F.expr(f"size({split_fields('line')})"))
    short_headers_df = (
        lines_df.filter("is_header")
        .select("file_name", header_width.alias("_width"))
        .filter(F.col("_width").between(min_fields, max_fields - 1))
        .groupBy("file_name")
        .agg(F.min("_width").alias("_width"))
    )
    return lines_df.join(materialize(short_headers_df), "file_name", "left").fillna(
        {"_width": max_fields}
    )


def _build_typed_column_sql(field: StructField, position: int) -> str:
    value = f"`{field.name}`"
    if "default" in field.metadata:
        value = f"if(_width > {position}, {value}, {field.metadata['default']!r})"
    return f"CASE WHEN status = 'loaded' THEN {value} END AS `{field.name}`"
