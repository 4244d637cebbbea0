"""Enforce NOT NULL constraints, length limits and defaults, which Parquet does not enforce.

Constraints are declared in the table schema: a non-nullable field is required, and
``max_length`` and ``default`` are stored in the field metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def varchar_field(
    name: str, max_length: int, default: str | None = None
) -> StructField:
    """Build a string field limited to ``max_length`` characters, with an optional default."""
    metadata = {"max_length": max_length} | (
        {} if default is None else {"default": default}
    )
    return StructField(name, StringType(), metadata=metadata)


def violation(schema: StructType) -> Column:
    """Return a row's first constraint violation, such as ``userid_null``, or null if it is valid."""
    return F.coalesce(
        *(check for field in schema for check in _constraint_violations(field)),
        _null_string(),
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to the schema's columns and types, failing the query on any violation.

    Missing columns are filled with their defaults. Nulls in existing columns are not replaced.
    """
    unknown_columns = set(df.columns) - set(schema.names)
    if unknown_columns:
        raise ValueError(f"The table has no columns named {sorted(unknown_columns)}")
    defaults = {
        field.name: F.lit(field.metadata.get("default"))
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(defaults).select(*map(_validated_column, schema))


def _validated_column(field: StructField) -> Column:
    value = F.col(field.name).cast(field.dataType.simpleString())
    for violation_name in _constraint_violations(field):
        error = F.raise_error(F.concat(F.lit("Column rule broken: "), violation_name))
        value = F.when(violation_name.isNull(), value).otherwise(error)
    return value.alias(field.name)


def _constraint_violations(field: StructField) -> list[Column]:
    violations = []
    if not field.nullable:
        violations.append(F.when(F.isnull(field.name), f"{field.name}_null"))
    if "max_length" in field.metadata:
        too_long = F.length(field.name) > field.metadata["max_length"]
        violations.append(F.when(too_long, f"{field.name}_too_long"))
    return violations


def _null_string() -> Column:
    return F.lit(None).cast("string")
