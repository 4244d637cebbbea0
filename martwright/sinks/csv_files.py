"""CSV export and import that round-trip arbitrary text values."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Standard CSV: header row, quotes escaped by doubling, no trimming, and multiline quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are each read by a single task, so keep them small.
_ROWS_PER_FILE = 500_000


def export_csv(rows: DataFrame, path: str) -> None:
    """Write rows to a new directory as CSV with a header, serializing nested columns as JSON."""
    json_columns = {
        field.name: F.to_json(field.name) for field in _get_nested_fields(rows.schema)
    }
    writer = rows.withColumns(json_columns).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS).csv(path, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header, inferring the column types if no schema is given.

    Nested columns in the schema are parsed as JSON; field values are never evaluated as code.
    """
    # Unquoted empty fields are null for any nullValue; the default would also read "" as null.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    nested_fields = _get_nested_fields(schema)
    csv_fields = [
        StructField(f.name, StringType()) if f in nested_fields else f for f in schema
    ]
    df = reader.schema(StructType(csv_fields)).csv(path, mode="FAILFAST")
    return df.withColumns(
        {f.name: F.from_json(f.name, f.dataType) for f in nested_fields}
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, StructType | ArrayType | MapType)
    ]
