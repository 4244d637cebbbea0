"""Column-level profiling statistics that do not expose any string values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from martwright.functions.numbers import is_finite

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with under 1% average error.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, even for an empty table.

    Uses a single scan and fixed-size state per task. Row, null and non-finite counts are exact.
    ``n_distinct`` is approximate and, like the min/max values, excludes nulls and non-finite numbers.
    """
    profiles = [
        _column_stats(field, position)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def _column_stats(field: StructField, position: int) -> Column:
    raw_value = value = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        value = F.when(is_finite(raw_value.cast("double")), raw_value)

    def cast_if_type(source_types: type | tuple[type, ...], target_type: str) -> Column:
        return (
            value if isinstance(field.dataType, source_types) else F.lit(None)
        ).cast(target_type)

    numeric_value = cast_if_type(NumericType, "double")
    timestamp_value = cast_if_type((DateType, TimestampNTZType), "timestamp_ntz")
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(position).alias("position"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count(raw_value)).alias("n_nulls"),
        (F.count(raw_value) - F.count(value)).alias("n_non_finite"),
        F.hll_sketch_estimate(sketch).alias("n_distinct"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(timestamp_value).alias("min_time"),
        F.max(timestamp_value).alias("max_time"),
        F.max(F.length(cast_if_type(StringType, "string"))).alias("max_length"),
    )
