"""Parse daily price bars from the JSON responses of a quote service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.csv_text import parse_field
from martwright.functions.evaluation import eval_once
from martwright.operators.frames import ensure_parallelism

# The response format: the key of the date-keyed object, and each bar field's key and type.
SERIES_KEY = "Time Series (Daily)"
BAR_FIELDS = {
    "open": ("1. open", "double"),
    "high": ("2. high", "double"),
    "low": ("3. low", "double"),
    "close": ("4. close", "double"),
    "volume": ("5. volume", "bigint"),
}

_SERIES_TYPE = "map<string, struct<{}>>".format(
    ", ".join(f"`{key}`: string" for key, _ in BAR_FIELDS.values())
)
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse each payload into ``payload_id``, ``symbol``, ``status`` and ``bars`` (newest first).

    The status is ``broken`` if the body is not a JSON object or any date or non-null number in it
    does not parse to a finite value, ``empty`` if it has no bars, and ``ok`` otherwise. ``bars`` is
    null unless the status is ``ok``. Validation is per row, needs no shuffle and never raises.
    """
    parsed_df = ensure_parallelism(
        payloads_df.select("payload_id", "symbol", "body")
    ).select("*", eval_once(_parse_body(_SERIES_TYPE)).alias("response"))
    entries = F.when(_is_json_object(F.col("response")), _sort_series_entries()).when(
        _has_non_object_series(), F.array()
    )
    entries = F.when(_is_single_json_value(), entries)
    entries_df = parsed_df.select(
        "payload_id", "symbol", eval_once(entries).alias("entries")
    )
    bars_df = entries_df.select(
        "payload_id", "symbol", eval_once(_parse_bars()).alias("bars")
    )
    status = F.expr("""
        CASE
            WHEN bars IS NULL OR exists(bars, bar -> bar IS NULL) THEN 'broken'
            WHEN size(bars) = 0 THEN 'empty'
            ELSE 'ok'
        END""")
    return bars_df.select("*", eval_once(status).alias("status")).selectExpr(
        "payload_id", "symbol", "status", "if(status = 'ok', bars, NULL) AS bars"
    )


def explode_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed payloads into one row per bar, with its symbol and ``payload_id``."""
    return parsed_df.select("symbol", F.inline("bars"), "payload_id")


def _parse_body(series_type: str) -> Column:
    """Parse the body wrapped in an outer object, since trailing text is otherwise ignored."""
    wrapped = F.concat(F.lit('{"body":'), "body", F.lit(',"whole":true}'))
    schema = (
        f"body struct<`{SERIES_KEY}`: {series_type}>, whole boolean, unparsed string"
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _is_single_json_value() -> Column:
    """Check that the body also parses as the only element of an array.

    Trailing text can be a valid continuation of an outer object or of an outer array, but never of
    both. A body that parses inside both wrappers is therefore exactly one JSON value.
    """
    return F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1


def _is_json_object(response: Column) -> Column:
    return (
        response["unparsed"].isNull() & response["whole"] & response["body"].isNotNull()
    )


def _has_non_object_series() -> Column:
    """Check for valid JSON that fails the schema only because its series is not an object."""
    response = _parse_body("string")
    return _is_json_object(response) & ~response["body"][SERIES_KEY].startswith("{")


def _sort_series_entries() -> Column:
    """Sort entries by date descending. The parser keeps duplicate dates; the last sorts first."""
    return F.expr(f"""
        sort_array(
            transform(
                coalesce(map_entries(response.body.`{SERIES_KEY}`), array()),
                (entry, place) -> struct(entry.key AS day, place AS place, entry.value AS texts)),
            false)""")


def _parse_bars() -> Column:
    """Deduplicate entries by date and parse each into a typed bar, or null if any field fails."""
    field_exprs = [f"{parse_field('entry.day', 'date')} AS date"]
    checks = ["read.bar.date IS NOT NULL"]
    for name, (key, type_name) in BAR_FIELDS.items():
        text = f"entry.texts.`{key}`"
        number = f"if({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS {type_name}), NULL)"
        field_exprs.append(f"{number} AS {name}")
        checks.append(
            f"(read.texts.`{key}` IS NULL OR abs(double(read.bar.{name})) < 'inf')"
        )
    return F.expr(f"""
        transform(
            transform(
                filter(entries, (entry, at) -> at = 0 OR entry.day <> entries[at - 1].day),
                entry -> struct(struct({", ".join(field_exprs)}) AS bar, entry.texts AS texts)),
            read -> if({" AND ".join(checks)}, read.bar, NULL))""")
