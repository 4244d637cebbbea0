"""SQL expressions for strict parsing of lines and fields in the feeds' CSV dialect.

Spark's built-in CSV reader silently repairs malformed quotes, accepts many number and date
formats, and validates only the columns a query reads. The feeds need one validation result per
line, regardless of column pruning. These functions return SQL strings because a wide feed needs
hundreds of expressions.
"""

from __future__ import annotations

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"

# Accepted text format for each data type in a feed.
TYPE_PATTERNS = {
    "bigint": r"-?\d+(?:\.0)?",
    "double": r"-?\d+(?:\.\d+)?",
    "date": _DAY,
    "timestamp_ntz": _DAY + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?",
}


def split_fields(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or null if its quoting is malformed."""
    return rf"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
            WHEN {line} RLIKE r'^{_FIELD}(?:,{_FIELD})*+\z' THEN transform(
                regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1),
                field -> if(
                    startswith(field, '"'),
                    replace(substr(field, 2, length(field) - 2), '""', '"'),
                    field))
        END"""


def parse_field(text: str, type_name: str) -> str:
    """Return SQL that casts a field to the given type, or null if the field is empty or invalid."""
    if type_name == "string":
        return f"nullif({text}, '')"
    value = f"substring_index({text}, '.', 1)" if type_name == "bigint" else text
    is_valid = rf"{text} RLIKE r'^{TYPE_PATTERNS[type_name]}\z'"
    return f"CASE WHEN {is_valid} THEN try_cast({value} AS {type_name}) END"
