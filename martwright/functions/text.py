"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def casefold_words(text: Column | str) -> Column:
    """Tokenize like :func:`words` with case folding, so that German sharp s matches ``ss``."""
    # The trims stop the optimizer from collapsing nested case conversions into the outermost one.
    return words(F.trim(F.upper(F.trim(F.lower(text)))))


def has_words(text: Column | str) -> Column:
    """Check whether text contains at least one letter or digit."""
    return F.rlike(text, F.lit(WORD_PATTERN))


def preview(text: Column | str, length: int = 50) -> Column:
    """Truncate text for display in search results, always appending an ellipsis."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes from a string."""
    return F.translate(text, '"', "")


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URL or partition directory name, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
