"""Rule-based quality filtering: drop bad lines, then filter documents by the fraction removed.

Everything is a row-level column expression, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    WORD_PATTERN,
    split_words,
    text_or_empty,
    with_temp_column,
)

# Lowercase phrases typical of legal notices, consent banners and other web page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "general public license",
    "licensed under",
    "lorem ipsum",
    "mit license",
    "privacy policy",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "uses cookies",
    "©",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|•]| [>›·/] "
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?!\S)|[。！？؟।]"""
_REPEATED_PUNCTUATION = r"[!?]{2,}"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters."""

    # Flag lines with a menu separator or repeated punctuation once per this many characters.
    chars_per_mark: int = 40
    max_symbol_share: float = 0.1
    # Longer lines that contain a boilerplate phrase are treated as ordinary prose.
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 1 / 3
    min_words: int = 50
    max_repeat_share: float = 0.5

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null. Blank lines always pass."""
        length = F.length(line)

        def count_matches(pattern: str) -> Column:
            return F.regexp_count(line, F.lit(pattern))

        def has_high_density(pattern: str) -> Column:
            return count_matches(pattern) >= F.greatest(
                length / self.chars_per_mark, F.lit(2)
            )

        phrase_regex = (
            "|".join(rf"\Q{phrase}\E" for phrase in self.boilerplate_phrases) or "(?!)"
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None))
            .when(has_high_density(_MENU_SEPARATOR), "navigation")
            .when(
                (length <= self.max_notice_chars) & F.lower(line).rlike(phrase_regex),
                "boilerplate",
            )
            .when(count_matches(_SYMBOL) > length * self.max_symbol_share, "symbols")
            .when(
                ~line.rlike(_SENTENCE_END) | has_high_density(_REPEATED_PUNCTUATION),
                "punctuation",
            )
        )


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the columns of :func:`add_text_metrics` and :func:`clean_lines`, plus two quality flags.

    ``base_failed`` is true if the original text is too short or too repetitive. ``kept`` is true if
    it is neither and cleaning removes at most ``max_lost_share`` of it. Values exactly at a
    threshold pass. Null and empty texts have no words and fail. Rows are evaluated independently,
    so duplicates get the same flags.
    """
    is_repetitive = F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words")
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return clean_lines(add_text_metrics(docs), rules).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply the line rules, adding ``clean_text``, ``removed_lines`` and ``lost_share``.

    ``removed_lines`` lists each removed line with the rule it violated. Lines are split on line
    feeds and numbered from 0. ``lost_share`` is the fraction of characters removed, which is 0 for
    null or empty text.
    """

    def label_line(line: Column, line_no: Column) -> Column:
        rule = rules.broken_by(line)
        return F.struct(
            line_no.alias("line_no"), line.alias("line"), rule.alias("rule")
        )

    docs, lines = with_temp_column(
        docs, F.transform(F.split(text_or_empty(), "\n"), label_line)
    )
    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
    docs, clean_text = with_temp_column(docs, F.array_join(valid_lines["line"], "\n"))
    original_length = F.length(text_or_empty())
    output_columns = {
        "clean_text": clean_text,
        "removed_lines": F.filter(lines, lambda line: line["rule"].isNotNull()),
        "lost_share": (original_length - F.length(clean_text))
        / F.greatest(original_length, F.lit(1)),
    }
    return docs.withColumns(output_columns).drop(lines, clean_text)


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add document-level text metrics, all zero for null or empty text.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    docs, words = with_temp_column(docs, split_words(text_or_empty()))
    docs, ngrams = with_temp_column(docs, _sorted_ngrams(words))
    lines_with_words = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    docs, lines = with_temp_column(docs, lines_with_words)
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(ngrams),
    }
    metrics_df = docs.withColumns(
        {name: metric.cast("long") for name, metric in metrics.items()}
    )
    return metrics_df.drop(words, ngrams, lines)


def _sorted_ngrams(words: Column) -> Column:
    """Return all word n-grams with their ``start`` index, sorted so duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    shifted = [
        F.slice(words, i + 1, n_ngrams).alias(f"word{i}") for i in range(_REPEAT_WINDOW)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_ngrams), 1, n_ngrams)
    return F.sort_array(F.arrays_zip(*shifted, starts.alias("start")))


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    def matches_at(ngram: Column, index: Column) -> Column:
        other = F.get(ngrams, index)
        fields = (f"word{i}" for i in range(_REPEAT_WINDOW))
        return reduce(and_, (ngram[field] == other[field] for field in fields))

    repeated = F.filter(
        ngrams, lambda ngram, i: matches_at(ngram, i - 1) | matches_at(ngram, i + 1)
    )
    positions = F.transform(
        repeated["start"], lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
