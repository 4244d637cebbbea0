"""Personal data (PII) detection using regexes and bootstrapped context patterns.

Addresses and numbers in a known format are the seeds. Their surrounding words become context
patterns, such as ``call me _``, and patterns and values form a bipartite graph. Each pass trusts
the patterns whose known values are mostly of one kind, and accepts the other identifier-like values
those patterns match; these become evidence for the next pass (Agichtein and Gravano, 2000).
Only DataFrame operations are used, and the graph's (pattern, value) edges are deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.evaluation import eval_once
from martwright.llm.corpus import Corpus
from martwright.scratch import IntermediateTables

# Seed regexes by kind. Lookbehinds and possessive quantifiers do not change the matches; they keep
# the search linear and prevent stack overflows on long runs of letters or digits.
SEED_REGEXES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"

# Candidate values for context patterns: digit groups, or a token containing a digit or an at sign.
_GROUPED_DIGITS = r"[(+]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(?![\p{L}@])"
_MARKED_TOKEN = r"(?=[\p{L}_.+/-]*+[0-9@])[\p{L}0-9_.+/@-]*[\p{L}0-9]"
_CANDIDATE_REGEX = rf"(?<![\p{{L}}0-9_.+/@-])(?:{_GROUPED_DIGITS}|{_MARKED_TOKEN})"
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 48
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence settings for pattern bootstrapping.

    A pattern's confidence is the weight of its dominant kind, divided by the sum of the weights of
    all its known values, ``unknown_weight`` per unknown value, and one. A seed has weight 1, and a
    learned value has ``decay`` times the confidence of its best pattern. A pattern therefore needs
    five seeds by default.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    decay: float = 0.9
    # Maximum number of pattern hops from a seed to a learned value.
    passes: int = 3


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``, each with ``kind``, ``start``, ``end``, ``resembles`` and ``confidence``.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by kind,
    in :data:`SEED_REGEXES` order with :data:`LEARNED_KIND` last, and then by start. For each kind,
    seeds are the leftmost matches that pass validation; seeds of different kinds may overlap. A
    learned value is reported wherever it does not overlap a seed, and ``resembles`` is the kind it
    was learned from, with ties going to the alphabetically last. Null and empty texts have no
    spans, and duplicate texts add no evidence.
    """
    corpus = Corpus(docs)
    intermediates = IntermediateTables(corpus.spark)
    mentions = intermediates.write(_extract_mentions(corpus.texts()))
    is_seed = F.col("kind") != LEARNED_KIND
    seeds = mentions.filter(is_seed).selectExpr(
        "*", "kind AS resembles", "1D AS confidence"
    )
    edges = intermediates.write(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    known_values = intermediates.write(
        seeds.select("value", "resembles", "confidence").distinct()
    )
    for _ in range(bootstrap.passes):
        trusted_patterns = intermediates.write(
            _select_trusted_patterns(known_values, edges, bootstrap)
        )
        previous_values = known_values
        known_values = intermediates.write(
            _expand_known_values(known_values, edges, trusted_patterns)
        )
        if known_values.count() == previous_values.count():
            break

    detections = seeds.unionByName(
        mentions.filter(~is_seed).join(known_values, "value")
    )
    kind_order = F.array_position(F.lit([*SEED_REGEXES, LEARNED_KIND]), F.col("kind"))
    span = F.struct("kind", "start", "end", "resembles", "confidence").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct(kind_order, span)))["span"]
    spans = intermediates.finish(
        detections.groupBy("id").agg(sorted_spans.alias("spans"))
    )
    return corpus.with_findings(spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _select_trusted_patterns(
    known_values: DataFrame, edges: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the patterns that reach ``min_confidence``, with their decayed confidence."""
    support_by_kind = [
        F.struct(
            F.sum(F.when(F.col("resembles") == kind, F.col("confidence"))).alias(
                "weight"
            ),
            F.lit(kind).alias("kind"),
        )
        for kind in SEED_REGEXES
    ]
    total_weight = 1 + F.sum(F.coalesce("confidence", F.lit(bootstrap.unknown_weight)))
    by_pattern = edges.join(known_values, "value", "left").groupBy("pattern")
    scored = by_pattern.agg(
        F.greatest(*support_by_kind).alias("best"), total_weight.alias("evidence")
    )
    # Round so that floating-point summation order cannot change the outcome at the threshold.
    confidence = F.round(F.col("best.weight") / F.col("evidence"), 6)
    return scored.filter(confidence >= bootstrap.min_confidence).select(
        "pattern",
        F.col("best.kind").alias("resembles"),
        (bootstrap.decay * confidence).alias("confidence"),
    )


def _expand_known_values(
    known_values: DataFrame, edges: DataFrame, trusted_patterns: DataFrame
) -> DataFrame:
    """Add the values matched by trusted patterns, keeping the most confident row per value."""
    scored_values = known_values.unionByName(
        edges.join(trusted_patterns, "pattern").drop("pattern")
    )
    best_per_value = scored_values.groupBy("value").agg(
        F.max(F.struct("confidence", "resembles")).alias("top")
    )
    return best_per_value.select("value", "top.resembles", "top.confidence")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return all seeds and all candidates that overlap no seed, with their context patterns."""
    matches = _matches(texts).filter(_passes_validation(F.col("kind"), F.col("value")))
    is_seed = F.col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("id")
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (last_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    return (
        matches.withColumn("clear", ~F.coalesce(overlaps_seed, F.lit(False)))
        .filter(is_seed | F.col("clear"))
        .select(
            "id", "kind", "start", "end", "value", _context_patterns().alias("patterns")
        )
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Return all regex matches, with offsets from a running sum of match and gap lengths."""
    regex_structs = [
        F.struct(F.lit(kind).alias("kind"), F.lit(regex).alias("form"))
        for kind, regex in (SEED_REGEXES | {LEARNED_KIND: _CANDIDATE_REGEX}).items()
    ]
    raw_matches = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select("*", F.inline(F.array(*regex_structs)))
        .withColumn("values", eval_once(F.regexp_extract_all("text", F.col("form"), 0)))
        .filter(F.size("values") > 0)
        .select(
            "id",
            "kind",
            "values",
            eval_once(F.split("text", F.col("form"))).alias("gaps"),
        )
        .select("*", F.posexplode("values").alias("number", "value"))
    )
    gap_before, gap_after = (
        F.get("gaps", F.col("number") + offset) for offset in (0, 1)
    )
    matches_with_context = raw_matches.select(
        "id",
        "kind",
        "number",
        "value",
        (F.length(gap_before) + F.length("value")).alias("advance"),
        F.right(gap_before, F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left(gap_after, F.lit(_CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(Window.partitionBy("id", "kind").orderBy("number"))
    return matches_with_context.repartition("id").withColumns(
        {"start": end - F.length("value"), "end": end}
    )


def _passes_validation(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == LEARNED_KIND, F.length(value) >= _MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    products = F.transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    digit_sums = F.transform(products, lambda n: F.when(n > 9, n - 9).otherwise(n))
    return F.aggregate(digit_sums, F.lit(0), lambda acc, n: acc + n) % 10 == 0


def _context_patterns() -> Column:
    """Build a value's context patterns, lowercased and without punctuation.

    The patterns are the previous word, the previous two, one on each side, and the next two.
    """
    words_before, words_after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_prev_word, prev_word = (
        F.try_element_at(words_before, F.lit(i)) for i in (-2, -1)
    )
    next_word, second_next_word = (
        F.try_element_at(words_after, F.lit(i)) for i in (1, 2)
    )
    return F.array_compact(
        F.array(
            F.concat(prev_word, F.lit(" _")),
            F.concat(second_prev_word, F.lit(" "), prev_word, F.lit(" _")),
            F.concat(prev_word, F.lit(" _ "), next_word),
            F.concat(F.lit("_ "), next_word, F.lit(" "), second_next_word),
        )
    )
