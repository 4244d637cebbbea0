"""Line-level near-duplicate removal using an exact set-similarity join.

Each line is represented as a set of words, sorted by ascending frequency. Two similar lines share
one of their first few words (prefix filter), have similar sizes (length filter), and have enough
words left after the first shared one (positional filter; Xiao et al., 2008). Their parity bitmaps
also differ in few bits (bitmap filter; Sandes et al., 2020). The filters have no false negatives,
and the remaining candidates are verified.

A line is dropped as soon as one earlier match is found, which avoids enumerating all pairs in a
group of near duplicates. Only DataFrame operations are used; words are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.evaluation import eval_once
from martwright.llm.corpus import (
    WORD_PATTERN,
    Corpus,
    unique_column_name,
    text_or_empty,
    with_temp_column,
)
from martwright.operators.ordering import top_n_per_key
from martwright.scratch import IntermediateTables, cached
from martwright.session import temporary_settings

_LINE_KEY = ["id", "line_no"]
# Pack eight counters per row, and size Spark's fast aggregation hash map to fit all rows.
_SLOT_BITS = 3
_AGG_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18"}
# Approximate number of candidates per token in the first wave, and the growth factor per wave.
_FIRST_WAVE, _WAVE_GROWTH = 4, 16
_RANDOM_RESOLUTION = 1 << 40


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 20
) -> DataFrame:
    """Remove lines from ``text`` whose Jaccard similarity to an earlier line meets ``threshold``.

    Lines are ordered by document and then by position, and the earlier line may itself be removed.
    Text is split into lines on line feeds and into words on whitespace; words are compared without
    normalization. Blank lines and null or empty texts are preserved. Among duplicate texts and
    rows, only the first keeps its words. ``removed_lines`` lists the zero-based numbers of the
    removed lines.

    Word frequencies are estimated with ``2 ** counter_bits`` hashed counters, which are broadcast.
    The number of counters affects performance but never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    corpus = Corpus(docs)
    intermediates = IntermediateTables(corpus.spark)
    distinct_lines = _get_distinct_lines(
        corpus, counter_bits, min_similarity, intermediates
    )
    # Truncated join keys sort faster, and a collision only adds a candidate pair to be filtered.
    prefix_entries = distinct_lines.select(
        "*", F.posexplode("prefix").alias("place", "token")
    ).selectExpr(
        *_LINE_KEY,
        "token & 4294967295 AS token",
        "size",
        "size - place AS rest",
        "bits_a",
        "bits_b",
    )
    is_different_line = F.expr("a.id != b.id OR a.line_no != b.line_no")
    candidates = prefix_entries.alias("a").join(
        prefix_entries.alias("b"),
        _candidate_pair_filter(min_similarity) & is_different_line,
        "semi",
    )
    duplicates = _find_duplicate_lines(
        intermediates.write(candidates), corpus, min_similarity, intermediates
    )

    retained_lines = distinct_lines.select(*_LINE_KEY).join(
        duplicates, _LINE_KEY, "anti"
    )
    temp_col_name = unique_column_name(docs, "kept_lines")
    retained_lines = intermediates.finish(
        retained_lines.groupBy("id").agg(F.collect_list("line_no").alias(temp_col_name))
    )
    return _filter_lines(
        corpus.with_findings(retained_lines), F.col(temp_col_name)
    ).drop(temp_col_name)


def _get_distinct_lines(
    corpus: Corpus,
    counter_bits: int,
    min_similarity: Fraction,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the first line per distinct word set, with its ``size``, bitmap and ``prefix``."""
    lines = corpus.texts().select(
        "id", F.posexplode(_split_normalized_lines()).alias("line_no", "line")
    )
    with cached(lines.select(*_LINE_KEY, _hash_word_set(F.col("line")))) as word_sets:
        words = word_sets.select(*_LINE_KEY, F.explode("words").alias("word"))
        with temporary_settings(corpus.spark, _AGG_HASH_MAP_CONF):
            frequency_levels = intermediates.write(
                _compute_frequency_levels(words, counter_bits)
            )
        distinct_lines = top_n_per_key(
            _compute_parity_signatures(words),
            ["fingerprint", "bits_a", "bits_b"],
            _LINE_KEY,
        )
        prefixes = _compute_prefixes(
            word_sets, frequency_levels, counter_bits, min_similarity
        )
        return intermediates.write(
            distinct_lines.drop("fingerprint").join(prefixes, _LINE_KEY)
        )


def _split_normalized_lines() -> Column:
    """Split ``text`` into lines, replacing other whitespace with spaces.

    Words can then be split on a single character, which is faster than a regex.
    """
    text = normalized = F.col("text")
    has_control_chars = F.lit(False)
    for control_char in "\t\v\f\r":
        normalized = F.replace(normalized, F.lit(control_char), F.lit(" "))
        has_control_chars |= text.contains(control_char)
    return F.split(F.when(has_control_chars, normalized).otherwise(text), "\n")


def _hash_word_set(line: Column) -> Column:
    hashes = F.transform(F.split(line, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit("")))).alias("words")


def _counter_index(word: Column, counter_bits: int) -> Column:
    return F.shiftrightunsigned(word, 64 - counter_bits)


def _compute_frequency_levels(words: DataFrame, counter_bits: int) -> DataFrame:
    """Return a single row with each counter's frequency level: twice the log2 of its count."""
    n_slots = 1 << _SLOT_BITS
    counter_ids = words.select(
        _counter_index(F.col("word"), counter_bits).cast("int").alias("id")
    )
    padding_rows = words.sparkSession.range(0, 1 << counter_bits, n_slots).selectExpr(
        "int(id)"
    )
    counts = [
        F.count_if(F.col("id").bitwiseAND(n_slots - 1) == slot)
        for slot in range(n_slots)
    ]
    level_rows = (
        counter_ids.union(padding_rows)
        .groupBy(F.shiftright("id", _SLOT_BITS).alias("row"))
        .agg(
            F.array(*((2 * F.log2(count + 1)).cast("byte") for count in counts)).alias(
                "levels"
            )
        )
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("row", "levels")))
    return level_rows.agg(F.flatten(sorted_rows["levels"]).alias("levels"))


def _compute_parity_signatures(words: DataFrame) -> DataFrame:
    """Compute each line's ``size``, ``fingerprint`` and 128-bit bitmap (each word flips a bit)."""
    parity_template = "bit_xor(shiftleft({} >> 6 & 1, int(word & 63)))"
    return words.groupBy(*_LINE_KEY).agg(
        F.count("*").alias("size"),
        F.bit_xor("word").alias("fingerprint"),
        F.expr(parity_template.format("word")).alias("bits_a"),
        F.expr(parity_template.format("~word")).alias("bits_b"),
    )


def _compute_prefixes(
    word_sets: DataFrame,
    frequency_levels: DataFrame,
    counter_bits: int,
    min_similarity: Fraction,
) -> DataFrame:
    """Return each line's rarest words as sorted tokens with the frequency level in the top byte."""

    def to_token(word: Column) -> Column:
        # Levels are never null, but Spark only sorts unboxed primitives if the type is non-nullable.
        level = F.zeroifnull(
            F.col("levels")[_counter_index(word, counter_bits)].cast("long")
        )
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(word, 8))

    # A match lacks at most this many of the line's words, so a prefix one word longer must overlap.
    max_missing = f"int(size(words) * {min_similarity.denominator - min_similarity.numerator}L div {min_similarity.denominator})"
    prefix = F.slice(
        F.sort_array(F.transform("words", to_token)), 1, F.expr(max_missing) + 1
    )
    return word_sets.withColumn("levels", frequency_levels.scalar()).select(
        *_LINE_KEY, prefix.alias("prefix")
    )


def _extract_word_sets(texts: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of the lines listed in each text's ``wanted`` column."""
    split_texts = texts.select(
        "id", "wanted", eval_once(_split_normalized_lines()).alias("lines")
    )
    exploded = split_texts.withColumn("line_no", F.explode("wanted"))
    selected_lines = exploded.select(
        *_LINE_KEY, eval_once(F.get("lines", "line_no")).alias("line")
    )
    return selected_lines.select(*_LINE_KEY, _hash_word_set(F.col("line")))


def _candidate_pair_filter(min_similarity: Fraction) -> Column:
    """Build the join condition for prefix entries ``a`` and ``b``.

    The filters assume that the entries' token is the first one the two lines share.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    hamming_distance = "bit_count(a.bits_a ^ b.bits_a) + bit_count(a.bits_b ^ b.bits_b)"
    prefix_filter = "a.token = b.token"
    bitmap_filter = f"{denominator + numerator}L * ({hamming_distance}) <= {denominator - numerator} * (a.size + b.size)"
    length_filter = f"{denominator} * least(a.size, b.size) >= {numerator} * greatest(a.size, b.size)"
    positional_filter = f"{denominator + numerator} * least(a.rest, b.rest) >= {numerator} * (a.size + b.size)"
    return F.expr(
        " AND ".join([prefix_filter, bitmap_filter, length_filter, positional_filter])
    )


def _find_duplicate_lines(
    candidates: DataFrame,
    corpus: Corpus,
    min_similarity: Fraction,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the lines with a verified earlier match, given the prefix entries with candidates.

    Each token's entries are randomly assigned to batches (waves) of increasing size, which are
    joined one at a time as the earlier side. A line with many matches finds one early and is
    excluded from later waves, so only lines with few matches reach the large ones. Each wave
    therefore generates few pairs per line, and no duplicate is missed.
    """
    candidate_lines = intermediates.write(
        candidates.groupBy("id").agg(F.collect_set("line_no").alias("wanted"))
    )
    word_sets = intermediates.write(
        _extract_word_sets(corpus.with_texts(candidate_lines))
    )
    # Rename both sides the same way so Spark sees one plan and shuffles the words once per wave.
    later_key, earlier_key = (
        [f"{side}_{name}" for name in _LINE_KEY] for side in ("later", "earlier")
    )
    later_words = word_sets.toDF(*later_key, "later_words")
    earlier_words = word_sets.toDF(*earlier_key, "earlier_words")

    random_fraction = (
        F.pmod(F.xxhash64(*_LINE_KEY), F.lit(_RANDOM_RESOLUTION)) / _RANDOM_RESOLUTION
    )
    ranked = candidates.join(
        intermediates.write(candidates.groupBy("token").count()), "token"
    )
    ranked = intermediates.write(
        ranked.withColumn("turn", random_fraction * F.col("count"))
    )
    is_later = F.expr("a.id > b.id OR a.id = b.id AND a.line_no > b.line_no")
    intersection_size = F.size(F.array_intersect("later_words", "earlier_words")).cast(
        "long"
    )
    total_size = F.size("later_words").cast("long") + F.size("earlier_words")
    is_similar = (
        min_similarity.denominator + min_similarity.numerator
    ) * intersection_size >= min_similarity.numerator * total_size

    duplicates = word_sets.select(*_LINE_KEY).limit(0)
    pending = ranked
    wave_start = 0
    wave_end = _FIRST_WAVE
    while not pending.isEmpty():
        wave = ranked.filter((F.col("turn") >= wave_start) & (F.col("turn") < wave_end))
        pairs = (
            pending.alias("a")
            .join(wave.alias("b"), _candidate_pair_filter(min_similarity) & is_later)
            .select("a.id", "a.line_no", "b.id", "b.line_no")
            .toDF(*later_key, *earlier_key)
            .distinct()
        )
        pairs_with_words = pairs.join(earlier_words, earlier_key).join(
            later_words, later_key
        )
        verified = intermediates.write(
            pairs_with_words.filter(is_similar)
            .select(*later_key)
            .distinct()
            .toDF(*_LINE_KEY)
        )
        duplicates = duplicates.union(verified)
        pending = intermediates.write(
            pending.filter(F.col("count") > wave_end).join(verified, _LINE_KEY, "anti")
        )
        wave_start = wave_end
        wave_end = wave_end * _WAVE_GROWTH
    return duplicates


def _filter_lines(docs: DataFrame, retained_line_nos: Column) -> DataFrame:
    """Keep only blank lines and those in ``retained_line_nos``, and add ``removed_lines``."""
    docs, lines = with_temp_column(docs, F.split(text_or_empty(), "\n"))
    line_nos = F.sequence(F.lit(0), F.size(lines) - 1)
    other_line_nos = F.array_except(line_nos, F.coalesce(retained_line_nos, F.array()))
    docs, removed_line_nos = with_temp_column(
        docs, F.filter(other_line_nos, lambda n: lines[n].rlike(WORD_PATTERN))
    )
    remaining_lines = F.transform(
        F.array_except(line_nos, removed_line_nos), lambda n: lines[n]
    )
    text = F.when(
        F.size(removed_line_nos) > 0, F.array_join(remaining_lines, "\n")
    ).otherwise(F.col("text"))
    return docs.withColumns({"text": text, "removed_lines": removed_line_nos}).drop(
        lines, removed_line_nos
    )
