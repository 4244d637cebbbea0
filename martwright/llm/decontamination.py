"""Detect benchmark items that leaked into a corpus, including edited or partly reworded copies.

Uses seed-and-extend matching: each item's rare n-grams (seeds) are joined to the corpus n-grams,
and only the passages around a hit are aligned with the item. An n-gram is rare if its words are
unlikely to co-occur by chance, or if it is the least likely one in a sliding window over the item,
which guarantees that verbatim copies are found. Seeds are not filtered by document or item
frequency, since that would miss the most widely leaked items and passages shared by many items.

Only bounded-size data is broadcast explicitly: hashed word counts, and bitmap filters that prune
non-matching n-grams and texts before the joins. The benchmark itself can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.alignment import MATCH, find_alignment_end, find_alignment_start
from martwright.llm.corpus import Corpus
from martwright.llm.words import (
    WordHashes,
    map_text_blocks,
    iter_text_blocks,
    configure_arrow_batch_size,
)
from martwright.scratch import IntermediateTables
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_COUNTER_BITS = 16
_FILTER_BITS = 26
# Documents with more candidate items than this are split across rows to limit row size.
_CANDIDATES_PER_ROW = 32
_LEAK_DTYPES = {
    "id": "int64",
    "item": "int64",
    "similarity": "double",
    "start": "int64",
    "end": "int64",
}
_LEAK_SCHEMA = "id long, item long, similarity double, start long, end long"


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for selecting seeds and for reporting a passage as a leak."""

    seed_words: int = 3
    # Minimum seed surprisal: a probability of at most 2 ** -bits under corpus word frequencies.
    min_surprise_bits: float = 30
    # This many of an item's rarest n-grams are always seeds, so that every item is detectable.
    min_seeds: int = 4
    # Required fraction of a perfect score. 0.5 allows half an item, or one with a third replaced.
    min_similarity: float = 0.5
    # Score bounds, in matching words: below the first the whole item must match; the second always passes.
    least_words: int = 8
    ample_words: int = 13

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score for a leak of an item with this many words."""
        required_words = min(self.min_similarity * item_length, self.ample_words)
        return MATCH * max(required_words, min(item_length, self.least_words))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, given benchmark ``items`` with item_id and text.

    Each leak has the ``item_id``, the ``similarity`` of the best passage as a fraction of a perfect
    score, and that passage's ``start`` and exclusive ``end`` as word offsets. Ties go to the
    earliest passage, and leaks are sorted by descending similarity, then by item. Matching ignores
    case and punctuation. Documents and items that are null, empty or shorter than a seed never
    match. Duplicate item rows count once, and items with a null or non-unique id are still searched.
    """
    corpus = Corpus(docs)
    intermediates = IntermediateTables(corpus.spark)
    texts = corpus.texts()
    # Deduplicate items by text. The struct stops collect_set from dropping null ids.
    item_ids = F.collect_set(F.struct(F.col("item_id").cast("long").alias("item_id")))
    items = items.groupBy("text").agg(item_ids.alias("ids"))
    items = intermediates.write(
        items.withColumn("item", F.monotonically_increasing_id())
    )
    seeds = intermediates.write(
        _select_seed_ngrams(items, _compute_word_surprisal(texts), config)
    )

    hits = _prefilter_ngrams(texts, _build_bitmap_filter(seeds), config).join(
        seeds, "gram"
    )
    # Force a sort-merge join: repeated item texts compress so well that Spark could broadcast a large table.
    candidates = corpus.with_texts(
        intermediates.write(_collect_candidate_items(hits, items)).hint("merge")
    )

    def align_block(block):
        return pa.Table.from_pylist(
            list(_align_candidates(block, config)), pa.schema(_LEAK_DTYPES)
        )

    leak = F.struct("item_id", "similarity", "start", "end").alias("leak")
    sorted_leaks = F.sort_array(F.collect_list(F.struct(-F.col("similarity"), leak)))[
        "leak"
    ]
    matches = map_text_blocks(candidates, align_block, _LEAK_SCHEMA)
    matches_with_ids = matches.join(items.select("item", F.inline("ids")), "item")
    leaks = matches_with_ids.groupBy("id").agg(sorted_leaks.alias("leaks"))
    return corpus.with_findings(intermediates.finish(leaks)).withColumns(
        {"contaminated": F.isnotnull("leaks"), "leaks": F.coalesce("leaks", F.array())}
    )


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Return -log2 of each word's relative corpus frequency, indexed by the top bits of its hash."""

    def count_words(batches):
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for block in iter_text_blocks(batches):
            buckets = _top_bits(
                WordHashes.without_punctuation(block["text"]).hashes, _COUNTER_BITS
            )
            counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    configure_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_words, "counter long, n long"
    )
    totals = partial_counts.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << _COUNTER_BITS)
    counts[totals["counter"].to_numpy()] += totals["n"].to_numpy()
    return -np.log2(counts / counts.sum())


def _select_seed_ngrams(
    items: DataFrame, word_surprisal: np.ndarray, config: LeakDetectionConfig
) -> DataFrame:
    """Return the rare n-grams of each ``item``, with their first and last ``offset`` in it."""

    def extract_ngrams(block):
        words = WordHashes.without_punctuation(block["text"])
        text_idx, offset, ngrams = words.windows(config.seed_words)
        word_hashes = words.hashes[
            np.add.outer(words.bounds[text_idx] + offset, range(config.seed_words))
        ]
        return pa.table(
            {
                "item": block["item"].take(text_idx),
                "offset": offset,
                "gram": ngrams.view(np.int64),
                "surprise": word_surprisal[_top_bits(word_hashes, _COUNTER_BITS)].sum(
                    axis=1
                ),
            }
        )

    ngrams = map_text_blocks(
        items, extract_ngrams, "item long, offset long, gram long, surprise double"
    )
    item_window = Window.partitionBy("item").orderBy("offset")
    lookahead = max(config.least_words - config.seed_words, 0)
    rarity_key = F.struct(-F.col("surprise"), "offset")
    # For each full window of ``least_words`` words, store its rarest n-gram's offset on its first row.
    is_full_window = F.lead("offset", lookahead).over(item_window).isNotNull()
    minimizer = F.when(
        is_full_window,
        F.min(rarity_key).over(item_window.rowsBetween(0, lookahead))["offset"],
    )
    minimizers = F.collect_list("named").over(item_window.rowsBetween(-lookahead, 0))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(rarity_key))
    is_unlikely = F.col("surprise") >= config.min_surprise_bits
    is_rare = (
        is_unlikely
        | F.array_contains(minimizers, F.col("offset"))
        | (rank <= config.min_seeds)
    )
    seeds = (
        ngrams.withColumn("named", minimizer).withColumn("rare", is_rare).filter("rare")
    )
    # For a repeated seed, the passages around its first and last offsets cover all those in between.
    min_max_offsets = F.array_distinct(F.array(F.min("offset"), F.max("offset")))
    seed_offsets = seeds.groupBy("gram", "item").agg(min_max_offsets.alias("offsets"))
    return seed_offsets.select("gram", "item", F.explode("offsets").alias("offset"))


def _build_bitmap_filter(seeds: DataFrame) -> np.ndarray:
    """Build a packed bitmap with a bit set for each seed, indexed by the top bits of its hash."""
    bit_positions = seeds.select(
        F.shiftrightunsigned("gram", 64 - _FILTER_BITS).alias("place")
    )
    sparse_bitmap = (
        bit_positions.groupBy(F.shiftright("place", 6).alias("index"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << _FILTER_BITS - 6, "<i8")
    bitmap[sparse_bitmap["index"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _prefilter_ngrams(
    texts: DataFrame, bitmap: np.ndarray, config: LeakDetectionConfig
) -> DataFrame:
    def filter_block(block):
        text_idx, position, ngrams = WordHashes.without_punctuation(
            block["text"]
        ).windows(config.seed_words)
        bit_positions = _top_bits(ngrams, _FILTER_BITS)
        hit_idx = np.flatnonzero(bitmap[bit_positions >> 3] >> (bit_positions & 7) & 1)
        hit_columns = {
            "position": position[hit_idx],
            "gram": ngrams[hit_idx].view(np.int64),
        }
        return pa.table({"id": block["id"].take(text_idx[hit_idx]), **hit_columns})

    return map_text_blocks(texts, filter_block, "id long, position long, gram long")


def _collect_candidate_items(hits: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each document's candidate items and their implied start positions, in small batches."""
    match_starts = F.sort_array(
        F.collect_set(F.col("position") - F.col("offset"))
    ).alias("origins")
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("item"))
    pairs = hits.groupBy("id", "item").agg(match_starts)
    batched = pairs.withColumn("row", F.ceil(row_number / _CANDIDATES_PER_ROW)).join(
        items, "item"
    )
    candidates = F.collect_list(F.struct("item", "text", "origins")).alias("suspects")
    return batched.groupBy("id", "row").agg(candidates).drop("row")


def _align_candidates(
    block: pa.RecordBatch, config: LeakDetectionConfig
) -> Iterator[dict]:
    """Yield the best passage for each document and candidate item, if it meets the score threshold."""
    candidates = block["suspects"].flatten()
    rows = np.repeat(
        np.arange(len(block)), block["suspects"].value_lengths().to_numpy()
    )
    texts = WordHashes.without_punctuation(block["text"])
    items = WordHashes.without_punctuation(candidates.field("text"))
    for index, (row, match_starts) in enumerate(
        zip(rows, candidates.field("origins").to_pylist())
    ):
        text, item = texts.of_text(row), items.of_text(index)
        passages = _candidate_passage_ranges(match_starts, len(item))
        alignments = [
            (start, *find_alignment_end(item, text[start:end]))
            for start, end in passages
        ]
        start, score, item_end, end = max(
            alignments, key=lambda alignment: alignment[1]
        )
        if score >= config.needed_score(len(item)):
            yield {
                "id": block["id"][row].as_py(),
                "item": candidates.field("item")[index].as_py(),
                "similarity": score / (MATCH * len(item)),
                "start": start
                + find_alignment_start(item, text[start:], item_end, end),
                "end": start + end,
            }


def _candidate_passage_ranges(
    match_starts: list[int], item_length: int
) -> list[list[int]]:
    """Return merged word ranges around the sorted start positions, padded to allow insertions."""
    passages: list[list[int]] = []
    for match_start in match_starts:
        start = max(match_start - item_length, 0)
        end = match_start + 2 * item_length
        if passages and start <= passages[-1][1]:
            passages[-1][1] = end
        else:
            passages.append([start, end])
    return passages


def _top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> 64 - n_bits).view(np.int64)
