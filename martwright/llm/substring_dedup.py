"""Exact substring deduplication by prefix doubling over word windows (n-grams).

Only the first level reads the texts and compares every window. A longer window can repeat only if
the shorter windows inside it do, and its fingerprint combines those of its two halves (Karp, Miller
and Rosenberg, 1972). Each later level therefore shuffles only the remaining candidates.

Fingerprints are 64-bit hashes, stored in the ``names`` column. A false positive requires that all
sub-windows repeat and that the fingerprint also collides. Among 10^12 such windows, this affects
about one in twenty million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import Corpus, text_or_empty, with_temp_column
from martwright.llm.parcels import (
    choose_num_buckets,
    assign_buckets,
    pack_by_bucket,
    run_boundaries,
    unpack_column,
)
from martwright.llm.words import (
    WordHashes,
    combine_hashes,
    concat_ranges,
    map_text_blocks,
    mix64,
)
from martwright.operators.frames import union_by_name
from martwright.scratch import IntermediateTables
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Windows of about this many words rarely repeat by chance, so the first level prunes the most.
_FIRST_LEVEL_WORDS = 12
_BYTES_PER_WORD = 6
_WINDOW_SCHEMA = "bucket long, ids binary, starts binary, names binary"
_SPAN_SCHEMA = "id long, removed_spans array<struct<start: long, end: long>>"


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    All occurrences are removed, whether across documents or within one, so exact duplicates and
    repeated rows become empty. Words are split on whitespace and compared without normalization.
    ``removed_spans`` lists the removed ranges as zero-based word indices, end exclusive, and
    ``n_removed`` counts the removed words. Texts shorter than the window, including null and empty
    ones, are unchanged.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    # Longer repeats cover no additional words, so doubling can stop at the window size.
    lengths = [window]
    while lengths[0] > _FIRST_LEVEL_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    corpus = Corpus(docs)
    intermediates = IntermediateTables(corpus.spark)
    *_, (length, repeated_df) = _iter_repeat_levels(corpus, lengths, intermediates)
    docs = corpus.with_findings(
        intermediates.finish(_merge_windows_into_spans(repeated_df, length))
    )

    spans = F.col("removed_spans")
    words_with_whitespace = F.regexp_extract_all(text_or_empty(), F.lit(r"\S+\s*"), 0)
    docs, words = with_temp_column(
        docs, F.when(spans.isNotNull(), words_with_whitespace)
    )
    spans_or_empty = F.coalesce(spans, F.array())
    span_lengths = F.transform(spans_or_empty, lambda span: span["end"] - span["start"])
    output_columns = {
        "text": F.when(spans.isNotNull(), _remove_spans(spans, words)).otherwise(
            F.col("text")
        ),
        "removed_spans": spans_or_empty,
        "n_removed": F.aggregate(
            span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
    }
    return docs.withColumns(output_columns).drop(words)


def add_longest_repeat_length(docs: DataFrame, shortest: int = 8) -> DataFrame:
    """Add ``repeat_words``, a lower bound on the length of each text's longest repeated passage.

    The value is the largest ``shortest * 2**k`` at which a window of the text repeats, so it is
    more than half the true length. It is 0 if no such window repeats. Use its distribution to
    choose the ``window`` for :func:`remove_repeats`.
    """
    corpus = Corpus(docs)
    intermediates = IntermediateTables(corpus.spark)
    level_dfs = [
        intermediates.write(
            _merge_windows_into_spans(repeated_df, length).select(
                "id", F.lit(length).alias("length")
            )
        )
        for length, repeated_df in _iter_repeat_levels(
            corpus, (shortest << level for level in count()), intermediates
        )
    ]
    longest_df = (
        union_by_name(level_dfs)
        .groupBy("id")
        .agg(F.max("length").alias("repeat_words"))
    )
    return corpus.with_findings(intermediates.finish(longest_df)).fillna(
        0, "repeat_words"
    )


def _iter_repeat_levels(
    corpus: Corpus, lengths: Iterable[int], intermediates: IntermediateTables
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its repeated windows, stopping after the first empty level.

    Each level discards the previous level's table. No length may exceed twice the previous one.
    """
    n_buckets = choose_num_buckets(corpus.spark, corpus.n_bytes() / _BYTES_PER_WORD)
    previous_df, previous_length = None, 0
    for length in lengths:
        if previous_df is None:
            repeated_df = intermediates.write(
                _find_repeated_windows(
                    _generate_windows(corpus, length, n_buckets), n_buckets
                )
            )
        else:
            candidates_df = _extend_windows(
                previous_df, length - previous_length, n_buckets
            )
            repeated_df = intermediates.write(
                _find_repeated_windows(candidates_df, n_buckets)
            )
            intermediates.discard(previous_df)
        yield length, repeated_df
        if repeated_df.select("bucket").isEmpty():
            return
        previous_df, previous_length = repeated_df, length


def _generate_windows(corpus: Corpus, length: int, n_buckets: int) -> DataFrame:
    def hash_windows(block):
        text_indices, starts, fingerprints = WordHashes.between_spaces(
            block["text"]
        ).windows(length)
        return _partition_by_fingerprint(
            block["id"].to_numpy()[text_indices], starts, fingerprints, n_buckets
        )

    # Sort so that a retried task builds the same blocks, since bucket assignment depends on them.
    return map_text_blocks(
        corpus.texts().sortWithinPartitions("id"), hash_windows, _WINDOW_SCHEMA
    )


def _extend_windows(
    repeated_df: DataFrame, extra_words: int, n_buckets: int
) -> DataFrame:
    """Extend windows by ``extra_words`` words wherever all of their sub-windows are repeated."""

    def extend(packed):
        ids, starts, fingerprints = _unpack_sorted_windows(packed)
        same_doc = ids[extra_words:] == ids[:-extra_words]
        left = np.flatnonzero(
            same_doc & (starts[extra_words:] == starts[:-extra_words] + extra_words)
        )
        extended_fingerprints = combine_hashes(
            fingerprints[left], fingerprints[left + extra_words]
        )
        return _partition_by_fingerprint(
            ids[left], starts[left], extended_fingerprints, n_buckets
        )

    return repeated_df.groupBy("bucket").applyInArrow(extend, _WINDOW_SCHEMA)


def _find_repeated_windows(candidates_df: DataFrame, n_buckets: int) -> DataFrame:
    """Return the windows with a duplicate fingerprint, re-bucketed by document ID."""

    def keep_repeated(packed):
        ids, starts, fingerprints = _unpack_windows(packed)
        order = np.argsort(fingerprints)
        counts = np.diff(run_boundaries(fingerprints[order]))
        repeated = np.sort(order[np.repeat(counts > 1, counts)])
        buckets = assign_buckets(mix64(ids[repeated].view(np.uint64)), n_buckets)
        return pack_by_bucket(
            buckets,
            ids=ids[repeated],
            starts=starts[repeated],
            names=fingerprints[repeated],
        )

    return candidates_df.groupBy("bucket").applyInArrow(keep_repeated, _WINDOW_SCHEMA)


def _partition_by_fingerprint(
    ids: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray, n_buckets: int
) -> pa.Table:
    """Bucket windows by fingerprint, salting locally frequent fingerprints to limit skew.

    Two occurrences stay unsalted, which is enough to mark all others in their bucket as repeated.
    The rest are salted only if there are at least two, so they still match each other in any
    bucket. Even a hot key therefore sends at most three windows per batch to its unsalted bucket.
    """
    order = np.argsort(fingerprints, kind="stable")
    counts = np.diff(run_boundaries(fingerprints[order]))
    to_salt = order[(concat_ranges(counts) >= 2) & np.repeat(counts >= 4, counts)]
    partition_keys = fingerprints.copy()
    partition_keys[to_salt] = combine_hashes(
        fingerprints[to_salt], ids[:1].view(np.uint64)
    )
    return pack_by_bucket(
        assign_buckets(partition_keys, n_buckets),
        ids=ids,
        starts=starts,
        names=fingerprints,
    )


def _merge_windows_into_spans(repeated_df: DataFrame, length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""

    def merge(packed):
        ids, starts, _ = _unpack_sorted_windows(packed)
        is_boundary = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + length)
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        endpoints = [starts[is_first], starts[is_last] + length]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        doc_offsets = run_boundaries(ids[is_first])
        spans_per_doc = pa.ListArray.from_arrays(doc_offsets, spans)
        return pa.table(
            {"id": ids[is_first][doc_offsets[:-1]], "removed_spans": spans_per_doc}
        )

    return repeated_df.groupBy("bucket").applyInArrow(merge, _SPAN_SCHEMA)


def _remove_spans(spans: Column, words: Column) -> Column:
    """Rebuild the text from the words outside the spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"]).cast("array<int>")
    ends = F.concat(spans["start"], F.array(F.size(words))).cast("array<int>")
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    return F.array_join(F.flatten(segments), "")


def _unpack_windows(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fingerprints = unpack_column(packed["names"], np.uint64)
    return unpack_column(packed["ids"]), unpack_column(packed["starts"]), fingerprints


def _unpack_sorted_windows(
    packed: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, starts, fingerprints = _unpack_windows(packed)
    order = np.lexsort((starts, ids))
    return ids[order], starts[order], fingerprints[order]
