"""Vectorized 64-bit hashing of words and word n-grams, computed directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from martwright.session import register_pickle_by_value, get_unset_settings

register_pickle_by_value(__name__)

# Bytes of text a Python worker processes at a time. Intermediate arrays use about 40x as much.
BLOCK_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class WordHashes:
    """Concatenated word hashes of a batch of texts. Text i spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordHashes:
        """Split the texts on ASCII whitespace and hash each word."""
        data, offsets = utf8_bytes(texts)
        return cls._of_runs(data, offsets, ~is_space(data))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> WordHashes:
        """Hash lowercased words, split on whitespace and ASCII, Latin-1 or typographic punctuation."""
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        # U+0080 to U+00BF start with the byte C2, and U+2000 to U+207F with E2 80 or E2 81.
        latin1_starts = np.flatnonzero(data == 0xC2)
        typographic_starts = np.flatnonzero(data == 0xE2)
        typographic_starts = typographic_starts[data[typographic_starts + 1] <= 0x81]
        is_word_byte[np.add.outer(latin1_starts, range(2))] = False
        is_word_byte[np.add.outer(typographic_starts, range(3))] = False
        return cls._of_runs(data, offsets, is_word_byte)

    @classmethod
    def _of_runs(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> WordHashes:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(_hash_slices(data, starts, ends), np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position and hash of every n-gram of ``length`` words.

        N-grams never cross text boundaries.
        """
        window_counts = np.maximum(self.counts - length + 1, 0)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = concat_ranges(window_counts)
        n_starts = max(len(self.hashes) - length + 1, 0)
        rolling_hashes = np.zeros(n_starts, np.uint64)
        for shift in range(length):
            rolling_hashes *= _GOLDEN_GAMMA
            rolling_hashes += self.hashes[shift : shift + n_starts]
        return (
            text_indices,
            starts,
            mix64(rolling_hashes[self.bounds[text_indices] + starts]),
        )

    def padded(self, min_length: int) -> WordHashes:
        """Return a copy with each text right-padded with zeros to at least ``min_length`` words."""
        pad_sizes = np.maximum(min_length - self.counts, 0)
        hashes = np.insert(self.hashes, np.repeat(self.bounds[1:], pad_sizes), 0)
        return WordHashes(hashes, self.bounds + sizes_to_offsets(pad_sizes))


def map_text_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows with about :data:`BLOCK_BYTES` of ``text`` each."""

    def process_partition(batches):
        for block in iter_text_blocks(batches):
            yield from func(block).to_batches()

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BLOCK_BYTES`, unless the session already sets a limit."""
    defaults = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
    for key, value in get_unset_settings(spark, defaults).items():
        spark.conf.set(key, value)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about :data:`BLOCK_BYTES` of ``text``."""
    for batch in batches:
        _, offsets = utf8_bytes(batch["text"])
        n_blocks = max(round(offsets[-1] / BLOCK_BYTES), 1)
        split_points = np.searchsorted(
            offsets, np.arange(n_blocks) * offsets[-1] / n_blocks
        )
        for start, end in pairwise(np.unique([*split_points, len(batch)])):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., size - 1`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice by summing its mixed 8-byte chunks, keyed by their distance from its end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(n_chunks)
    remaining_bytes = np.repeat(ends, n_chunks) - chunk_starts
    chunks = uint64_view[chunk_starts] & masks[np.minimum(remaining_bytes, 8)]
    prefix_sums = np.cumsum(
        mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)
    )
    return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))
