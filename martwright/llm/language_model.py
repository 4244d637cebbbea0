"""Train an unpruned n-gram model on a corpus and score it. The model need not fit on one machine.

The corpus is split into blocks. For each n-gram length, every block shuffles its distinct n-grams
and their local counts to hash buckets and receives the global counts back. This pre-aggregation
limits skew, since a hot key contributes one record per block. Each block then builds only the part
of the backoff automaton that its texts can reach and scores them in a single pass. N-grams are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.automaton import BackoffAutomaton, NGrams
from martwright.llm.corpus import Corpus
from martwright.llm.parcels import (
    choose_num_buckets,
    assign_buckets,
    pack,
    pack_by_bucket,
    unpack,
    unpack_column,
)
from martwright.llm.words import (
    WordHashes,
    combine_hashes,
    map_text_blocks,
    sizes_to_offsets,
)
from martwright.operators.frames import union_by_name
from martwright.scratch import IntermediateTables
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Start and end markers. As the smallest hashes, they are also word ids 0 and 1 in every block.
_START, _END = 0, 1

_BLOCK_SCHEMA = """block long, n_tokens long, train_tokens long, ids binary, training binary,
    bounds binary, vocabulary binary, words binary"""
_REQUEST_SCHEMA = (
    "bucket long, hashes binary, counts binary, followers binary, block long"
)
_TOTALS_SCHEMA = "block long, bucket long, n_owned long, counts binary, followers binary, owned binary"
_SCORE_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Train on the rows where ``training`` is true, and add score columns to all rows.

    Tokens are whitespace-delimited words, lowercased for ASCII only, plus one end marker. A null or
    empty text consists of just that marker. Duplicate rows are counted every time they occur.

    ``score`` is the text's log10 probability under Witten-Bell smoothing, backing off to add-one
    smoothed unigrams, and ``base_score`` uses those unigrams alone. ``n_known`` is how many of the
    text's ``n_tokens`` occur among the ``train_tokens``. With no training rows, both scores are 0.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    corpus = Corpus(docs)
    intermediates = IntermediateTables(corpus.spark)
    texts = corpus.texts(F.coalesce(training, F.lit(False)).alias("training"))
    blocks = intermediates.write(
        map_text_blocks(texts, _TokenBlock.stored, _BLOCK_SCHEMA)
    )
    n_tokens, train_tokens = _sum_columns(blocks, "n_tokens", "train_tokens")
    n_buckets = choose_num_buckets(corpus.spark, n_tokens)

    # Count the longest n-grams first, since they give the distinct follower counts of their prefixes.
    totals: dict[int, DataFrame] = {}
    for length in range(order, 0, -1):
        requests = _build_count_requests(
            blocks, length, totals.get(length + 1), n_buckets
        )
        totals[length] = intermediates.write(
            requests.groupBy("bucket").applyInArrow(
                _aggregate_ngram_counts, _TOTALS_SCHEMA
            )
        )
    # The vocabulary size includes the start marker, which takes the slot of the unknown word.
    (vocab_size,) = _sum_columns(totals[1], "n_owned")

    def score_block(block_row, block_totals):
        return _TokenBlock.of(block_row).scores(
            block_totals, order, max(train_tokens + vocab_size, 1)
        )

    all_totals = union_by_name(
        df.withColumn("length", F.lit(length)) for length, df in totals.items()
    )
    cogrouped = blocks.groupBy("block").cogroup(all_totals.groupBy("block"))
    scores = intermediates.finish(cogrouped.applyInArrow(score_block, _SCORE_SCHEMA))
    return corpus.with_findings(
        scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _build_count_requests(
    blocks: DataFrame, length: int, higher_order_df: DataFrame | None, n_buckets: int
) -> DataFrame:
    """Pack each block's distinct n-grams of the given length into one row per hash bucket."""

    def build_block_requests(block_row, higher_order_totals):
        hashes, counts, followers = _TokenBlock.of(block_row).tally(
            length, higher_order_totals
        )
        buckets = assign_buckets(hashes, n_buckets)
        packed = pack_by_bucket(
            buckets, hashes=hashes, counts=counts, followers=followers
        )
        return packed.append_column(
            "block", pa.repeat(block_row["block"][0], len(packed))
        )

    def build_partition_requests(batches):
        for batch in batches:
            for row in range(len(batch)):
                yield from build_block_requests(batch.slice(row, 1), None).to_batches()

    if higher_order_df is None:
        return blocks.mapInArrow(build_partition_requests, _REQUEST_SCHEMA)
    ownership = higher_order_df.select("block", "bucket", "owned")
    return (
        blocks.groupBy("block")
        .cogroup(ownership.groupBy("block"))
        .applyInArrow(build_block_requests, _REQUEST_SCHEMA)
    )


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return global n-gram counts for each request in a bucket, preserving its n-gram order.

    Each n-gram seen in training is marked as ``owned`` by exactly one block to avoid double counting.
    """
    requests = requests.sort_by("block")
    request_hashes = [unpack(payload) for payload in requests["hashes"].to_pylist()]
    offsets = sizes_to_offsets([len(hashes) for hashes in request_hashes])
    unique_hashes, ngram_idx = np.unique(
        np.concatenate(request_hashes), return_inverse=True
    )
    sum_cols = ("counts", "followers")
    totals = {
        name: np.bincount(ngram_idx, unpack_column(requests[name]))[ngram_idx]
        for name in sum_cols
    }
    is_last = _last_positions(ngram_idx, len(unique_hashes))[ngram_idx] == np.arange(
        len(ngram_idx)
    )
    totals["owned"] = is_last & (totals["counts"] > 0)
    packed = {
        name: [pack(totals[name][start:end]) for start, end in pairwise(offsets)]
        for name in totals
    }
    n_owned = np.add.reduceat(totals["owned"], offsets[:-1], dtype=np.int64)
    keys = {name: requests[name] for name in ("block", "bucket")}
    return pa.table({**keys, "n_owned": n_owned, **packed})


def _last_positions(values: np.ndarray, n_distinct: int) -> np.ndarray:
    positions = np.empty(n_distinct, np.int32)
    positions[values] = np.arange(len(values), dtype=np.int32)
    return positions


def _unpack_totals(totals: pa.Table, column: str) -> np.ndarray:
    """Unpack a column into one value per distinct n-gram of a block, in hash order."""
    return unpack_column(totals.select(["bucket", column]).sort_by("bucket")[column])


@dataclass(frozen=True)
class _NGramLevel:
    """A block's distinct n-grams of one length. ``ending_at`` maps tokens to the n-grams they end."""

    hashes: np.ndarray
    ending_at: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    last_word: np.ndarray


@dataclass(frozen=True)
class _TokenBlock:
    """Concatenated texts with start and end markers, as indexes into the block's sorted vocabulary."""

    ids: np.ndarray
    training: np.ndarray
    bounds: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray

    @staticmethod
    def stored(texts: pa.RecordBatch) -> pa.Table:
        """Tokenize rows of id, text and training, and serialize them as a single block row."""
        tokenized = WordHashes.between_spaces(pc.ascii_lower(texts["text"]))
        markers = np.tile(np.array([_START, _END], np.uint64), len(texts))
        hashes = np.insert(
            tokenized.hashes, np.repeat(tokenized.bounds, 2)[1:-1], markers
        )
        training = texts["training"].to_numpy(zero_copy_only=False)
        block = _TokenBlock(
            texts["id"].to_numpy(),
            training,
            sizes_to_offsets(tokenized.counts + 2),
            *np.unique(hashes, return_inverse=True),
        )
        n_tokens = tokenized.counts + 1
        totals = {
            "n_tokens": [n_tokens.sum()],
            "train_tokens": [n_tokens[training].sum()],
        }
        packed = {name: [pack(values)] for name, values in vars(block).items()}
        return pa.table({"block": block.ids[:1], **totals, **packed})

    @classmethod
    def of(cls, block_row: pa.Table | pa.RecordBatch) -> _TokenBlock:
        """Deserialize a block from a row produced by :meth:`stored`."""
        return cls(
            *(unpack_column(block_row[name]) for name in ("ids", "training", "bounds")),
            unpack_column(block_row["vocabulary"], np.uint64),
            unpack_column(block_row["words"]).astype(np.int32),
        )

    def levels(self) -> Iterator[_NGramLevel]:
        """Yield unigrams, bigrams and so on, treating each text as left-padded with start markers."""
        word_ids = np.arange(len(self.vocabulary), dtype=np.int32)
        level = _NGramLevel(
            self.vocabulary, self.words, 0 * word_ids, 0 * word_ids, word_ids
        )
        prev_positions = np.arange(len(self.words), dtype=np.int32) - (
            self.words != _START
        )
        while True:
            yield level
            prefixes = level.ending_at[prev_positions]
            suffixes = level.ending_at
            extended_hashes = combine_hashes(
                level.hashes[prefixes], self.vocabulary[self.words]
            )
            hashes, ending_at = np.unique(extended_hashes, return_inverse=True)
            positions = _last_positions(ending_at, len(hashes))
            ending_at = ending_at.astype(np.int32)
            level = _NGramLevel(
                hashes,
                ending_at,
                prefixes[positions],
                suffixes[positions],
                self.words[positions],
            )

    def tally(
        self, length: int, higher_order_totals: pa.Table | None
    ) -> tuple[np.ndarray, ...]:
        """Return n-gram hashes, local training counts, and counts of the followers this block owns."""
        levels = islice(self.levels(), length - 1, None)
        level = next(levels)
        counts = np.bincount(
            level.ending_at, np.repeat(self.training, np.diff(self.bounds))
        )
        followers = np.zeros(len(counts))
        if higher_order_totals is not None:
            next_level = next(levels)
            is_owned = (_unpack_totals(higher_order_totals, "owned") > 0) & (
                next_level.last_word != _START
            )
            followers = np.bincount(next_level.prefix[is_owned], minlength=len(counts))
        return level.hashes, counts, followers

    def scores(
        self, totals: pa.Table, order: int, unigram_denominator: int
    ) -> pa.Table:
        """Return one row of scores per text, given the global counts of the block's n-grams."""
        levels = []
        for length, level in zip(range(1, order + 1), self.levels()):
            level_totals = totals.filter(pc.equal(totals["length"], length))
            stats = _unpack_totals(level_totals, "counts"), _unpack_totals(
                level_totals, "followers"
            )
            levels.append(NGrams(level.prefix, level.suffix, level.last_word, *stats))
        unigram_probs = (levels[0].count + 1) / unigram_denominator
        automaton = BackoffAutomaton(levels, unigram_probs, _START)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(self.words == _START, 0, values), self.bounds[:-1]
            )

        return pa.table(
            {
                "id": self.ids,
                "n_tokens": np.diff(self.bounds) - 1,
                "n_known": sum_per_text(np.sign(levels[0].count)[self.words]),
                "base_score": sum_per_text(np.log10(unigram_probs)[self.words]),
                "score": sum_per_text(automaton.traverse(self.words)),
            }
        )
