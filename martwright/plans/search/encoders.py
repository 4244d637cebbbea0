"""Text encoders that add an L2-normalized ``vector`` column, all zeros for text without words.

The built-in encoders are lexical. For semantic search, pass a pretrained sentence model to
:func:`model_encoder`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import casefold_words, words
from martwright.functions.vectors import DIMENSION, from_matrix, l2_normalize_rows
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a DataFrame, the name of its unique key and a text column, and adds a ``vector`` column.
Encoder = Callable[[DataFrame, str, Column], DataFrame]
TextModel = Callable[[Sequence[str]], np.ndarray]

_SLOTS_PER_WORD = 6


def hashed_encoder(text: Column, dimension: int = DIMENSION) -> Column:
    """Encode text with signed feature hashing (Weinberger et al., 2009), using MD5 for portability.

    The first eight hex digits of a word's hash determine its index, and the ninth its sign.
    """

    @F.arrow_udf("array<float>")
    def vectorize_hashes(hashes: pa.Array) -> pa.Array:
        prefixes, sign_digits = np.divmod(hashes.flatten().to_numpy(), 16)
        row_indices = pc.list_parent_indices(hashes).to_numpy()
        shape = (len(hashes), dimension)
        return from_matrix(
            _build_normalized_vectors(
                shape,
                row_indices,
                prefixes % dimension,
                np.where(sign_digits < 8, 1, -1),
            )
        )

    def hash_word(word: Column) -> Column:
        return F.conv(F.substring(F.md5(word), 1, 9), 16, 10).cast("bigint")

    return vectorize_hashes(F.transform(words(text), hash_word))


def model_encoder(
    load_model: Callable[[], TextModel], batch_size: int = 100
) -> Encoder:
    """Create an encoder from any model that maps a list of texts to an embedding matrix.

    ``load_model`` runs once per task, on the executor. Nulls are encoded as empty strings.
    """

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            embeddings = [
                model(texts[i : i + batch_size])
                for i in range(0, len(texts), batch_size)
            ]
            yield from_matrix(np.concatenate(embeddings, dtype=np.float32))

    return lambda df, _, text: df.withColumn("vector", encode(text))


def word_encoder(weights: DataFrame | None = None) -> Encoder:
    """Create a random indexing encoder: a weighted sum of fixed sparse random word vectors.

    ``weights`` from :func:`word_weights` are applied with a join, so the vocabulary can be any
    size. Words without a weight default to 1.
    """

    def encode(df: DataFrame, key: str, text: Column) -> DataFrame:
        if weights is None:
            terms = F.transform(
                casefold_words(text), lambda word: _term_struct(word, F.lit(1.0))
            )
            return df.withColumn("vector", _random_index(terms))
        tokens = df.select(key, F.explode(casefold_words(text)).alias("word"))
        term = _term_struct(F.col("word"), F.coalesce("weight", F.lit(1.0)))
        grouped = tokens.join(weights, "word", "left").groupBy(key)
        with_terms = df.join(
            grouped.agg(F.collect_list(term).alias("_terms")), key, "left"
        )
        return with_terms.withColumn("vector", _random_index(F.col("_terms"))).drop(
            "_terms"
        )

    return encode


def word_weights(texts: DataFrame) -> DataFrame:
    """Compute the inverse document frequency (IDF) of each word in the ``text`` column.

    Weights range from near 0 for a word in every document to 1 for a word in only one.
    """
    doc_words = texts.select(
        F.explode(F.array_distinct(casefold_words("text"))).alias("word")
    )
    idf = 1 - F.log(texts.count() + 2.0, F.count("*"))
    return doc_words.groupBy("word").agg(idf.alias("weight"))


def _term_struct(word: Column, weight: Column) -> Column:
    return F.struct(F.xxhash64(word).alias("hash"), weight.alias("weight"))


def _random_index(terms: Column) -> Column:
    """Vectorize terms by hashing each to several indices, making a full collision unlikely."""

    @F.arrow_udf("array<float>")
    def vectorize_terms(term_lists: pa.Array) -> pa.Array:
        hashes, weights = (field.to_numpy() for field in term_lists.flatten().flatten())
        # Sum in hash order so identical texts produce bit-identical vectors.
        order = np.argsort(hashes)
        row_indices = pc.list_parent_indices(term_lists).to_numpy()[order, None]
        # Each digit of a word's hash, in base 2 * DIMENSION, encodes an index and a sign.
        base = 2 * DIMENSION
        powers = base ** np.arange(_SLOTS_PER_WORD, dtype=np.uint64)
        digits = (hashes.view(np.uint64)[order, None] // powers % base).astype(np.int64)
        signed_weights = (digits % 2 * 2 - 1) * weights[order, None]
        return from_matrix(
            _build_normalized_vectors(
                (len(term_lists), DIMENSION), row_indices, digits // 2, signed_weights
            )
        )

    return vectorize_terms(terms)


def _build_normalized_vectors(
    shape: tuple[int, int],
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Scatter-add ``values`` into a zero matrix and L2-normalize its rows."""
    flat_indices = (row_indices * shape[1] + col_indices).ravel()
    return l2_normalize_rows(
        np.bincount(flat_indices, values.ravel(), shape[0] * shape[1]).reshape(shape)
    )
