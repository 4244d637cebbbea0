"""Compression-based text quality classifier trained on good and bad examples.

The examples of each label are split into folds, and a Zstandard dictionary is trained per fold. A
text's compression gain is its mean compressed size with the bad dictionaries minus that with the
good ones, per byte of text. Platt scaling converts the gain into a probability (Platt, 1999). It is
fitted out-of-fold: each training example is measured only with the other folds' dictionaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import text_or_empty, with_temp_column
from martwright.llm.words import configure_arrow_batch_size
from martwright.scratch import materialize
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_FOLDS = 4
_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 110 << 10
# Compress in chunks, because a long text's own history soon outweighs the trained dictionary.
_CHUNK_BYTES = 2 << 10
# Smoothing term added to the text length, so a byte saved on a short text is not strong evidence.
_DAMPING_BYTES = 200


@dataclass(frozen=True)
class CompressionClassifier:
    """Fitted model with one dictionary per fold and label, plus logistic calibration parameters."""

    good: tuple[bytes, ...]
    bad: tuple[bytes, ...]
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, 1 if ``score >= 0.5``.

        Only the text is read, and no shuffle is needed. Null and empty texts have zero compression
        gain, and identical texts get the same score.
        """
        good_dicts, bad_dicts, slope, intercept = astuple(self)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            mean_gain = _compression_gains(
                good_dicts, bad_dicts, texts.to_pylist()
            ).mean(axis=0)
            return pa.array(_sigmoid(slope * mean_gain + intercept))

        configure_arrow_batch_size(docs.sparkSession)
        docs, score = with_temp_column(
            docs, predict_probability(text_or_empty().cast("binary"))
        )
        prediction_columns = {"score": score, "predicted": (score >= 0.5).cast("int")}
        return docs.withColumns(prediction_columns).drop(score)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4_000,
    max_bytes: int = 16 << 20,
) -> CompressionClassifier:
    """Train a classifier on documents labeled 1 (good) or 0 (bad), joined on ``doc_id``.

    For each label, up to ``max_examples`` distinct texts totaling at most ``max_bytes`` are sampled
    by hash. Other labels, null ids and empty texts are ignored, and a text with both labels is an
    example of both. If either label has no examples, every text scores the smoothed prior of label 1.
    """
    doc_labels = labels.select(
        "doc_id", F.col(label).cast("int").alias("label")
    ).distinct()
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("binary")
    )
    text_sizes = texts.select("doc_id", "key", F.length("text").alias("size")).filter(
        "size > 0"
    )
    labeled_examples = materialize(
        text_sizes.join(doc_labels, "doc_id").drop("doc_id").distinct()
    )
    examples_by_label = [
        labeled_examples.filter(F.col("label") == value) for value in (1, 0)
    ]

    keys_by_label = [
        _sample_example_keys(examples, max_examples, max_bytes)
        for examples in examples_by_label
    ]
    sampled_keys = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(sum(keys_by_label, []), "int64")})
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_keys), "key", "semi")
        .select("key", "text")
        .distinct()
    )
    text_by_key = dict(sampled_texts.collect())
    good_texts, bad_texts = (
        [bytes(text_by_key[key]) for key in keys] for keys in keys_by_label
    )
    return _train(
        good_texts, bad_texts, *(examples.count() for examples in examples_by_label)
    )


def _sample_example_keys(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> list[int]:
    keys = []
    for key, size in examples.select("key", "size").orderBy("key").take(max_examples):
        if size <= max_bytes:
            keys.append(key)
            max_bytes -= size
    return keys


def _train(
    good_texts: list[bytes], bad_texts: list[bytes], n_good: int, n_bad: int
) -> CompressionClassifier:
    """Fit on sampled texts; ``n_good`` and ``n_bad`` are the class counts before sampling."""
    if not good_texts or not bad_texts:
        return CompressionClassifier(
            (b"",), (b"",), 0.0, float(np.log((n_good + 1) / (n_bad + 1)))
        )
    # Use the same dictionary size for both labels, or the majority class would win on any text.
    min_sample_bytes = min(sum(map(len, texts)) for texts in (good_texts, bad_texts))
    dict_size = min(_DICTIONARY_BYTES, min_sample_bytes // _NUM_FOLDS)
    dictionaries = [
        tuple(
            _train_dictionary(texts[fold::_NUM_FOLDS], dict_size)
            for fold in range(_NUM_FOLDS)
        )
        for texts in (good_texts, bad_texts)
    ]
    sample_counts = np.array([len(good_texts), len(bad_texts)])
    fold_ids = np.concatenate(
        [np.arange(count) % _NUM_FOLDS for count in sample_counts]
    )
    is_out_of_fold = np.arange(_NUM_FOLDS)[:, None] != fold_ids
    mean_gain = _compression_gains(*dictionaries, good_texts + bad_texts).mean(
        axis=0, where=is_out_of_fold
    )

    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.repeat(
        [1 - 1 / (len(good_texts) + 2), 1 / (len(bad_texts) + 2)], sample_counts
    )
    weights = np.repeat([n_good, n_bad] / sample_counts, sample_counts)
    return CompressionClassifier(
        *dictionaries, *_fit_logistic(mean_gain, targets, weights)
    )


def _train_dictionary(texts: Sequence[bytes], dict_size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there is too little data."""
    try:
        return zstandard.train_dictionary(
            dict_size, list(texts), k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:dict_size]


def _compression_gains(
    good_dicts: Sequence[bytes], bad_dicts: Sequence[bytes], texts: list[bytes]
) -> np.ndarray:
    """Return the bytes the good dictionary saves per byte of text, for each fold and text."""
    chunked_texts = [
        [t[start : start + _CHUNK_BYTES] for start in range(0, len(t), _CHUNK_BYTES)]
        for t in texts
    ]

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        ).compress
        return np.array(
            [sum(map(len, map(compress, chunks))) for chunks in chunked_texts]
        )

    bytes_saved = np.array(
        [
            compressed_sizes(bad_dict) - compressed_sizes(good_dict)
            for good_dict, bad_dict in zip(good_dicts, bad_dicts)
        ]
    )
    return bytes_saved / (np.array([len(text) for text in texts]) + _DAMPING_BYTES)


def _fit_logistic(
    x: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept using Newton's method with a backtracking line search."""
    design_matrix = np.column_stack([x, np.ones(len(x))])

    def loss(coeffs: np.ndarray) -> float:
        logits = design_matrix @ coeffs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coeffs = np.zeros(2)
    while True:
        probs = _sigmoid(design_matrix @ coeffs)
        hessian = design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (weights * (targets - probs))
        )[0]
        candidates = (coeffs + step / 2**n_halvings for n_halvings in range(30))
        next_coeffs = next(
            (
                candidate
                for candidate in candidates
                if loss(candidate) < loss(coeffs) - 1e-9
            ),
            None,
        )
        if next_coeffs is None:
            return float(coeffs[0]), float(coeffs[1])
        coeffs = next_coeffs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
