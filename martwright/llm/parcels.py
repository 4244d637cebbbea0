"""Compact encoding for shuffling per-word records without the overhead of one Spark row each.

All records that a text block sends to one bucket are packed column-wise into one row (a parcel).
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A task holds one bucket at a time, so its memory use is independent of the corpus size.
RECORDS_PER_BUCKET = 1_000_000


def choose_num_buckets(spark: SparkSession, n_records: float) -> int:
    """Return a bucket count that bounds the bucket size and keeps all cores busy."""
    return max(
        math.ceil(n_records / RECORDS_PER_BUCKET),
        4 * spark.sparkContext.defaultParallelism,
    )


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into equal-width buckets, in ascending order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per ``bucket``, with each column's values packed in their input order."""
    sort_indices = np.argsort(buckets, kind="stable")
    boundaries = run_boundaries(buckets[sort_indices])
    packed_columns = {
        "bucket": pa.array(buckets[sort_indices[boundaries[:-1]]], pa.int64())
    }
    for name, values in columns.items():
        sorted_values = values[sort_indices]
        packed_columns[name] = pa.array(
            [pack(sorted_values[start:end]) for start, end in pairwise(boundaries)],
            pa.binary(),
        )
    return pa.table(packed_columns)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack(values: np.ndarray) -> bytes:
    """Compress integers using delta encoding (if ascending), byte shuffling and Zstandard."""
    integers = values.astype("<u8")
    is_ascending = bool((integers[1:] >= integers[:-1]).all())
    if is_ascending:
        integers[1:] -= integers[:-1].copy()
    byte_planes = integers.view(np.uint8).reshape(-1, 8).T
    return bytes([is_ascending]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into unsigned 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        8, -1
    )
    integers = np.ascontiguousarray(byte_planes.T).view("<u8").ravel()
    return np.cumsum(integers) if packed[0] else integers


def unpack_column(packed_column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Unpack and concatenate the values of a packed column, which must have at least one row."""
    return np.concatenate(
        [unpack(packed) for packed in packed_column.to_pylist()]
    ).view(dtype)
