"""Near-duplicate detection using the chosen-path join (Christiani, Pagh and Sivertsen, 2018).

All documents start in one bucket, which is split recursively on sampled shingles (MinHash values).
Two documents land in the same child bucket if both contain the sample, and each bucket draws just
enough samples for a pair at the threshold to share one child on average. Small buckets are compared
by brute force and large ones are split again. The independent runs needed to reach the target
recall share the same shuffles.

Exact duplicates are collapsed first. Buckets that no sample can split, such as those with thousands
of near duplicates, are compared in tiles of bounded size. Each tile returns edge counts and a
spanning forest instead of its pairs, so the output scales with documents rather than edges.
Aggregates are materialized before being joined back, because only then can Spark split a skewed key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.llm.corpus import Corpus
from martwright.llm.prefilter import might_contain
from martwright.llm.shingles import SparseSets
from martwright.llm.words import map_text_blocks
from martwright.operators.frames import union_by_name
from martwright.scratch import IntermediateTables
from martwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_MINHASHES = 128
# Computing bucket sizes requires a shuffle, so they are only checked after this many splits.
_SPLITS_PER_PASS = 4
_TILE_BYTES = 2 << 20
_RANDOM_RESOLUTION = 1 << 20


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold, target recall and size limits for the chosen-path join."""

    threshold: float = 0.8
    shingle_words: int = 5
    # Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
    recall: float = 0.999
    small_bucket: int = 64
    tile_documents: int = 1024

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall below 1"
            )

    def passes(self, n_documents: int) -> int:
        """Return the number of passes needed to make buckets small.

        Buckets whose documents agree on most samples may remain large.
        """
        n_halvings = math.log2(max(n_documents / self.small_bucket, 2))
        return math.ceil(n_halvings / _SPLITS_PER_PASS)

    def runs(self, n_splits: int) -> int:
        """Return the minimum number of runs that reaches ``recall`` for a pair at the threshold."""
        t = self.threshold
        n_matching = np.arange(_NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [float(math.comb(_NUM_MINHASHES, n)) for n in n_matching]
        )
        match_pmf = (
            binomial_coeffs * t**n_matching * (1 - t) ** (_NUM_MINHASHES - n_matching)
        )
        min_samples, extra_sample_prob = divmod(1 / t, 1)
        miss_prob = np.zeros(_NUM_MINHASHES + 1)
        for _ in range(n_splits):
            branch_miss_prob = 1 - n_matching / _NUM_MINHASHES * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_samples * (
                1 - extra_sample_prob + extra_sample_prob * branch_miss_prob
            )
        return next(
            n_runs
            for n_runs in count(1)
            if match_pmf @ miss_prob**n_runs <= 1 - self.recall
        )


def with_classes(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``is_first``, which marks one document per class.

    Two documents are linked if the exact Jaccard similarity of their lowercased word shingles is
    at least the threshold. A class is a connected component of these links, identified by the key
    of its earliest document (see :class:`Corpus`). Exact duplicates and repeated rows are linked to
    each other. A text shorter than a shingle is linked only to its exact duplicates; all texts
    without words count as exact duplicates.
    """
    corpus = Corpus(docs)
    intermediates = IntermediateTables(corpus.spark)
    members, tiles = _build_candidate_tiles(corpus, paths, intermediates)

    def summarize_tile(tile):
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        src, dst, _ = _find_tile_edges(tile, paths)
        n_links = np.bincount(src, n_copies[dst], len(ids)) + np.bincount(
            dst, n_copies[src], len(ids)
        )
        columns = {
            "id": ids,
            "root": ids[_find_component_roots(len(ids), src, dst)],
            "n": n_links.astype(np.int64),
        }
        return pa.table(columns).filter(n_links > 0)

    tile_summaries = intermediates.write(
        tiles.applyInArrow(summarize_tile, "id long, root long, n long")
    )
    components = (
        tile_summaries.groupBy("id")
        .agg(F.sum("n").alias("n"))
        .join(connected_components(tile_summaries), "id", "left")
        .withColumnRenamed("id", "original")
    )
    classes = members.join(
        intermediates.write(components), "original", "left"
    ).selectExpr(
        "id",
        "coalesce(root, original) AS class_id",
        "coalesce(n, 0) + n_copies - 1 AS n_links",
        "id = coalesce(root, original) AS is_first",
    )
    return corpus.with_findings(intermediates.finish(classes))


def find_similar_pairs(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> tuple[DataFrame, DataFrame]:
    """List the pairs linked by :func:`with_classes`, without expanding exact duplicates.

    Returns the ``earlier``, ``later`` and ``similarity`` of each pair of originals, and the
    documents with an ``original`` column: the key of their earliest exact duplicate.
    """
    corpus = Corpus(docs)
    members, tiles = _build_candidate_tiles(
        corpus, paths, IntermediateTables(corpus.spark)
    )

    def list_tile_pairs(tile):
        src, dst, similarity = _find_tile_edges(tile, paths)
        earlier, later = np.sort(tile["id"].to_numpy()[np.array([src, dst])], axis=0)
        return pa.table({"earlier": earlier, "later": later, "similarity": similarity})

    pairs = tiles.applyInArrow(
        list_tile_pairs, "earlier long, later long, similarity double"
    )
    return pairs, corpus.with_findings(members.select("id", "original"))


def _build_candidate_tiles(
    corpus: Corpus, paths: ChosenPathConfig, intermediates: IntermediateTables
) -> tuple[DataFrame, GroupedData]:
    """Return each document's ``original`` and ``n_copies``, and the originals grouped by tile."""
    sketches = intermediates.write(_compute_sketches(corpus.texts(), paths))
    duplicate_groups = sketches.groupBy("sum_a", "sum_b").agg(
        F.min("id").alias("original"), F.count("*").alias("n_copies")
    )
    members = sketches.join(intermediates.write(duplicate_groups), ["sum_a", "sum_b"])
    members = intermediates.write(
        members.select("id", "original", "n_copies", "n_bytes")
    )
    originals = members.filter("id = original").drop("original")
    maybe_duplicate = might_contain(members.filter("id != original"), "id")
    false_positives = sketches.filter(maybe_duplicate).join(originals, "id", "semi")
    distinct_sketches = sketches.filter(~maybe_duplicate).unionByName(false_positives)
    buckets = _assign_final_buckets(
        distinct_sketches, paths, paths.passes(corpus.size), intermediates
    )
    doc_groups = intermediates.write(
        _merge_overlapping_buckets(buckets, intermediates).join(originals, "id")
    )
    return members, _split_into_tiles(doc_groups, corpus, paths, intermediates)


def _compute_sketches(texts: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    def sketch_block(block):
        shingles = SparseSets.of_shingles(block["text"], paths.shingle_words)
        sum_a, sum_b = shingles.fingerprints()
        min_hashes = shingles.min_hashes(_NUM_MINHASHES).ravel()
        signatures = pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * _NUM_MINHASHES, min_hashes
        )
        passthrough_columns = {name: block[name] for name in ("id", "n_bytes")}
        return pa.table(
            {
                **passthrough_columns,
                "sum_a": sum_a,
                "sum_b": sum_b,
                "samples": signatures,
            }
        )

    schema = "id long, n_bytes int, sum_a long, sum_b long, samples array<int>"
    return map_text_blocks(
        texts.withColumn("n_bytes", F.octet_length("text")), sketch_block, schema
    )


def _assign_final_buckets(
    sketches: DataFrame,
    paths: ChosenPathConfig,
    n_passes: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Pair each ``id`` with the ``first`` id of every non-singleton final bucket it belongs to."""
    root_paths = F.sequence(
        F.lit(1).cast("long"), F.lit(paths.runs(n_passes * _SPLITS_PER_PASS))
    )
    active_docs = intermediates.write(
        sketches.select("id", "samples", root_paths.alias("paths"))
    )
    final_buckets = []
    for passes_left in reversed(range(n_passes)):
        assignments = intermediates.write(
            _refine_buckets(active_docs, paths.threshold, intermediates)
        )
        needs_split = (F.col("size") > paths.small_bucket) & F.lit(passes_left > 0)
        final_buckets.append(assignments.filter(~needs_split).select("id", "first"))
        if assignments.filter(needs_split).isEmpty():
            break
        paths_per_doc = (
            assignments.filter(needs_split)
            .groupBy("id")
            .agg(F.collect_list("path").alias("paths"))
        )
        active_paths = intermediates.write(paths_per_doc)
        remaining_docs = (
            active_docs.drop("paths")
            .filter(might_contain(active_paths, "id"))
            .join(active_paths, "id")
        )
        previous_docs = active_docs
        active_docs = intermediates.write(remaining_docs)
        intermediates.discard(previous_docs)
    return union_by_name(final_buckets)


def _refine_buckets(
    active_docs: DataFrame, threshold: float, intermediates: IntermediateTables
) -> DataFrame:
    """Split every path ``_SPLITS_PER_PASS`` times and keep those shared by multiple documents."""
    doc_paths = active_docs.select("id", "samples", F.explode("paths").alias("path"))
    for _ in range(_SPLITS_PER_PASS):
        doc_paths = _extend_paths(doc_paths, threshold)
    bucket_sizes = doc_paths.groupBy("path").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    shared_paths = intermediates.write(bucket_sizes.filter("size > 1"))
    return (
        doc_paths.drop("samples")
        .filter(might_contain(shared_paths, "path"))
        .join(shared_paths, "path")
    )


def _extend_paths(doc_paths: DataFrame, threshold: float) -> DataFrame:
    """Branch each path on the samples selected by its hash, ``1 / threshold`` on average."""
    random_fraction = (
        F.pmod(F.xxhash64("path"), F.lit(_RANDOM_RESOLUTION)) / _RANDOM_RESOLUTION
    )
    branches = F.explode(F.lit(list(range(1, math.ceil(1 / threshold) + 1))))
    selected_branches = doc_paths.withColumn("branch", branches).filter(
        F.col("branch") <= 1 / threshold + random_fraction
    )
    sample_index = F.pmod(F.xxhash64("path", "branch"), F.lit(_NUM_MINHASHES)).cast(
        "int"
    )
    extended_path = F.xxhash64("path", "branch", F.get("samples", sample_index))
    return selected_branches.select("id", "samples", extended_path.alias("path"))


def _merge_overlapping_buckets(
    buckets: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Merge overlapping buckets and return the ``groups`` of each ``id``.

    Independent runs put the same documents into many buckets; merging lets each text be shuffled
    roughly once. A bucket's group is the minimum ``first`` id across all buckets of its members.
    This is a single propagation step rather than a transitive closure, so that a chain of loosely
    related buckets does not collapse into one group.
    """
    buckets = intermediates.write(buckets.distinct())
    min_bucket_per_doc = buckets.groupBy("id").agg(F.min("first").alias("met"))
    bucket_to_group = (
        buckets.join(min_bucket_per_doc, "id")
        .groupBy("first")
        .agg(F.min("met").alias("group"))
    )
    merged = buckets.join(intermediates.write(bucket_to_group), "first")
    return merged.groupBy("id").agg(F.collect_set("group").alias("groups"))


def _split_into_tiles(
    doc_groups: DataFrame,
    corpus: Corpus,
    paths: ChosenPathConfig,
    intermediates: IntermediateTables,
) -> GroupedData:
    """Hash-partition each group into parts of bounded size. Each tile holds one or two parts."""
    group = F.explode("groups").alias("group")
    required_parts = F.greatest(
        F.count("*") / paths.tile_documents, F.sum("n_bytes") / _TILE_BYTES
    )
    n_parts = F.least(F.ceil(required_parts), F.count("*")).alias("n_parts")
    part_counts = intermediates.write(
        doc_groups.select("n_bytes", group).groupBy("group").agg(n_parts)
    )
    group_members = (
        corpus.with_texts(doc_groups).select("*", group).join(part_counts, "group")
    )
    partitioned = group_members.select(
        "id",
        "text",
        "n_copies",
        "group",
        "n_parts",
        F.pmod(F.xxhash64("id"), "n_parts").alias("part"),
        F.filter("groups", lambda other_group: other_group < F.col("group")).alias(
            "lesser_groups"
        ),
    )
    replicated = partitioned.selectExpr(
        "*", "explode(sequence(0, n_parts - 1)) AS other"
    )
    tile_keys = {"left": F.least("part", "other"), "right": F.greatest("part", "other")}
    return (
        replicated.withColumns(tile_keys)
        .drop("other", "n_parts")
        .groupBy("group", "left", "right")
    )


def _find_tile_edges(
    tile: pa.Table, paths: ChosenPathConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the similarity of each edge in a tile.

    To avoid double counting, an edge is only emitted in the lowest group its documents share.
    """
    parts = tile["part"].to_numpy()
    left, right = (
        np.flatnonzero(parts == tile[side][0].as_py()) for side in ("left", "right")
    )
    intersection_sizes, sizes = SparseSets.of_shingles(
        tile["text"], paths.shingle_words
    ).overlaps(left, right)
    similarity = intersection_sizes / (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
    n_shared_lower_groups, _ = SparseSets.of_lists(tile["lesser_groups"]).overlaps(
        left, right
    )
    is_edge = (similarity >= paths.threshold) & (n_shared_lower_groups == 0)
    i, j = np.nonzero(
        np.triu(is_edge, 1) if tile["left"][0] == tile["right"][0] else is_edge
    )
    return left[i], right[j], similarity[i, j]


def _find_component_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component."""
    roots = np.arange(n_rows)
    while True:
        parents = roots.copy()
        np.minimum.at(parents, roots[src], roots[dst])
        np.minimum.at(parents, roots[dst], roots[src])
        if np.array_equal(parents[parents], roots):
            return roots
        roots = parents[parents]
