"""Compare the Chosen Path similarity join with a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from martwright.llm.components import connected_components
from martwright.llm.near_duplicates import (
    ChosenPathConfig,
    find_similar_pairs,
    with_classes,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_id,
    generate_words,
    runs,
    split,
)

# Low limits force multiple passes and many tiles with only a few hundred documents.
SMALL_BUCKET_CONFIG = ChosenPathConfig(small_bucket=4, tile_documents=16)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    corpus = []
    for cluster_size in (2, 2, 3, 5, 8, 70):
        original = generate_words(rng, 150)
        corpus += [
            apply_random_edits(rng, original, rng.randrange(5))
            for _ in range(cluster_size)
        ]
    revision = generate_words(rng, 100)
    corpus += [revision := apply_random_edits(rng, revision, 1) for _ in range(30)]
    shared_prefix = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    corpus += [shared_prefix + generate_words(rng, 40) for _ in range(40)]
    corpus += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        [word.upper() for word in corpus[0]],
    ]
    rng.shuffle(corpus)
    return [*map(" ".join, corpus), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def links(texts) -> dict[tuple[int, int], float]:
    tokenized = [split((text or "").lower()) for text in texts]
    shingles = [set(runs(words, 5)) or {tuple(words)} for words in tokenized]
    similarities = {}
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        similarities[a, b] = overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize("paths", [ChosenPathConfig(), SMALL_BUCKET_CONFIG])
def test_clusters_and_link_counts_match_brute_force(spark, texts, links, paths):
    cluster_ids = list(range(len(texts)))
    for a, b in links:
        low, high = sorted([cluster_ids[a], cluster_ids[b]])
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]

    actual = collect_sorted_by_id(with_classes(documents(spark, texts), paths))
    assert [row.class_id for row in actual] == cluster_ids
    n_links = [sum(index in pair for pair in links) for index in range(len(texts))]
    assert [row.n_links for row in actual] == n_links
    assert [row.doc_id for row in actual if row.is_first] == sorted(set(cluster_ids))


def test_each_link_between_canonical_documents_is_listed_once(spark, texts, links):
    pairs, members = find_similar_pairs(documents(spark, texts), SMALL_BUCKET_CONFIG)
    canonical_ids = [row.original for row in collect_sorted_by_id(members)]
    assert all(
        canonical == i or links[canonical, i] == 1
        for i, canonical in enumerate(canonical_ids)
    )
    expected = [
        (*pair, links[pair]) for pair in links if set(pair) <= set(canonical_ids)
    ]
    assert sorted(map(tuple, pairs.collect())) == expected


def test_pairs_at_similarity_threshold_meet_target_recall(spark):
    texts = []
    for pair_id in range(400):
        words = [f"{pair_id}.{pos}" for pos in range(54)]
        texts += [" ".join(words[:49]), " ".join(words[5:])]
    pairs, _ = find_similar_pairs(
        documents(spark, texts), ChosenPathConfig(recall=0.99)
    )
    similarities = [row.similarity for row in pairs.collect()]
    assert set(similarities) == {0.8} and len(similarities) >= 390


def test_run_count_increases_with_path_depth_and_recall():
    assert (
        ChosenPathConfig(recall=0.9).runs(4)
        < ChosenPathConfig().runs(4)
        < ChosenPathConfig().runs(28)
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, leaf) for leaf in range(500, 600)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "id long, root long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
