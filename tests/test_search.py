"""Tests for encoders, the vector index and all search modes against NumPy brute-force results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from martwright.functions.vectors import l2_normalize_rows
from martwright.operators import clustering, similarity
from martwright.plans.search import articles, cell_index, jobs, queries
from martwright.plans.search.encoders import model_encoder, word_encoder, word_weights
from martwright.plans.search.expected_sql import (
    PREPARE_ARTICLES,
    SCORES_CTE,
    VECTOR_UPSERT,
)
from martwright.plans.search.index import VectorIndex
from martwright.scratch import IntermediateTables
from tests.comparing import assert_rows, connect_duckdb, collect_sorted_rows
from tests.odd_tables import NAN, write_tables


def create_vector_df(spark, matrix, id_col):
    rows = [(row_id, row.tolist()) for row_id, row in enumerate(matrix)]
    return spark.createDataFrame(rows[::-1], f"{id_col} bigint, vector array<float>")


def query_duckdb(data_dir, sql) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


def load_indexed_vectors(data_dir) -> pd.DataFrame:
    index = query_duckdb(data_dir, VECTOR_UPSERT)
    return pd.DataFrame(np.stack(index.vector), index=index.id.astype(int))


@pytest.fixture(scope="module")
def cloud():
    """Return index vectors, query vectors and their dot-product scores.

    A third of the index vectors are identical. The queries include that vector and a zero vector.
    """
    rng = np.random.default_rng(5)
    vectors, query_vectors = (
        rng.normal(size=(num_rows, 19)).astype(np.float32) for num_rows in (300, 20)
    )
    vectors[1::3], query_vectors[0], query_vectors[1] = vectors[1], 0, vectors[1]
    scores = (query_vectors.astype(float)[:, None] * vectors.astype(float)).sum(axis=2)
    return vectors, query_vectors, scores


def get_top_five(scores):
    return [
        (query_id, float(row[entry_id]), int(entry_id), rank)
        for query_id, row in enumerate(scores)
        for rank, entry_id in enumerate(np.argsort(-row, kind="stable")[:5], start=1)
    ]


def recall(hits_df, scores) -> float:
    hits = hits_df.toPandas()
    assert len(hits) == 5 * len(scores)
    return (scores[hits.query_id, hits.id] >= np.sort(scores)[hits.query_id, -5]).mean()


def collect_plan_nodes(plan) -> list:
    """Return all nodes of an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif plan.nodeName().endswith("QueryStage"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
    return [plan, *(node for child in children for node in collect_plan_nodes(child))]


@pytest.fixture
def step_nodes(monkeypatch):
    """Capture the plan nodes and metrics of every intermediate table write, keyed by node name."""
    original_write = IntermediateTables.write
    nodes_by_name = defaultdict(list)

    def write_spy(intermediate_tables, df):
        df.collect()
        for node in collect_plan_nodes(df._jdf.queryExecution().executedPlan()):
            nodes_by_name[node.nodeName()].append(node)
        return original_write(intermediate_tables, df)

    monkeypatch.setattr(IntermediateTables, "write", write_spy)
    return nodes_by_name


def compute_reference_vectors(texts, corpus) -> np.ndarray:
    """Encode texts with word-by-word random indexing, using IDF weights from ``corpus``."""

    def tokenize(text):
        return [word.encode() for word in re.findall(r"[^\W_]+", text.casefold())]

    doc_freq = Counter(word for text in corpus for word in set(tokenize(text)))
    sums = np.zeros((len(texts), 384))
    for row, text in zip(sums, texts):
        for word, count in sorted(Counter(tokenize(text)).items()):
            weight = 1 - math.log(doc_freq.get(word, 1), len(corpus) + 2)
            for slot in range(6):
                position, sign = divmod(
                    xxhash.xxh64_intdigest(word, 42) // 768**slot % 768, 2
                )
                row[position] += count * weight * (2 * sign - 1)
    return l2_normalize_rows(sums).astype(float)


@pytest.mark.parametrize("broadcast_limit", [100, 3])
def test_exact_search_matches_brute_force_with_broadcast_or_shuffle(
    spark, cloud, broadcast_limit
):
    entries_df = create_vector_df(spark, cloud[0], "id")
    queries_df = create_vector_df(spark, cloud[1], "query_id")
    assert_rows(
        similarity.exact_top_k(entries_df, queries_df, 5, broadcast_limit),
        get_top_five(cloud[2]),
    )
    matches_df = similarity.range_search(
        entries_df, queries_df, 6.0, broadcast_limit
    ).select("query_id", "id")
    assert_rows(matches_df, map(tuple, np.argwhere(cloud[2] >= 6).tolist()))


def test_skewed_cell_is_searched_in_blocks(spark, cloud):
    entries_df = create_vector_df(spark, cloud[0], "id").withColumn("cell", F.lit(0))
    probes_df = create_vector_df(spark, cloud[1], "query_id").withColumn(
        "cell", F.explode(F.lit([0, 1]))
    )
    assert_rows(
        similarity.top_k_in_cells(entries_df, probes_df, 5, block_rows=9),
        get_top_five(cloud[2]),
    )


def test_cell_assignments_do_not_depend_on_partitioning(spark, cloud):
    entries_df = create_vector_df(spark, cloud[0], "id").withColumn(
        "group", F.col("id") % 2
    )
    assignments_df = clustering.split_groups(entries_df, part_size=15)
    assert 12 <= assignments_df.select("group", "part").distinct().count() <= 20
    assert_rows(
        clustering.split_groups(entries_df.repartition(3), part_size=15),
        collect_sorted_rows(assignments_df),
    )


@pytest.mark.parametrize("broadcast_size", ["10m", "-1"])
@pytest.mark.parametrize(
    "query",
    [queries.related_articles, queries.vector_cells, queries.vector_search_approx],
)
def test_every_clustering_pass_uses_multiple_tasks(
    spark, tmp_path, configure, monkeypatch, query, broadcast_size
):
    vectors = l2_normalize_rows(
        np.random.default_rng(8).normal(size=(400, 384))
    ).tolist()
    article_rows = [
        dict(record_id=n, article_id=n, embedding=row) for n, row in enumerate(vectors)
    ]
    tables = {
        "articles": article_rows,
        "search_queries": [dict(query_id=0, embedding=vectors[0])],
    }
    # Scale down the block size and thresholds so this small dataset counts as a large group.
    monkeypatch.setattr(clustering, "_BLOCK_ROWS", 16)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_size,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    original_per_block = clustering._per_block
    task_counts = []

    def per_block_spy(*args):
        result_df = original_per_block(*args)
        task_counts.append(result_df.select(F.spark_partition_id()).distinct().count())
        return result_df

    monkeypatch.setattr(clustering, "_per_block", per_block_spy)
    query(spark, write_tables(tmp_path, tables))
    assert min(task_counts) > 1


@pytest.mark.parametrize("query", [queries.vector_cells, queries.vector_search_approx])
def test_clustering_passes_preserve_partition_count(
    spark, tmp_path, configure, many_partitions, monkeypatch, query
):
    vectors = l2_normalize_rows(
        np.random.default_rng(9).normal(size=(200, 384))
    ).tolist()
    article_rows = [
        dict(record_id=n, article_id=n, embedding=row) for n, row in enumerate(vectors)
    ]
    tables = {
        "articles": article_rows,
        "search_queries": [dict(query_id=0, embedding=vectors[0])],
    }
    monkeypatch.setattr(clustering, "_BLOCK_ROWS", 16)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    original_per_block = clustering._per_block
    partition_counts = []

    def per_block_spy(blocks_df, *args):
        result_df = original_per_block(blocks_df, *args)
        partition_id_dfs = (
            df.select(F.spark_partition_id()).distinct()
            for df in (blocks_df, result_df)
        )
        partition_counts.append([df.count() for df in partition_id_dfs])
        return result_df

    monkeypatch.setattr(clustering, "_per_block", per_block_spy)
    query(spark, write_tables(tmp_path, tables))
    assert partition_counts and all(
        after == before > 1 for before, after in partition_counts
    )


def test_clustering_small_partitions_avoids_shuffle_skew(
    spark, monkeypatch, step_nodes
):
    vectors = np.random.default_rng(10).normal(size=(2000, 128)).astype(np.float32)
    entries_df = create_vector_df(spark, vectors, "id").withColumn(
        "group", F.expr("id DIV 2000")
    )
    monkeypatch.setattr(clustering, "_BLOCK_ROWS", 16)
    assignments_df = clustering.split_groups(
        entries_df.repartition(8), part_size=1000, restless_share=1
    )
    assert assignments_df.count() == len(vectors)
    shuffle_stats = [
        stage.mapStats().get() for stage in step_nodes["ShuffleQueryStage"]
    ]
    assert (
        max(max(stats.bytesByPartitionId()) for stats in shuffle_stats)
        < vectors.nbytes / 3
    )


def test_clustering_passes_decode_one_block_at_a_time(
    spark, cloud, monkeypatch, step_nodes
):
    entries_df = create_vector_df(spark, cloud[0], "id").withColumn(
        "group", F.col("id") % 2
    )
    monkeypatch.setattr(clustering, "_BLOCK_ROWS", 16)
    original_conf = spark.conf.getAll
    clustering.split_groups(entries_df, part_size=15, restless_share=1)
    scans = [
        node
        for node in step_nodes["ColumnarToRow"]
        if "vectors" in node.output().toString()
    ]
    block_counts, batch_counts = (
        [scan.metrics().apply(name).value() for scan in scans]
        for name in ("numOutputRows", "numInputBatches")
    )
    assert min(block_counts) > 1 and batch_counts == block_counts
    assert spark.conf.getAll == original_conf


def test_entry_with_null_id_can_seed_a_cell(spark):
    rows = [(None, [0.0, 1.0], 0), (1, [1.0, 0.0], 0)]
    entries_df = spark.createDataFrame(
        rows, "id bigint, vector array<float>, group bigint"
    )
    assignments_df = clustering.split_groups(entries_df, part_size=1)
    assert_rows(
        assignments_df.select("id", "part", "distance"), [(None, 0, 0.0), (1, 1, 0.0)]
    )


def test_cell_assignments_match_with_broadcast_or_shuffle(
    spark, cloud, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries_df = create_vector_df(spark, cloud[0], "id").withColumn(
        "group", F.col("id") % 2
    )
    assignments_df = clustering.split_groups(entries_df, part_size=15)
    monkeypatch.setattr(clustering, "_BROADCAST_GROUPS", 1)
    assert_rows(
        clustering.split_groups(entries_df, part_size=15),
        collect_sorted_rows(assignments_df),
    )


def test_search_recall_with_many_cells_and_unnormalized_vectors(spark, warehouse):
    rng = np.random.default_rng(6)
    scales = rng.uniform(0.2, 3, size=(3000, 1))
    vectors = (rng.normal(size=(3000, 32)) * scales).astype(np.float32)
    query_vectors = rng.normal(size=(40, 32)).astype(np.float32)
    index = cell_index.build(
        warehouse, create_vector_df(spark, vectors, "id"), cell_size=10
    )
    assert index.centres.count() > 256

    queries_df = create_vector_df(spark, query_vectors, "query_id")
    exact_scores = query_vectors.astype(float) @ vectors.T
    assert recall(index.search(queries_df), exact_scores) >= 0.9
    assert_rows(index.search(queries_df, reach=1), get_top_five(exact_scores))


def test_search_recall_for_out_of_distribution_queries(
    spark, warehouse, large_sample_dir
):
    vectors = load_indexed_vectors(large_sample_dir).to_numpy()
    query_vectors = l2_normalize_rows(np.random.default_rng(7).normal(size=(64, 384)))
    index = cell_index.build(warehouse, create_vector_df(spark, vectors, "id"))
    assert (
        recall(
            index.search(create_vector_df(spark, query_vectors, "query_id")),
            query_vectors @ vectors.T,
        )
        >= 0.9
    )


def test_neighbours_of_duplicate_vectors_break_ties_by_lowest_id(
    spark, warehouse, cloud
):
    index = cell_index.build(warehouse, create_vector_df(spark, cloud[0], "id"))
    neighbours = (
        index.neighbours()
        .toPandas()
        .sort_values("rank")
        .groupby("query_id")
        .id.agg(list)
    )
    assert len(neighbours) == 300 and set(neighbours.map(len)) == {5}
    assert neighbours[4] == [1, 7, 10, 13, 16] and neighbours[298] == [1, 4, 7, 10, 13]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "large_sample_dir"])
class TestApproximations:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_clustering_converges(self, spark, data_dir):
        cells = queries.vector_cells(spark, data_dir).toPandas().set_index("article_id")
        vectors = load_indexed_vectors(data_dir)
        cells = cells.loc[vectors.index]
        centroids = vectors.groupby(cells.cell).mean()
        assert (
            list(centroids.index) == list(range(len(centroids)))
            and len(centroids) <= 64
        )
        distances = np.stack(
            [
                ((vectors - centroid) ** 2).sum(axis=1)
                for centroid in centroids.to_numpy()
            ]
        )
        assigned_distances = distances[cells.cell, np.arange(len(cells))]
        assert cells.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
        assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.98
        assert (
            assigned_distances.sum()
            <= 0.6 * ((vectors - vectors.mean()) ** 2).sum().sum()
        )

    def test_approximate_search_meets_recall_threshold(self, spark, data_dir):
        exact_scores = query_duckdb(
            data_dir,
            f"WITH {SCORES_CTE} SELECT query_id, article_id, score FROM scores",
        )
        top_five_cutoffs = exact_scores.groupby("query_id").score.agg(
            lambda scores: scores.nlargest(5).min()
        )
        hits = queries.vector_search_approx(spark, data_dir).toPandas()
        hits = hits.merge(
            exact_scores, on=["query_id", "article_id"], suffixes=("", "_true")
        )
        assert (
            len(set(zip(hits.query_id, hits.article_id)))
            == len(hits)
            == 5 * len(top_five_cutoffs)
        )
        assert set(hits.groupby("query_id").size()) == {5}
        assert np.allclose(hits.score, hits.score_true)
        assert (hits.score_true >= hits.query_id.map(top_five_cutoffs)).mean() >= 0.9

    def test_related_articles_meet_recall_threshold(self, spark, data_dir):
        vectors = load_indexed_vectors(data_dir)
        exact_scores = vectors.to_numpy() @ vectors.to_numpy().T
        np.fill_diagonal(exact_scores, -np.inf)
        related = queries.related_articles(spark, data_dir).toPandas()
        rows, columns = map(
            vectors.index.get_indexer, (related.article_id, related.related_id)
        )
        assert len(set(zip(rows, columns))) == len(related) == 5 * len(vectors)
        assert np.allclose(related.score, exact_scores[rows, columns])
        assert (
            exact_scores[rows, columns] >= np.sort(exact_scores)[rows, -5]
        ).mean() >= 0.8


def test_text_search_hits_score_highly_with_supplied_embeddings(
    spark, large_sample_dir
):
    exact_scores = query_duckdb(
        large_sample_dir, f"WITH {SCORES_CTE} SELECT * EXCLUDE (text) FROM scores"
    )
    hits = (
        queries.semantic_search(spark, large_sample_dir)
        .drop("score")
        .toPandas()
        .merge(exact_scores)
    )
    top_scores = (
        exact_scores[exact_scores.query_id.isin(hits.query_id)]
        .groupby("query_id")
        .score.nlargest(5)
    )
    assert hits.score.mean() >= 0.7 * top_scores.mean()


def test_text_search_skips_queries_without_words_and_is_deterministic(spark, odd_dir):
    hits = collect_sorted_rows(queries.semantic_search(spark, odd_dir))
    assert {row[0] for row in hits} == {3, 4, *range(6, 13)} and len(hits) == 45
    assert_rows(queries.semantic_search(spark, odd_dir), hits)


def test_text_search_scores_match_brute_force(spark, odd_dir):
    texts = query_duckdb(
        odd_dir,
        """SELECT article_id, arg_max(concat(title, ' ', subtitle), record_id) AS text
           FROM articles GROUP BY article_id""",
    ).text
    query_texts = (
        query_duckdb(odd_dir, "FROM search_queries").set_index("query_id").query_text
    )
    hits = queries.semantic_search(spark, odd_dir).toPandas().sort_values("rank")
    for query_id, query_hits in hits.groupby("query_id"):
        scores = (
            compute_reference_vectors(texts, texts)
            @ compute_reference_vectors([query_texts[query_id]], texts)[0]
        )
        assert query_hits.score.to_numpy() == pytest.approx(
            np.sort(scores)[:-6:-1], abs=1e-5
        )


def test_built_index_results_match_brute_force(spark, odd_dir):
    records = query_duckdb(odd_dir, f"{PREPARE_ARTICLES} ORDER BY record_id")
    *vectors, query_vector = compute_reference_vectors(
        [*records.text, queries.SAMPLE_QUESTION], records.text
    )
    expected = [
        (rank, str(entry_id), score, records.preview[entry_id], len(records))
        for _, score, entry_id, rank in get_top_five(
            [(vectors * query_vector).sum(axis=1)]
        )
    ]
    assert_rows(queries.article_search_build(spark, odd_dir), expected)


def test_csv_index_preserves_row_order_and_text(spark, odd_dir, many_partitions):
    texts = query_duckdb(odd_dir, f"{PREPARE_ARTICLES} ORDER BY record_id").text
    expected = zip(
        map(str, texts.index), texts, compute_reference_vectors(texts, texts).tolist()
    )
    assert_rows(queries.article_csv_index(spark, odd_dir), expected)


def test_pretrained_encoding_raises_without_a_model(spark, odd_dir):
    with pytest.raises(RuntimeError, match="sentenceModel"):
        queries.embed_text_pretrained(spark, odd_dir)


def test_vectors_have_unit_norm_unless_text_has_no_words(spark, odd_dir):
    encoded = queries.embed_text(spark, odd_dir).toPandas()
    rows = encoded.merge(query_duckdb(odd_dir, PREPARE_ARTICLES), how="right")
    vectors = np.stack(rows.vector)
    assert vectors.shape[1] == 384
    assert np.allclose(
        np.linalg.norm(vectors, axis=1), rows.text.str.contains(r"[^\W_]")
    )


def test_word_encoder_ignores_case_and_order_and_does_not_truncate(spark):
    texts = [
        "Größe zählt",
        " ZÄHLT, GRÖSSE!",
        "filler " * 50_000 + "größe zählt",
        "size",
    ]
    encoder = word_encoder(spark.sql("SELECT 'filler' AS word, 0D AS weight"))
    encoded_df = encoder(
        spark.createDataFrame(enumerate(texts), ["n", "text"]), "n", F.col("text")
    )
    baseline, *variants, unrelated = (
        np.array(row.vector) for row in sorted(encoded_df.collect())
    )
    assert np.allclose(variants, baseline) and abs(baseline @ unrelated) < 0.3


def test_word_weights_cover_full_casefolded_vocabulary(spark):
    text = " ".join(f"w{i}" for i in range(60_000))
    texts_df = spark.createDataFrame(zip([f"Größe {text}", f"GRÖSSE {text}"]), ["text"])
    assert_rows(word_weights(texts_df).groupBy("weight").count(), [(0.5, 60_001)])


def test_model_encoder_batches_texts(spark):
    def load_model():
        return lambda texts: np.array([[len(text), len(texts)] for text in texts])

    df = spark.range(0, 5, numPartitions=1)
    text_col = F.expr("nullif(space(int(id)), '')")
    vectors = model_encoder(load_model, batch_size=2)(df, "id", text_col).collect()
    assert [vector for _, vector in vectors] == [[0, 2], [1, 2], [2, 2], [3, 2], [4, 1]]


def test_numeric_titles_are_read_as_strings(spark, tmp_path):
    (tmp_path / "articles.csv").write_text(
        "record_id,claps,title,subtitle\n4,12,007,\n"
    )
    export_df = jobs.read_export(spark, str(tmp_path))
    assert_rows(export_df, [(4, 12, "007", None)])
    assert (
        articles.prepare_records(export_df, missing="nan").first().metadata.title
        == "007 nan"
    )


def test_index_keeps_latest_valid_record_and_can_be_reset(spark, warehouse):
    def upsert(*rows):
        records_df = spark.createDataFrame(
            rows, "id string, record_id bigint, vector array<float>"
        )
        index.upsert(records_df.selectExpr("*", "struct(id AS title) AS metadata"))

    index = VectorIndex(warehouse).create(dimension=2)
    upsert(("a", 1, [1.0, 0.0]), ("b", 5, [0.0, 0.0]))
    for _ in range(2):
        upsert(
            ("a", 2, [0.0, 1.0]),
            ("a", 3, [NAN, 1.0]),
            ("b", 4, [1.0, 1.0]),
            ("c", 6, [1.0]),
        )
    assert_rows(
        index.read().drop("metadata"), [("a", 2, [0.0, 1.0]), ("b", 5, [0.0, 0.0])]
    )
    assert_rows(
        index.quarantine.read(), [("a", 3, "not_finite"), ("c", 6, "wrong_dimension")]
    )
    assert index.create(reset=True).read().isEmpty()
    assert index.table.properties == {"dimension": 384, "metric": "dotproduct"}
