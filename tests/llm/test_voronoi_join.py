"""Test the Voronoi join against brute-force inner products in Python integers, on prunable and unprunable data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct, lit

from coplay.llm import voronoi_join
from coplay.llm.voronoi_join import JoinLayout, quantize, top_inner_products

VECTORS = "vec_id long, vector array<long>"
SMALL_BLOCK_LAYOUT = JoinLayout(
    least_group_queries=2, block_queries=8, shard_vectors=200
)


def brute_force_top_k(queries, data, k):
    def rank_neighbours(query_id, query):
        scores = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return [row for query in sorted(queries) for row in rank_neighbours(*query)]


def search_top_k(spark, queries, data, k, layout=SMALL_BLOCK_LAYOUT):
    dfs = (spark.createDataFrame(rows, VECTORS).coalesce(2) for rows in (queries, data))
    dfs = (df.withColumn("cell", lit("clash")) for df in dfs)
    return sorted(top_inner_products(*dfs, k, layout).collect())


@pytest.fixture
def sent(monkeypatch):
    """Capture, for each search, the DataFrame of data vectors replicated to the groups."""
    captured_dfs = []
    replicate = voronoi_join._replicated
    monkeypatch.setattr(
        voronoi_join,
        "_replicated",
        lambda *args: captured_dfs.append(replicate(*args)) or captured_dfs[-1],
    )
    return captured_dfs


def test_unclustered_vectors_are_sent_to_at_most_one_group(spark, sent):
    data = list(
        enumerate(np.random.default_rng(0).integers(-99, 100, (500, 48)).tolist())
    )
    assert search_top_k(
        spark, data[::20], data, 5, JoinLayout(least_group_queries=2)
    ) == brute_force_top_k(data[::20], data, 5)
    assert sent[0].count() == sent[0].select("vec_id").distinct().count()


def test_clustered_search_is_exact_with_low_replication(spark, sent):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    data = list(
        enumerate(
            (centroids[rng.integers(12, size=3000)] + rng.normal(0, 15, (3000, 8)))
            .astype(int)
            .tolist()
        )
    )
    assert search_top_k(spark, data[::40], data, 5) == brute_force_top_k(
        data[::40], data, 5
    )
    num_rows, num_groups = sent[0].agg(count("*"), count_distinct("group")).first()
    assert num_rows < 0.3 * num_groups * len(data)


@pytest.mark.parametrize("spread", [1, 300])
def test_handles_ties_varying_norms_and_duplicate_vectors(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (600, 3)) * rng.integers(1, 6, (600, 1))
    data = list(enumerate([[0, 0, 0], *vectors.tolist(), *[[spread] * 3] * 300]))
    assert search_top_k(spark, data[::10], data, 4) == brute_force_top_k(
        data[::10], data, 4
    )


def test_handles_edge_case_vectors_and_skips_rows_with_nulls(spark):
    data = [
        (1, [3, 4]),
        (1, [3, 4]),
        (2, []),
        (3, [-5]),
        (4, [1, 1, 9]),
        (5, [2**31 + 1, 1]),
        (6, [2**30 + 1, -1]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None])]
    queries = [*data[1:], (9, [1, 1, 1, 50])]
    assert search_top_k(
        spark, queries + invalid_rows, data + invalid_rows, 10
    ) == brute_force_top_k(queries, data, 10)


def test_queries_are_deduplicated_by_id_and_vector(spark):
    data = [(vec_id, [vec_id, 1]) for vec_id in range(1, 9)]
    queries = [(0, [1, 2]), (0, [-1, 2])]
    assert search_top_k(spark, queries * 3, data, 5) == sorted(
        brute_force_top_k(queries, data, 5)
    )


def test_handles_data_skewed_by_one_duplicated_row(spark):
    data = [(3, [2, 1]), (4, [0, 1]), *[(50, [1, 2])] * 3000]
    assert search_top_k(spark, data, data, 5) == brute_force_top_k(data[:3], data, 5)


def test_scores_saturate_at_int64_limits(spark):
    data = [(1, [2**62]), (2, [2**62]), (3, [-(2**62)]), (4, [1])]
    assert [row.score for row in search_top_k(spark, data[:1], data, 3)] == [
        2**63 - 1,
        2**62,
        1 - 2**63,
    ]


def test_single_vector_has_no_neighbours(spark):
    assert search_top_k(spark, [(0, [0])], [(0, [0])], 5) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "x array<float>")
    actual = [row[0] for row in df.select(quantize(col("x"), 256)).collect()]
    assert actual == [[128, -1, 255], [], *[None] * 4, [2**62]]
