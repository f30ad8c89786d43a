"""Test the Voronoi join against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugeline.llm import nearest, queries
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import create_dataframe

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>, cell STRING"


def brute_force_top_k(query_vectors, data, k):
    for query_id, query in query_vectors:
        products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
        )
        scores = [
            (-max(min(n, 2**63 - 1), -(2**63)), vec_id)
            for n, vec_id in products
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 1000, (10, 12))
    vectors = centroids[np.arange(count) % 10] + rng.normal(0, 40, (count, 12))
    return list(enumerate(vectors.astype(int).tolist()))


def make_edge_case_vectors():
    rng = np.random.default_rng(2)
    random_vectors = rng.integers(-9, 10, (200, 4)) * rng.integers(1, 50, (200, 1))
    edge_cases = [
        [0] * 4,
        [],
        [7],
        [1, 1, 1, 1, 900],
        [2**40, 1, 0, 0],
        [2**40, 0, 0, 0],
        [-(2**62)] * 4,
    ]
    return list(
        enumerate(
            [*edge_cases * 4, *[[300, 300, 0, 1]] * 150, *random_vectors.tolist()]
        )
    )


@pytest.mark.parametrize(
    "data",
    [make_clustered_vectors(900), make_edge_case_vectors()],
    ids=["clustered", "awkward"],
)
def test_top_k_matches_brute_force_with_small_tiles(spark, data):
    query_vectors, data = data[::3], [*data, data[-1]]
    invalid_rows = [(None, [1]), (-1, None)]
    input_dfs = (
        create_dataframe(spark, rows + invalid_rows, VECTORS_SCHEMA)
        for rows in (query_vectors, data)
    )
    actual = nearest.top_inner_products(*input_dfs, 5, tile_queries=30, tile_rows=150)
    assert_same_rows(actual, brute_force_top_k(query_vectors, data, 5))


def test_replicates_clustered_data_only_to_relevant_groups(spark, monkeypatch):
    original_replicate = nearest.QueryRoutes.replicate
    replication_ratios = []

    def replicate_spy(routes, df):
        replicated_df = original_replicate(routes, df)
        replication_ratios.append(
            replicated_df.count() / df.count() / len(routes.group_queries)
        )
        return replicated_df

    monkeypatch.setattr(nearest.QueryRoutes, "replicate", replicate_spy)
    vectors_df = create_dataframe(spark, make_clustered_vectors(900), VECTORS_SCHEMA)
    nearest.top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, tile_queries=30
    )
    assert replication_ratios[0] < 0.25


def test_skips_invalid_vectors_and_returns_fewer_than_k_for_small_input(spark, dataset):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5, 0.5]),
        (2, [-1.0, 0.0]),
        *zip((3, 100, 200, 4), invalid_vectors),
    ]
    data_dir = dataset(
        embeddings=create_dataframe(
            spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
        )
    )
    expected = [(0, 1, 1, 1024 * 512 - 512), (0, 2, 2, -1024 * 1024)]
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)


def test_returns_no_results_for_empty_data(spark):
    vectors_df = create_dataframe(spark, make_clustered_vectors(20), VECTORS_SCHEMA)
    assert_same_rows(
        nearest.top_inner_products(vectors_df, vectors_df.filter(lit(False)), 3), []
    )


def test_nearest_recorded_embeddings_match_sql(spark, large_dir):
    actual = queries.nearest_embeddings(spark, large_dir)
    assert_matches_sql(actual, queries.NEAREST_EMBEDDINGS_SQL, large_dir)
