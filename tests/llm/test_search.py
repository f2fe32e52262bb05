import math
from operator import mul

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows
from trinket.llm import search
from trinket.llm.search import SearchLayout, quantize, top_inner_products
from trinket.sources.tables import create_small_df

SMALL_TASK_LAYOUT = SearchLayout(pivots=40, queries_per_task=8, rows_per_task=60)


def table(spark, rows):
    return create_small_df(spark, rows, "id bigint, vector array<bigint>")


def brute_force_top_k(queries, data, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, v)), row_id)
            for row_id, v in data
            if row_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [
            (query_id, rank, row_id, min(-score, 2**63 - 1))
            for rank, (score, row_id) in top_k
        ]
    return hits


def test_handles_ties_duplicates_zero_vectors_and_mixed_dimensions(
    spark, like_a_cluster
):
    vectors = np.random.default_rng(0).integers(-2, 3, (200, 5)).tolist()
    vectors += [[1, 1, 0, 0, 2]] * 100 + [
        [0] * 5,
        [],
        [9],
        [1, 0, 0, 0, 0, 0, 3],
        [-40, 30, 0],
    ]
    data = list(enumerate(vectors))
    queries = data[:-5:7] + data[-5:]
    bad_rows = [(None, [5, 5]), (900, None), (901, [9, None]), data[0], (1, [-9])]
    dfs = (
        with_conflicting_columns(table(spark, r + bad_rows), "cell")
        for r in (queries, data)
    )
    result_df = top_inner_products(*dfs, 6, SMALL_TASK_LAYOUT)
    assert_same_rows(result_df, brute_force_top_k([*queries, (1, [-9])], data, 6))


def test_prunes_most_routes_for_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = 1000 * np.vstack([np.eye(4, dtype=int), -np.eye(4, dtype=int)])
    data = list(
        enumerate(
            (centroids[np.arange(400) % 8] + rng.integers(-9, 9, (400, 4))).tolist()
        )
    )
    routes, plan = [], search._plan_routes
    monkeypatch.setattr(
        search, "_plan_routes", lambda *args: routes.extend(plan(*args)) or routes
    )

    result_df = top_inner_products(
        table(spark, data[::5]), table(spark, data), 4, SMALL_TASK_LAYOUT
    )
    assert_same_rows(result_df, brute_force_top_k(data[::5], data, 4))
    num_groups = routes[1].select("first_task").distinct().count()
    assert routes[1].count() < num_groups * SMALL_TASK_LAYOUT.pivots / 3


def test_handles_scores_beyond_double_precision_and_fewer_than_k_rows(spark):
    data = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (3, [2**40, 0])]
    result_df = top_inner_products(table(spark, data[:1]), table(spark, data), 20)
    assert_same_rows(result_df, brute_force_top_k(data[:1], data, 20))


@pytest.mark.parametrize(("queries", "data"), [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_empty_result_without_candidate_pairs(spark, queries, data):
    dfs = (table(spark, [(1, [1])] * num_rows) for num_rows in (queries, data))
    result_df = top_inner_products(*dfs, 3)
    assert (
        result_df.columns == ["query_id", "rank", "id", "score"] and result_df.isEmpty()
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.01, 0.0], [math.nan], [1.0, math.inf], [1.0, None], None]
    df = create_small_df(spark, [(vector,) for vector in vectors], "v array<float>")
    quantized = [row[0] for row in df.select(quantize("v", 64)).collect()]
    assert quantized == [[32, -1, 0], None, None, None, None]
