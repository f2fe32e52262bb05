"""Exact top-k inner product search using a Voronoi-partitioned join, based on Lu et al., "Efficient
Processing of k Nearest Neighbor Joins using MapReduce".

Vectors are mapped onto a unit sphere with one extra dimension, where a higher inner product means a
shorter distance. Queries and data rows are assigned to the cell of their nearest pivot. Per-cell
statistics give an upper bound on the k-th neighbour distance of any query in a cell and, by the
triangle inequality, a lower bound on a candidate row's distance to its own pivot. Only candidate
rows are shuffled to each group of query cells. If the vectors are not clustered, nothing can be
pruned and the join becomes a blockwise cross join. In both cases, a task holds one block of queries
and one stripe of data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
)

from trinket.functions.common import ColumnOrName, seeded_hash, is_finite
from trinket.llm import batches
from trinket.llm.columns import with_struct_fields
from trinket.scaling.joins import get_shuffle_partitions
from trinket.scaling.ordering import top_per_group
from trinket.sources.tables import create_small_df
from trinket.storage.scratch import materialize

# Tolerance for rounding error in unit-sphere distances, so that no true neighbour is pruned.
SLACK = 1e-5
SCORES_AT_ONCE = 1 << 21

_HITS = "query_id bigint, id bigint, score bigint"


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. They never affect the result.

    Collected and broadcast data has at most ``pivots * max(pivots, k + 1)`` rows.
    """

    pivots: int = 256
    queries_per_task: int = 2048
    rows_per_task: int = 16_384
    seed: int = 0


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null, NaN or infinite."""
    is_valid = forall(vector, lambda x: is_finite(x))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, layout: SearchLayout = SearchLayout()
) -> DataFrame:
    """Return the top ``k`` data rows per query: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    Both DataFrames need an integer ``id`` and a ``vector`` of integers; other columns are ignored.
    A query never matches the row with its own id. Ties go to the smaller id, and if there are fewer
    than ``k`` candidates, all are returned. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the maximum vector. Short vectors are zero-padded. Scores
    are exact, but clamped to the signed 64-bit range. If either input is empty, so is the result.
    """
    spark = data.sparkSession
    combined_df = _select_valid_vectors(queries, is_query=True).union(
        _select_valid_vectors(data, is_query=False)
    )
    vectors_df = materialize(
        combined_df.groupBy("is_query", "id").agg(F.max("vector").alias("vector")),
        "rows",
    )
    is_data = ~col("is_query")
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    width, max_norm, num_queries = vectors_df.agg(
        F.max(F.size("vector")),
        F.max(when(is_data, sqrt(squared_norm))),
        count_if("is_query"),
    ).first()
    if max_norm is None or not num_queries or k < 1:
        return create_small_df(
            spark, [], "query_id bigint, rank int, id bigint, score bigint"
        )

    sample_df = (
        vectors_df.filter(is_data)
        .orderBy(seeded_hash(layout.seed, "id"), "id")
        .limit(layout.pivots)
    )
    sample = _to_matrix(sample_df.toArrow()["vector"].combine_chunks(), width)
    pivots = _order_by_nearest_neighbour(
        np.unique(
            _augment_vectors(sample, np.zeros(len(sample), bool), max_norm), axis=0
        )
    )
    assigned_df = materialize(
        with_struct_fields(vectors_df, _find_nearest_pivot(pivots, max_norm)), "cells"
    )

    query_routes, data_routes = _plan_routes(assigned_df, pivots, k, layout)
    id_hash = seeded_hash(layout.seed + 1, "id")
    routed_queries = assigned_df.filter("is_query").join(
        broadcast(query_routes), "cell"
    )
    routed_data = assigned_df.filter(is_data).join(broadcast(data_routes), "cell")
    routed_data = routed_data.filter("distance >= min_distance")

    def group_by_task(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        replica_index = explode(
            sequence(lit(0).cast("bigint"), col(f"{replica_col}s") - 1)
        )
        replicated_df = df.withColumn(
            bucket_col, pmod(id_hash, f"{bucket_col}s")
        ).withColumn(replica_col, replica_index)
        task_id = col("first_task") + col("block") * col("stripes") + col("stripe")
        tasks_df = replicated_df.select(task_id, "id", "vector").toDF(
            "task", "id", "vector"
        )
        return tasks_df.repartition(get_shuffle_partitions(tasks_df), "task").groupBy(
            "task"
        )

    cogrouped = group_by_task(routed_queries, "block", "stripe").cogroup(
        group_by_task(routed_data, "stripe", "block")
    )
    hits_df = cogrouped.applyInArrow(
        lambda query_block, data_stripe: _compute_block_top_k(
            query_block, data_stripe, width, k
        ),
        _HITS,
    )
    top_k_df = top_per_group(hits_df, ["query_id"], [desc("score"), "id"], k, "rank")
    return top_k_df.select("query_id", "rank", "id", "score")


def _select_valid_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    is_valid = isnotnull("id") & forall("vector", lambda x: isnotnull(x))
    return rows.filter(is_valid).select(
        lit(is_query).alias("is_query"),
        col("id").cast("bigint"),
        col("vector").cast("array<bigint>"),
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _augment_vectors(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map vectors onto a unit sphere with one extra dimension.

    Queries are L2-normalised. Data vectors are divided by ``max_norm``, and the extra component
    brings them to unit norm.
    """
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    scale = np.maximum(np.where(is_query, norms, max_norm), 1)
    extra_component = np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0)) * ~is_query
    return np.column_stack([vectors / scale[:, None], extra_component])


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Return the pivots in nearest-neighbour order, so that consecutive cells are close together."""
    distances = _compute_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _find_nearest_pivot(pivots: np.ndarray, max_norm: float) -> Column:
    @arrow_udf("cell bigint, distance double")
    def assign_cell(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, pivots.shape[1] - 1)
        distances = _compute_distances(
            _augment_vectors(matrix, is_query.to_numpy(zero_copy_only=False), max_norm),
            pivots,
        )
        return pa.StructArray.from_arrays(
            [distances.argmin(1), distances.min(1)], ["cell", "distance"]
        )

    return assign_cell("vector", "is_query")


def _plan_routes(
    placed: DataFrame, pivots: np.ndarray, k: int, layout: SearchLayout
) -> tuple[DataFrame, DataFrame]:
    """Build the cell-to-task routing tables for queries and data rows.

    A data route applies only to rows at least ``min_distance`` from their pivot.
    """
    sizes = np.zeros((2, len(pivots)), np.int64)
    radii = np.full((2, len(pivots)), -np.inf)
    cell_stats_df = placed.groupBy("is_query", "cell").agg(
        F.count("*"), F.max("distance")
    )
    for is_query, cell, size, radius in cell_stats_df.collect():
        sizes[int(is_query), cell], radii[int(is_query), cell] = size, radius
    (data_sizes, query_sizes), (data_radii, query_radii) = sizes, radii

    # Take k + 1 rows, since one of the nearest may be a self-match.
    data = placed.filter("not is_query").select("cell", "distance")
    nearest_rows = top_per_group(data, ["cell"], ["distance"], k + 1, "rank").toArrow()
    pivot_distances = _compute_distances(pivots, pivots)
    upper_bounds = (
        pivot_distances[:, nearest_rows["cell"].to_numpy()]
        + nearest_rows["distance"].to_numpy()
    )
    kth_bounds = (
        np.sort(upper_bounds)[:, k]
        if len(nearest_rows) > k
        else np.full(len(pivots), np.inf)
    )

    query_routes, data_routes, first_task = [], [], 0
    query_cells = np.flatnonzero(query_sizes)
    for start, stop in batches.slice_bounds(
        query_sizes[query_cells], layout.queries_per_task
    ):
        cells = query_cells[start:stop]
        lower_bounds = (
            pivot_distances[cells]
            - (2 * query_radii[cells] + kth_bounds[cells])[:, None]
        )
        min_distances = lower_bounds.min(0) - SLACK
        candidate_cells = np.flatnonzero(
            (data_sizes > 0) & (min_distances <= data_radii)
        )
        num_blocks = max(round(query_sizes[cells].sum() / layout.queries_per_task), 1)
        num_stripes = math.ceil(
            data_sizes[candidate_cells].sum() / layout.rows_per_task
        )
        task_grid = (first_task, num_blocks, num_stripes)
        query_routes += [(cell, *task_grid) for cell in cells]
        data_routes += [
            (cell, *task_grid, min_distances[cell]) for cell in candidate_cells
        ]
        first_task += num_blocks * num_stripes

    spark = placed.sparkSession
    route_schema = "cell bigint, first_task bigint, blocks long, stripes long"
    return (
        create_small_df(spark, query_routes, route_schema),
        create_small_df(spark, data_routes, f"{route_schema}, min_distance double"),
    )


def _compute_block_top_k(
    queries: pa.Table, data: pa.Table, width: int, k: int
) -> pa.Table:
    """Return the top-k candidates in one data stripe for each query in a block."""
    hits = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        query_ids = queries["id"].to_numpy()
        data_ids = data["id"].to_numpy()
        query_matrix, data_matrix = (
            _to_matrix(t["vector"].combine_chunks(), width) for t in (queries, data)
        )
        # Doubles represent integers exactly only up to 2 ** 53; use Python ints beyond that.
        max_abs = [
            np.abs(matrix.astype(float)).max(initial=0)
            for matrix in (query_matrix, data_matrix)
        ]
        dtype = float if width * max_abs[0] * max_abs[1] < 2**53 else object
        query_matrix, data_matrix = query_matrix.astype(dtype), data_matrix.astype(
            dtype
        )

        batch_size = max(SCORES_AT_ONCE // len(data_ids), 1)
        limits = np.iinfo(np.int64)
        for start in range(0, len(query_ids), batch_size):
            scores = query_matrix[start : start + batch_size] @ data_matrix.T
            query_idx, data_idx = _highest(scores, min(k + 1, len(data_ids)))
            top_scores = (
                scores[query_idx, data_idx]
                .clip(limits.min, limits.max)
                .astype(np.int64)
            )
            hits.append(
                np.stack([query_ids[start + query_idx], data_ids[data_idx], top_scores])
            )
    hits = np.hstack(hits)
    return pa.table(list(hits[:, hits[0] != hits[1]]), ["query_id", "id", "score"])


def _highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top ``count`` scores per row, breaking ties by lowest column."""
    thresholds = np.partition(scores, -count, axis=1)[:, -count, None]
    mask = scores >= thresholds
    excess_ties = mask.sum(1) - count
    for row in np.flatnonzero(excess_ties):
        mask[
            row, np.flatnonzero(scores[row] == thresholds[row])[-excess_ties[row] :]
        ] = False
    return np.nonzero(mask)
