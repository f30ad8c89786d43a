"""Exact top-k inner product search, implemented as a join over Voronoi cells.

This follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012),
using angular distance. Queries and data are assigned to the cell of their nearest pivot. Per-cell
statistics and the triangle inequality give a lower bound on the k-th best score of every query in a
cell. A data row is replicated only to the cells whose bound it might reach. Nearby cells are
grouped, each group is split into tiles of bounded size, and each tile computes a local top-k.

Pruning efficiency depends on how clustered the vectors are, but the result is always exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    desc,
    exists,
    explode,
    get,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from gaugeline.functions.columns import ColumnOrName
from gaugeline.llm.sampling import hash_sample
from gaugeline.llm.words import counts_to_indices
from gaugeline.sources.folders import materialize

_ASSIGNED_SCHEMA = "id long, vector array<long>, cell int, angle double, norm double"
# Safety margin added to angles, well above the rounding error of arccos.
_ANGLE_TOLERANCE = 1e-5
_PIVOT_SAMPLES, _PIVOT_PASSES = 16, 5
_BATCH_ROWS = 1024
_BIGINT = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    is_invalid = exists(vector, lambda x: isnull(x) | ~(F.abs(x) < float("inf")))
    return when(
        ~is_invalid, transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    tile_queries: int = 512,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each query's ``k`` highest inner products with the data, or all if there are fewer.

    Ties are broken by ascending id. Rows with a null id or vector are ignored, and shorter vectors
    are zero-padded. Duplicate data rows are ranked separately, and queries with the same id share
    one ranking. Scores are clamped to the BIGINT range.

    Args:
        queries: Rows with a BIGINT ``vec_id`` and a ``vector`` of non-null integers.
        data: Rows to search, with the same columns.
        k: Number of results per query.
        skip_own_id: Whether to exclude data rows with the same id as the query.
        max_pivots: Maximum number of pivots. Bounds the sample they are fitted on and the cell
            statistics held by each task.
        tile_queries: Approximate maximum number of queries per tile.
        tile_rows: Approximate maximum number of data rows per tile.

    Returns:
        A DataFrame of ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = _filter_valid_vectors(queries), _filter_valid_vectors(data)
    pivots = _fit_pivots(queries, max_pivots)
    queries, data = (materialize(_assign_cells(df, pivots)) for df in (queries, data))
    routes = QueryRoutes.of(queries, data, pivots, k + skip_own_id, tile_queries)
    replicas = routes.replicate(data)
    queries = queries.select(
        "id", "vector", _lookup_by_index(routes.group_of_cell, "cell").alias("group")
    )

    # Salt each group into a grid so that skewed cells or duplicate vectors don't overload one task.
    num_bands = _lookup_by_index(-(-routes.group_queries // tile_queries), "group")
    group_row_counts = np.ones(len(routes.group_queries), np.int64)
    for group, count in replicas.groupBy("group").count().collect():
        group_row_counts[group] = count
    num_slices = _lookup_by_index(-(-group_row_counts // tile_rows), "group")
    tile_keys = ["group", "band", "slice"]
    queries = queries.withColumn("band", _hash_salt(num_bands)).withColumn(
        "slice", _explode_salts(num_slices)
    )
    replicas = replicas.withColumn("slice", _hash_salt(num_slices)).withColumn(
        "band", _explode_salts(num_bands)
    )
    local_top_k = (
        queries.groupBy(*tile_keys)
        .cogroup(replicas.groupBy(*tile_keys))
        .applyInArrow(
            lambda query_table, data_table: _tile_top_k(
                query_table, data_table, k, skip_own_id
            ),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class QueryRoutes:
    """Pruning bounds for routing data to query cells. All arrays but the last are indexed by cell.

    Attributes:
        pivots: Unit-length pivot vectors.
        spread: Maximum angle between the pivot and any query in its cell.
        floor: Lower bound on the k-th best score of the cell's queries, per unit of query norm.
        may_serve: Whether any data row in one cell can reach the lower bound of another.
        group_of_cell: The group that processes the cell's queries.
        group_queries: Number of queries in each group.
    """

    pivots: np.ndarray
    spread: np.ndarray
    floor: np.ndarray
    may_serve: np.ndarray
    group_of_cell: np.ndarray
    group_queries: np.ndarray

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        data: DataFrame,
        pivots: np.ndarray,
        k: int,
        group_size: int,
    ) -> Self:
        """Derive the bounds from each cell's statistics and its top rows by pivot projection."""
        query_counts, query_radius, _, _ = _collect_cell_stats(queries, len(pivots))
        _, data_radius, min_norm, max_norm = _collect_cell_stats(data, len(pivots))
        projection = col("norm") * cos("angle")
        rank = row_number().over(
            Window.partitionBy("cell").orderBy(projection.desc(), "id")
        )
        top_rows = data.withColumn("rank", rank).filter(col("rank") <= k).toArrow()
        top_rows = top_rows.take(
            np.unique(top_rows["id"].to_numpy(), return_index=True)[1]
        )

        lower_bound = np.full(len(pivots), -np.inf)
        if len(top_rows) >= k:
            directions, norms = _normalize_vectors(top_rows["vector"], pivots.shape[1])
            for cell, pivot in enumerate(pivots):
                max_angles = np.minimum(
                    _angles_to_pivots(directions, pivot) + query_radius[cell], np.pi
                )
                lower_bound[cell] = np.partition(
                    norms * (np.cos(max_angles) - 1e-9), -k
                )[-k]
        lower_bound[query_counts == 0] = np.inf

        max_cos = np.cos(
            np.maximum(
                _angles_to_pivots(pivots, pivots) - data_radius[:, None] - query_radius,
                0,
            )
        )
        may_serve = (
            np.maximum(min_norm[:, None] * max_cos, max_norm[:, None] * max_cos)
            >= lower_bound
        )
        groups = _group_cells(pivots, query_counts, group_size)
        group_queries = np.bincount(groups, query_counts).astype(np.int64)
        return cls(
            pivots,
            query_radius,
            lower_bound,
            may_serve,
            groups,
            np.maximum(group_queries, 1),
        )

    def replicate(self, data: DataFrame) -> DataFrame:
        """Copy each data row to every ``group`` with a cell whose lower bound it might reach."""

        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                cell_mask = self.may_serve[batch["cell"].to_numpy()]
                cells = np.flatnonzero(cell_mask.any(axis=0))
                directions, norms = _normalize_vectors(
                    batch["vector"], self.pivots.shape[1]
                )
                min_angles = np.maximum(
                    _angles_to_pivots(directions, self.pivots[cells])
                    - self.spread[cells],
                    0,
                )
                is_candidate = cell_mask[:, cells] & (
                    norms[:, None] * np.cos(min_angles) >= self.floor[cells]
                )
                groups = self.group_of_cell[cells]
                for group in np.unique(groups):
                    routed = batch.select(["id", "vector"]).filter(
                        is_candidate[:, groups == group].any(1)
                    )
                    yield routed.append_column(
                        "group", pa.array(np.full(len(routed), group))
                    )

        return data.mapInArrow(route_batches, "id long, vector array<long>, group long")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    columns = col("vec_id").cast("long").alias("id"), col("vector").cast("array<long>")
    return df.select(*columns).filter("id IS NOT NULL AND vector IS NOT NULL")


def _fit_pivots(queries: DataFrame, max_pivots: int) -> np.ndarray:
    """Run spherical k-means on a sample of the queries, since narrow query cells tighten bounds."""
    num_queries = queries.count()
    num_pivots = min(2 * isqrt(num_queries) + 1, max_pivots)
    sample = hash_sample(
        queries, "id", num_pivots * _PIVOT_SAMPLES, num_queries
    ).toArrow()
    directions, norms = _normalize_vectors(sample["vector"])
    directions = directions[norms > 0]
    if not len(directions):
        return np.eye(1, directions.shape[1])
    seed_indices = [0]
    similarity = directions @ directions[0]
    while len(seed_indices) < num_pivots and similarity.min() < 1 - 1e-9:
        seed_indices.append(similarity.argmin())
        similarity = np.maximum(similarity, directions @ directions[seed_indices[-1]])
    pivots = directions[seed_indices]
    for _ in range(_PIVOT_PASSES):
        sums = pivots * 1e-3
        for start in range(0, len(directions), _BATCH_ROWS):
            batch = directions[start : start + _BATCH_ROWS]
            np.add.at(sums, (batch @ pivots.T).argmax(axis=1), batch)
        pivots = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return pivots


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each row's ``cell``, its ``angle`` to that cell's pivot and its ``norm``."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            directions, norms = _normalize_vectors(batch["vector"], pivots.shape[1])
            cosines = directions @ pivots.T
            # All data rows tie for a zero query vector, so give it the maximum angle.
            angles = np.where(
                norms > 0, np.arccos(cosines.max(axis=1).clip(-1, 1)), np.pi
            )
            columns = [
                *batch.columns,
                cosines.argmax(axis=1).astype(np.int32),
                angles,
                norms,
            ]
            yield pa.record_batch(columns, ["id", "vector", "cell", "angle", "norm"])

    return df.mapInArrow(assign_batches, _ASSIGNED_SCHEMA)


def _collect_cell_stats(df: DataFrame, num_cells: int) -> np.ndarray:
    """Collect each cell's row count, maximum angle to the pivot, and minimum and maximum norm."""
    stats = np.zeros((num_cells, 4))
    aggregates = (
        F.count("*"),
        F.max("angle") + _ANGLE_TOLERANCE,
        F.min("norm"),
        F.max("norm"),
    )
    for cell, *cell_stats in df.groupBy("cell").agg(*aggregates).collect():
        stats[cell] = cell_stats
    return stats.T


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Pack nearby cells, which need similar data, into groups of up to ``group_size`` queries."""
    groups = np.full(len(pivots), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        by_distance = unassigned[
            np.argsort(-pivots[unassigned] @ pivots[unassigned[0]], kind="stable")
        ]
        num_cells = np.searchsorted(
            np.cumsum(query_counts[by_distance]), group_size, side="right"
        )
        groups[by_distance[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Find each query's top-k in a tile: prefilter with floats, then rerank with exact integers."""
    results = [np.empty((0, 3), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        ids = data["id"].to_numpy()
        vectors = _to_matrix(data["vector"])
        query_vectors = _to_matrix(queries["vector"], vectors.shape[1])[
            :, : vectors.shape[1]
        ]
        max_norm = np.linalg.norm(vectors, axis=1).max()
        approx_scores = query_vectors.astype(float) @ vectors.astype(float).T
        for query_id, query, approx in zip(
            queries["id"].to_numpy(), query_vectors, approx_scores
        ):
            candidates = np.flatnonzero((ids != query_id) | (not skip_own_id))
            score_bound = np.linalg.norm(query) * max_norm
            if len(candidates) > k:
                approx = approx[candidates].clip(_BIGINT.min, _BIGINT.max)
                candidates = candidates[
                    approx >= np.partition(approx, -k)[-k] - score_bound * 1e-10
                ]
            exact = (
                vectors[candidates].astype(np.int64 if score_bound < 2**62 else object)
                @ query
            )
            exact = exact.clip(_BIGINT.min, _BIGINT.max).astype(np.int64)
            top_k = np.argsort(~exact, kind="stable")[:k]
            results.append(
                np.stack(
                    [
                        np.full(len(top_k), query_id),
                        ids[candidates][top_k],
                        exact[top_k],
                    ],
                    1,
                )
            )
    return pa.table(list(np.concatenate(results).T), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[counts_to_indices(lengths)] = vectors.flatten().fill_null(0).to_numpy()
    return matrix


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``width`` components of the L2-normalized vectors, and the original norms."""
    matrix = _to_matrix(vectors, width or 1)
    norms = np.linalg.norm(matrix, axis=1)
    return matrix[:, :width] / np.maximum(norms, 1)[:, None], norms


def _angles_to_pivots(directions: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos((directions @ pivots.T).clip(-1, 1))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _BATCH_ROWS)
            for start in range(0, len(batch), _BATCH_ROWS)
        )


def _lookup_by_index(values: np.ndarray, index_col: str) -> Column:
    return get(lit(values.astype(np.int64)), col(index_col).cast("int"))


def _hash_salt(num_salts: Column) -> Column:
    return pmod(xxhash64("id"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), num_salts - 1))
