"""Approximate nearest-neighbour search by inner product, using LSH collision counting.

Implements query-aware LSH (Huang et al., 2015). The index holds one sorted array per random
projection. A vector collides with a query in a projection if it falls within a window centred on
the projected query. Candidates with enough collisions are scored exactly, and the windows widen
(virtual rehashing) until the requested number of neighbours lie within the corresponding radius.

Vectors and queries are hash-partitioned by id into blocks, and each pair of blocks is a bounded
unit of work. Every vector is indexed, and there is no cap on the number of candidates scored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from riskframe.functions.literals import quoted
from riskframe.llm.batches import add_package_to_worker_path

N_PROJECTIONS = 128

# Window half-width, in standard deviations of the projected radius. A vector at exactly the radius
# then collides in 86.6% of the projections and passes the threshold with over 90% probability.
WINDOW_WIDTH_FACTOR = 1.5
COLLISION_THRESHOLD = 0.82
RADIUS_GROWTH_FACTOR = 1.3
MIN_RADIUS = 0.01

# Vectors sampled per block to estimate the initial radius. This only saves radius expansions.
RADIUS_SAMPLE_SIZE = 16

VECTORS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 8_192
MAX_TASKS = 100_000


class CollisionIndex:
    """LSH index of sorted random projections of non-zero ``vectors``.

    Vectors are scaled and augmented with an extra coordinate to give them unit norm. Maximizing
    the inner product is then equivalent to minimizing the distance to the normalized query
    (Neyshabur and Srebro, 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, seed: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._scale = np.hypot.reduce(np.abs(vectors), axis=1).max()
        scaled = vectors / self._scale
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        points = np.column_stack([scaled, extra_coordinate])
        self._directions = _random_directions(points.shape[1], seed)
        self._reach = WINDOW_WIDTH_FACTOR / math.sqrt(points.shape[1])
        # Projections lie in [-1, 1], so offsetting each one lets them share a single sorted array.
        self._shifts = 8.0 * np.arange(N_PROJECTIONS)
        projections = self._directions @ points.T + self._shifts[:, None]
        order = projections.argsort(axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1).ravel()
        self._first_slot = len(ids) * np.arange(N_PROJECTIONS)
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks, order, np.arange(len(ids)), axis=1)
        sample_radii = [
            self._kth_distance(vectors @ sample, sample)
            for sample in vectors[:RADIUS_SAMPLE_SIZE]
        ]
        self._first_radius = float(np.clip(np.median(sample_radii), MIN_RADIUS, 2))

    def _kth_distance(self, scores: np.ndarray, query: np.ndarray) -> float:
        if len(scores) < self._k:
            return math.inf
        cosine = (
            np.partition(scores, -self._k)[-self._k] / self._scale / math.hypot(*query)
        )
        return math.sqrt(max(2 - 2 * cosine, 0))

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the projection windows that contain each vector."""
        half_width = min(self._reach * radius, 3)
        bounds = (
            self._sorted.searchsorted([centres - half_width, centres + half_width])
            - self._first_slot
        )
        low, high = bounds.astype(self._ranks.dtype)[:, :, None]
        # Ranks are unsigned, so those below the window wrap around and fail the range check.
        return (
            (self._ranks - low < high - low).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )

    def search(
        self, query: np.ndarray, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the approximate k nearest vectors, nearest first."""
        centres = self._directions[:, :-1] @ (query / math.hypot(*query)) + self._shifts
        is_unscored = self._ids != excluded_id
        ids, scores = self._ids[:0], np.empty(0)
        radius = self._first_radius
        while is_unscored.any():
            above_threshold = self._collisions(centres, radius) > int(
                COLLISION_THRESHOLD * N_PROJECTIONS
            )
            candidates = np.flatnonzero(above_threshold & is_unscored)
            is_unscored[candidates] = False
            ids = np.concatenate([ids, self._ids[candidates]])
            # Unlike a matrix product, this gives identical vectors exactly equal scores.
            scores = np.concatenate(
                [scores, (self._vectors[candidates] * query).sum(axis=1)]
            )
            kth_distance = self._kth_distance(scores, query)
            if kth_distance <= radius:
                break
            radius = min(RADIUS_GROWTH_FACTOR * radius, kth_distance)
        top_k = np.lexsort([ids, -scores])[: self._k]
        return ids[top_k], scores[top_k]


def _random_directions(n_dims: int, seed: int) -> np.ndarray:
    """Sample unit vectors in orthogonal sets, for lower collision-count variance than i.i.d. ones."""
    basis_size = min(n_dims, N_PROJECTIONS)
    shape = math.ceil(N_PROJECTIONS / basis_size), n_dims, basis_size
    bases = np.linalg.qr(np.random.default_rng(seed).standard_normal(shape)).Q
    return bases.transpose(0, 2, 1).reshape(-1, n_dims)[:N_PROJECTIONS]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.selectExpr(
        f"bigint({quoted(id_col)}) AS id", f"{quoted(vector_col)} AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_vectors = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_vectors.withColumn("n_dims", size("vector"))


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    values = block["vector"].combine_chunks().flatten().to_numpy()
    return block["id"].to_numpy(), values.astype(np.float64).reshape(len(block), -1)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    vectors_per_block: int = VECTORS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``neighbour_id`` and ``score``, the double-precision inner
    product of the input vectors. Ties are broken by the smaller id. A query with at most ``k``
    candidates gets all of them. Rows are ignored if the id is null, or if the vector is null,
    empty, all zeros, or has a null or non-finite component. Only vectors of the same dimension are
    compared. Duplicate vectors are separate candidates, and queries with the same id share one
    ranking. The result is empty if either input is empty.
    """
    add_package_to_worker_path(vectors.sparkSession)
    n_blocks = max(1, math.ceil(vectors.count() / vectors_per_block))
    n_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    # Over-partition so that two block pairs are unlikely to hash to the same task.
    n_tasks = min(4 * n_blocks * n_query_blocks, MAX_TASKS)
    group_cols = ["block", "query_block", "n_dims"]

    def group_by_block_pair(
        df: DataFrame, block_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ):
        bucketed = _filter_valid_vectors(df, id_col, vector_col).withColumn(
            block_col, pmod(F.hash("id"), n_buckets)
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.repartition(n_tasks, *group_cols).groupBy(*group_cols)

    result_schema = pa.schema(
        {"query_id": pa.int64(), "neighbour_id": pa.int64(), "score": pa.float64()}
    )

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(vector_block) and len(query_block)):
            return result_schema.empty_table()
        index = CollisionIndex(*_block_to_matrix(vector_block), k, seed)
        results = []
        for query_id, query in zip(*_block_to_matrix(query_block)):
            ids, scores = index.search(query, query_id if skip_own_id else None)
            results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=result_schema
        )

    block_results = (
        group_by_block_pair(vectors, "block", n_blocks, "query_block", n_query_blocks)
        .cogroup(
            group_by_block_pair(
                queries, "query_block", n_query_blocks, "block", n_blocks
            )
        )
        .applyInArrow(search_block, "query_id long, neighbour_id long, score double")
    )
    # Spark applies the top-k limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "neighbour_id")
    rank = row_number().over(rank_window).alias("rank")
    return block_results.select("query_id", rank, "neighbour_id", "score").filter(
        col("rank") <= k
    )
