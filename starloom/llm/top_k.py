"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Based on Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Queries and data are assigned to the cell of their nearest pivot. Cell statistics bound the
search radius of each query group, and only rows within that bound are replicated to it. Each group
is split into tiles of bounded size, so neither a skewed cell nor a heavily duplicated vector can
overload a task. Pivots are chosen from a sample, which affects performance but never the result.
"""

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from starloom.llm.rows import hash_sample
from starloom.llm.tasks import make_batch_udf
from starloom.llm.voronoi import (
    TOLERANCE,
    Cells,
    Space,
    bundle_cells,
    pairwise_distances,
    compute_pruning_bounds,
)
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize

NUM_PIVOTS = 256
SAMPLE_PER_PIVOT = 16
TILE_QUERIES = 4096
TILE_ROWS = 16_384

_MIN_TILE_ROWS = 256
_ROW_BATCH_SIZE = 1024
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = NUM_PIVOTS,
    tile_queries: int = TILE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, ties
    go to the smaller id, and a query with fewer than ``k`` candidates returns them all. Rows with
    a null id, vector or component are ignored. Shorter vectors are zero-padded, and scores that
    overflow 64 bits are clamped. Duplicate rows count as separate queries and separate candidates.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    space = fit_space(queries, data, pivots)
    if space is None:
        return data.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    query_tiles, data_tiles = replicate_to_tiles(
        space, queries, data, k, tile_queries, tile_rows
    )
    tile_keys = ["bundle", "lane", "shard"]
    candidates = (
        query_tiles.groupBy(*tile_keys)
        .cogroup(data_tiles.groupBy(*tile_keys))
        .applyInArrow(
            lambda query_table, data_table: _search_tile(
                space, k, query_table, data_table
            ),
            "query long, query_id long, vec_id long, score long",
        )
    )
    window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def replicate_to_tiles(
    space: Space,
    queries: DataFrame,
    data: DataFrame,
    k: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and the data rows, each replicated to the tiles that need them.

    Each bundle of query cells hash-partitions its queries into lanes and its candidate rows into
    shards. The two broadcast routing tables have at most one row per pivot and one row per pair of
    pivots, respectively.
    """
    spark = data.sparkSession
    queries = _assign_cells(queries, space, space.lift_queries)
    data = _assign_cells(data, space, space.lift_data)
    query_cells = _summarize_cells(queries, space)
    data_cells = _summarize_cells(data, space)
    lower_bounds = compute_pruning_bounds(
        space, query_cells, *_nearest_to_pivots(data, k + 1), k
    )
    bundles = bundle_cells(space, query_cells, tile_queries)
    tasks_per_bundle = get_shuffle_partitions(spark) // max(len(bundles), 1)

    query_routes, data_routes = [], []
    for bundle, cells in enumerate(bundles):
        bounds = lower_bounds[cells].min(0)
        candidate_cells = np.flatnonzero(data_cells.reach >= bounds)
        num_rows = int(data_cells.rows[candidate_cells].sum())
        num_lanes = math.ceil(query_cells.rows[cells].sum() / tile_queries)
        num_shards = max(
            math.ceil(num_rows / tile_rows),
            min(tasks_per_bundle, num_rows // _MIN_TILE_ROWS),
            1,
        )
        query_routes += [
            (int(cell), 0.0, bundle, num_lanes, num_shards) for cell in cells
        ]
        data_routes += [
            (int(cell), float(bounds[cell]), bundle, num_lanes, num_shards)
            for cell in candidate_cells
        ]

    def route(
        df: DataFrame, routes: list[tuple], partition_col: str, replica_col: str
    ) -> DataFrame:
        schema = "cell int, floor double, bundle int, lanes long, shards long"
        routed = df.join(broadcast(spark.createDataFrame(routes, schema)), "cell")
        return routed.filter("distance >= floor").selectExpr(
            *df.columns,
            "bundle",
            f"pmod(xxhash64(row), {partition_col}s) AS {partition_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )

    return route(queries, query_routes, "lane", "shard"), route(
        data, data_routes, "shard", "lane"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def fit_space(queries: DataFrame, data: DataFrame, pivots: int) -> Space | None:
    """Compute the maximum dimension and data norm, then select pivots from a sample of the data.

    Samples ``SAMPLE_PER_PIVOT`` rows per pivot. Returns None if ``data`` is empty.
    """
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    count, data_dim, max_norm = data.agg(
        F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    if not count:
        return None
    (query_dim,) = queries.agg(F.max(size("vector"))).first()
    space = Space(max(data_dim, query_dim or 0), max_norm)
    sample = hash_sample(
        data, struct("vec_id", "vector"), pivots * SAMPLE_PER_PIVOT, count
    )
    sample = sample.toArrow() or data.limit(1).toArrow()
    return space.with_pivots(space.matrix(sample["vector"].combine_chunks()), pivots)


def _assign_cells(df: DataFrame, space: Space, lift: Callable) -> DataFrame:
    """Materialize each row with a unique row id, its ``cell`` and its ``distance`` to the pivot."""
    nearest_pivot_udf = make_batch_udf(
        df.sparkSession,
        lambda: functools.partial(_nearest_pivot, space, lift),
        "struct<cell: int, distance: double>",
    )
    assigned = df.withColumns(
        {"row": monotonically_increasing_id(), "at": nearest_pivot_udf("vector")}
    )
    return materialize(assigned.select("row", "vec_id", "vector", "at.*"))


def _nearest_pivot(space: Space, lift: Callable, vectors: pa.Array) -> pa.StructArray:
    pivot_distances = pairwise_distances(lift(space.matrix(vectors)), space.pivots)
    nearest = [pivot_distances.argmin(1).astype(np.int32), pivot_distances.min(1)]
    return pa.StructArray.from_arrays(nearest, ["cell", "distance"])


def _summarize_cells(df: DataFrame, space: Space) -> Cells:
    cells = Cells(np.zeros(len(space.pivots), np.int64), np.zeros(len(space.pivots)))
    for cell, num_rows, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        cells.rows[cell], cells.reach[cell] = num_rows, radius
    return cells


def _nearest_to_pivots(data: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells and distances of each pivot's ``count`` nearest rows, deduplicated by id."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = data.select("cell", "distance", "vec_id", rank.alias("place"))
    nearest = nearest.filter(col("place") <= count).toArrow()
    _, unique_idx = np.unique(nearest["vec_id"].to_numpy(), return_index=True)
    return (
        nearest["cell"].to_numpy()[unique_idx],
        nearest["distance"].to_numpy()[unique_idx],
    )


def _search_tile(space: Space, k: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    """Find each query's top ``k`` rows in a tile, pruning cells that cannot improve its results."""
    data = data.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    ids, cells, distances = (
        data[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )
    vectors = data["vector"].combine_chunks()
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = space.matrix(queries["vector"].combine_chunks())
    pivot_distances = pairwise_distances(space.lift_queries(query_matrix), space.pivots)
    scale = np.linalg.norm(query_matrix, axis=1) * space.longest

    best_scores = np.full((len(query_matrix), k), _INT64_INFO.min)
    best_ids = np.zeros((len(query_matrix), k), np.int64)
    _, cell_starts = np.unique(cells, return_index=True)
    starts = np.union1d(cell_starts, np.arange(0, len(ids), _ROW_BATCH_SIZE))
    for batch in map(slice, starts, [*starts[1:], len(ids)]):
        min_distance = np.maximum(
            pivot_distances[:, cells[batch.start]] - distances[batch].max() - TOLERANCE,
            0,
        )
        upper_bound = np.maximum(
            scale * (1 + TOLERANCE - min_distance**2 / 2), _INT64_INFO.min
        )
        active_idx = np.flatnonzero(upper_bound >= best_scores[:, -1])
        scores = _inner_products(query_matrix[active_idx], space.matrix(vectors[batch]))
        scores[query_ids[active_idx, None] == ids[batch]] = _INT64_INFO.min
        can_improve = scores.max(1) >= best_scores[active_idx, -1]
        update_idx = active_idx[can_improve]
        best_scores[update_idx], best_ids[update_idx] = _merge_top_k(
            best_scores[update_idx],
            best_ids[update_idx],
            scores[can_improve],
            ids[batch],
        )
    query_idx, rank_idx = np.nonzero(best_scores > _INT64_INFO.min)
    return pa.table(
        {
            "query": queries["row"].to_numpy()[query_idx],
            "query_id": query_ids[query_idx],
            "vec_id": best_ids[query_idx, rank_idx],
            "score": best_scores[query_idx, rank_idx],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if no rounding can occur, else Python integers."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        abs(left_float).max(initial=0) * abs(right_float).max(initial=0) * left.shape[1]
        < 2.0**53
    ):
        return (left_float @ right_float.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)


def _merge_top_k(
    best_scores: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each query's running top k. ``ids`` must be in ascending order."""
    k = best_scores.shape[1]
    query_idx = np.arange(len(scores))
    for _ in range(min(k, len(ids))):
        top_idx = scores.argmax(1)
        best_scores = np.column_stack([best_scores, scores[query_idx, top_idx]])
        best_ids = np.column_stack([best_ids, ids[top_idx]])
        scores[query_idx, top_idx] = _INT64_INFO.min
    order = np.lexsort((best_ids, ~best_scores))[:, :k]
    return np.take_along_axis(best_scores, order, 1), np.take_along_axis(
        best_ids, order, 1
    )
