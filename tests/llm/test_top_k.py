import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from starloom.llm import queries
from starloom.llm.top_k import fit_space, quantize, replicate_to_tiles, top_k
from starloom.sql_equivalents import build_sql
from tests.llm.samples import add_conflicting_columns
from tests.support import to_multiset

INT64_MAX = 2**63 - 1


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(query_rows, data_rows, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    def clamped_dot(left, right):
        return max(-INT64_MAX, min(INT64_MAX, sum(a * b for a, b in zip(left, right))))

    for query_id, query in filter_valid(query_rows):
        scored = sorted(
            (-clamped_dot(query, v), i)
            for i, v in filter_valid(data_rows)
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)
        )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = 300 * np.vstack([np.eye(6), -np.eye(6)])
    points = centroids[rng.integers(12, size=count)] + rng.normal(0, 4, (count, 6))
    return list(enumerate(points.astype(int).tolist()))


def test_best_inner_products_matches_sql_equivalent(spark, medium_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'"
    )
    expected = connection.sql(build_sql("best_inner_products")).fetchall()
    assert expected and to_multiset(
        queries.best_inner_products(spark, medium_dir)
    ) == to_multiset(expected)


def test_pruning_reduces_replication_and_preserves_exact_results(spark):
    rows = generate_clustered_vectors(1500)
    query_df = create_vectors_df(spark, rows[::5])
    data_df = create_vectors_df(spark, rows)
    result_df = top_k(query_df, data_df, 5, pivots=60, tile_queries=25, tile_rows=100)
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::5], rows, 5))
    _, replicated_df = replicate_to_tiles(
        fit_space(query_df, data_df, 60), query_df, data_df, 5, 25, 100
    )
    replica_count, group_count = replicated_df.agg(
        F.count("*"), count_distinct("bundle", "lane")
    ).first()
    assert replica_count < 0.4 * group_count * len(rows)


def test_duplicate_vectors_do_not_skew_tile_sizes(spark):
    rows = [
        (i, vector if i % 3 else [300, 1, 0, 0, 0, 0])
        for i, vector in generate_clustered_vectors(900)
    ]
    query_df = create_vectors_df(spark, rows[::2])
    data_df = create_vectors_df(spark, rows)
    result_df = top_k(query_df, data_df, 3, pivots=8, tile_queries=40, tile_rows=100)
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::2], rows, 3))
    replicated_dfs = replicate_to_tiles(
        fit_space(query_df, data_df, 8), query_df, data_df, 3, 40, 100
    )
    for replicated_df, target_size in zip(replicated_dfs, (40, 100)):
        tile_counts_df = replicated_df.groupBy("bundle", "lane", "shard").count()
        assert tile_counts_df.filter(col("count") > 1.5 * target_size).isEmpty()


@pytest.mark.parametrize("k", [2, 50])
def test_top_k_handles_edge_case_vectors(spark, k):
    rows = [
        (1, [0, 0]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
        (5, [1, 2]),
    ]
    rows += [(5, [1, 2]), (6, [2, 1, 7]), (6, [-3]), (-7, [1, 2]), (8, [2**40 + 1, 3])]
    rows += [(9, [2**20 + 1, 1]), (10, [-(2**62), 0])]
    df = add_conflicting_columns(create_vectors_df(spark, rows))
    assert to_multiset(top_k(df, df, k, pivots=3, tile_rows=4)) == to_multiset(
        brute_force_top_k(rows, rows, k)
    )


def test_quantize_floors_values_and_nulls_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.999], [math.nan], [1.0, -math.inf], [None], None, []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    result = [row[0] for row in df.select(quantize(col("v"), 256)).collect()]
    assert result == [[128, -1, 255], None, None, None, None, []]


def test_top_k_handles_empty_inputs(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df, 5).isEmpty()
        and top_k(empty_df, vectors_df, 5).isEmpty()
    )
