"""Exact co-occurrence counts for item pairs in baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    pmod,
    sort_array,
    xxhash64,
)

from starloom.operators.joins import lookup, split_by_match
from starloom.operators.versions import top_per_key
from starloom.sources.scratch import materialize, materialize_with_metrics

# Approximate upper bound on the number of items collected into a single row.
PART_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that share at least ``min_baskets`` baskets, with their ``count``.

    ``basket_items`` must be unique on (``basket``, ``item``) and should be materialized.

    Pairs are generated from parts of bounded size. Prefix filtering avoids expanding huge baskets
    unless the result requires it: each item defers its ``min_baskets - 1`` largest oversized
    baskets. A frequent pair shares at least one basket that neither item defers, so it still
    becomes a candidate. The deferred baskets are then checked for candidate pairs only.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    oversized, metrics = materialize_with_metrics(
        basket_sizes.filter(f"size > {part_size}"), count=count("*")
    )
    if not metrics["count"]:
        pair_counts = (
            _pairs_within_parts(_collect_items(basket_items, "basket"))
            .groupBy("a", "b")
            .count()
        )
        return pair_counts.filter(col("count") >= min_baskets)

    _, small_baskets = split_by_match(
        basket_items, col("basket"), oversized.select("basket")
    )
    large_baskets = materialize(
        lookup(basket_items, oversized, "basket").filter("size IS NOT NULL")
    )
    largest_first = [desc("size"), "basket"]
    deferred = materialize(
        top_per_key(
            large_baskets, ["item"], largest_first, min_baskets - 1, "_"
        ).select("item", "basket")
    )
    remaining = large_baskets.join(deferred, ["item", "basket"], "anti")
    part_id = pmod(xxhash64("item"), ceil(col("size") / part_size))
    parts = materialize(
        _collect_items(remaining.withColumn("part", part_id), "basket", "part")
    )

    local_pairs = _pairs_within_parts(_collect_items(small_baskets, "basket")).union(
        _pairs_within_parts(parts)
    )
    pair_counts = materialize(
        local_pairs.union(_pairs_across_parts(parts)).groupBy("a", "b").count()
    )
    return (
        pair_counts.union(
            _find_deferred_cooccurrences(pair_counts, deferred, large_baskets)
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_baskets)
    )


def _collect_items(basket_items: DataFrame, *group_cols: str) -> DataFrame:
    return basket_items.groupBy(*group_cols).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _pairs_within_parts(parts: DataFrame) -> DataFrame:
    exploded = parts.filter("size(items) > 1").selectExpr(
        "items", "posexplode(items) AS (place, a)"
    )
    return exploded.selectExpr(
        "a", "explode(slice(items, place + 2, size(items))) AS b"
    )


def _pairs_across_parts(parts: DataFrame) -> DataFrame:
    """Generate item pairs across the parts of a basket, rebalancing the part pairs over all tasks."""
    with_earlier_parts = parts.filter("part > 0").selectExpr(
        "basket", "explode(sequence(0, part - 1)) AS part", "items AS others"
    )
    return (
        with_earlier_parts.join(parts, ["basket", "part"])
        .hint("rebalance")
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
    )


def _find_deferred_cooccurrences(
    pairs: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per pair and shared basket that was deferred by either item."""
    directed_pairs = pairs.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (holder, item)"
    )
    candidates = lookup(directed_pairs, deferred.toDF("holder", "basket"), "holder")
    joined = lookup(
        candidates.filter("basket IS NOT NULL"), large_baskets, ["item", "basket"]
    )
    shared_baskets = (
        joined.filter("size IS NOT NULL").select("a", "b", "basket").distinct()
    )
    return shared_baskets.selectExpr("a", "b", "1L AS count")
