"""Market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    size,
    sort_array,
)

from starloom.functions.text import match_key
from starloom.operators.cooccurrence import find_frequent_pairs
from starloom.operators.joins import lookup, lookup_all
from starloom.operators.versions import filter_current_versions
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.warehouse import Layer


def product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = materialize(_get_basket_items(sales).distinct())
    pairs, item_counts, total_orders = run_in_parallel(
        sales.sparkSession,
        lambda: materialize(find_frequent_pairs(basket_items, min_orders)),
        lambda: materialize(basket_items.groupBy("item").count()),
        basket_items.select("basket").distinct().count,
    )
    pair_counts = pairs.toDF("product_a", "product_b", "orders_both")
    lookups = [
        (item_counts.toDF(f"product_{x}", f"orders_{x}"), f"product_{x}") for x in "ab"
    ]
    lift = expr(f"double(orders_both) * {total_orders} / (double(orders_a) * orders_b)")
    return lookup_all(pair_counts, lookups).withColumn("lift", lift)


def category_sets(
    silver: Layer, min_support: Fraction = Fraction(1, 1000), min_orders: int = 5
) -> DataFrame:
    """Return frequent category itemsets that meet both ``min_support`` and ``min_orders``."""
    current = filter_current_versions(silver.products, "prd_end_dt")
    categories = current.select(match_key("prd_key"), match_key("cat_id")).toDF(
        "item", "category"
    )
    # Categories are deduplicated per basket, so basket size is bounded by the number of categories.
    baskets, metrics = materialize_with_metrics(
        lookup(_get_basket_items(silver.sales), categories.distinct(), "item")
        .filter("category IS NOT NULL")
        .groupBy("basket")
        .agg(collect_set("category").alias("items"))
        .select("items"),
        orders=count("*"),
    )
    total_orders = metrics["orders"]
    min_count = max(min_orders, math.ceil(min_support * total_orders))
    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    support = min(1.0, (min_count - 0.5) / max(total_orders, 1))
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    return itemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items"), ",").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        (col("freq") / total_orders).alias("support"),
    )


def _get_basket_items(sales: DataFrame) -> DataFrame:
    valid_sales = sales.filter("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
    return valid_sales.select(match_key("sls_ord_num"), match_key("sls_prd_key")).toDF(
        "basket", "item"
    )
