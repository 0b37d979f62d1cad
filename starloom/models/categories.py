"""Category suggestions for products whose category id is missing from the ERP category table.

The model is a decision list (Yarowsky, 1994). It learns how strongly each word in a product name
predicts a category, and classifies a product by its highest-confidence word. Names are mostly
colours, sizes and invented words, which would outweigh the informative word in an additive model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode, expr, lit

from starloom.functions.text import match_key
from starloom.operators.joins import lookup, split_by_match
from starloom.operators.versions import filter_current_versions, first_per_key
from starloom.sources.scratch import materialize, materialize_with_metrics
from starloom.sources.warehouse import Layer

# Smoothing pseudocount that prevents a word seen only once from getting full confidence.
DOUBT = 2


def suggest_categories(silver: Layer) -> DataFrame:
    """Suggest the best ERP category for each current product with an unmatched category id.

    Each ERP subcategory name is added as a training example, weighted by the average number of
    products per subcategory. A category can therefore be suggested even if all its products have
    an incorrect category id and provide no examples.
    """
    columns = ["suggested_category_id", "suggested_category", "suggested_subcategory"]
    categories = silver.categories.filter("id IS NOT NULL").select(
        match_key("id"), "cat", "subcat"
    )
    categories = first_per_key(categories.toDF(*columns), columns[:1], columns[1:])
    products, metrics = materialize_with_metrics(
        filter_current_versions(silver.products, "prd_end_dt")
        .select("prd_id", "prd_key", "prd_nm", match_key("cat_id"))
        .toDF("product_id", "product_number", "product_name", "category_id"),
        rows=count("*"),
    )
    matched, unmatched = split_by_match(
        products, col("category_id"), categories.select(columns[0])
    )
    avg_category_size = metrics["rows"] // max(categories.count(), 1) + 1
    examples = matched.selectExpr("product_name", "category_id", "1L AS weight").union(
        categories.select(
            "suggested_subcategory", "suggested_category_id", lit(avg_category_size)
        )
    )
    suggestions = lookup(
        predict_categories(examples, unmatched), categories, columns[0]
    )
    return suggestions.select(*products.columns, *columns, "evidence", "confidence")


def predict_categories(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``suggested_category_id``, ``evidence`` (the deciding word) and ``confidence``.

    ``examples`` must have ``product_name``, ``category_id`` and ``weight`` columns. Products with
    only out-of-vocabulary words get no suggestion.
    """
    weighted_counts = (
        examples.select(_words(), "category_id", "weight")
        .groupBy("evidence", "category_id")
        .agg(F.sum("weight").alias("votes"))
    )
    rules = weighted_counts.groupBy("evidence").agg(
        expr("min((-votes, category_id)).category_id AS suggested_category_id"),
        expr(f"max(votes) / (sum(votes) + {DOUBT}) AS confidence"),
    )
    words = products.select("product_name").distinct().select("product_name", _words())
    best_matches = first_per_key(
        lookup(words, materialize(rules), "evidence").filter("confidence IS NOT NULL"),
        ["product_name"],
        [desc("confidence"), "evidence"],
    )
    return lookup(products, best_matches, "product_name")


def _words() -> Column:
    words = expr(r"regexp_extract_all(lower(product_name), r'\p{L}+', 0)")
    return explode(array_distinct(words)).alias("evidence")
