"""Identity resolution for people registered under multiple customer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, nullif, upper

from starloom.functions.text import match_key
from starloom.operators.graph import connected_components
from starloom.operators.joins import lookup
from starloom.operators.similarity import find_similar_text_pairs
from starloom.sources.scratch import materialize


def find_similar_pairs(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Match customers exactly on birthdate and one name, and within ``max_edits`` on the other."""
    entries = _get_match_attributes(customers).selectExpr(
        "customer_id AS id",
        """stack(2, 'first' || to_json((birthdate, first_name)), last_name,
                    'last' || to_json((birthdate, last_name)), first_name) AS (block, text)""",
    )
    pairs = find_similar_text_pairs(
        entries, max_edits, equal_in=col("block").startswith("first")
    )
    return pairs.toDF("customer_a", "customer_b", "edits")


def resolve_identities(raw_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer id with its group's ``master_id`` (the minimum id) and ``group_size``.

    Groups are the connected components of ids linked by a shared customer number or by identical
    names and birthdates. Customer numbers on superseded records are included.
    """
    number_keys = raw_customers.filter("cst_id IS NOT NULL").select(
        col("cst_id").alias("customer_id"),
        concat(lit("number:"), nullif(match_key("cst_key"), lit(""))).alias("trait"),
    )
    attribute_keys = _get_match_attributes(customers).selectExpr(
        "customer_id", "to_json((first_name, last_name, birthdate)) AS trait"
    )
    keys = materialize(number_keys.union(attribute_keys))
    # Linking each id to the minimum id per match key gives the same components as all-pairs edges.
    id_ranges = keys.groupBy("trait").agg(
        F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
    )
    edges = lookup(keys, id_ranges.filter("least < greatest"), "trait").filter(
        "least IS NOT NULL"
    )
    roots = connected_components(edges.select("customer_id", "least")).toDF(
        "customer_id", "master_id"
    )

    group_sizes = roots.groupBy("master_id").agg(expr("count(*) + 1 AS group_size"))
    members = lookup(roots, group_sizes, "master_id").unionByName(
        group_sizes.withColumn("customer_id", col("master_id"))
    )
    all_customers = (
        keys.select("customer_id").distinct().join(members, "customer_id", "left")
    )
    return all_customers.selectExpr(
        "customer_id",
        "coalesce(master_id, customer_id) AS master_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _get_match_attributes(customers: DataFrame) -> DataFrame:
    complete = customers.filter(
        "first_name != '' AND last_name != '' AND birthdate IS NOT NULL"
    )
    upper_names = {name: upper(name) for name in ("first_name", "last_name")}
    return complete.withColumns(upper_names).select(
        "customer_id", *upper_names, "birthdate"
    )
