"""Connected components and community detection."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, xxhash64

from starloom.operators.joins import lookup, lookup_all, union_all
from starloom.operators.ordering import add_row_numbers
from starloom.operators.sizing import get_max_group_rows, materialize_if_shuffled
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges_df`` has two columns of node ids. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). It rewires edges until each component
    is a star. The number of iterations is logarithmic in the longest path, and the edge count
    never grows. Each step is materialized to truncate the lineage.
    """
    node_cols = edges_df.columns
    pairs = edges_df.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(pairs.filter("high != low").distinct())
    while True:
        rewired, metrics = materialize_with_metrics(
            _large_star(edges), open=count_if("unsettled")
        )
        if not metrics["open"]:
            return edges.toDF("node", "root")
        edges = materialize(_small_star(rewired.filter("low IS NOT NULL")))


def detect_communities(edges_df: DataFrame, num_iterations: int) -> DataFrame:
    """Return the ``community`` of each left node, given the distinct edges of a bipartite graph.

    Uses label propagation for bipartite modularity (Barber and Clark 2009). Every right node
    starts in its own community. The two sides are then updated alternately, with each node joining
    the community where its edge count most exceeds the count expected by chance. Each iteration is
    linear in the number of edges, and the number of communities is determined by the data.

    Edges are partitioned by left node once and cached for all iterations. The exception is the
    edges of hubs (left nodes with too many edges for one task), which stay spread across partitions.
    """
    spark = edges_df.sparkSession
    pairs = materialize_if_shuffled(edges_df.toDF("left", "name"))
    degrees, metrics = materialize_with_metrics(
        pairs.groupBy("name").agg(count("*").alias("right_links")),
        total=F.sum("right_links"),
    )
    # Integer ids are cheaper to shuffle than names. Ordering by hash keeps tie-breaking unbiased.
    right_nodes = add_row_numbers(degrees, [xxhash64("name"), "name"], "right")
    hubs = materialize(
        pairs.groupBy("left").count().filter(f"count > {get_max_group_rows(spark)}")
    )
    edges = materialize(
        lookup_all(
            pairs, [(right_nodes, "name"), (hubs, "left")], unique=True
        ).selectExpr("left", "right", "right_links", "count AS left_links")
    )
    hub_edges = materialize(edges.filter("left_links IS NOT NULL"))

    def repartition_by_left(df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(spark), "left")

    non_hub_edges = repartition_by_left(
        edges.filter("left_links IS NULL").drop("left_links")
    )
    non_hub_edges = non_hub_edges.withColumn(
        "left_links", expr("count(*) OVER (PARTITION BY left)")
    )

    def add_community_sizes(assignments: DataFrame, side: str) -> DataFrame:
        sizes = assignments.groupBy("community").agg(
            F.sum(f"{side}_links").alias("size")
        )
        with_sizes = lookup(assignments, materialize(sizes), "community", unique=True)
        return materialize(with_sizes.select(side, "community", "size"))

    def select_best_community(side: str, votes: DataFrame) -> DataFrame:
        gain = f"count - double({side}_links) * size / {metrics['total'] or 1}"
        vote_counts = votes.groupBy(side, f"{side}_links", "community", "size").count()
        best_community = expr(f"max(({gain}, community)).community AS community")
        return vote_counts.groupBy(side, f"{side}_links").agg(best_community)

    def propagate_to_left(assignments: DataFrame) -> DataFrame:
        labels = add_community_sizes(assignments, "right")
        non_hub_votes, hub_votes = (
            lookup(df, labels, "right", unique=True)
            for df in (non_hub_edges, hub_edges)
        )
        return materialize(
            union_all(
                select_best_community("left", votes)
                for votes in (repartition_by_left(non_hub_votes), hub_votes)
            )
        )

    def propagate_to_right(assignments: DataFrame) -> DataFrame:
        labels = add_community_sizes(assignments, "left")
        hub_labels = materialize(labels.join(hubs, "left", "semi"))
        votes = [
            non_hub_edges.join(labels, "left"),
            lookup(hub_edges, hub_labels, "left", unique=True),
        ]
        return materialize(select_best_community("right", union_all(votes)))

    non_hub_edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        left_assignments = propagate_to_left(
            right_nodes.withColumn("community", col("right"))
        )
        for _ in range(num_iterations):
            left_assignments = propagate_to_left(propagate_to_right(left_assignments))
    finally:
        non_hub_edges.unpersist()
    return left_assignments.select(col("left").alias(edges_df.columns[0]), "community")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest lower neighbour, if any.

    The algorithm has converged when no edge changes and no node has two lower neighbours. Both
    violations are flagged ``unsettled``, the second in an extra row with a null ``low``.
    """
    neighbour_bounds = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.max("low").alias("greatest")
    )
    multi_parent_nodes = neighbour_bounds.filter("least != greatest").selectExpr(
        "high", "NULL AS low", "true AS unsettled"
    )
    joined = lookup(
        edges, neighbour_bounds.selectExpr("high AS low", "least"), "low", unique=True
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS unsettled"
    ).union(multi_parent_nodes)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup(edges, min_neighbours, "high", unique=True)
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
