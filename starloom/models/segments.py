"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
)

from starloom.sources.scratch import materialize_with_metrics

RFM_COLUMNS = ("recency_days", "orders", "revenue")


def segment_customers(
    buyers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` based on ``RFM_COLUMNS``. Segment 1 has the highest spend.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    log_features = {name: expr(f"log1p(greatest({name}, 0))") for name in RFM_COLUMNS}
    buyers, metrics = materialize_with_metrics(
        buyers,
        count=count("*"),
        **{f"mean_{name}": avg(feature) for name, feature in log_features.items()},
        **{
            f"spread_{name}": stddev_pop(feature)
            for name, feature in log_features.items()
        },
    )
    if not metrics["count"]:
        return buyers.withColumn("segment", lit(1))

    def standardize(name: str) -> Column:
        return (log_features[name] - metrics[f"mean_{name}"]) / (
            metrics[f"spread_{name}"] or 1.0
        )

    features_df = buyers.withColumn(
        "features", array_to_vector(array(*map(standardize, RFM_COLUMNS)))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    spend = [
        centroid[RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=lambda cluster: -spend[cluster])
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )
