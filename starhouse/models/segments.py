"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starhouse.functions.measures import sum_money
from starhouse.plans.sales import compute_order_totals
from starhouse.session import materialize
from starhouse.sources.inputs import Inputs

_MEASURES = ("recency_days", "order_count", "revenue")


def build_rfm_profiles(inputs: Inputs) -> DataFrame:
    """Return recency in days (as of the latest order overall), order count and revenue per customer with orders."""
    customers = materialize(
        compute_order_totals(inputs, "customer_id")
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
    recency = datediff(customers.agg(F.max("last_order")).scalar(), "last_order")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *_MEASURES
    )


def with_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add ``segment_id`` using k-means on the standardized log measures. Segment 0 has the lowest revenue."""
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _MEASURES
    ]
    agg_exprs = [
        F.count("*"),
        array(*map(avg, log_cols)),
        array(*map(stddev_pop, log_cols)),
    ]
    count, means, stddevs = profiles.agg(*agg_exprs).first()
    if count < 2:
        return profiles.withColumn("segment_id", lit(0))
    scaled_cols = [
        (col - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3).fit(features_df)
    centroid_revenues = [
        center[_MEASURES.index("revenue")] for center in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment_id = (
        array_position(lit(clusters_by_revenue), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *profiles.columns, segment_id.alias("segment_id")
    )
