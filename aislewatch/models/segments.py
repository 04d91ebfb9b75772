"""Customer segmentation with k-means, as an alternative to fixed buckets and deciles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.money import paid_amount
from aislewatch.operators.feeds import is_purchase, is_view, filter_user_events
from aislewatch.workspace import materialize

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("views", "purchases", "total_spend")
_SEEDS = range(5)


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Aggregate each user's lifetime ``views``, ``purchases`` and ``total_spend``."""
    spend = F.sum(F.when(is_purchase(), paid_amount(F.col("price")))).cast("double")
    return (
        filter_user_events(events)
        .groupBy("user_id")
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
            F.coalesce(spend, F.lit(0.0)).alias("total_spend"),
        )
    )


def segment_customers(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's profile and ``segment``, numbered from the least to the most engaged.

    The features are long-tailed and in different units, so they are log-transformed and standardized.
    """
    profiles = materialize(build_user_profiles(events))
    scaled_features = _standardize_features(
        profiles, [F.log1p(name) for name in _FEATURE_COLUMNS]
    )
    weighted_points = profiles.groupBy(*_FEATURE_COLUMNS).agg(
        F.count("*").alias("weight")
    )
    vectors = materialize(
        weighted_points.select(
            array_to_vector(F.array(*scaled_features)).alias("features"), "weight"
        )
    )
    centroids = _fit_centroids(vectors, num_segments)
    distances = [
        F.struct(
            sum(
                (x - c) ** 2 for x, c in zip(scaled_features, centroid, strict=True)
            ).alias("distance"),
            F.lit(n).alias("n"),
        )
        for n, centroid in enumerate(centroids)
    ]
    return profiles.withColumn("segment", F.array_min(F.array(*distances))["n"])


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    stats = df.agg(
        *[F.array(F.avg(x), F.stddev_pop(x), F.max(x) - F.min(x)) for x in features]
    ).first()
    return [
        (x - mean) / stddev if value_range else F.lit(0.0)
        for x, (mean, stddev, value_range) in zip(features, stats, strict=True)
    ]


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Cluster distinct, weighted points. A run that leaves a cluster empty is retried with the next seed."""
    centroids = [row.features for row in points.take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        for seed in _SEEDS:
            model = KMeans(
                k=num_clusters, weightCol="weight", seed=seed, maxIter=100, tol=5e-3
            ).fit(points)
            centroids = model.clusterCenters()
            if len(centroids) == num_clusters and all(model.summary.clusterSizes):
                break
    return sorted(
        ([float(x) for x in centroid] for centroid in centroids), key=sum
    ) or [[0.0] * len(_FEATURE_COLUMNS)]
