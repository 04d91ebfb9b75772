"""Jobs that train models on the stored events. Jobs with a ``cutoff`` train only on events before it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aislewatch.models import (
    anomalies,
    propensity,
    recommendations,
    seasonality,
    segments,
)
from aislewatch.sources.tables import shop_events

CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by views, purchases and spend."""
    return segments.segment_customers(shop_events(spark, data_dir))


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    rehearsals: int = propensity.NUM_TRAINING_CUTOFFS,
) -> DataFrame:
    """Return each user's predicted purchase probability and actual outcome for the week starting at ``cutoff``."""
    return propensity.purchase_propensity(
        shop_events(spark, data_dir), cutoff, rehearsals
    )


def brand_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend the top 10 brands for each user, excluding brands they viewed before ``cutoff``."""
    return recommendations.brand_recommendations(shop_events(spark, data_dir), cutoff)


def category_views_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly views per category for the week starting at ``cutoff``."""
    return seasonality.forecast_views(shop_events(spark, data_dir), cutoff)


def view_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which views of a category or brand are far above or below its seasonal baseline."""
    return anomalies.view_anomalies(shop_events(spark, data_dir))
