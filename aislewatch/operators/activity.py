"""Per-user sliding-window activity metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import event_ms, utc_date
from aislewatch.operators.feeds import has, is_purchase, is_view, filter_views
from aislewatch.operators.sliding import (
    WINDOW_MS,
    with_window_spans,
    running_block_window,
    filter_to_nearby_blocks,
    sliding_counts,
    span_length,
    sweep,
    full_block_window,
)

HEAVY_VIEWER_THRESHOLD = 20

USER_BRAND_KEYS = ("user_id", "brand")


def count_user_views_per_ms(events: DataFrame) -> DataFrame:
    """Count ``views`` per user and millisecond."""
    return (
        filter_views(events, "user_id")
        .groupBy("user_id", "event_ms")
        .agg(F.count("*").alias("views"))
    )


def combine_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts into one per user and date, keeping the earliest time and the peak view count."""
    return alerts.groupBy("user_id", "event_date").agg(
        F.min("first_alert_ms").alias("first_alert_ms"),
        F.max("peak_views").alias("peak_views"),
    )


def heavy_viewer_alerts(
    view_counts: DataFrame,
    threshold: int = HEAVY_VIEWER_THRESHOLD,
    size_ms: int = WINDOW_MS,
) -> DataFrame:
    """Return an alert for each user and date where a view ends a window with at least ``threshold`` of their views."""
    heavy_windows = sliding_counts(view_counts, ["user_id"], size_ms).filter(
        (F.col("views_in") > 0) & (F.col("views") >= threshold)
    )
    return combine_alerts(
        heavy_windows.select(
            "user_id",
            utc_date(F.col("window_end_ms")).alias("event_date"),
            F.col("window_end_ms").alias("first_alert_ms"),
            F.col("views").alias("peak_views"),
        )
    )


def count_user_brand_events_per_ms(events: DataFrame) -> DataFrame:
    """Count ``views`` and ``purchases`` per user, brand and millisecond."""
    return (
        events.filter(has(*USER_BRAND_KEYS) & (is_view() | is_purchase()))
        .groupBy(*USER_BRAND_KEYS, event_ms().alias("event_ms"))
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )


def match_purchases_to_views(counts: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Return the buyer's view count and last view time for the brand in the window ending at each purchase time.

    Purchases use a running view count instead of a join to views, so the cost stays linear for a user with many of
    both. Most views are not near a purchase and are filtered out before counting.
    """
    nearby = filter_to_nearby_blocks(
        counts,
        "event_ms",
        counts.filter(F.col("purchases") > 0),
        USER_BRAND_KEYS,
        (-1, 0),
        size_ms,
    )
    window_end = F.col("window_end_ms")
    last_view_in_block = F.max(F.when(F.col("views_in") > 0, window_end)).over(
        running_block_window(USER_BRAND_KEYS)
    )
    last_view_expiry = F.max(F.when(F.col("views_out") > 0, window_end)).over(
        full_block_window(USER_BRAND_KEYS)
    )
    return (
        sweep(
            with_window_spans(nearby, size_ms),
            USER_BRAND_KEYS,
            ["views", "purchases"],
            size_ms,
        )
        .withColumn(
            "last_view_ms",
            F.coalesce(last_view_in_block, last_view_expiry - span_length(size_ms)),
        )
        .filter(F.col("purchases_in") > 0)
        .select(
            *USER_BRAND_KEYS,
            window_end.alias("purchase_ms"),
            F.col("purchases_in").alias("purchases"),
            F.col("views").alias("prior_views"),
            F.when(F.col("views") > 0, F.col("last_view_ms")).alias("last_view_ms"),
        )
    )
