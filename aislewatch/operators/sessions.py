"""Sessionization: group each user's events into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.functions.time import MINUTE_MS, event_ms, period_number
from aislewatch.operators.feeds import is_purchase, is_view, filter_user_events

SESSION_GAP_MS = 30 * MINUTE_MS

SESSION_SCHEMA = "user_id string, start_ms bigint, end_ms bigint, events bigint, views bigint, purchases bigint"


def build_partial_sessions(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Pre-aggregate events into one partial session per user and period.

    A period is too short to contain a session-ending gap. At the default gap, even a hot user yields two rows an hour.
    """
    return (
        filter_user_events(events)
        .groupBy("user_id", period_number(event_ms(), gap_ms + 1).alias("period"))
        .agg(
            F.min(event_ms()).alias("start_ms"),
            F.max(event_ms()).alias("end_ms"),
            F.count("*").alias("events"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge partial or previously merged sessions that overlap or are at most ``gap_ms`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    idle_ms = F.col("start_ms") - F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("splits", idle_ms > gap_ms)
        .withColumn("session", F.count_if("splits").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *[F.sum(name).alias(name) for name in ("events", "views", "purchases")],
        )
        .drop("session")
    )
