"""Operators for changelogs, in which each row is an upsert that replaces the previous value of its key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.money import paid_amount
from aislewatch.functions.tiers import (
    FREQUENCY_LABELS,
    frequency_bucket_index,
    bucket_label,
    histogram_deltas,
)
from aislewatch.operators.feeds import has, filter_purchases
from aislewatch.operators.ordered import with_previous_row, with_running_sums

VIEW_COUNT_KEYS = ("dim_name", "window_start_ms", "dim_value")


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], sequence: str = "change_seq"
) -> DataFrame:
    """Return the full row with the greatest ``sequence`` for each key.

    This uses an aggregation rather than a window, so hot keys are reduced before the shuffle. Aggregating columns
    individually, and not as a struct, lets Spark avoid a sort when they are all numeric or temporal.
    """
    value_cols = [name for name in changes.columns if name not in keys]
    return changes.groupBy(*keys).agg(
        *[F.max_by(name, sequence).alias(name) for name in value_cols]
    )


def get_latest_view_counts(changes: DataFrame) -> DataFrame:
    """Return the latest count for each window and dimension value in a changelog of view counts."""
    return latest_per_key(changes, VIEW_COUNT_KEYS).select(
        *VIEW_COUNT_KEYS, "view_count", "change_seq"
    )


def buyer_total_changelog(events: DataFrame) -> DataFrame:
    """Return one row per purchase with the buyer's inclusive running count and spend, accumulated in arrival order."""
    order_cols = ["received_at", "event_time", "price"]
    sums = {"purchases": F.lit(1), "spend": paid_amount(F.col("price"))}
    running_totals = with_running_sums(
        filter_purchases(events).select("user_id", *order_cols),
        ["user_id"],
        order_cols,
        sums,
    )
    total_spend = F.col("spend").cast("double").alias("total_spend")
    return running_totals.select(
        "user_id", "purchases", "received_at", "event_time", total_spend
    )


def frequency_bucket_moves(buyer_changes: DataFrame) -> DataFrame:
    """Return additions to and retractions from the frequency buckets, with each bucket's running size.

    A redelivered change sorts next to its original and produces no delta, so no deduplication is needed.
    """
    slots = buyer_changes.select(
        "change_seq",
        "user_id",
        frequency_bucket_index(F.col("purchases")).alias("slot"),
    )
    transitions = with_previous_row(
        slots.filter(has("slot")), ["user_id"], ["change_seq"], ["slot"]
    )
    deltas = transitions.select(
        "change_seq",
        "user_id",
        F.inline(histogram_deltas(F.col("previous.slot"), F.col("slot"))),
    )
    return with_running_sums(
        deltas, ["slot"], ["change_seq"], {"bucket_users": F.col("delta")}
    ).select(
        "change_seq",
        bucket_label(F.col("slot"), FREQUENCY_LABELS).alias("bucket"),
        "user_id",
        "delta",
        "bucket_users",
    )
