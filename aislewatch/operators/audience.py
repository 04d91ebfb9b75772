"""Active user metrics. All counts are exact, and no set of users is ever collected on a single node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.functions.tiers import (
    FREQUENCY_LABELS,
    frequency_bucket_index,
    bucket_label,
)
from aislewatch.functions.time import (
    HOUR_LABELS,
    event_ms,
    hour_label,
    hour_of_day,
    utc_date,
)
from aislewatch.operators.feeds import is_purchase, filter_user_events
from aislewatch.operators.slots import fill_missing_slots

NON_BUYER_LABEL = "none"
HOURS_PER_DAY = len(HOUR_LABELS)


def _distinct_user_hours(events: DataFrame) -> DataFrame:
    return (
        filter_user_events(events)
        .select(hour_of_day(event_ms()).alias("slot"), "user_id")
        .distinct()
    )


def hourly_user_sets(events: DataFrame) -> DataFrame:
    """Return one row for each user and UTC hour of day in which they were active on any date."""
    return _distinct_user_hours(events).select(
        hour_label(F.col("slot")).alias("hour_label"), "user_id"
    )


def hourly_histogram(events: DataFrame) -> DataFrame:
    """Count distinct ``users`` per hour of day (the ``slot``), omitting hours without users."""
    return _distinct_user_hours(events).groupBy("slot").agg(F.count("*").alias("users"))


def hourly_active_users(events: DataFrame) -> DataFrame:
    """Count distinct users in each of the 24 hours of day, with one row per hour."""
    return fill_missing_slots(
        hourly_histogram(events), HOURS_PER_DAY, ["users"]
    ).select(
        hour_label(F.col("slot")).alias("hour_label"),
        F.col("users").alias("active_users"),
    )


def hourly_users_by_frequency(events: DataFrame) -> DataFrame:
    """Count distinct users per hour of day and purchase-frequency bucket, including a bucket for non-buyers.

    A user's active hours, at most 24, are collected in the same aggregation as their purchases to avoid a join.
    """
    labels = (*FREQUENCY_LABELS, NON_BUYER_LABEL)
    bucket_index = F.coalesce(
        frequency_bucket_index(F.count_if(is_purchase())),
        F.lit(labels.index(NON_BUYER_LABEL)),
    )
    user_counts = (
        filter_user_events(events)
        .groupBy("user_id")
        .agg(
            bucket_index.alias("tier"),
            F.collect_set(hour_of_day(event_ms())).alias("hours"),
        )
        .select("tier", F.explode("hours").alias("hour"))
        .groupBy((F.col("tier") * HOURS_PER_DAY + F.col("hour")).alias("slot"))
        .agg(F.count("*").alias("active_users"))
    )
    return fill_missing_slots(
        user_counts, len(labels) * HOURS_PER_DAY, ["active_users"]
    ).select(
        bucket_label((F.col("slot") / HOURS_PER_DAY).cast("int"), labels).alias(
            "bucket"
        ),
        hour_label(F.col("slot") % HOURS_PER_DAY).alias("hour_label"),
        "active_users",
    )


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct users in each trailing window (``users_<n>d``) and new users, per date with activity.

    On any date a user is counted only under their latest active day, so days can be summed without double counting.
    Active days are pre-aggregated by how long they remain the latest; only those groups are exploded over dates.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("active_on")
    days_as_latest = F.least(
        F.datediff(F.lead("active_on").over(user_window), "active_on"),
        F.lit(max_window_days),
    )
    age = F.col("age")
    return (
        filter_user_events(events)
        .select("user_id", utc_date(event_ms()).alias("active_on"))
        .distinct()
        .withColumns(
            {
                "days": days_as_latest,
                "is_first": F.lag("active_on").over(user_window).isNull(),
            }
        )
        .groupBy("active_on", "days")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("first_timers"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("active_on", age).alias("event_date"))
        .agg(
            *[
                F.sum(F.when(age < days, F.col("users"))).alias(f"users_{days}d")
                for days in window_days
            ],
            F.sum(F.when(age == 0, F.col("first_timers"))).alias("new_users"),
        )
        .filter(F.col("new_users").isNotNull())
    )
