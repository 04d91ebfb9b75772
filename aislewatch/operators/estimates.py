"""Approximate aggregations using Spark's mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.tiers import DECILES
from aislewatch.functions.time import (
    event_ms,
    hour_of_day,
    received_ms,
    utc_date,
    week_start,
)
from aislewatch.operators.feeds import filter_user_events, filter_views
from aislewatch.operators.spend import user_spend

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Small sets take far less and are nearly exact.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

ALL_TIME = "all"
DAILY_AUDIENCE_SCHEMA = "brand string, event_date date, viewers binary"


def _user_sketch() -> Column:
    """Build a HyperLogLog sketch of the users. Ids are hashed first because the sketch would skip the empty string."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K)


def approx_hourly_histogram(events: DataFrame) -> DataFrame:
    """Estimate distinct users (``approx_users``) per hour of day (the ``slot``), in a batch or a stream."""
    by_hour = filter_user_events(events).groupBy(hour_of_day(event_ms()).alias("slot"))
    return by_hour.agg(F.hll_sketch_estimate(_user_sketch()).alias("approx_users"))


def daily_brand_audiences(events: DataFrame) -> DataFrame:
    """Build one ``viewers`` sketch per brand and date."""
    views = filter_views(events, "brand", "user_id")
    return views.groupBy("brand", utc_date(event_ms()).alias("event_date")).agg(
        _user_sketch().alias("viewers")
    )


def merge_daily_audiences(daily: DataFrame) -> DataFrame:
    """Merge sketches into one per brand and date. Merging is idempotent."""
    return daily.groupBy("brand", "event_date").agg(
        F.hll_union_agg("viewers").alias("viewers")
    )


def brand_audience_by_period(daily: DataFrame) -> DataFrame:
    """Estimate distinct viewers per brand for each week (labelled by its Monday) and all time from daily sketches."""
    periods = F.array(week_start(F.col("event_date")).cast("string"), F.lit(ALL_TIME))
    return (
        daily.withColumn("period", F.explode(periods))
        .groupBy("brand", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"))
    )


def approx_spend_cutoffs(events: DataFrame) -> DataFrame:
    """Estimate the minimum spend of deciles 1 to 9, numbered from the highest spend."""
    quantiles = [1 - decile / DECILES for decile in range(1, DECILES)]
    cutoffs = F.percentile_approx(
        F.col("spend").cast("double"), quantiles, QUANTILE_ACCURACY
    )
    return (
        user_spend(events)
        .agg(cutoffs.alias("cutoffs"))
        .select(F.posexplode("cutoffs").alias("index", "cutoff"))
        .select((F.col("index") + 1).alias("decile"), "cutoff")
    )


def approx_top_brands(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return, per date, every brand with at least ``min_share`` of the branded views and none below half of that.

    A frequent-items sketch with m counters has an error below 3.5 / m of the total. With the counters chosen here
    that is under a tenth of ``min_share``, so a threshold midway between the two bounds always satisfies both.
    """
    threshold = 0.75 * min_share
    heavy_hitters = F.call_function(
        "approx_top_k",
        F.col("brand"),
        F.lit(int(2 / min_share)),
        F.lit(int(40 / min_share)),
    )
    return (
        filter_views(events, "brand")
        .groupBy(utc_date(event_ms()).alias("event_date"))
        .agg(heavy_hitters.alias("heaviest"), F.count("*").alias("all_views"))
        .select(
            "event_date",
            "all_views",
            F.inline("heaviest").alias("brand", "approx_views"),
        )
        .filter(F.col("approx_views") >= threshold * F.col("all_views"))
        .drop("all_views")
    )


def approx_arrival_delay(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate event-to-arrival delay percentiles per arrival date. Producer clock skew can make delays negative."""
    delays = F.percentile_approx(
        received_ms() - event_ms(), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        events.groupBy(utc_date(received_ms()).alias("received_date"))
        .agg(
            F.count("*").alias("events"),
            F.map_from_arrays(F.lit(list(percentiles)), delays).alias("delays"),
        )
        .select(
            "received_date",
            "events",
            F.explode("delays").alias("percentile", "delay_ms"),
        )
        .select("received_date", "percentile", "events", "delay_ms")
    )
