"""Reports supporting the view charts: peaks, trends, drill-downs, distinct viewers and conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.functions.time import HOUR_MS, period_start, utc_date
from aislewatch.operators.feeds import (
    DIMENSION_KEYS,
    unpivot_dimensions,
    dimension_views,
    has,
    is_purchase,
    is_view,
    filter_user_events,
    filter_views,
)
from aislewatch.operators.ranking import TOP_K, top_k
from aislewatch.operators.skew import repartition_with_salt
from aislewatch.operators.sliding import (
    WINDOW_MS,
    with_window_spans,
    time_block,
    sliding_counts,
    span_length,
    sweep,
    full_block_window,
)
from aislewatch.workspace import estimate_partitions


def peak_view_windows(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Return the peak window and total views for each category and brand. Ties go to the earliest window.

    Each block is reduced to its peak in the task that counted it, so only one row per block is reshuffled.
    """
    block_peak = F.max("views").over(full_block_window(DIMENSION_KEYS))
    return (
        sliding_counts(dimension_views(events), DIMENSION_KEYS, size_ms)
        .withColumn("is_peak", F.col("views") == block_peak)
        .groupBy(*DIMENSION_KEYS, "block")
        .agg(
            F.max("views").alias("views"),
            F.min(F.when(F.col("is_peak"), F.col("window_end_ms"))).alias("end_ms"),
            F.sum("views_in").alias("views_in"),
        )
        .groupBy(*DIMENSION_KEYS)
        .agg(
            F.max("views").alias("peak_views"),
            F.min_by("end_ms", F.struct(-F.col("views"), "end_ms")).alias(
                "window_end_ms"
            ),
            F.sum("views_in").alias("total_views"),
        )
    )


def sliding_distinct_viewers(
    events: DataFrame, dimension: str = "category_code", size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute the view count and exact distinct viewer count for every sliding window.

    A user's views within a block are less than one window apart, so they merge into a single interval from the first
    view until the last one expires. That interval is clipped at the user's first view in their next block. The
    intervals never overlap, so viewers can be summed like views. Intervals longer than a span are split.
    """
    span_ms = span_length(size_ms)
    num_partitions = estimate_partitions(events, growth=6)
    views = dimension_views(events, [dimension]).select(
        "dim_value", "user_id", "event_ms", "views"
    )
    viewer_keys = ("dim_value", "user_id")
    user_views = views.filter(has("user_id")).withColumn(
        "block", time_block(F.col("event_ms"), size_ms)
    )
    next_start_ms = F.lead("first_ms").over(
        Window.partitionBy(*viewer_keys).orderBy("block")
    )
    split_ms = F.least(F.col("first_ms") + span_ms, "gone_ms")
    viewer_spans = (
        repartition_with_salt(user_views, [*viewer_keys, "block"], num_partitions)
        .groupBy("_task", *viewer_keys, "block")
        .agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"))
        .repartition(num_partitions, *viewer_keys, "block")
        .groupBy(*viewer_keys, "block")
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        .repartition(num_partitions, *viewer_keys)
        .withColumn("gone_ms", F.least(F.col("last_ms") + span_ms, next_start_ms))
        .select(
            "dim_value",
            F.stack(F.lit(2), "first_ms", split_ms, split_ms, "gone_ms").alias(
                "from_ms", "until_ms"
            ),
            F.lit(0).alias("views"),
            F.lit(1).alias("viewers"),
        )
        .filter(F.col("from_ms") < F.col("until_ms"))
    )
    spans = (
        with_window_spans(views, size_ms)
        .withColumn("viewers", F.lit(0))
        .select(viewer_spans.columns)
        .unionByName(viewer_spans)
    )
    return (
        sweep(spans, ["dim_value"], ["views", "viewers"], size_ms, num_partitions)
        .filter((F.col("views") > 0) & (F.col("views_in") + F.col("views_out") > 0))
        .select(
            F.col("dim_value").alias(dimension), "window_start_ms", "views", "viewers"
        )
    )


def trending_brands(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` brands with the largest hour-over-hour increase in views for each clock hour.

    Views are pre-aggregated by hour, so even a popular brand's window partition holds only one row per hour.
    """
    previous_hour_window = (
        Window.partitionBy("brand")
        .orderBy("hour_start_ms")
        .rangeBetween(-HOUR_MS, -HOUR_MS)
    )
    views_delta = F.col("views") - F.col("previous_views")
    trending = (
        filter_views(events, "brand")
        .groupBy(
            "brand", period_start(F.col("event_ms"), HOUR_MS).alias("hour_start_ms")
        )
        .agg(F.count("*").alias("views"))
        .withColumn(
            "previous_views",
            F.coalesce(F.sum("views").over(previous_hour_window), F.lit(0)),
        )
        .filter(views_delta > 0)
    )
    top_brands = top_k(trending, ["hour_start_ms"], [views_delta.desc(), "brand"], k)
    return top_brands.select(
        "hour_start_ms", "rank", "brand", "views", "previous_views"
    )


def top_brands_per_category(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the most viewed brands per date and category, with their share of its total (including unbranded) views."""
    keys = ["event_date", "category_code"]
    views = filter_views(events, "category_code").withColumn(
        "event_date", utc_date(F.col("event_ms"))
    )
    category_totals = views.groupBy(*keys).agg(F.count("*").alias("category_views"))
    brand_counts = (
        views.filter(has("brand"))
        .groupBy(*keys, "brand")
        .agg(F.count("*").alias("views"))
    )
    return (
        top_k(brand_counts, keys, [F.desc("views"), "brand"], k)
        .join(category_totals.hint("merge"), keys)
        .select(
            *keys,
            "rank",
            "brand",
            "views",
            (F.col("views") / F.col("category_views")).alias("share")
        )
    )


def view_purchase_conversion(events: DataFrame) -> DataFrame:
    """Count viewers, buyers and converted viewers (who bought at or after their first view) per category and brand."""
    return (
        unpivot_dimensions(filter_user_events(events).filter(is_view() | is_purchase()))
        .groupBy(*DIMENSION_KEYS, "user_id")
        .agg(
            F.min(F.when(is_view(), F.col("event_time"))).alias("first_view"),
            F.max(F.when(is_purchase(), F.col("event_time"))).alias("last_purchase"),
        )
        .groupBy(*DIMENSION_KEYS)
        .agg(
            F.count("first_view").alias("viewers"),
            F.count("last_purchase").alias("buyers"),
            F.count_if(F.col("last_purchase") >= F.col("first_view")).alias(
                "converted"
            ),
        )
        .withColumn("conversion_rate", F.try_divide("converted", "viewers"))
    )
