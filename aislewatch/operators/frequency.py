"""Purchase frequency and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.functions.tiers import (
    FREQUENCY_LABELS,
    running_bucket_counts,
    frequency_bucket,
    frequency_bucket_index,
    bucket_label,
    histogram_deltas,
)
from aislewatch.functions.time import event_ms, utc_date, week_start
from aislewatch.operators.feeds import has, filter_purchases
from aislewatch.operators.slots import fill_missing_slots

NUM_BUCKETS = len(FREQUENCY_LABELS)


def _with_bucket_label(histogram: DataFrame) -> DataFrame:
    return histogram.withColumn("bucket", bucket_label(F.col("slot"), FREQUENCY_LABELS))


def user_purchase_counts(events: DataFrame) -> DataFrame:
    """Return each buyer's lifetime ``purchases`` count and frequency ``bucket``."""
    counts = (
        filter_purchases(events).groupBy("user_id").agg(F.count("*").alias("purchases"))
    )
    return counts.withColumn("bucket", frequency_bucket(F.col("purchases")))


def frequency_histogram(counts: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate one row per buyer into ``users`` and ``purchases`` per bucket (``slot``), counting each user once."""
    return counts.groupBy(
        *group_by, frequency_bucket_index(F.col("purchases")).alias("slot")
    ).agg(F.count("*").alias("users"), F.sum("purchases").alias("purchases"))


def landing_histogram(counts: DataFrame) -> DataFrame:
    """Count how often users' running purchase counts fell in each bucket (``landings``), without retractions.

    A user's final count determines the buckets of all their running counts, so purchases need not be sorted.
    """
    return (
        counts.select(
            F.posexplode(running_bucket_counts(F.col("purchases"))).alias(
                "slot", "landings"
            )
        )
        .filter(F.col("landings") > 0)
        .groupBy("slot")
        .agg(F.sum("landings").alias("landings"))
    )


def purchase_frequency_buckets(events: DataFrame) -> DataFrame:
    """Return the four buckets as rows, tallied by both final count (``users``) and running count (``landings``)."""
    is_final_bucket = F.col("slot") == frequency_bucket_index(F.col("purchases"))
    histogram = (
        user_purchase_counts(events)
        .select(
            "purchases",
            F.posexplode(running_bucket_counts(F.col("purchases"))).alias(
                "slot", "landings"
            ),
        )
        .groupBy("slot")
        .agg(
            F.count_if(is_final_bucket).alias("users"),
            F.sum("landings").alias("landings"),
        )
    )
    return _with_bucket_label(histogram).select("bucket", "users", "landings")


def brand_purchase_frequency(events: DataFrame) -> DataFrame:
    """Return a four-bucket histogram per brand, based on each user's purchase count for that brand."""
    by_brand_and_user = (
        filter_purchases(events).filter(has("brand")).groupBy("brand", "user_id")
    )
    histogram = frequency_histogram(
        by_brand_and_user.agg(F.count("*").alias("purchases")), "brand"
    )
    dense_histogram = fill_missing_slots(
        histogram, NUM_BUCKETS, ["users", "purchases"], ["brand"]
    )
    return _with_bucket_label(dense_histogram).select(
        "brand", "bucket", "users", "purchases"
    )


def purchase_frequency_history(events: DataFrame) -> DataFrame:
    """Return an end-of-day snapshot of the histogram for each date with a purchase.

    Snapshots are cumulative sums of daily bucket deltas. This avoids forward-filling users across dates, and each
    window partition holds at most one row per day.
    """
    running_total = F.sum("bought").over(
        Window.partitionBy("user_id").orderBy("as_of_date")
    )
    daily_deltas = (
        filter_purchases(events)
        .groupBy("user_id", utc_date(event_ms()).alias("as_of_date"))
        .agg(F.count("*").alias("bought"))
        .withColumns(
            {"after": running_total, "before": running_total - F.col("bought")}
        )
        .select(
            "as_of_date",
            F.inline(
                histogram_deltas(
                    frequency_bucket_index(F.col("before")),
                    frequency_bucket_index(F.col("after")),
                )
            ),
        )
        .groupBy("as_of_date", "slot")
        .agg(F.sum("delta").alias("delta"))
    )
    dates = (
        filter_purchases(events)
        .select(utc_date(event_ms()).alias("as_of_date"))
        .distinct()
    )
    history = (
        dates.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(NUM_BUCKETS - 1)))
        )
        .join(daily_deltas, ["as_of_date", "slot"], "left")
        .fillna(0, subset="delta")
        .withColumn(
            "users",
            F.sum("delta").over(Window.partitionBy("slot").orderBy("as_of_date")),
        )
    )
    return _with_bucket_label(history).select("as_of_date", "bucket", "users")


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by the week of first purchase.

    Both window functions run over aggregated rows, so each user or cohort partition has at most one row per week.
    """
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    return (
        filter_purchases(events)
        .select("user_id", week_start(utc_date(event_ms())).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("buyers"))
        .withColumn("cohort_size", F.first("buyers").over(cohort_window))
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
    )
