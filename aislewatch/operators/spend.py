"""User spend aggregates and spend deciles. Decile 0 holds the top spenders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.money import paid_amount
from aislewatch.functions.tiers import (
    DECILE_LABELS,
    DECILES,
    decile_of,
    decile_size,
    frequency_bucket,
    bucket_label,
)
from aislewatch.functions.time import event_ms, to_epoch_ms, utc_date
from aislewatch.operators.feeds import (
    filter_paid_purchases,
    filter_purchases,
    filter_views,
)
from aislewatch.operators.ordered import with_positions
from aislewatch.operators.ranking import TOP_K, top_k
from aislewatch.operators.slots import collect_slot_array

NO_DECILE = -1


def _sum_spend() -> Column:
    return F.sum(paid_amount(F.col("price"))).alias("spend")


def user_spend(events: DataFrame) -> DataFrame:
    """Return each paying user's lifetime ``spend`` as an exact decimal. Refunds are ignored, not subtracted."""
    return filter_paid_purchases(events).groupBy("user_id").agg(_sum_spend())


def buyer_totals(events: DataFrame) -> DataFrame:
    """Return each buyer's count of ``purchases`` at any price and their ``spend``, which is null if they never paid."""
    return (
        filter_purchases(events)
        .groupBy("user_id")
        .agg(F.count("*").alias("purchases"), _sum_spend())
    )


def with_deciles(spenders: DataFrame, partition_by: Column | None = None) -> DataFrame:
    """Add each user's ``position`` and ``decile`` by descending ``spend``, breaking ties by user ID.

    Users are ranked separately for each value of ``partition_by``. The sort is distributed across the cluster.
    """
    keyed = spenders.withColumn(
        "ranking", F.lit(True) if partition_by is None else partition_by
    )
    ranked = with_positions(keyed, ["ranking"], [F.desc("spend"), "user_id"])
    decile = decile_of(F.col("position"), F.col("group_size"))
    return ranked.select(*spenders.columns, "position", decile.alias("decile"))


def user_spend_deciles(events: DataFrame) -> DataFrame:
    """Return each paying user's spend, position, decile and decile label."""
    return with_deciles(user_spend(events)).select(
        "user_id",
        F.col("spend").cast("double").alias("total_spend"),
        "position",
        "decile",
        bucket_label(F.col("decile"), DECILE_LABELS).alias("label"),
    )


def distribute_over_deciles(payer_count: DataFrame) -> DataFrame:
    """Split a single-row count of paying ``users`` into ``users`` per decile (``slot``). Empty if the count is zero."""
    return (
        payer_count.filter(F.col("users") > 0)
        .select(
            "users", F.explode(F.sequence(F.lit(0), F.lit(DECILES - 1))).alias("slot")
        )
        .select("slot", decile_size(F.col("slot"), F.col("users")).alias("users"))
    )


def decile_histogram(events: DataFrame) -> DataFrame:
    """Count ``users`` per decile. Decile sizes depend only on the number of paying users, so no ranking is needed."""
    return distribute_over_deciles(
        filter_paid_purchases(events).agg(F.count_distinct("user_id").alias("users"))
    )


def decile_revenue_share(events: DataFrame) -> DataFrame:
    """Return each decile's customer count, spend range, revenue and share of total revenue."""
    decile_stats = (
        with_deciles(user_spend(events))
        .groupBy(F.col("decile").alias("slot"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("spend").cast("double").alias("revenue"),
            F.min("spend").cast("double").alias("min_spend"),
            F.max("spend").cast("double").alias("max_spend"),
        )
    )

    def sum_revenue(deciles: Column) -> Column:
        return F.aggregate(
            F.array_compact(deciles),
            F.lit(0.0),
            lambda total, decile: total + decile["revenue"],
        )

    total_revenue = sum_revenue(F.col("deciles"))
    cumulative_revenue = sum_revenue(F.slice("deciles", 1, F.col("decile") + 1))
    return (
        decile_stats.agg(
            collect_slot_array(F.struct(decile_stats.columns[1:]), DECILES).alias(
                "deciles"
            ),
            F.count("*").alias("used"),
        )
        .filter(F.col("used") > 0)
        .select("deciles", F.posexplode("deciles").alias("decile", "own"))
        .select("deciles", "decile", "own.*")
        .fillna(0, subset=["customers", "revenue"])
        .withColumn("share", F.try_divide("revenue", total_revenue))
        .withColumn("cumulative_share", F.try_divide(cumulative_revenue, total_revenue))
        .drop("deciles")
    )


def decile_migration(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Count customers by their deciles before and since ``cutoff``. ``NO_DECILE`` marks a period with no spend."""
    is_later = F.col("is_later")
    spenders = (
        filter_paid_purchases(events)
        .groupBy("user_id", (event_ms() >= to_epoch_ms(cutoff)).alias("is_later"))
        .agg(_sum_spend())
    )
    return (
        with_deciles(spenders, is_later)
        .groupBy("user_id")
        .agg(
            F.max(F.when(~is_later, F.col("decile")).otherwise(NO_DECILE)).alias(
                "from_decile"
            ),
            F.max(F.when(is_later, F.col("decile")).otherwise(NO_DECILE)).alias(
                "to_decile"
            ),
        )
        .groupBy("from_decile", "to_decile")
        .agg(F.count("*").alias("customers"))
    )


def frequency_decile_matrix(events: DataFrame) -> DataFrame:
    """Return customers and revenue per frequency bucket and decile. Buyers who never paid get ``NO_DECILE``."""
    has_paid = F.col("spend").isNotNull()
    return (
        with_deciles(buyer_totals(events), has_paid)
        .groupBy(
            frequency_bucket(F.col("purchases")).alias("bucket"),
            F.when(has_paid, F.col("decile")).otherwise(NO_DECILE).alias("decile"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("revenue"),
        )
    )


def decile_top_brands(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each decile's ``k`` most viewed brands. Views are pre-aggregated by user and brand before the join."""
    user_brand_views = (
        filter_views(events, "user_id", "brand")
        .groupBy("user_id", "brand")
        .agg(F.count("*").alias("views"))
    )
    decile_brand_views = (
        user_brand_views.join(with_deciles(user_spend(events)).hint("merge"), "user_id")
        .groupBy("decile", "brand")
        .agg(F.sum("views").alias("views"), F.count("*").alias("viewers"))
    )
    top_brands = top_k(decile_brand_views, ["decile"], [F.desc("views"), "brand"], k)
    return top_brands.select("decile", "rank", "brand", "views", "viewers")


def sales_rollup(events: DataFrame) -> DataFrame:
    """Aggregate paid purchases, distinct buyers and revenue over a cube of date, category and brand.

    ``grain`` names the grouping set, which distinguishes a subtotal from a group with a null category or brand.
    """
    keys = ("event_date", "category_code", "brand")
    grain = F.concat_ws("+", *[F.when(F.grouping(key) == 0, key) for key in keys])
    return (
        filter_paid_purchases(events)
        .withColumn("event_date", utc_date(event_ms()))
        .cube(*keys)
        .agg(
            F.when(grain == "", "all").otherwise(grain).alias("grain"),
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            _sum_spend().cast("double").alias("revenue"),
        )
        .select("grain", *keys, "purchases", "buyers", "revenue")
    )
