"""Recommend brands that a user has not viewed yet but is likely to view.

Brands are clustered into *aisles* learned from views. The model assumes that a user picks an aisle by personal
affinity and a brand within it by popularity. The ranking within an aisle is the same for all users, so the exact
top k comes from the prefixes of a few ranked lists, which avoids a cross join of users and brands.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import utc_date
from aislewatch.operators.feeds import has, filter_views
from aislewatch.operators.graph import connected_components
from aislewatch.operators.ordered import with_positions
from aislewatch.operators.ranking import TOP_K, top_k
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize, get_shuffle_partitions

# Weight of the global popularity prior, as an equivalent number of brand visits in a user's own history.
PRIOR_VISITS = 6

_WHOLE_SHOP, _NO_AISLE = "shop", "none"
_POSITIONS_PER_CHUNK = 128


def _top_group_by_viewers(
    viewer_counts: DataFrame, key_col: str, group_col: str
) -> DataFrame:
    """Return the ``group_col`` value with the most viewers for each ``key_col`` value."""
    totals = viewer_counts.groupBy(key_col, group_col).agg(
        F.sum("viewers").alias("viewers")
    )
    return top_k(totals, [key_col], [F.desc("viewers"), group_col], 1).select(
        key_col, group_col
    )


def assign_brand_aisles(views: DataFrame) -> DataFrame:
    """Assign an ``aisle`` to each brand that was viewed in some category. Category names are treated as opaque.

    A brand's primary category (``home``) is the one in which it has the most viewers. Each category is linked to the
    primary category that contributes the most viewers among its other brands, and each connected component forms an
    aisle. With one outgoing edge each, a catch-all category joins a single aisle and cannot merge two.
    """
    viewer_counts = materialize(
        views.filter(has("category_code"))
        .groupBy("category_code", "brand")
        .agg(F.count_distinct("user_id").alias("viewers"))
    )
    primary_categories = _top_group_by_viewers(
        viewer_counts.withColumnRenamed("category_code", "home"), "brand", "home"
    )
    secondary_counts = viewer_counts.join(primary_categories, "brand").filter(
        F.col("category_code") != F.col("home")
    )
    components = connected_components(
        _top_group_by_viewers(secondary_counts, "category_code", "home").toDF("a", "b")
    )
    aisle = F.concat(F.lit("around "), F.coalesce("root", "home"))
    return primary_categories.join(
        components, F.col("home") == F.col("node"), "left"
    ).select("brand", aisle.alias("aisle"))


def brand_recommendations(
    events: DataFrame, cutoff: datetime, k: int = TOP_K
) -> DataFrame:
    """For each user with a view before the cutoff, return the top ``k`` brands that only others had viewed by then.

    Affinity is measured in *visits*, the distinct days on which the user viewed a brand, so that a single burst of
    views does not inflate it.
    """
    views = filter_views(events, "user_id", "brand").filter(
        F.col("event_time") < cutoff
    )
    seen = materialize(
        views.groupBy("user_id", "brand")
        .agg(F.count_distinct(utc_date(F.col("event_ms"))).alias("visits"))
        .join(assign_brand_aisles(views), "brand", "left")
        .fillna(_NO_AISLE, "aisle")
    )
    candidates = _generate_candidates(
        seen.withColumn("list", F.explode(F.array("aisle", F.lit(_WHOLE_SHOP)))),
        seen.count(),
        k,
    )
    unseen = (
        candidates.unionByName(
            seen.select("user_id", "brand"), allowMissingColumns=True
        )
        .groupBy("user_id", "brand")
        .agg(F.max("score").alias("score"), F.every(has("score")).alias("is_unseen"))
        .filter("is_unseen")
    )
    return top_k(unseen, ["user_id"], [F.desc("score"), "brand"], k).select(
        "user_id", "rank", "brand"
    )


def _generate_candidates(
    interactions: DataFrame, num_user_brand_pairs: int, k: int
) -> DataFrame:
    """Generate scored candidates per user from the top of the global list and of each aisle that they visited.

    A user who has seen n brands of a list has k unseen ones within its first n + k. Any other brand is outscored by
    k of these, so no top-k brand is missed. A brand that is generated twice has its full score in its aisle's row.

    Long prefixes are generated in chunks across tasks. The join is salted because the top positions, which every
    user needs, are hot keys.
    """
    brands = interactions.groupBy("list", "brand").agg(F.count("*").alias("viewers"))
    list_sizes = interactions.groupBy("list").agg(F.count("*").alias("list_size"))
    ranked = salted_join(
        with_positions(brands, ["list"], [F.desc("viewers"), "brand"]),
        list_sizes,
        "list",
        "brand",
    )
    chunks = materialize(
        interactions.groupBy("user_id", "list")
        .agg((F.count("*") + k - 1).alias("last"), F.sum("visits").alias("visits"))
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), "last", F.lit(_POSITIONS_PER_CHUNK))),
        )
        .repartition(
            get_shuffle_partitions(interactions.sparkSession),
            "user_id",
            "list",
            "first",
        )
    )
    positions = F.explode(
        F.sequence("first", F.least("last", F.col("first") + _POSITIONS_PER_CHUNK - 1))
    )
    candidates = salted_join(
        chunks.withColumn("position", positions),
        ranked,
        ["list", "position"],
        "user_id",
    )
    affinity = F.when(F.col("list") == _WHOLE_SHOP, 0.0).otherwise(
        F.col("visits") / F.col("list_size")
    )
    smoothed_affinity = affinity + PRIOR_VISITS / max(num_user_brand_pairs, 1)
    return candidates.select(
        "user_id", "brand", (F.col("viewers") * smoothed_affinity).alias("score")
    )
