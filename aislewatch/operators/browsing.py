"""Graph analysis of brand-to-brand browsing transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import HOUR_MS
from aislewatch.operators.feeds import filter_views
from aislewatch.operators.graph import connected_components, page_rank
from aislewatch.operators.ordered import with_previous_row
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize


def _brand_nodes(events: DataFrame) -> DataFrame:
    return (
        filter_views(events, "user_id", "brand")
        .select(F.col("brand").alias("node"))
        .distinct()
    )


def count_brand_transitions(events: DataFrame, max_gap_ms: int = HOUR_MS) -> DataFrame:
    """Count transitions (``weight``) from a ``source`` to a ``target`` brand between a user's consecutive views."""
    views = filter_views(events, "user_id", "brand").select(
        "user_id", F.unix_micros("event_time").alias("at"), "brand"
    )
    gap_micros = F.col("at") - F.col("previous.at")
    return (
        with_previous_row(views, ["user_id"], ["at", "brand"], ["at", "brand"])
        .filter(
            (F.col("previous.brand") != F.col("brand"))
            & (gap_micros <= 1000 * max_gap_ms)
        )
        .groupBy(
            F.col("previous.brand").alias("source"), F.col("brand").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def brand_browse_rank(events: DataFrame) -> DataFrame:
    """Compute each viewed brand's PageRank ``score`` on the weighted transition graph."""
    return page_rank(
        _brand_nodes(events), count_brand_transitions(events)
    ).withColumnRenamed("node", "brand")


def brand_browse_groups(
    events: DataFrame, min_transitions: int = 2, share_denominator: int = 20
) -> DataFrame:
    """Return each viewed brand's connected component, named after its first brand, and the component's size.

    Two brands share an edge if they have at least ``min_transitions`` transitions between them and these make up at
    least ``1 / share_denominator`` of each brand's total. The second condition keeps a very popular brand from
    merging all components.
    """
    pairs = materialize(
        count_brand_transitions(events)
        .groupBy(
            F.least("source", "target").alias("a"),
            F.greatest("source", "target").alias("b"),
        )
        .agg(F.sum("weight").alias("moves"))
    )
    endpoints = pairs.withColumn("pair", F.array("a", "b")).withColumn(
        "end", F.explode("pair")
    )
    weighted_degrees = endpoints.groupBy("end").agg(F.sum("moves").alias("traffic"))
    edges = (
        salted_join(
            endpoints.filter(F.col("moves") >= min_transitions),
            weighted_degrees,
            "end",
            "pair",
        )
        .groupBy("a", "b")
        .agg(
            F.every(F.col("moves") * share_denominator >= F.col("traffic")).alias(
                "is_link"
            )
        )
        .filter("is_link")
    )
    components = connected_components(edges)
    group_sizes = components.groupBy(F.col("root").alias("group_brand")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        _brand_nodes(events)
        .join(components, "node", "left")
        .select(
            F.col("node").alias("brand"),
            F.coalesce("root", "node").alias("group_brand"),
        )
        .join(group_sizes, "group_brand", "left")
        .select(
            "brand",
            "group_brand",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
