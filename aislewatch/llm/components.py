"""Near-duplicate clustering using connected components over a graph of distinct content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.operators.graph import connected_components
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize


def with_representatives(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``representative`` column containing the minimum ``key`` in each member's cluster.

    Each member has a row ``key`` and a ``node`` that identifies its content. Members are in the same cluster if they
    share a node or their nodes are connected by ``edges`` (``a``, ``b``). A member with a null node is a singleton.
    """
    with_roots = salted_join(
        members, connected_components(edges), "node", "key", "left"
    )
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    clusters = with_roots.groupBy("root").agg(
        F.min("key").alias("representative"), F.count("*").alias("size")
    )
    duplicate_clusters = clusters.filter(F.col("size") > 1).drop("size")
    return salted_join(with_roots, duplicate_clusters, "root", "key", "left").select(
        *members.columns, F.coalesce("representative", "key").alias("representative")
    )


def select_representatives(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``key`` per cluster. Aggregates by ``node``, which must be non-null, before joining."""
    nodes = (
        members.groupBy("node")
        .agg(F.min("key").alias("key"))
        .join(connected_components(edges), "node", "left")
    )
    return (
        nodes.groupBy(F.coalesce("root", "node"))
        .agg(F.min("key").alias("key"))
        .select("key")
    )
