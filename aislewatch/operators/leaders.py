"""Exact trailing-window top-k across all values of a dimension, evaluated at every view timestamp.

Ranking every value at every timestamp would require their cross product. Instead, time is split into short
*sub-blocks* (the ``heat`` column). A value whose maximum count in a sub-block ranks below the minimum counts of k
others cannot reach the top k there, so only the remaining candidates are ranked per timestamp. The pruning is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.operators.feeds import dimension_views
from aislewatch.operators.ranking import TOP_K
from aislewatch.operators.skew import repartition_with_salt
from aislewatch.operators.sliding import (
    WINDOW_MS,
    with_window_spans,
    time_block,
    ordered_block_window,
    span_length,
    sweep,
    full_block_window,
)
from aislewatch.workspace import (
    ADAPTIVE_SETTING,
    materialize,
    session_options,
    estimate_partitions,
)

HEATS_PER_BLOCK = 12

# Partition keys of the sweep output. Grouping and joining on them avoids reshuffling the change points.
_SWEPT_BY = ("block", "dim_value")


def _sub_block_length(size_ms: int) -> int:
    return -(-span_length(size_ms) // HEATS_PER_BLOCK)


def _sub_block_start(ms: Column, size_ms: int) -> Column:
    """Return the start of the sub-block containing a timestamp. Sub-blocks never cross block boundaries."""
    return ms - F.pmod(ms, F.lit(span_length(size_ms))) % _sub_block_length(size_ms)


def _count_change_points(views: DataFrame, size_ms: int, width: int) -> DataFrame:
    """Return each value's count at every change point and at every sub-block start where it is positive.

    The views a value carries into a block are exactly those that expire from its window in that block. ``is_view``
    flags the change points at which the value was viewed.
    """
    at_ms = F.col("window_end_ms")
    view_count = F.col("views")
    block_window = ordered_block_window(["dim_value"])
    block_start = time_block(at_ms, size_ms) * span_length(size_ms)
    valid_to_ms = (
        F.coalesce(F.lead(at_ms).over(block_window), block_start + span_length(size_ms))
        - 1
    )
    last_ms = F.when(view_count > 0, valid_to_ms).otherwise(at_ms)
    previous_count = F.lag(view_count).over(block_window)
    initial_count = F.sum("views_out").over(full_block_window(["dim_value"]))
    needs_initial_interval = (
        previous_count.isNull() & (at_ms > block_start) & (initial_count > 0)
    )
    # Equivalent to ``views_in > 0``, but keeps that column out of the sweep's sort.
    is_view = view_count > F.coalesce(previous_count, initial_count) - F.col(
        "views_out"
    )
    initial_interval = (block_start, at_ms - 1, F.col("carried"), F.lit(False))
    current_interval = (at_ms, F.col("last_ms"), view_count, F.col("is_view"))
    sub_block_starts = F.sequence(
        _sub_block_start(F.col("first_ms"), size_ms),
        F.col("last_ms"),
        F.lit(_sub_block_length(size_ms)),
    )
    # Repartition before adding the span columns so that the shuffled rows are smaller.
    spans = with_window_spans(
        repartition_with_salt(views, ["dim_value", "event_ms"], width), size_ms
    )
    return (
        sweep(spans, ["dim_value"], ["views"], size_ms, width)
        .withColumns(
            {
                "last_ms": last_ms,
                "carried": F.when(needs_initial_interval, initial_count),
                "is_view": is_view,
            }
        )
        .select(
            *_SWEPT_BY,
            F.stack(F.lit(2), *initial_interval, *current_interval).alias(
                "first_ms", "last_ms", "views", "is_view"
            )
        )
        .filter(view_count.isNotNull())
        .withColumn("heat", F.explode(sub_block_starts))
        .withColumn("at_ms", F.greatest("first_ms", "heat"))
        .withColumn("is_view", F.col("is_view") & (F.col("at_ms") == F.col("first_ms")))
        .select(*_SWEPT_BY, "heat", "at_ms", view_count, "is_view")
    )


def _find_top_k_candidates(change_points: DataFrame, k: int, width: int) -> DataFrame:
    """Return, per block and value, the sub-blocks (``heats``) in which the value could reach the top ``k``."""

    def rank_key(count_column: str) -> Column:
        return F.struct((-F.col(count_column)).alias("fewer_views"), "dim_value")

    min_views = F.when(F.min("at_ms") == F.col("heat"), F.min("views")).otherwise(0)
    min_views_window = Window.partitionBy("heat").orderBy(F.desc("fewest"), "dim_value")
    sub_block_window = min_views_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        change_points.groupBy(*_SWEPT_BY, "heat")
        .agg(F.max("views").alias("most"), min_views.alias("fewest"))
        .filter(F.col("most") > 0)
        .repartition(width, "heat")
        .withColumn(
            "to_beat", F.nth_value(rank_key("fewest"), k).over(sub_block_window)
        )
        .filter(F.col("to_beat").isNull() | (rank_key("most") <= F.col("to_beat")))
        .repartition(width, *_SWEPT_BY)
        .groupBy(*_SWEPT_BY)
        .agg(F.collect_list("heat").alias("heats"))
    )


def _rank_at_timestamps(
    change_points: DataFrame, timestamps: DataFrame, k: int, width: int
) -> DataFrame:
    """Forward-fill counts to each timestamp and rank the values there, using a single shuffle by sub-block.

    Timestamps are unioned in as marker rows with a null ``dim_value`` and indexed within the sub-block. A change
    point is valid from its own index until that of the value's next change point, and each marker supplies the
    timestamp for its ranking. A timestamp appears once per value viewed at it, so markers are deduplicated,
    keeping the last.
    """
    is_marker = F.col("is_instant")
    time_window = Window.partitionBy("heat").orderBy("at_ms", "is_instant")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    sub_block_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_change_index = F.lead("first").over(
        Window.partitionBy("heat", "dim_value").orderBy("at_ms")
    )
    rank_window = Window.partitionBy("heat", "instant").orderBy(
        F.desc_nulls_first("views"), "dim_value"
    )
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        change_points.unionByName(timestamps, allowMissingColumns=True)
        .repartition(width, "heat")
        .withColumn("is_instant", F.col("dim_value").isNull())
        .withColumn(
            "is_copy",
            is_marker & F.lead("at_ms").over(time_window).eqNullSafe(F.col("at_ms")),
        )
        .filter(~F.col("is_copy"))
        .withColumns(
            {
                "first": F.count_if(is_marker).over(preceding_window),
                "all": F.count_if(is_marker).over(sub_block_window),
            }
        )
        .withColumn("last", F.coalesce(next_change_index, "all") - 1)
        .filter((F.col("first") <= F.col("last")) & (is_marker | (F.col("views") > 0)))
        .withColumn("instant", F.explode(F.sequence("first", "last")))
        .withColumns(
            {
                "as_of_ms": F.first("at_ms").over(running_window),
                "rank": F.row_number().over(rank_window) - 1,
            }
        )
        .filter(F.col("rank").between(1, k))
    )


def trailing_top_k(
    events: DataFrame,
    dimension: str = "category_code",
    size_ms: int = WINDOW_MS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` most viewed values in the window ending at each distinct view timestamp (``as_of_ms``)."""
    views = dimension_views(events, [dimension]).select(
        "dim_value", "event_ms", "views"
    )
    # Each view yields two span endpoints and two change points, and its timestamp ranks somewhat more than k values.
    sweep_partitions = estimate_partitions(events, growth=4)
    rank_partitions = estimate_partitions(events, growth=k + 4)
    # Materialize the change points once, since the timestamps, candidates and ranking all read them.
    # Disable AQE because a checkpoint preserves the sweep's partitioning only for a non-adaptive plan.
    with session_options(events.sparkSession, {ADAPTIVE_SETTING: "false"}):
        change_points = materialize(
            _count_change_points(views, size_ms, sweep_partitions)
        )
    timestamps = change_points.filter("is_view").select("heat", "at_ms")
    candidates = (
        change_points.join(
            _find_top_k_candidates(change_points, k, sweep_partitions).hint("merge"),
            list(_SWEPT_BY),
        )
        .filter(F.array_contains("heats", F.col("heat")))
        .select("heat", "dim_value", "at_ms", "views")
    )
    ranked = _rank_at_timestamps(candidates, timestamps, k, rank_partitions)
    return ranked.select(
        "as_of_ms", "rank", F.col("dim_value").alias(dimension), "views"
    )
