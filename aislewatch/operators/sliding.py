"""Sliding windows aligned to event timestamps rather than a fixed slide interval.

With a window size D, a view at time t belongs to every window that ends between t and t + D, inclusive. A key's
count can therefore change only at t and at t + D + 1, and only those window ends are emitted.

Each view is modeled as a *span* of window ends, ``[from_ms, until_ms)``, and a count is the total weight of the spans
that cover a point. A running sum over the span edges (a sweep line) gives all counts without joining views to windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislewatch.functions.time import HOUR_MS, period_number
from aislewatch.operators.feeds import DIMENSION_KEYS, DIMENSIONS, dimension_views
from aislewatch.operators.skew import repartition_with_salt
from aislewatch.workspace import get_shuffle_partitions

WINDOW_MS = HOUR_MS

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def span_length(size_ms: int) -> int:
    """Return the number of milliseconds that a view stays in the window."""
    if size_ms < 0:
        raise ValueError(f"The window size must not be negative, but is {size_ms}")
    return size_ms + 1


def time_block(timestamp_ms: Column, size_ms: int) -> Column:
    """Return the index of a timestamp's time block. Blocks are one span long, so a span overlaps at most two."""
    return period_number(timestamp_ms, span_length(size_ms))


def filter_to_nearby_blocks(
    df: DataFrame,
    time_col: str,
    reference_events: DataFrame,
    keys: Sequence[str],
    offsets: Sequence[int],
    size_ms: int,
) -> DataFrame:
    """Keep rows whose ``time_col`` block is at one of the ``offsets`` from that of a reference event with the same key.

    ``reference_events`` must contain the key columns and ``event_ms``.
    """
    blocks = (
        reference_events.withColumn("_offset", F.explode(F.lit(list(offsets))))
        .select(
            *keys,
            (time_block(F.col("event_ms"), size_ms) + F.col("_offset")).alias("_block"),
        )
        .distinct()
    )
    matched = df.withColumn("_block", time_block(F.col(time_col), size_ms)).join(
        blocks, [*keys, "_block"], "left_semi"
    )
    return matched.select(df.columns)


def with_window_spans(views: DataFrame, size_ms: int) -> DataFrame:
    """Add ``[from_ms, until_ms)``, the span of window ends whose windows contain the row's ``event_ms``."""
    return views.withColumns(
        {
            "from_ms": F.col("event_ms"),
            "until_ms": F.col("event_ms") + span_length(size_ms),
        }
    )


def running_block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window spec over a key's block up to the current row. Adds no shuffle or sort after ``sweep``."""
    return ordered_block_window(keys).rowsBetween(*_RUNNING_FRAME)


def full_block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window spec over all rows in a key's block. Adds no shuffle or sort after ``sweep``."""
    return ordered_block_window(keys).rowsBetween(*_UNBOUNDED_FRAME)


def ordered_block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window spec matching ``sweep``'s output order. ``block`` is first as numbers sort faster than text."""
    return Window.partitionBy("block", *keys).orderBy("window_end_ms")


def sweep(
    spans: DataFrame,
    keys: Sequence[str],
    weight_cols: Sequence[str],
    size_ms: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum the weights of each key's active spans at every point where one of its spans starts or ends.

    No span may be longer than ``span_length(size_ms)``. The result has the keys, ``block``, ``window_start_ms``,
    ``window_end_ms`` and three columns per weight: the total (under the weight's own name), ``<weight>_in`` for
    spans that start at the point and ``<weight>_out`` for spans that end there.

    Each key is split into time blocks, and edges are pre-aggregated per millisecond, so even for a hot key no task
    sorts more than one row per millisecond of a block. Blocks are independent: the spans active at the start of a
    block are exactly those that end in it but started earlier. Pre-aggregation and sorting each use
    ``num_partitions`` partitions, defaulting to the session's shuffle partitions. Spans that already have ``_task``
    (see ``repartition_with_salt``) are pre-aggregated in place, which saves one of the two shuffles.
    """
    span_ms = span_length(size_ms)
    num_partitions = num_partitions or get_shuffle_partitions(spans.sparkSession)
    edge_conditions = {
        "in": "_edge = 0",
        "out": "_edge = 1",
        "carried": f"_edge = 1 AND floor(from_ms / {span_ms}) < floor(until_ms / {span_ms})",
    }
    edge_sums = {
        f"{weight}_{suffix}": F.expr(f"sum(if({condition}, {weight}, 0))")
        for weight in weight_cols
        for suffix, condition in edge_conditions.items()
    }
    full_window = full_block_window(keys)
    running_window = running_block_window(keys)
    totals = {
        weight: F.sum(f"{weight}_carried").over(full_window)
        + F.expr(f"sum({weight}_in - {weight}_out)").over(running_window)
        for weight in weight_cols
    }
    return (
        repartition_with_salt(spans, [*keys, "from_ms"], num_partitions)
        .select(
            "*",
            F.posexplode(F.array("from_ms", "until_ms")).alias(
                "_edge", "window_end_ms"
            ),
        )
        .groupBy("_task", *keys, "window_end_ms")
        .agg(*[expr.alias(name) for name, expr in edge_sums.items()])
        .withColumn("block", time_block(F.col("window_end_ms"), size_ms))
        .repartition(num_partitions, "block", *keys)
        .groupBy(*keys, "window_end_ms", "block")
        .agg(*[F.sum(name).alias(name) for name in edge_sums])
        .withColumns(totals)
        .withColumn("window_start_ms", F.col("window_end_ms") - size_ms)
        .drop(*[f"{weight}_carried" for weight in weight_cols])
    )


def sliding_counts(
    views: DataFrame, keys: Sequence[str], size_ms: int = WINDOW_MS
) -> DataFrame:
    """Count views in every distinct non-empty window, given rows with the keys, ``event_ms`` and a ``views`` weight.

    This specializes ``sweep`` for the common case of unclipped spans. Views are aggregated per millisecond before being
    expanded into two edges, which halves the first shuffle. ``views_in`` counts views in a window's last millisecond.
    """
    window_end = F.col("window_end_ms")
    delta = F.col("step")
    edges = F.stack(F.lit(2), "from_ms", "views", "until_ms", -F.col("views")).alias(
        "window_end_ms", "step"
    )
    edge_window = ordered_block_window(keys).orderBy(window_end, delta)
    carryover = F.sum(F.greatest(-delta, F.lit(0))).over(
        edge_window.rowsBetween(*_UNBOUNDED_FRAME)
    )
    return (
        with_window_spans(
            views.groupBy(*keys, "event_ms").agg(F.sum("views").alias("views")), size_ms
        )
        .select(*keys, edges)
        .withColumn("block", time_block(window_end, size_ms))
        .select(
            *keys,
            "block",
            (window_end - size_ms).alias("window_start_ms"),
            window_end,
            (
                carryover + F.sum(delta).over(edge_window.rowsBetween(*_RUNNING_FRAME))
            ).alias("views"),
            F.greatest(delta, F.lit(0)).alias("views_in"),
            F.lead(window_end).over(edge_window).alias("next_end_ms"),
        )
        .filter((F.col("views") > 0) & ~window_end.eqNullSafe(F.col("next_end_ms")))
        .drop("next_end_ms")
    )


def sliding_view_counts(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Count views per category or brand in every distinct window, regardless of arrival order."""
    counts = sliding_counts(
        dimension_views(events, dimensions), DIMENSION_KEYS, size_ms
    )
    return counts.select(*DIMENSION_KEYS, "window_start_ms", "window_end_ms", "views")
