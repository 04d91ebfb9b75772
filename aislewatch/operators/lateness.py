"""Effects of out-of-order events on sliding window counts with no grace period.

Each dimension has its own *stream time*: the maximum event time of the views received so far. A window closes as
soon as stream time passes its end, and a late view counts only in the windows that are still open. Views with the
same arrival timestamp are never late relative to each other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import MINUTE_MS, received_ms, utc_date
from aislewatch.operators.feeds import DIMENSION_KEYS, DIMENSIONS, dimension_views
from aislewatch.operators.ordered import with_running_maxima
from aislewatch.operators.skew import repartition_with_salt
from aislewatch.operators.sliding import WINDOW_MS, with_window_spans, sweep
from aislewatch.workspace import get_shuffle_partitions, estimate_partitions


def with_stream_time(
    views: DataFrame,
    keys: Sequence[str] = DIMENSION_KEYS,
    stream_keys: Sequence[str] = ("dim_name",),
    arrival: str = "received_at",
    other_clocks: Mapping[str, Column] | None = None,
    width: int | None = None,
    keep_tasks: bool = False,
) -> DataFrame:
    """Sum ``views`` per key, arrival time and event time, adding the stream time after each row as ``clock_ms``.

    Views with the same arrival timestamp are ordered by event time. A running maximum then never makes them late
    relative to each other, and block boundaries can fall anywhere, even within a hot timestamp. The input is
    scanned once. ``other_clocks`` maps extra output columns to time expressions to take a running maximum of.

    Every stage uses ``width`` partitions (default: the session's shuffle partitions). Duplicates from different input
    partitions may remain separate rows. With ``keep_tasks`` the result retains ``_task``, like the output of
    ``repartition_with_salt``, so a ``sweep`` directly after it reuses the partitioning.
    """
    width = width or get_shuffle_partitions(views.sparkSession)
    time_columns = [arrival, "event_ms"]
    # Partitioning by the time columns alone keeps an event's rows adjacent, so they compress well.
    salted_views = repartition_with_salt(
        views.select(*keys, *time_columns, "views"), time_columns, width
    )
    partial_counts = salted_views.groupBy("_task", *keys, *time_columns).agg(
        F.sum("views").alias("views")
    )
    time_exprs = {"clock_ms": F.col("event_ms"), **(other_clocks or {})}
    result = with_running_maxima(
        partial_counts.drop("_task"), stream_keys, time_columns, time_exprs, width
    )
    return result if keep_tasks else result.drop("_task")


def lag_ms() -> Column:
    """Return how far a view's event time lagged behind stream time on arrival."""
    return F.col("clock_ms") - F.col("event_ms")


def clip_to_open_windows(views: DataFrame, size_ms: int) -> DataFrame:
    """Clip each view's span to the windows open on arrival. ``on_time`` is ``views`` for unclipped spans, else 0."""
    return (
        with_window_spans(views, size_ms)
        .withColumn("from_ms", F.col("clock_ms"))
        .withColumn("on_time", F.when(lag_ms() == 0, F.col("views")).otherwise(0))
        .filter(F.col("from_ms") < F.col("until_ms"))
    )


def live_count(views_column: str = "views", on_time_column: str = "on_time") -> Column:
    """Return a live run's count for a window swept from ``clip_to_open_windows``, or 0 if it is never opened.

    A window is opened by an on-time view at its end, or by a view just before its start. A late view is added to
    existing windows, but does not open a new one at the start of its clipped span.
    """
    return F.when(
        F.col(f"{on_time_column}_in") + F.col(f"{views_column}_out") > 0,
        F.col(views_column),
    ).otherwise(0)


def revised_windows(
    spans: DataFrame, keys: Sequence[str], size_ms: int, width: int | None = None
) -> DataFrame:
    """Compute live windows from ``clip_to_open_windows``; ``is_revised`` flags counts changed by ``is_new`` spans."""
    weights = ["views", "on_time"]
    old_weights = {
        f"old_{name}": F.when(F.col("is_new"), 0).otherwise(F.col(name))
        for name in weights
    }
    windows = sweep(
        spans.withColumns(old_weights), keys, [*weights, *old_weights], size_ms, width
    ).filter(live_count() > 0)
    return windows.withColumn("is_revised", live_count() != live_count(*old_weights))


def sliding_counts_no_grace(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute the final sliding counts of a live run that processes the events in ``received_at`` order."""
    # The task that computes a view's stream time also holds its two span endpoints.
    num_partitions = estimate_partitions(events, 3 * len(dimensions))
    spans = clip_to_open_windows(
        with_stream_time(
            dimension_views(events, dimensions), width=num_partitions, keep_tasks=True
        ),
        size_ms,
    )
    return (
        sweep(spans, DIMENSION_KEYS, ["views", "on_time"], size_ms, num_partitions)
        .filter(live_count() > 0)
        .select(*DIMENSION_KEYS, "window_start_ms", "window_end_ms", "views")
    )


def _sum_views_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("views")).otherwise(0))


def late_view_report(events: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Count views per dimension and arrival date that were on time, late for some windows, or late for all."""
    return (
        with_stream_time(
            dimension_views(events),
            keys=["dim_name"],
            width=estimate_partitions(events, len(DIMENSIONS)),
        )
        .groupBy("dim_name", utc_date(received_ms()).alias("received_date"))
        .agg(
            _sum_views_if(lag_ms() == 0).alias("on_time"),
            _sum_views_if(lag_ms().between(1, size_ms)).alias("late"),
            _sum_views_if(lag_ms() > size_ms).alias("dropped"),
            F.max(lag_ms()).alias("max_lag_ms"),
        )
    )


def detect_stream_time_jumps(
    events: DataFrame, min_lead_ms: int = MINUTE_MS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Find jumps where a view advanced a dimension's stream time at least ``min_lead_ms`` past its arrival time.

    Such views come from producers with clock skew and close windows early for the whole dimension. The impact is
    measured against a baseline stream time that excludes them: ``late`` and ``dropped`` count the views that arrived
    while stream time stayed at the skewed value and missed some, or all, of the windows they would have counted in.
    Only affected views and those arriving while stream time is ahead are grouped, so normal advances add no
    aggregation state.
    """
    plausible_event_ms = F.when(
        F.col("event_ms") - received_ms() < min_lead_ms, F.col("event_ms")
    )
    baseline_lag_ms = F.greatest("plausible_clock_ms", "event_ms") - F.col("event_ms")
    is_affected = (baseline_lag_ms < lag_ms()) & (baseline_lag_ms <= size_ms)
    time_exprs = {"plausible_clock_ms": plausible_event_ms}
    num_partitions = estimate_partitions(events, len(DIMENSIONS))
    return (
        with_stream_time(
            dimension_views(events),
            ["dim_name"],
            other_clocks=time_exprs,
            width=num_partitions,
        )
        .filter(is_affected | (F.col("clock_ms") - received_ms() >= min_lead_ms))
        .groupBy("dim_name", "clock_ms")
        .agg(
            F.min(received_ms()).alias("received_ms"),
            (F.col("clock_ms") - F.min(received_ms())).alias("lead_ms"),
            _sum_views_if(is_affected & (lag_ms() <= size_ms)).alias("late"),
            _sum_views_if(is_affected & (lag_ms() > size_ms)).alias("dropped"),
        )
        .filter(F.col("lead_ms") >= min_lead_ms)
    )


def live_replay_drift(
    events: DataFrame, dimension: str = "category_code", size_ms: int = WINDOW_MS
) -> DataFrame:
    """Count the full-replay windows that the live run missed or undercounted per value, with the maximum shortfall.

    Both counts are computed in one sweep, which avoids joining the two sets of windows.
    """
    num_partitions = estimate_partitions(events, growth=4)
    views = with_stream_time(dimension_views(events, [dimension]), width=num_partitions)
    weights = ["views", "on_time", "replayed"]
    spans = (
        clip_to_open_windows(views, size_ms)
        .unionByName(
            with_window_spans(views, size_ms).withColumnRenamed("views", "replayed"),
            allowMissingColumns=True,
        )
        .fillna(0, subset=weights)
    )
    shortfall = F.col("replayed") - live_count()
    return (
        sweep(spans, ["dim_value"], weights, size_ms, num_partitions)
        .filter(
            (F.col("replayed") > 0) & (F.col("replayed_in") + F.col("replayed_out") > 0)
        )
        .groupBy(F.col("dim_value").alias(dimension))
        .agg(
            F.count("*").alias("replay_windows"),
            F.count_if(live_count() == 0).alias("missing_windows"),
            F.count_if((live_count() > 0) & (shortfall > 0)).alias("short_windows"),
            F.max(shortfall).alias("max_shortfall"),
        )
    )
