"""Helpers for pruning a stored table to the rows that a batch can affect.

These jobs accept arbitrarily late events, so their tables never expire. Batches stay cheap by reading only the
affected time ranges and shuffling only the affected keys.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import HOUR_MS, period_start
from aislewatch.operators.sliding import filter_to_nearby_blocks, span_length
from aislewatch.sinks.keyed_table import Transform

# Above this limit, ranges are merged across their shortest gaps to keep the predicate small.
MAX_RANGES = 24


def compute_covering_ranges(
    batch_df: DataFrame, time_col: str
) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` half-open millisecond ranges that cover every hour present in the batch.

    Spark computes the batch's distinct hours and the widest gaps between them; only bounds and gaps are collected.
    """
    hours = F.col("hours")
    next_hours = F.slice("hours", 2, F.size("hours"))
    gaps = F.transform(
        next_hours,
        lambda end, i: F.struct(
            (end - hours[i] - HOUR_MS).alias("width"), end.alias("end")
        ),
    )
    widest_gaps = F.slice(
        F.sort_array(F.filter(gaps, lambda gap: gap["width"] > 0), asc=False),
        1,
        MAX_RANGES - 1,
    )
    hours_df = batch_df.agg(
        F.sort_array(F.collect_set(period_start(F.col(time_col), HOUR_MS))).alias(
            "hours"
        )
    )
    first_hour, last_hour, skipped_gaps = hours_df.select(
        F.array_min(hours), F.array_max(hours), widest_gaps
    ).first()
    if first_hour is None:
        return []
    boundaries = sorted(
        boundary for width, end in skipped_gaps for boundary in (end - width, end)
    )
    return list(batched([first_hour, *boundaries, last_hour + HOUR_MS], 2))


def time_range_predicate(
    batch_df: DataFrame, time_col: str, margin_ms: int = 0, stored: Sequence[str] = ()
) -> Column:
    """Build a Parquet pushdown predicate matching at least the rows within ``margin_ms`` of a batch timestamp.

    ``stored`` names the table's time column if it differs from ``time_col``, or its start and end columns if rows
    represent intervals.
    """
    stored = stored or [time_col]
    overlaps = [
        (F.col(stored[-1]) >= start - margin_ms) & (F.col(stored[0]) < end + margin_ms)
        for start, end in compute_covering_ranges(batch_df, time_col)
    ]
    return reduce(operator.or_, overlaps, F.lit(False))


def prune_to_batch_keys(
    batch_df: DataFrame, keys: Sequence[str], time_col: str
) -> Transform:
    """Return a transform that prunes a table to the batch's keys. ``time_col`` is the key holding milliseconds."""
    return lambda stored: stored.filter(time_range_predicate(batch_df, time_col)).join(
        batch_df.select(*keys).distinct(), list(keys), "left_semi"
    )


def prune_to_affected_windows(
    batch_counts: DataFrame,
    keys: Sequence[str],
    size_ms: int,
    time_col: str = "event_ms",
) -> Transform:
    """Return a transform that keeps the rows needed to recompute every sliding window the batch updates or opens."""

    def prune(stored: DataFrame) -> DataFrame:
        in_range = stored.filter(
            time_range_predicate(
                batch_counts, "event_ms", 2 * span_length(size_ms), [time_col]
            )
        )
        return filter_to_nearby_blocks(
            in_range, time_col, batch_counts, keys, (-1, 0, 1), size_ms
        )

    return prune
