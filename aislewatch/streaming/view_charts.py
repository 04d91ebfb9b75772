"""Incrementally maintain the two top-ten view rankings with no grace period.

State holds the views that can still fall in an open window, roughly one window of data. Each batch writes its share
of those views once, as a slice, and the whole slice expires when stream time passes it. A batch recomputes counts
only for the keys it updates and the keys that share a ranking with them.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import storage
from aislewatch.operators.charts import build_revised_ranking_messages
from aislewatch.operators.feeds import DIMENSION_KEYS, dimension_views
from aislewatch.operators.lateness import (
    clip_to_open_windows,
    revised_windows,
    with_stream_time,
)
from aislewatch.operators.sliding import span_length
from aislewatch.schemas import column_names
from aislewatch.sinks.quarantine import batch_partition_path
from aislewatch.workspace import materialize, estimate_partitions

logger = logging.getLogger(__name__)

CLOCKED_SCHEMA = (
    "dim_name string, dim_value string, event_ms bigint, clock_ms bigint, views bigint"
)


class StreamTimeState(NamedTuple):
    """A dimension's latest arrival timestamp, and its stream time before and after the views with that timestamp.

    More views may arrive with the same timestamp, and their lateness is evaluated only against earlier arrivals.
    Windows therefore stay open until ``settled_ms`` passes them. ``out_of_turn`` counts the views that the source
    delivered out of arrival order.
    """

    arrival_us: int | None = None
    settled_ms: int | None = None
    clock_ms: int | None = None
    out_of_turn: int = 0


class ViewChartState(NamedTuple):
    """Per-dimension stream time after a batch, and the active slices as (batch ID, dimension, max event time)."""

    clocks: dict[str, StreamTimeState]
    slices: list[tuple[int, str, int]]


class LiveViewCharts:
    """Maintains ranking state and produces update messages for each batch of events."""

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        dimensions: Sequence[str],
        size_ms: int,
        k: int,
    ):
        self._spark = spark
        self._path = state_path
        self._dimensions = dimensions
        self._size_ms = size_ms
        self._k = k
        self._own = storage.CreatedPaths(spark)
        self._written: set[int] = set()

    def revise(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Process a batch and return a message for each ranking that changed since it was last published.

        Out-of-order views are logged and assigned the latest arrival timestamp seen so far, because stream time
        is monotonic.
        """
        before = self.progress(batch_id - 1)
        num_partitions = estimate_partitions(events, 2 * len(self._dimensions))
        last_arrival = _own(before.clocks, "arrival_us")
        received_us = F.unix_micros("received_at")
        arrival_columns = {
            "arrival_us": F.greatest(received_us, last_arrival),
            "is_out_of_turn": received_us < last_arrival,
        }
        views = dimension_views(events, self._dimensions).withColumns(arrival_columns)
        prior_stream_time = F.when(
            F.col("arrival_us") == last_arrival, _own(before.clocks, "settled_ms")
        )
        # Materialize so that stream time is computed once for both the state write and the rankings.
        new = materialize(
            with_stream_time(views, arrival="arrival_us", width=num_partitions)
            .withColumn(
                "clock_ms",
                F.greatest(
                    "clock_ms",
                    prior_stream_time.otherwise(_own(before.clocks, "clock_ms")),
                ),
            )
            .select(column_names(CLOCKED_SCHEMA))
        )
        self._store(new, self._advance(before, views, batch_id), batch_id)
        self._expire(
            keep={batch_id, batch_id - 1, *(batch for batch, _, _ in before.slices)}
        )
        # Views more than one span ahead of the previous stream time share no window or ranking with stored views.
        overlapping_views = views.filter(
            F.col("event_ms")
            <= _own(before.clocks, "clock_ms") + span_length(self._size_ms)
        )
        return revised_charts(
            self._rivals(self.open_views(before), overlapping_views),
            new,
            self._size_ms,
            self._k,
            num_partitions,
        )

    def progress(self, batch_id: int) -> ViewChartState:
        """Load the state saved after the given batch."""
        if batch_id < 0:
            return ViewChartState({}, [])
        stream_times, slices = storage.read_json(
            self._spark, self._progress_file(batch_id)
        )
        return ViewChartState(
            {name: StreamTimeState(**fields) for name, fields in stream_times.items()},
            slices,
        )

    def open_views(self, state: ViewChartState) -> DataFrame:
        """Read the stored views that can still fall in an open window."""
        paths = {
            batch_partition_path(self._path, batch) for batch, _, _ in state.slices
        }
        if not paths:
            return storage.create_empty_df(self._spark, CLOCKED_SCHEMA)
        stored_views = (
            self._spark.read.schema(CLOCKED_SCHEMA)
            .parquet(*paths)
            .select(column_names(CLOCKED_SCHEMA))
        )
        return stored_views.filter(self._is_open(state))

    def _progress_file(self, batch_id: int) -> str:
        return f"{batch_partition_path(self._path, batch_id)}/_progress.json"

    def _is_open(self, state: ViewChartState) -> Column:
        watermark = _own(state.clocks, "settled_ms")
        return watermark.isNull() | (
            F.col("event_ms") + span_length(self._size_ms) >= watermark
        )

    def _advance(
        self, before: ViewChartState, views: DataFrame, batch_id: int
    ) -> ViewChartState:
        stream_times = dict(before.clocks)
        slices = list(before.slices)
        batch_stats = views.groupBy("dim_name").agg(
            F.max("arrival_us"), F.max("event_ms"), F.count_if("is_out_of_turn")
        )
        for name, arrival_us, max_event_ms, out_of_order_count in batch_stats.collect():
            previous = stream_times.get(name, StreamTimeState())
            watermark_ms = (
                previous.settled_ms
                if arrival_us == previous.arrival_us
                else previous.clock_ms
            )
            stream_times[name] = StreamTimeState(
                arrival_us,
                watermark_ms,
                _max_timestamp(previous.clock_ms, max_event_ms),
                previous.out_of_turn + out_of_order_count,
            )
            slices.append((batch_id, name, max_event_ms))
            if out_of_order_count:
                logger.warning(
                    "Batch %d has %d views by %s that came out of turn",
                    batch_id,
                    out_of_order_count,
                    name,
                )
        earlier_arrivals = views.filter(
            F.col("arrival_us") < _own(stream_times, "arrival_us")
        )
        for name, max_event_ms in (
            earlier_arrivals.groupBy("dim_name").agg(F.max("event_ms")).collect()
        ):
            stream_times[name] = stream_times[name]._replace(
                settled_ms=_max_timestamp(stream_times[name].settled_ms, max_event_ms)
            )

        def is_active(name: str, max_event_ms: int) -> bool:
            return (
                stream_times[name].settled_ms is None
                or max_event_ms + span_length(self._size_ms)
                >= stream_times[name].settled_ms
            )

        return ViewChartState(
            stream_times, [entry for entry in slices if is_active(*entry[1:])]
        )

    def _store(self, new: DataFrame, after: ViewChartState, batch_id: int) -> None:
        batch_path = batch_partition_path(self._path, batch_id)
        self._own.claim(batch_path)
        self._written.add(batch_id)
        new.filter(self._is_open(after)).write.parquet(batch_path, mode="overwrite")
        stream_times = {name: state._asdict() for name, state in after.clocks.items()}
        storage.write_json(
            self._spark, self._progress_file(batch_id), [stream_times, after.slices]
        )

    def _expire(self, keep: set[int]) -> None:
        """Delete slices written by this run that are not needed by the next batch or a retry of the current one."""
        for batch in self._written - keep:
            self._own.remove(batch_partition_path(self._path, batch))
        self._written &= keep

    def _rivals(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the stored views for updated keys and for any key that may share a window's ranking with them."""

        def filter_old_by_keys(keys: DataFrame) -> DataFrame:
            return old.join(
                keys.select(*DIMENSION_KEYS).distinct(),
                list(DIMENSION_KEYS),
                "left_semi",
            )

        def explode_window_ends(views: DataFrame) -> DataFrame:
            ends = F.array("event_ms", F.col("event_ms") + span_length(self._size_ms))
            return views.select(*DIMENSION_KEYS, F.explode(ends).alias("end_ms"))

        affected_windows = (
            explode_window_ends(filter_old_by_keys(new))
            .unionByName(explode_window_ends(new))
            .select("dim_name", "end_ms")
            .distinct()
        )
        return filter_old_by_keys(
            explode_window_ends(old).join(
                affected_windows, ["dim_name", "end_ms"], "left_semi"
            )
        )


def revised_charts(
    old: DataFrame, new: DataFrame, size_ms: int, k: int, width: int | None = None
) -> DataFrame:
    """Build messages for the rankings changed by new views. Both DataFrames must match ``CLOCKED_SCHEMA``."""
    views = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    return build_revised_ranking_messages(
        revised_windows(
            clip_to_open_windows(views, size_ms), DIMENSION_KEYS, size_ms, width
        ),
        k,
    )


def _max_timestamp(ms: int | None, other_ms: int) -> int:
    return other_ms if ms is None else max(ms, other_ms)


def _own(stream_times: Mapping[str, StreamTimeState], field: str) -> Column:
    """Look up a state field by each row's dimension, returning null for dimensions with no views yet."""
    cases = [
        F.when(F.col("dim_name") == name, getattr(state, field))
        for name, state in stream_times.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("long"))
