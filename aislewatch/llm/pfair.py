"""Compute one period of a proportionate-fair schedule in parallel, as independent frames of slots.

Scheduling a frame requires the blocks still pending at its start. The backlog after any slot (blocks released minus
slots elapsed) depends only on the weights. Of the blocks released up to a given slot, the number still pending is
bounded by the minimum backlog since that slot, and those with the latest deadlines remain. A first pass therefore
computes the minimum backlogs, and a second schedules each frame exactly as a sequential run from slot 0 would.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewatch.llm.shipping import ship_library
from aislewatch.workspace import get_shuffle_partitions

FRAME_SLOTS = 65_536


class Lane(NamedTuple):
    """A round-robin group of ``sources`` sources with the same ``share``, numbered consecutively from ``first``."""

    first: int
    sources: int
    share: int


def build_schedule(spark: SparkSession, lanes: Sequence[Lane], slots: int) -> DataFrame:
    """Return the source ``number`` and ``turn`` for each ``slot`` in the first ``slots`` slots of a period."""
    ship_library(spark)
    broadcast_lanes = spark.sparkContext.broadcast(lanes)
    frame_size = FRAME_SLOTS
    n_partitions = get_shuffle_partitions(spark)

    def compute_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                turns, min_backlogs = zip(
                    *compute_min_backlogs(
                        broadcast_lanes.value, start - frame_size, start
                    ),
                    strict=True,
                )
                lane_indices = range(len(turns))
                yield pa.record_batch(
                    {
                        "start": [start] * len(turns),
                        "lane": lane_indices,
                        "turn": turns,
                        "least": min_backlogs,
                    }
                )

    def build_frame_schedule(backlog_table: pa.Table) -> pa.Table:
        start = backlog_table["start"][0].as_py()
        min_backlogs = dict(
            zip(
                backlog_table["lane"].to_pylist(),
                backlog_table["least"].to_pylist(),
                strict=True,
            )
        )
        end = min(start + frame_size, slots)
        source_ids, turns = zip(
            *schedule_frame(broadcast_lanes.value, start, end, min_backlogs),
            strict=True,
        )
        return pa.table(
            {"number": source_ids, "turn": turns, "slot": range(start, end)}
        )

    return (
        spark.range(0, slots, frame_size, min(n_partitions, slots // frame_size + 1))
        .mapInArrow(compute_backlogs, "start long, lane long, turn long, least long")
        .withColumn(
            "least",
            F.min("least").over(Window.partitionBy("lane", "turn").orderBy("start")),
        )
        .repartition(n_partitions, "start")
        .groupBy("start")
        .applyInArrow(build_frame_schedule, "number long, turn long, slot long")
    )


def period_length(lanes: Sequence[Lane]) -> int:
    """Return the number of slots after which the schedule repeats."""
    return sum(lane.sources * lane.share for lane in lanes)


def compute_min_backlogs(
    lanes: Sequence[Lane], start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield each lane's last turn released before ``end`` and the frame's minimum backlog since that release.

    Negative slots belong to the previous period, which ends with no backlog.
    """
    period = period_length(lanes)
    backlog_deltas = [-1] * (end - start)
    backlog_deltas[0] += (
        sum(lane.sources * _count_turns_before(start, lane, period) for lane in lanes)
        - start
    )
    for lane in lanes:
        for turn in range(
            _count_turns_before(start, lane, period),
            _count_turns_before(end, lane, period),
        ):
            backlog_deltas[turn * period // lane.share - start] += lane.sources
    suffix_minima = list(accumulate(reversed(list(accumulate(backlog_deltas))), min))[
        ::-1
    ]
    for lane in lanes:
        turn = _count_turns_before(end, lane, period) - 1
        yield turn, suffix_minima[max(turn * period // lane.share - start, 0)]


def schedule_frame(
    lanes: Sequence[Lane], start: int, end: int, least: Mapping[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield the source and turn for each slot in a frame, scheduling released blocks earliest deadline first.

    ``least`` maps each lane index to the minimum backlog between that lane's last release and ``start``.
    """
    period = period_length(lanes)
    ready_queue: list[tuple[int, int, int, int]] = []

    def release_blocks(lane: Lane, turn: int) -> None:
        heapq.heappush(
            ready_queue,
            (-(-(turn + 1) * period // lane.share), lane.first, lane.sources, turn),
        )

    def dequeue_blocks(max_blocks: int) -> int:
        deadline, source_id, n_sources, turn = heapq.heappop(ready_queue)
        if n_sources > max_blocks:
            heapq.heappush(
                ready_queue,
                (deadline, source_id + max_blocks, n_sources - max_blocks, turn),
            )
        return min(n_sources, max_blocks)

    backlog = 0
    last_turns = {
        index: _count_turns_before(start, lanes[index], period) - 1 for index in least
    }
    for index in sorted(
        last_turns, key=lambda index: last_turns[index] * period // lanes[index].share
    ):
        release_blocks(lanes[index], last_turns[index])
        backlog += lanes[index].sources
        while backlog > least[index]:
            backlog -= dequeue_blocks(backlog - least[index])

    releases_by_slot = defaultdict(list)
    for lane in lanes:
        for turn in range(
            _count_turns_before(start, lane, period),
            _count_turns_before(end, lane, period),
        ):
            releases_by_slot[turn * period // lane.share].append((lane, turn))
    for slot in range(start, end):
        for lane, turn in releases_by_slot.pop(slot, ()):
            release_blocks(lane, turn)
        _, source_id, _, turn = ready_queue[0]
        dequeue_blocks(1)
        yield source_id, turn


def _count_turns_before(slot: int, lane: Lane, period: int) -> int:
    return -(-slot * lane.share // period)
