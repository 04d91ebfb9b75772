"""Task size must not grow with input size, and shuffle volume must not grow with refresh frequency.

The jobs run in a session with two shuffle partitions. Task metrics are read from Spark's event log.
"""

import json
import multiprocessing
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor

import pytest

from aislewatch import workspace
from aislewatch.operators import charts, revisions
from aislewatch.plans import catalog
from tests import shop
from tests.compare import rows
from tests.sessions import create_test_session
from tests.shop import DAY, HOUR, MINUTE, TEN_AM_MS, event, to_epoch_ms
from tests.test_windows import make_dense_events

EVENT_LOG_CONF = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

REFRESH_JOBS = ["chart_revision_feed", "sliding_count_changelog"]
REFRESH_INTERVALS_AND_SIZES = [(1, 40), (1, 150), (3, 7), (50, 0)]
SCALING_JOBS = [
    "sliding_distinct_viewers",
    "trailing_hour_top_categories",
    "late_view_report",
    "clock_jump_report",
]
EVENT_COUNTS = {"few": 2000, "many": 8000}

# Each entry is (job name, input dataset, *extra job arguments).
RUNS = [
    *[
        (name, "steady", None, interval)
        for name in REFRESH_JOBS
        for interval in (HOUR, 5 * MINUTE)
    ],
    *[(name, dataset) for name in SCALING_JOBS for dataset in EVENT_COUNTS],
    ("sliding_counts_no_grace", "many"),
    ("route_events", "mixed"),
]


def run_with_event_log(folder):
    """Execute all runs. Needs a separate process because the event log can only be enabled at Spark startup."""
    spark = create_test_session(
        folder, {**EVENT_LOG_CONF, "spark.eventLog.dir": f"{folder}/log"}
    )
    workspace.ROWS_PER_TASK = 2000

    def run_job(run_index):
        name, dataset, *args = RUNS[run_index]
        spark.sparkContext.setLocalProperty("run", str(run_index))
        result_df = catalog.discover_jobs()[name](
            spark.newSession(), str(folder / dataset), *args
        )
        result_df.write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, range(len(RUNS))))
    spark.stop()


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    """Return task metrics grouped by run."""
    folder = tmp_path_factory.mktemp("growth")
    (folder / "log").mkdir()
    shop.add_file(
        folder / "steady",
        "log_messages",
        shop.as_messages([event(TEN_AM_MS + 10_000 * n) for n in range(1000)]),
    )
    shop.add_file(
        folder / "mixed",
        "shop_events",
        [event(kind="view"), event(kind="purchase")] * 50,
    )
    for dataset, count in EVENT_COUNTS.items():
        events = [
            event(
                TEN_AM_MS + n * DAY // count, category=f"c{n % 12}", user=f"u{n // 3}"
            )
            for n in range(count)
        ]
        shop.add_file(folder / dataset, "shop_events", events)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_with_event_log, folder).result()

    run_by_stage, metrics_by_run = {}, {}
    with next((folder / "log").glob("local-*")).open(encoding="utf-8") as log:
        for entry in map(json.loads, log):
            if entry["Event"].endswith("StageSubmitted"):
                run_by_stage[entry["Stage Info"]["Stage ID"]] = RUNS[
                    int(entry["Properties"]["run"])
                ]
            elif "Task Metrics" in entry:
                metrics_by_run.setdefault(run_by_stage[entry["Stage ID"]], []).append(
                    entry["Task Metrics"]
                )
    return metrics_by_run


@pytest.mark.parametrize("name", REFRESH_JOBS)
def test_shuffle_volume_does_not_grow_with_refresh_frequency(tasks, name):
    def count_shuffled_records(interval):
        run_tasks = tasks[name, "steady", None, interval]
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in run_tasks
        )

    assert count_shuffled_records(5 * MINUTE) < 1.1 * count_shuffled_records(HOUR)


@pytest.mark.parametrize("name", SCALING_JOBS)
def test_buffering_tasks_do_not_grow_with_input_size(tasks, name):
    def get_max_task_records(dataset):
        return max(
            task["Input Metrics"]["Records Read"]
            + task["Shuffle Read Metrics"]["Total Records Read"]
            for task in tasks[name, dataset]
            if task["Peak Execution Memory"]
        )

    assert get_max_task_records("many") < 1.5 * get_max_task_records("few")


def shuffle_writes_per_event(tasks, name):
    records_written = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in tasks[name, "many"]
    )
    return records_written / EVENT_COUNTS["many"]


def test_views_with_stream_time_are_not_repartitioned_for_sweep(tasks):
    # For each of the two dimensions, a view is shuffled for aggregation, sorting and stream time, then as two boundaries.
    assert shuffle_writes_per_event(tasks, "sliding_counts_no_grace") < 2 * 5.1


def test_count_changes_are_shuffled_only_for_ranking(tasks):
    # Shuffled per view: the row, two boundaries, two count changes and a timestamp. Rows per ranking group and category are extra.
    assert shuffle_writes_per_event(tasks, "trailing_hour_top_categories") < 8


def test_feeds_are_written_without_buffering_rows(tasks):
    write_tasks = [
        task
        for task in tasks["route_events", "mixed"]
        if task["Output Metrics"]["Records Written"]
    ]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}


def compute_expected_live_counts(events, interval, size):
    """Yield each refresh time with brute-force reference counts keyed by (dimension, window start, value)."""
    view_events = [row for row in events if row["event_type"] == "view"]
    views = [
        (row, to_epoch_ms(row["event_time"]), to_epoch_ms(row["received_at"]))
        for row in view_events
    ]
    stream_times = [
        max(
            [
                time,
                *(
                    other_time
                    for _, other_time, other_received in views
                    if other_received < received
                ),
            ]
        )
        for _, time, received in views
    ]
    for refresh in sorted(
        {(received // interval + 1) * interval for _, _, received in views}
    ):
        times_by_key, counts = defaultdict(list), {}
        for (row, time, received), stream_time in zip(views, stream_times, strict=True):
            if received < refresh and stream_time <= time + size:
                for dimension in charts.VIEW_CHARTS:
                    times_by_key[dimension, row[dimension]].append((time, stream_time))
        for (dimension, value), times in times_by_key.items():
            for end in {time for time, stream_time in times if time == stream_time} | {
                time + size + 1 for time, _ in times
            }:
                counts[dimension, end - size, value] = sum(
                    stream_time <= end <= time + size for time, stream_time in times
                )
        yield refresh, {window: count for window, count in counts.items() if count}


REFRESH_INTERVALS_AND_SIZES = [(1, 40), (1, 150), (3, 7), (50, 0)]


@pytest.mark.parametrize(("interval", "size"), REFRESH_INTERVALS_AND_SIZES)
def test_view_charts_are_revised_exactly_when_their_bars_change(frame, interval, size):
    events = make_dense_events(size)
    expected = []
    last_emitted = {}
    for refresh, counts in compute_expected_live_counts(events, interval, size):
        rankings = defaultdict(list)
        for (dimension, start, value), count in sorted(
            counts.items(), key=lambda item: (-item[1], item[0])
        ):
            rankings[charts.VIEW_CHARTS[dimension].topic, str(start)].append(
                (value, count)
            )
        for chart, bars in rankings.items():
            if last_emitted.get(chart) != bars[:2]:
                last_emitted[chart] = bars[:2]
                expected.append((*chart, refresh, bars[:2]))
    actual = [
        (
            topic,
            key,
            refresh,
            list(zip(chart["labels"], chart["datasets"][0]["data"], strict=True)),
        )
        for topic, key, refresh, value in rows(
            revisions.chart_revisions(frame(events), interval, size, k=2)
        )
        for chart in [json.loads(value)]
        if topic in charts.VIEW_TOPICS
    ]
    assert actual == sorted(expected)


@pytest.mark.parametrize(("interval", "size"), REFRESH_INTERVALS_AND_SIZES)
def test_counts_are_logged_exactly_when_they_change(frame, interval, size):
    events = make_dense_events(size)
    expected = []
    last_emitted = {}
    for refresh, counts in compute_expected_live_counts(events, interval, size):
        changed = counts.items() - last_emitted.items()
        expected += [
            (dimension, value, start, refresh, count)
            for (dimension, start, value), count in changed
        ]
        last_emitted = counts
    assert rows(revisions.count_changes(frame(events), interval, size)) == sorted(
        expected
    )
