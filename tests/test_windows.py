"""Test sliding-window operators against reference implementations, using millisecond windows to exercise boundaries."""

import json
import random
from collections import Counter
from itertools import pairwise

import pytest

from aislewatch.operators import activity, lateness, leaders, popularity, sliding
from aislewatch.streaming.view_charts import LiveViewCharts
from tests.compare import rows
from tests.shop import HOUR, MINUTE, TEN_AM_MS, event, to_epoch_ms

WINDOW_SIZES = [0, 1, 7, 40]


def make_dense_events(size):
    rng = random.Random(size)
    events = []
    for _ in range(400):
        arrival_ms = rng.randrange(-100, 100)
        event_ms = arrival_ms - rng.choice(
            [0, 0, 0, 1, size, size + 1, rng.randrange(60)]
        )
        event_type = rng.choice(["view", "view", "view", "purchase"])
        user = rng.choice(["x", "x", "y", "z", None])
        events.append(
            event(
                event_ms,
                event_type,
                rng.choice("aaabbcdef"),
                rng.choice("pq"),
                user,
                received=arrival_ms // 2,
            )
        )
    return events


def with_gaps_and_repeats(events):
    """Return the events with one category set to null, another to an empty string, and every third row duplicated."""
    modified = [
        {
            **row,
            "category_code": {"a": None, "b": ""}.get(
                name := row["category_code"], name
            ),
        }
        for row in events
    ]
    return modified + modified[::3]


def extract_views(events):
    """Return (category, event time, user, stream time) for each view."""
    views = [row for row in events if row["event_type"] == "view"]

    def get_stream_time(view):
        return max(
            to_epoch_ms(row["event_time"])
            for row in views
            if row is view or row["received_at"] < view["received_at"]
        )

    return [
        (
            row["category_code"],
            to_epoch_ms(row["event_time"]),
            row["user_id"],
            get_stream_time(row),
        )
        for row in views
    ]


def compute_replay_windows(views, size):
    """Return the views in each non-empty window, keyed by (category, window end)."""
    windows = {
        (category, end)
        for category, event_ms, _, _ in views
        for end in (event_ms, event_ms + size + 1)
    }
    views_by_window = {
        (category, end): [
            v for v in views if v[0] == category and end - size <= v[1] <= end
        ]
        for category, end in windows
    }
    return {
        window: window_views
        for window, window_views in views_by_window.items()
        if window_views
    }


def compute_live_window_counts(views, size):
    """Return the live view count of each opened, non-empty window, keyed by (category, window end)."""
    opened_windows = {
        (category, event_ms)
        for category, event_ms, _, stream_time in views
        if event_ms == stream_time
    }
    opened_windows |= {
        (category, event_ms + size + 1)
        for category, event_ms, _, stream_time in views
        if event_ms + size >= stream_time
    }
    replay_windows = compute_replay_windows(views, size)
    counts = {
        (category, end): sum(
            stream_time <= end
            for *_, stream_time in replay_windows.get((category, end), [])
        )
        for category, end in opened_windows
    }
    return {window: count for window, count in counts.items() if count}


def test_windows_have_inclusive_bounds_and_are_partitioned_by_key(frame):
    events = [
        event(TEN_AM_MS + offset, category="a")
        for offset in (0, 30 * MINUTE, HOUR, HOUR + 1000)
    ]
    events += [
        event(TEN_AM_MS + offset, category="b", user=None)
        for offset in (30 * MINUTE, 30 * MINUTE, 2 * HOUR)
    ]
    events += [event(kind="VIEW"), event(category=None)]
    counts_df = sliding.sliding_view_counts(frame(events), ["category_code"])
    assert [
        (category, start - TEN_AM_MS, n)
        for category, start, n in rows(
            counts_df, "dim_value", "window_start_ms", "views"
        )
    ] == [
        ("a", -HOUR, 1),
        ("a", -30 * MINUTE, 2),
        ("a", 0, 3),
        ("a", 1, 2),
        ("a", 1000, 3),
        ("a", 30 * MINUTE + 1, 2),
        ("a", HOUR + 1, 1),
        ("b", -30 * MINUTE, 2),
        ("b", HOUR, 1),
    ]


@pytest.mark.parametrize("dimensions", [["user_id"], ["brand", "Brand"], [], "brand"])
def test_rejects_invalid_dimensions(frame, dimensions):
    with pytest.raises(ValueError, match="dimensions must be among"):
        sliding.sliding_view_counts(frame([]), dimensions)


@pytest.mark.parametrize("size", WINDOW_SIZES)
def test_view_and_distinct_viewer_counts_match_reference(frame, size):
    events = make_dense_events(size)
    expected = sorted(
        (
            category,
            end - size,
            len(window_views),
            len({user for _, _, user, _ in window_views} - {None}),
        )
        for (category, end), window_views in compute_replay_windows(
            extract_views(events), size
        ).items()
    )
    assert (
        rows(popularity.sliding_distinct_viewers(frame(events), size_ms=size))
        == expected
    )
    counts_df = sliding.sliding_view_counts(frame(events), ["category_code"], size)
    assert rows(counts_df, "dim_value", "window_start_ms", "views") == [
        row[:3] for row in expected
    ]


@pytest.mark.parametrize("size", WINDOW_SIZES)
def test_no_grace_counts_and_replay_drift_match_reference(frame, size):
    events = make_dense_events(size)
    views = extract_views(events)
    live_counts = compute_live_window_counts(views, size)
    replay_windows = compute_replay_windows(views, size)
    counts_df = lateness.sliding_counts_no_grace(frame(events), ["category_code"], size)
    assert rows(counts_df, "dim_value", "window_end_ms", "views") == sorted(
        (*window, n) for window, n in live_counts.items()
    )

    def compute_drift(category):
        count_pairs = [
            (len(window_views), live_counts.get(window, 0))
            for window, window_views in replay_windows.items()
            if window[0] == category
        ]
        missing = sum(live == 0 for _, live in count_pairs)
        undercounted = sum(0 < live < replay for replay, live in count_pairs)
        return (
            category,
            len(count_pairs),
            missing,
            undercounted,
            max(replay - live for replay, live in count_pairs),
        )

    assert rows(lateness.live_replay_drift(frame(events), size_ms=size)) == [
        compute_drift(category) for category in "abcdef"
    ]


@pytest.mark.parametrize("count", [0, 1, 400])
def test_no_grace_skips_nulls_and_counts_empty_strings_and_duplicates(frame, count):
    events = with_gaps_and_repeats(make_dense_events(7)[:count])
    live_counts = compute_live_window_counts(
        extract_views([row for row in events if row["category_code"] is not None]), 7
    )
    counts_df = lateness.sliding_counts_no_grace(
        frame(events).repartition(3), size_ms=7
    )
    category_counts = rows(
        counts_df.filter("dim_name = 'category_code'"),
        "dim_value",
        "window_end_ms",
        "views",
    )
    assert category_counts == sorted((*window, n) for window, n in live_counts.items())


@pytest.mark.parametrize(
    ("size", "varied"), [(1, list), (7, list), (7, with_gaps_and_repeats)]
)
def test_live_charts_persist_stream_time_across_batches(
    spark, tmp_path, frame, size, varied
):
    events = sorted(varied(make_dense_events(size)), key=lambda row: row["received_at"])
    live_charts = LiveViewCharts(
        spark, f"{tmp_path}/state", ["category_code"], size, 10
    )
    latest_charts = {}
    for batch_id, (start, end) in enumerate(
        pairwise([0, 1, 150, 152, 155, 290, len(events)])
    ):
        for _, key, value in live_charts.revise(
            frame(events[start:end]), batch_id
        ).collect():
            latest_charts[int(key) + size] = json.loads(value)
    counts = {
        (label, window_end): views
        for window_end, chart in latest_charts.items()
        for label, views in zip(
            chart["labels"], chart["datasets"][0]["data"], strict=True
        )
    }
    assert counts == compute_live_window_counts(
        extract_views([row for row in events if row["category_code"] is not None]), size
    )


def compute_trailing_rankings(views, size, k):
    """Return (window end, rank, category, count) for the top ``k`` categories at each view timestamp."""
    expected = []
    for end in {event_ms for _, event_ms, _, _ in views}:
        counts = Counter(
            category
            for category, event_ms, _, _ in views
            if end - size <= event_ms <= end
        )
        ranking = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k]
        expected += [
            (end, rank, category, n) for rank, (category, n) in enumerate(ranking, 1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(("size", "k"), [(0, 1), (7, 2), (40, 3), (300, 2), (40, 10)])
def test_trailing_top_k_matches_reference(frame, size, k):
    events = make_dense_events(size)
    expected = compute_trailing_rankings(extract_views(events), size, k)
    assert rows(leaders.trailing_top_k(frame(events), size_ms=size, k=k)) == expected


@pytest.mark.parametrize("count", [0, 1, 25, 400])
def test_trailing_top_k_skips_nulls_and_counts_empty_strings_and_duplicates(
    spark, frame, count
):
    events = with_gaps_and_repeats(make_dense_events(40)[:count])
    expected = compute_trailing_rankings(
        extract_views([row for row in events if row["category_code"] is not None]),
        40,
        2,
    )
    assert (
        rows(leaders.trailing_top_k(frame(events).repartition(3), size_ms=40, k=2))
        == expected
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("size", WINDOW_SIZES)
def test_matches_purchases_to_views_in_lookback_window(frame, size):
    events = make_dense_events(size)
    events_with_user = [row for row in events if row["user_id"]]
    event_keys = [
        (
            row["event_type"],
            row["user_id"],
            row["brand"],
            to_epoch_ms(row["event_time"]),
        )
        for row in events_with_user
    ]
    expected = set()
    for (event_type, user, brand, event_ms), count in Counter(event_keys).items():
        if event_type == "purchase":
            view_times = [
                key[3]
                for key in event_keys
                if key[:3] == ("view", user, brand)
                and event_ms - size <= key[3] <= event_ms
            ]
            expected.add(
                (
                    user,
                    brand,
                    event_ms,
                    count,
                    len(view_times),
                    max(view_times, default=None),
                )
            )
    matches = rows(
        activity.match_purchases_to_views(
            activity.count_user_brand_events_per_ms(frame(events)), size
        )
    )
    assert len(matches) == len(expected) and set(matches) == expected


def test_future_dated_view_closes_windows_only_in_its_own_dimension(frame):
    events = [
        event(TEN_AM_MS + 9000 * HOUR, brand=None, received=TEN_AM_MS),
        event(TEN_AM_MS),
        event(TEN_AM_MS + 1),
        event(TEN_AM_MS + 3 * HOUR),
    ]
    assert rows(
        lateness.late_view_report(frame(events)),
        "dim_name",
        "on_time",
        "late",
        "dropped",
    ) == [
        ("brand", 3, 0, 0),
        ("category_code", 2, 0, 2),
    ]
    assert rows(lateness.detect_stream_time_jumps(frame(events))) == [
        ("category_code", TEN_AM_MS + 9000 * HOUR, TEN_AM_MS, 9000 * HOUR, 0, 2)
    ]


def test_stream_time_jump_counts_exclude_already_late_views(frame):
    events = [event(TEN_AM_MS), event(TEN_AM_MS + 2 * MINUTE, received=TEN_AM_MS + 1)]
    events += [
        event(TEN_AM_MS + offset, received=TEN_AM_MS + 2)
        for offset in (2, -59 * MINUTE, -61 * MINUTE, -72 * HOUR)
    ]
    assert (
        rows(lateness.detect_stream_time_jumps(frame(events)), "late", "dropped")
        == [(1, 1)] * 2
    )
