"""Property-based tests of invariants that hold for any set of events."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aislewatch.operators import charts, lateness, sliding
from tests import shop
from tests.compare import rows
from tests.shop import HOUR, event

TIMESTAMPS_MS = st.builds(
    lambda hours, ms: hours * HOUR + ms, st.integers(-2, 2), st.integers(-1, 1)
)
NAMES = st.sampled_from(["", "a", "A", None])
EVENTS = st.lists(
    st.builds(
        event,
        ms=TIMESTAMPS_MS,
        kind=st.sampled_from(["view", "purchase", None]),
        category=NAMES,
        brand=NAMES,
        user=NAMES | st.text("uv", max_size=3),
        price=st.sampled_from(shop.EDGE_CASE_PRICES),
        received=TIMESTAMPS_MS,
    ),
    min_size=10,
    max_size=60,
)

few_examples_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def total(messages_df):
    return sum(
        sum(json.loads(value)["datasets"][0]["data"])
        for (value,) in rows(messages_df, "value")
    )


def collect_window_counts(counts_df):
    return {row[:-1]: row[-1] for row in rows(counts_df)}


@few_examples_settings
@given(EVENTS)
def test_purchase_chart_totals_match_buyer_and_purchase_counts(frame, events):
    purchases = [
        row
        for row in events
        if row["event_type"] == "purchase" and row["user_id"] is not None
    ]
    events_df = frame(events)
    assert total(charts.purchase_frequency_chart(events_df)) == len(
        {row["user_id"] for row in purchases}
    )
    assert total(
        charts.purchase_frequency_chart(events_df, "landings", per_key=True)
    ) == len(purchases)
    assert total(charts.spend_decile_chart(events_df)) == len(
        {row["user_id"] for row in purchases if row["price"] > 0}
    )


@few_examples_settings
@given(EVENTS)
def test_late_arrival_never_increases_window_counts(frame, events):
    replay_counts = collect_window_counts(sliding.sliding_view_counts(frame(events)))
    live_counts = collect_window_counts(lateness.sliding_counts_no_grace(frame(events)))
    assert all(views <= replay_counts[window] for window, views in live_counts.items())
    on_time_events = [{**row, "received_at": row["event_time"]} for row in events]
    assert (
        collect_window_counts(lateness.sliding_counts_no_grace(frame(on_time_events)))
        == replay_counts
    )
