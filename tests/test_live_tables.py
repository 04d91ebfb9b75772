"""Live tables must converge to the same result regardless of arrival order, batch boundaries and restarts."""

import random

import pytest

from aislewatch.plans import ingest, live_tables
from aislewatch.sources.tables import shop_events, table_path
from aislewatch.streaming import landing
from aislewatch.streaming.activity import (
    AbandonedCarts,
    HeavyViewerAlerts,
    PurchaseViewMatches,
)
from aislewatch.streaming.audience import ActiveUserTimeline, ApproxHourlyUsers
from aislewatch.streaming.buyer_totals import BuyerTotalsMirror, LiveBuyerTotals
from aislewatch.streaming.leaderboard import HoppingLeaderboard
from aislewatch.streaming.runtime import StreamSettings
from aislewatch.streaming.sessions import UserSessions
from tests import shop
from tests.compare import assert_matches_sql, rows
from tests.shop import DAY, HOUR, MINUTE, TEN_AM_MS, event
from tests.streams import read_file_stream, list_committed_batches, remove_last_commit


def run_stream_with_crash(spark, folder, table, batches, start_query):
    """Run one micro-batch per input batch. Simulate a crash halfway by removing the last commit and restarting."""
    settings = StreamSettings(f"{folder}/checkpoint")
    for run_index, run_batches in enumerate(shop.split_rows(batches, 2)):
        if run_index:
            remove_last_commit(settings.checkpoint)
        for batch in run_batches:
            shop.add_file(folder, table, batch)
        start_query(read_file_stream(spark, folder, table), settings).awaitTermination()
    assert len(list_committed_batches(settings.checkpoint)) == len(batches)


def build_live_table(spark, folder, live_table, batches, source_table="shop_events"):
    path = f"{folder}/table"
    run_stream_with_crash(
        spark,
        folder,
        source_table,
        batches,
        lambda *args: live_table(spark, path).start(*args),
    )
    return live_table(spark, path).read()


def shuffled_events():
    midnight_events = [
        event(TEN_AM_MS + 14 * HOUR + step * 3 * MINUTE, user="busy")
        for step in range(-22, 8)
    ]
    events = shop.generate_edge_case_events(21) + midnight_events
    random.Random(22).shuffle(events)
    return events


@pytest.mark.parametrize(
    ("live_table", "statement"),
    [
        (HoppingLeaderboard, live_tables.HOPPING_LEADERBOARD_STREAM_SQL),
        (HeavyViewerAlerts, live_tables.HEAVY_VIEWER_ALERTS_STREAM_SQL),
        (PurchaseViewMatches, live_tables.PURCHASE_VIEW_MATCH_STREAM_SQL),
        (ActiveUserTimeline, live_tables.ACTIVE_USERS_TIMELINE_STREAM_SQL),
        (UserSessions, live_tables.USER_SESSIONS_STREAM_SQL),
        (AbandonedCarts, live_tables.ABANDONED_CARTS_STREAM_SQL),
    ],
    ids=["leaderboard", "alerts", "matches", "timeline", "sessions", "carts"],
)
def test_out_of_order_events_in_large_small_and_empty_batches(
    spark, tmp_path, live_table, statement
):
    events = shuffled_events()
    batches = [events[:300], events[300:-12], [], events[-12:-4], events[-4:]]
    result_df = build_live_table(spark, tmp_path, live_table, batches)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, tmp_path, statement)


def test_stale_change_never_overwrites_newer_one_across_compaction(spark, tmp_path):
    batches = shop.split_rows(shop.generate_buyer_changelog(23), 10)
    result_df = build_live_table(
        spark, tmp_path, BuyerTotalsMirror, batches, "buyer_changes"
    )
    assert_matches_sql(result_df, tmp_path, live_tables.UPSERT_BUYER_TOTALS_SQL)


def test_late_event_merges_sessions_and_long_session_extends(spark, tmp_path):
    long_session = [
        event(TEN_AM_MS + step * 30 * MINUTE, user="long") for step in range(60)
    ]
    batches = [
        [
            event(TEN_AM_MS),
            event(TEN_AM_MS + HOUR, "purchase"),
            event(TEN_AM_MS + 90 * MINUTE + 1),
            *long_session,
        ],
        [event(TEN_AM_MS + 30 * MINUTE, None)],
        [event(TEN_AM_MS + 30 * HOUR, user="long")],
    ]
    assert rows(build_live_table(spark, tmp_path, UserSessions, batches)) == [
        ("long", TEN_AM_MS, TEN_AM_MS + 30 * HOUR, 61, 61, 0),
        ("u", TEN_AM_MS, TEN_AM_MS + HOUR, 3, 1, 1),
        ("u", TEN_AM_MS + 90 * MINUTE + 1, TEN_AM_MS + 90 * MINUTE + 1, 1, 1, 0),
    ]


def test_late_view_updates_only_matching_purchases(spark, tmp_path):
    batches = [
        [
            event(TEN_AM_MS - 2 * HOUR),
            *[
                event(TEN_AM_MS + offset, "purchase")
                for offset in (-HOUR, 0, HOUR, HOUR + 1)
            ],
        ],
        [event(TEN_AM_MS)],
    ]
    assert rows(
        build_live_table(spark, tmp_path, PurchaseViewMatches, batches),
        "purchase_ms",
        "prior_views",
    ) == [
        (TEN_AM_MS - HOUR, 1),
        (TEN_AM_MS, 1),
        (TEN_AM_MS + HOUR, 1),
        (TEN_AM_MS + HOUR + 1, 0),
    ]


def test_late_view_reaching_threshold_triggers_alert(spark, tmp_path):
    batches = [
        [event(TEN_AM_MS + HOUR)] * 19,
        [event(TEN_AM_MS - 1)],
        [event(TEN_AM_MS)],
    ]
    alerts_df = build_live_table(spark, tmp_path, HeavyViewerAlerts, batches)
    assert rows(alerts_df, "user_id", "first_alert_ms", "peak_views") == [
        ("u", TEN_AM_MS + HOUR, 20)
    ]


def test_user_estimates_merge_across_batches(spark, tmp_path):
    batches = [
        [event(TEN_AM_MS + DAY * day, user=f"u{1000 * day + n}") for n in range(3000)]
        for day in range(3)
    ]
    estimates = dict(
        rows(
            build_live_table(
                spark,
                tmp_path,
                ApproxHourlyUsers,
                [*batches, [event(TEN_AM_MS + HOUR, user="")]],
            )
        )
    )
    assert estimates.pop("10") == pytest.approx(5000, rel=0.05)
    assert estimates.pop("11") == 1
    assert list(estimates.values()) == [0] * 22


@pytest.fixture
def shuffled_log():
    messages = shop.as_messages(shop.generate_edge_case_events(24, count=200))
    random.Random(25).shuffle(messages)
    return shop.split_rows(messages, 3)


def ingest_log(spark, folder, batches, start_query):
    paths = (f"{folder}/events", f"{folder}/quarantine")
    run_stream_with_crash(
        spark,
        folder,
        "log_messages",
        batches,
        lambda log, settings: start_query(log, *paths, settings),
    )
    rejects_df = spark.read.parquet(paths[1]).select(
        "shard", "log_offset", "payload", "reason"
    )
    assert_matches_sql(rejects_df, folder, ingest.DECODE_REJECTS_SQL)
    return paths[0]


def test_every_message_is_ingested_exactly_once(spark, tmp_path, shuffled_log):
    events_path = ingest_log(spark, tmp_path, shuffled_log, landing.start_landing)
    events_df = spark.read.parquet(events_path).drop(
        "received_at", "event_date", "batch_id"
    )
    assert_matches_sql(events_df, tmp_path, ingest.DECODE_EVENTS_SQL)
    assert (tmp_path / "events" / "event_date=2024-01-01").is_dir()


def test_downstream_jobs_can_read_landing_table(spark, tmp_path):
    shop.add_file(
        tmp_path,
        "log_messages",
        shop.as_messages([event(), event(TEN_AM_MS + DAY, user="other")]),
    )
    log = read_file_stream(spark, tmp_path, "log_messages")
    settings = StreamSettings(f"{tmp_path}/checkpoint")
    landing.start_landing(
        log, table_path(tmp_path, "shop_events"), f"{tmp_path}/rejects", settings
    ).awaitTermination()
    assert (
        shop_events(spark, str(tmp_path)).columns == shop.SCHEMAS["shop_events"].names
    )
    timeline_df = live_tables.active_users_timeline_stream(spark, str(tmp_path))
    assert rows(timeline_df, "hour_label", "active_users") == [("10", 1), ("10", 1)]


def test_resent_events_are_deduplicated_across_batches(spark, tmp_path, shuffled_log):
    for batch, price in zip(shuffled_log, (0.0, -0.0, 0.0), strict=True):
        batch.append(
            {
                **shop.as_messages([event(price=price), event(price=float("nan"))])[0],
                "shard": 99,
            }
        )
    events_path = ingest_log(
        spark, tmp_path, shuffled_log, landing.start_resend_removal
    )
    assert_matches_sql(
        landing.read_deduplicated_events(spark, events_path),
        tmp_path,
        ingest.DROP_RESENT_EVENTS_STREAM_SQL,
    )


def test_buyer_totals_accumulate_across_batches(spark, tmp_path, shuffled_log):
    totals_df = build_live_table(
        spark, tmp_path, LiveBuyerTotals, shuffled_log, "log_messages"
    )
    assert_matches_sql(totals_df, tmp_path, live_tables.BUYER_TOTALS_STREAM_SQL)
    rejects_df = spark.read.parquet(f"{tmp_path}/table/quarantine").select(
        "shard", "log_offset", "payload", "reason"
    )
    assert_matches_sql(rejects_df, tmp_path, ingest.DECODE_REJECTS_SQL)


def test_job_resumes_from_output_dir_and_preserves_session_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    for user in ("a", "b"):
        shop.add_file(tmp_path, "shop_events", [event(user=user)])
        timeline_df = live_tables.active_users_timeline_stream(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert rows(timeline_df, "hour_label", "active_users") == [("10", 2)]
    assert list_committed_batches(tmp_path / "out" / "checkpoint") == [0, 1]
    assert spark.conf.getAll == original_conf


def test_inactive_cart_is_marked_abandoned_and_retracted_on_late_removal(
    spark, tmp_path
):
    def process_batch(*events):
        shop.add_file(tmp_path, "shop_events", list(events))
        return rows(
            live_tables.abandoned_carts_stream(spark, str(tmp_path), f"{tmp_path}/out")
        )

    assert (
        process_batch(
            event(TEN_AM_MS, "cart"),
            event(TEN_AM_MS, "cart"),
            event(TEN_AM_MS + HOUR, user=None),
        )
        == []
    )
    assert process_batch(event(TEN_AM_MS + HOUR + 1, user="other")) == [
        ("u", "b", TEN_AM_MS, 2)
    ]
    assert (
        process_batch(event(TEN_AM_MS + HOUR, "uncart", received=TEN_AM_MS + DAY)) == []
    )
