"""Tests for the streaming charts across micro-batch boundaries, restarts and failures."""

import json
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aislewatch.operators.charts import LIFETIME_TOPICS, TOPICS
from aislewatch.plans import catalog, ingest, live_charts, revisions
from aislewatch.sinks.topics import ParquetPublisher
from aislewatch.sources.event_log import EventLog
from aislewatch.sources.tables import table_path
from aislewatch.streaming import view_charts
from aislewatch.streaming.count_charts import start_count_charts
from aislewatch.streaming.dashboard import DashboardSettings, start_dashboard
from aislewatch.streaming.runtime import StreamSettings
from aislewatch.streaming.view_charts import LiveViewCharts
from tests import shop
from tests.compare import assert_matches_sql, connect_duckdb, rows
from tests.shop import HOUR, MINUTE, TEN_AM_MS, event
from tests.streams import (
    ONE_FILE_PER_BATCH,
    read_file_stream,
    list_committed_batches,
    remove_last_commit,
)


@pytest.fixture
def settings(tmp_path):
    return DashboardSettings(
        log=EventLog(table_path(tmp_path, "log_messages"), options=ONE_FILE_PER_BATCH),
        output=ParquetPublisher(f"{tmp_path}/topics"),
        quarantine=f"{tmp_path}/quarantine",
        stream=StreamSettings(f"{tmp_path}/checkpoint"),
    )


@dataclass
class UnreachableOutput:
    def publish(self, messages, revision):
        raise ConnectionError("the output is down")


def run_dashboard_to_completion(spark, settings):
    start_dashboard(spark, settings).awaitTermination()


def append_events(data_dir, events):
    shop.add_file(data_dir, "log_messages", shop.as_messages(events, broken_share=0))


def parse_bar_chart(chart_json):
    chart = json.loads(chart_json)
    return dict(zip(chart["labels"], chart["datasets"][0]["data"], strict=True))


def assert_every_revision_differs(history):
    for _, key_revisions in groupby(
        rows(history, "topic", "key", "revision", "value"), key=lambda row: row[:2]
    ):
        for previous, current in pairwise(key_revisions):
            assert previous[2] < current[2] and previous[3] != current[3]


def test_output_is_unaffected_by_batch_boundaries_restarts_and_failures(
    spark, tmp_path, settings
):
    chunks = shop.split_rows(
        shop.as_messages(shop.generate_edge_case_events(11, count=400)), 5
    )
    assert any(
        a[-1]["received_at"] == b[0]["received_at"] for a, b in pairwise(chunks)
    ), "a cut should split a tie"

    for chunk in (chunks[0], [], chunks[1]):
        shop.add_file(tmp_path, "log_messages", chunk)
        run_dashboard_to_completion(spark, settings)
    remove_last_commit(settings.stream.checkpoint)
    shop.add_file(tmp_path, "log_messages", chunks[2])
    run_dashboard_to_completion(spark, settings)
    shop.add_file(tmp_path, "log_messages", chunks[3])
    with pytest.raises(StreamingQueryException, match="the output is down"):
        run_dashboard_to_completion(
            spark, replace(settings, output=UnreachableOutput())
        )
    shop.add_file(tmp_path, "log_messages", chunks[4])
    run_dashboard_to_completion(spark, settings)
    assert list_committed_batches(settings.stream.checkpoint) == list(range(6))

    published = settings.output.latest(spark).select(
        "topic", "key", "value", F.hex("key_bytes").alias("key_hex")
    )
    assert_matches_sql(published, tmp_path, live_charts.DASHBOARD_APP_SQL)
    rejects = spark.read.parquet(settings.quarantine).select(
        "shard", "log_offset", "payload", "reason"
    )
    assert_matches_sql(rejects, tmp_path, ingest.DECODE_REJECTS_SQL)
    assert_every_revision_differs(settings.output.history(spark))

    history_before_rerun = rows(settings.output.history(spark))
    run_dashboard_to_completion(spark, settings)
    assert rows(settings.output.history(spark)) == history_before_rerun


def test_late_views_update_only_open_windows_and_closed_windows_are_evicted(
    spark, tmp_path, frame
):
    charts = LiveViewCharts(spark, f"{tmp_path}/state", ["category_code"], HOUR, 10)

    def process_batch(batch_id, *minutes):
        views = [
            event(TEN_AM_MS + minute * MINUTE, received=TEN_AM_MS + batch_id)
            for minute in minutes
        ]
        updates = charts.revise(frame(views), batch_id).collect()
        return {
            int(key) + HOUR - TEN_AM_MS: parse_bar_chart(value)["c"]
            for _, key, value in updates
        }

    assert process_batch(0, 0, 30, 60) == {
        0: 1,
        30 * MINUTE: 2,
        HOUR: 3,
        HOUR + 1: 2,
        90 * MINUTE + 1: 1,
    }
    assert process_batch(1, 15) == {HOUR: 4, HOUR + 1: 3, 75 * MINUTE + 1: 2}
    assert process_batch(2, -60) == {}
    assert process_batch(3, 600) == {600 * MINUTE: 1}
    assert process_batch(4, 601) == {601 * MINUTE: 2, 660 * MINUTE + 1: 1}
    assert process_batch(5) == {}
    assert rows(charts.open_views(charts.progress(5)), "event_ms") == [
        (TEN_AM_MS + 600 * MINUTE,),
        (TEN_AM_MS + 601 * MINUTE,),
    ]
    assert sorted(path.name for path in (tmp_path / "state").iterdir()) == [
        "batch_id=3",
        "batch_id=4",
        "batch_id=5",
    ]


def test_each_batch_stores_only_its_own_open_views_across_restarts(
    spark, tmp_path, frame
):
    def process_batch(batch_id, events):
        return LiveViewCharts(spark, f"{tmp_path}/state", ["brand"], HOUR, 10).revise(
            frame(events), batch_id
        )

    process_batch(
        0,
        [
            event(TEN_AM_MS + minute * MINUTE, brand=f"b{minute}")
            for minute in range(-300, 1)
        ],
    )
    for batch_id in (1, 2):
        updates = process_batch(
            batch_id, [event(TEN_AM_MS, brand="new", received=TEN_AM_MS + batch_id)]
        )
        assert [parse_bar_chart(value) for _, _, value in updates.collect()] == [
            {"b0": 1, "new": batch_id}
        ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/state").groupBy("batch_id").count()
    ) == [(0, 62), (1, 1), (2, 1)]


def test_publishing_batch_does_not_recompute_stream_time(
    spark, tmp_path, frame, capsys
):
    LiveViewCharts(spark, f"{tmp_path}/state", ["brand"], HOUR, 10).revise(
        frame([event()]), 0
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "clock_ms" in plan and "max(_clock_ms" not in plan


@pytest.mark.parametrize(
    ("ahead", "recounted"), [(HOUR, 1), (HOUR + 1, 1), (HOUR + 2, 0)]
)
def test_stored_views_are_recounted_only_within_window_range_of_new_views(
    spark, tmp_path, frame, monkeypatch, ahead, recounted
):
    charts = LiveViewCharts(spark, f"{tmp_path}/state", ["brand"], HOUR, 10)
    charts.revise(frame([event(TEN_AM_MS)]), 0)
    monkeypatch.setattr(
        view_charts,
        "revised_charts",
        revised_charts_spy := Mock(wraps=view_charts.revised_charts),
    )
    updates = {
        int(key): parse_bar_chart(value)
        for _, key, value in charts.revise(
            frame([event(TEN_AM_MS + ahead)]), 1
        ).collect()
    }
    assert updates[TEN_AM_MS + ahead - HOUR] == {"b": 2 if ahead == HOUR else 1}
    assert revised_charts_spy.call_args.args[0].count() == recounted


def test_trigger_size_limit_loses_no_data_from_per_shard_backlog(
    spark, tmp_path, settings
):
    messages = shop.as_messages(shop.generate_edge_case_events(13, count=200))
    for shard in {message["shard"] for message in messages}:
        shop.add_file(
            tmp_path,
            "log_messages",
            [message for message in messages if message["shard"] == shard],
        )
    event_log = replace(settings.log, options={"maxBytesPerTrigger": "1"})
    run_dashboard_to_completion(
        spark, replace(settings, log=event_log, topics=["category_views"])
    )
    latest = settings.output.latest(spark).select("topic", "key", "value")
    assert_matches_sql(latest, tmp_path, live_charts.CATEGORY_VIEWS_STREAM_SQL)


@pytest.mark.parametrize(
    ("name", "order"),
    [("brand_views_stream", "received_at"), ("shard_catchup_stream", "shard")],
)
def test_job_resumed_after_log_appends_matches_full_run(spark, tmp_path, name, order):
    messages = sorted(
        shop.as_messages(shop.generate_edge_case_events(14, count=300)),
        key=lambda message: message[order],
    )
    job = catalog.discover_jobs()[name]
    for i, chunk in enumerate(shop.split_rows(messages, 3)):
        if i == 2:
            remove_last_commit(tmp_path / "out" / "checkpoint")
        shop.add_file(tmp_path, "log_messages", chunk)
        result = job(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(result, tmp_path, catalog.get_job_sql(job))


def test_restart_rejects_settings_incompatible_with_checkpoint(
    spark, tmp_path, settings
):
    settings = replace(settings, topics=["decile"])
    append_events(tmp_path, [event()])
    run_dashboard_to_completion(spark, settings)
    overrides = {
        "topics": ["decile", "purchase_frequency"],
        "window_ms": 1,
        "top_k": 3,
        "per_key": True,
        "history": "x",
    }
    for name, value in overrides.items():
        with pytest.raises(ValueError, match=f"started with .*{name}"):
            start_dashboard(spark, replace(settings, **{name: value}))


def test_views_with_same_arrival_time_are_not_late_across_batches(
    spark, tmp_path, frame
):
    charts = LiveViewCharts(spark, f"{tmp_path}/state", ["brand"], HOUR, 10)
    charts.revise(
        frame(
            [
                event(TEN_AM_MS, received=TEN_AM_MS),
                event(TEN_AM_MS + 5 * HOUR, received=TEN_AM_MS + 1),
            ]
        ),
        0,
    )
    updates = charts.revise(
        frame([event(TEN_AM_MS + MINUTE, received=TEN_AM_MS + 1)]), 1
    )
    assert {
        int(key): parse_bar_chart(value) for _, key, value in updates.collect()
    } == {
        TEN_AM_MS + MINUTE - HOUR: {"b": 2},
        TEN_AM_MS + 1: {"b": 1},
    }


def test_out_of_order_delivery_is_logged_and_does_not_reopen_window(
    spark, tmp_path, frame, caplog
):
    charts = LiveViewCharts(spark, f"{tmp_path}/state", ["brand"], HOUR, 10)
    charts.revise(
        frame(
            [event(TEN_AM_MS), event(TEN_AM_MS + 5 * HOUR), event(TEN_AM_MS + 6 * HOUR)]
        ),
        0,
    )
    assert charts.revise(frame([event(TEN_AM_MS + 1)]), 1).isEmpty()
    assert (
        charts.progress(1).clocks["brand"].out_of_turn == 1
        and "out of turn" in caplog.text
    )


def test_backfill_is_counted_once_and_buyer_moves_between_buckets(
    spark, tmp_path, settings
):
    shop.add_file(
        tmp_path,
        "shop_events",
        [event(kind="purchase", user="42")] * 4 + [event(user="042")],
    )
    settings = replace(
        settings, topics=LIFETIME_TOPICS, history=table_path(tmp_path, "shop_events")
    )
    append_events(tmp_path, [event(kind="purchase", user="42")])
    run_dashboard_to_completion(spark, settings)
    remove_last_commit(settings.stream.checkpoint)
    append_events(tmp_path, [event(kind="purchase", user="42")])
    run_dashboard_to_completion(spark, settings)

    history = settings.output.history(spark)
    frequency_revisions = rows(
        history.filter("topic = 'purchase_frequency'"), "revision", "value"
    )
    assert [
        list(parse_bar_chart(value).values()) for _, value in frequency_revisions
    ] == [[0, 1, 0, 0], [0, 0, 1, 0]]
    assert rows(history.filter("revision = 1"), "topic") == [("purchase_frequency",)]
    latest = settings.output.latest(spark).select("topic", "key", "value")
    assert_matches_sql(latest, tmp_path, live_charts.BACKFILL_THEN_STREAM_SQL)


def test_per_key_mode_publishes_only_increased_counts(spark, tmp_path, settings):
    settings = replace(
        settings, topics=["hourly_users", "purchase_frequency"], per_key=True
    )
    append_events(tmp_path, [event(kind="purchase")] * 4)
    run_dashboard_to_completion(spark, settings)
    remove_last_commit(settings.stream.checkpoint)
    append_events(tmp_path, [event(kind="purchase")] * 3 + [event(TEN_AM_MS + HOUR)])
    run_dashboard_to_completion(spark, settings)

    published = rows(settings.output.history(spark), "revision", "key", "value")
    assert [
        (revision, key, parse_bar_chart(value)[key])
        for revision, key, value in published
    ] == [
        (0, "10", 1),
        (0, "1회", 1),
        (0, "2-5회", 3),
        (1, "11", 1),
        (1, "2-5회", 4),
        (1, "6-10회", 2),
    ]
    latest = settings.output.latest(spark).select("topic", "key", "value")
    assert_matches_sql(latest, tmp_path, live_charts.PER_KEY_CHARTS_STREAM_SQL)


@pytest.mark.parametrize(
    "topics", [["brand_views"], TOPICS], ids=["one chart", "all charts"]
)
def test_source_is_read_once_and_query_progress_reports_rejects(
    spark, tmp_path, settings, topics
):
    shop.add_file(
        tmp_path, "log_messages", shop.as_messages([event()] * 3, broken_share=1)
    )
    query = start_dashboard(spark, replace(settings, topics=topics))
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["decode"].asDict() == {
        "messages": 6,
        "rejects": 3,
    }
    assert query.lastProgress.numInputRows == 6


def test_decile_stream_emits_nothing_until_first_positive_price_purchase(
    spark, tmp_path, settings
):
    settings = replace(
        settings,
        topics=["decile"],
        stream=replace(settings.stream, interval="200 milliseconds"),
    )
    append_events(
        tmp_path,
        [event(kind="purchase", price=price) for price in (0.0, -1.0, float("nan"))],
    )
    query = start_dashboard(spark, settings)
    try:
        query.processAllAvailable()
        assert settings.output.history(spark).isEmpty()
        append_events(tmp_path, [event(kind="purchase", price=2.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    [(value,)] = rows(settings.output.history(spark), "value")
    assert list(parse_bar_chart(value).values()) == [1, *[0] * 9]


def test_fail_mode_raises_on_malformed_message_before_publishing(
    spark, tmp_path, settings
):
    shop.add_file(tmp_path, "log_messages", shop.as_messages([event()], broken_share=1))
    with pytest.raises(StreamingQueryException, match="Undecodable message"):
        run_dashboard_to_completion(
            spark, replace(settings, topics=["brand_views"], on_error="fail")
        )
    assert settings.output.history(spark).isEmpty()


def test_dashboard_supports_jsonl_source(spark, tmp_path, settings):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.jsonl").write_text(
        shop.as_messages([event()])[0]["payload"] + "\nping\n"
    )
    event_log = EventLog(f"{tmp_path}/lines", "jsonl")
    run_dashboard_to_completion(
        spark, replace(settings, log=event_log, topics=["brand_views", "hourly_users"])
    )
    published = rows(settings.output.history(spark), "topic", "key")
    assert published == [
        ("brand_views", str(TEN_AM_MS - HOUR)),
        ("hourly_users", "all"),
    ]
    [(source_file, payload)] = rows(
        spark.read.parquet(settings.quarantine), "source_file", "payload"
    )
    assert source_file.endswith("a.jsonl") and payload == "ping"


def test_rejects_unknown_topics(settings):
    with pytest.raises(ValueError, match="topics must be among"):
        replace(settings, topics=["colour_views"])


def test_revision_feed_matches_dashboard_snapshot_at_each_refresh(spark, tmp_path):
    messages = shop.as_messages(shop.generate_edge_case_events(15, count=160))
    interval_ms = 20 * MINUTE
    for chunk in shop.split_rows(messages, 2):
        shop.add_file(tmp_path, "log_messages", chunk)
        feed = revisions.chart_revision_feed(
            spark, str(tmp_path), f"{tmp_path}/out", interval_ms
        )

    expected, last_published = [], {}
    for refresh_ms in sorted(
        {
            (shop.to_epoch_ms(message["received_at"]) // interval_ms + 1) * interval_ms
            for message in messages
        }
    ):
        snapshot_dir = tmp_path / str(refresh_ms)
        shop.add_file(
            snapshot_dir,
            "log_messages",
            [
                row
                for row in messages
                if row["received_at"] < shop.from_epoch_ms(refresh_ms)
            ],
        )
        for topic, key, value, _ in (
            connect_duckdb(snapshot_dir).sql(live_charts.DASHBOARD_APP_SQL).fetchall()
        ):
            if last_published.get((topic, key)) != value:
                last_published[topic, key] = value
                expected.append((topic, key, refresh_ms, value))
    assert {row[0] for row in expected} == set(TOPICS) and len(
        {row[2] for row in expected}
    ) > 10
    assert rows(feed) == sorted(expected)


def test_count_charts_handle_out_of_order_changelog(spark, tmp_path, settings):
    def run_stream():
        changes = read_file_stream(spark, tmp_path, "view_count_changes")
        start_count_charts(changes, settings.output, settings.stream).awaitTermination()

    chunks = shop.split_rows(shop.generate_count_changelog(12), 4)
    for chunk in chunks[:2]:
        shop.add_file(tmp_path, "view_count_changes", chunk)
    run_stream()
    remove_last_commit(settings.stream.checkpoint)
    for chunk in (*chunks[2:], chunks[0]):
        shop.add_file(tmp_path, "view_count_changes", chunk)
    run_stream()

    latest = settings.output.latest(spark).select("topic", "key", "value")
    assert_matches_sql(latest, tmp_path, live_charts.CHARTS_FROM_COUNT_CHANGES_SQL)
    assert_every_revision_differs(settings.output.history(spark))
    assert settings.output.history(spark).filter("revision = 4").isEmpty()
