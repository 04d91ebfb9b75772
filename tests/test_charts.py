"""Tests for chart payloads, message keys and topics, using handcrafted events."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aislewatch.functions.tiers import decile_of, decile_size
from aislewatch.operators import charts, feeds
from aislewatch.plans import charts as chart_jobs
from aislewatch.sinks.topics import to_kafka_records
from aislewatch.sources.event_log import EventLog, from_kafka_records
from tests import shop
from tests.compare import rows
from tests.shop import DAY, HOUR, MINUTE, TEN_AM_MS, event


def parse_chart_data(messages):
    return {
        key: json.loads(value)["datasets"][0]["data"]
        for key, value in rows(messages, "key", "value")
    }


def make_purchase_events(*purchase_counts):
    user_indices = [i for i, count in enumerate(purchase_counts) for _ in range(count)]
    return [
        event(kind="purchase", user=f"u{i}", price=1.0 + i % 3) for i in user_indices
    ]


def test_routes_events_to_matching_feeds(frame):
    cases = [
        (event(brand=None, user=None), {"category_views"}),
        (event(category=None, brand=""), {"brand_views", "hourly_users"}),
        (event(kind="VIEW"), {"hourly_users"}),
        (event(kind=None), {"hourly_users"}),
        (event(kind="purchase"), {"hourly_users", "purchase_frequency", "decile"}),
        *[
            (event(kind="purchase", price=p), {"hourly_users", "purchase_frequency"})
            for p in (0.0, -5.0, float("nan"))
        ],
        (event(kind="purchase", user=None), set()),
    ]
    routed = feeds.route(
        frame(
            [
                {**row, "event_time": shop.from_epoch_ms(i)}
                for i, (row, _) in enumerate(cases)
            ]
        )
    )
    expected = sorted(
        (i, feed) for i, (_, feed_names) in enumerate(cases) for feed in feed_names
    )
    assert rows(routed.select(F.unix_millis("event_time"), "feed")) == expected
    assert {feed for _, feed in expected} == set(charts.TOPICS)


def test_view_chart_keeps_top_ten_and_breaks_ties_by_name(frame):
    brands = [f"b{i:02d}" for i in (12, 12, 11, *range(12, 0, -1))]
    assert rows(
        charts.view_chart(frame([event(brand=brand) for brand in brands]), "brand")
    ) == [
        (
            "brand_views",
            str(TEN_AM_MS - HOUR),
            '{"type":"brand_views","labels":["b12","b11","b01","b02","b03","b04","b05","b06","b07","b08"],'
            '"datasets":[{"label":"Brand View Per Hour","data":[3,2,1,1,1,1,1,1,1,1]}]}',
        )
    ]


def test_view_chart_supports_custom_topic_type_and_title(frame):
    messages = charts.view_chart(
        frame([event()]), "brand", charts.Chart("lobby_screen", "Hot Now", type="bar")
    )
    assert rows(messages, "topic", "value") == [
        (
            "lobby_screen",
            '{"type":"bar","labels":["b"],"datasets":[{"label":"Hot Now","data":[1]}]}',
        )
    ]
    assert rows(to_kafka_records(messages), "key") == [
        ((TEN_AM_MS - HOUR).to_bytes(8),)
    ]


def test_labels_are_in_code_point_order_and_minimally_escaped(frame):
    labels = ["", 'a"b\\c\t', "한", "～", "🛒"]
    events = frame([event(category=label) for label in reversed(labels)])
    [(value,)] = rows(charts.view_chart(events, "category_code"), "value")
    assert value.startswith(
        '{"type":"category_views","labels":["","a\\"b\\\\c\\t","한","～","🛒"],'
    )


def test_counts_distinct_users_per_hour_of_day_across_dates(frame):
    midnight = TEN_AM_MS - 10 * HOUR
    events = [
        event(midnight + offset, user="u1")
        for offset in (0, HOUR - 1, DAY + 30 * MINUTE)
    ]
    events += [
        event(midnight, None, user="u2"),
        event(midnight - 1, user="u2"),
        event(midnight + 5 * HOUR, user=None),
    ]
    assert parse_chart_data(charts.hourly_users_chart(frame(events))) == {
        "all": [2, *[0] * 22, 1]
    }
    assert parse_chart_data(charts.hourly_users_chart(frame(events), per_key=True)) == {
        "00": [2, *[0] * 23],
        "23": [*[0] * 23, 1],
    }


def test_frequency_bucket_upper_bounds_are_one_five_and_ten(frame):
    events = frame(make_purchase_events(1, 2, 5, 6, 10, 11))
    assert rows(charts.purchase_frequency_chart(events)) == [
        (
            "purchase_frequency",
            "all",
            '{"type":"purchase_frequency","labels":["1회","2-5회","6-10회","10회 이상"],'
            '"datasets":[{"label":"User Purchase Frequency","data":[1,2,2,1]}]}',
        )
    ]
    assert parse_chart_data(
        charts.purchase_frequency_chart(events, measure="landings")
    ) == {"all": [6, 17, 11, 1]}
    with pytest.raises(ValueError, match="measure"):
        charts.purchase_frequency_chart(events, measure="revenue")


def test_per_key_mode_emits_no_message_for_empty_bucket(frame):
    messages = charts.purchase_frequency_chart(
        frame(make_purchase_events(7)), measure="landings", per_key=True
    )
    assert parse_chart_data(messages) == {
        "1회": [1, 0, 0, 0],
        "2-5회": [0, 4, 0, 0],
        "6-10회": [0, 0, 2, 0],
    }


@pytest.mark.parametrize(
    "sizes",
    [
        [1, 0, 0, 0, 0, 0, 0, 0, 0, 0],
        [1, 0, 0, 1, 0, 0, 1, 0, 0, 0],
        [2, 1] * 5,
        [3, 2, 2, 3, 2, 2, 3, 2, 2, 2],
    ],
)
def test_deciles_distribute_remainder_evenly(frame, sizes):
    assert parse_chart_data(
        charts.spend_decile_chart(frame(make_purchase_events(*[2] * sum(sizes))))
    ) == {"all": sizes}


def test_decile_arithmetic_is_exact_for_small_and_large_counts(spark):
    totals = spark.range(1, 200).union(spark.range(10**12, 10**12 + 10))
    decile, total = F.col("decile"), F.col("id")
    deciles = totals.withColumn("decile", F.explode(F.lit(list(range(10)))))
    sizes = deciles.withColumn("size", decile_size(decile, total))
    expected = {
        (n, d): -(-(d + 1) * n // 10) + (-d * n // 10) for n, d, _ in sizes.collect()
    }
    assert {(n, d): size for n, d, size in sizes.collect()} == expected
    positions = spark.range(1, 200).withColumn(
        "position", F.explode(F.sequence(F.lit(0), total - 1))
    )
    decile_counts = Counter(
        map(
            tuple, positions.select("id", decile_of(F.col("position"), total)).collect()
        )
    )
    assert all(expected[key] == size for key, size in decile_counts.items())


def test_rerun_overwrites_only_its_topic_even_with_empty_input(spark, tmp_path):
    out_dir = f"{tmp_path}/out"
    for name, events in (
        ("first", [event()]),
        ("second", [event(TEN_AM_MS + DAY)]),
        ("third", []),
    ):
        shop.add_file(tmp_path / name, "shop_events", events)
    chart_jobs.chart_messages(spark, f"{tmp_path}/first", out_dir)
    assert rows(
        chart_jobs.brand_views_chart(spark, f"{tmp_path}/second", out_dir), "key"
    ) == [(str(TEN_AM_MS + DAY - HOUR),)]
    assert chart_jobs.brand_views_chart(spark, f"{tmp_path}/third", out_dir).isEmpty()
    assert rows(spark.read.parquet(f"{out_dir}/topics"), "topic") == [
        ("category_views",),
        ("hourly_users",),
    ]


def test_kafka_keys_are_encoded_as_int64_for_windows_and_utf8_otherwise(spark):
    keys = [
        ("brand_views", str(TEN_AM_MS)),
        ("category_views", "-1"),
        ("hourly_users", "07"),
        ("purchase_frequency", "1회"),
    ]
    records = to_kafka_records(
        spark.createDataFrame(keys, "topic string, key string").withColumn(
            "value", F.lit("{}")
        )
    )
    assert [(bytes(key), bytes(value)) for _, key, value in rows(records)] == [
        (bytes.fromhex("0000018CC4774500"), b"{}"),
        (b"\xff" * 8, b"{}"),
        (b"07", b"{}"),
        ("1회".encode(), b"{}"),
    ]


def test_converts_kafka_records_to_log_messages(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records = spark.createDataFrame(
        [
            (3, 17, shop.from_epoch_ms(TEN_AM_MS), "한".encode()),
            (3, 18, shop.from_epoch_ms(TEN_AM_MS), None),
        ],
        schema,
    )
    assert rows(from_kafka_records(records), "shard", "log_offset", "payload") == [
        (3, 17, "한"),
        (3, 18, None),
    ]
    future_messages = from_kafka_records(
        records.withColumn(
            "timestamp", F.current_timestamp() + F.expr("INTERVAL 1 DAY")
        )
    )
    assert future_messages.filter(
        F.col("received_at") > F.current_timestamp()
    ).isEmpty()
    options = EventLog(
        "broker.example.com:9092", "kafka", options={"startingOffsets": "latest"}
    ).kafka_options(spark)
    assert (options["subscribe"], options["startingOffsets"]) == ("log-data", "latest")
