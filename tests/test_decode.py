"""Tests for message decoding. The payloads are synthetic, and many are intentionally malformed."""

import json
import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from aislewatch.operators.decode import (
    get_valid_events,
    decode,
    get_rejected_messages,
    find_first_decode_failures,
)
from tests.compare import rows
from tests.shop import TEN_AM_MS, make_message

VALID_TIME_FIELD = '"event_time":"2024-01-01 10:00:00 UTC"'


@pytest.fixture
def log(frame):
    return lambda payloads: frame(
        [make_message(payload, offset) for offset, payload in enumerate(payloads)],
        "log_messages",
    )


@pytest.fixture
def decoded(log):
    """Return a function that decodes payloads and collects one column in input order."""

    def collect_column(payloads, column):
        return [
            row[0]
            for row in decode(log(payloads))
            .orderBy("log_offset")
            .select(column)
            .collect()
        ]

    return collect_column


def with_time(text):
    return json.dumps({"event_time": text})


def with_price(literal):
    return f'{{{VALID_TIME_FIELD},"price":{literal}}}'


def test_parses_timestamps_with_microsecond_precision(decoded):
    expected_micros = {
        "2024-01-01 10:00:00 UTC": TEN_AM_MS * 1000,
        "2024-01-01T10:00:00Z": TEN_AM_MS * 1000,
        "2024-01-01 19:00:00+09:00": TEN_AM_MS * 1000,
        "2024-01-01T04:30:00.25-05:30": TEN_AM_MS * 1000 + 250_000,
        "2024-01-01 10:00:00.123456789 UTC": TEN_AM_MS * 1000 + 123_456,
        "1969-12-31T23:59:59.9999999Z": -1,
    }
    assert decoded(
        map(with_time, expected_micros), F.unix_micros("event_time")
    ) == list(expected_micros.values())


def test_rejects_invalid_timestamps(decoded):
    invalid_timestamps = [
        *(None, "", TEN_AM_MS, True, ["2024-01-01T10:00:00Z"], "now"),
        *(
            "2024-01-01",
            "2024-01-01 10:00:00",
            "2024-01-01 10:00:00 KST",
            "2024-01-01 10:00 UTC",
        ),
        *(
            "2023-02-29 10:00:00 UTC",
            "2024-13-01T10:00:00Z",
            "2024-01-01T25:00:00Z",
            "2024-01-01T10:61:00Z",
        ),
        *(
            "2024-1-1T10:00:00Z",
            "2024-01-01T10:00:00.Z",
            "2024-01-01T10:00:00.1234567890Z",
            "2024-01-01T10:00:00+09",
        ),
        *(
            " 2024-01-01T10:00:00Z",
            "2024-01-01T10:00:00Z\n",
            "2024-01-01T10:00:00+25:00",
            "２０２４-01-01T10:00:00Z",
        ),
    ]
    assert decoded(map(with_time, invalid_timestamps), "reason") == ["bad_time"] * len(
        invalid_timestamps
    )


def test_parses_numeric_and_string_prices_and_defaults_to_zero(decoded):
    expected_prices = {
        "12": 12.0,
        "-1.5e2": -150.0,
        '"12.50"': 12.5,
        '"-3"': -3.0,
        '".5"': 0.5,
        "null": 0.0,
    }
    *prices, missing_price, nan_price = decoded(
        [
            *map(with_price, expected_prices),
            f"{{{VALID_TIME_FIELD}}}",
            with_price('"NaN"'),
        ],
        "price",
    )
    assert (
        prices == list(expected_prices.values())
        and missing_price == 0.0
        and math.isnan(nan_price)
    )


def test_rejects_invalid_prices(decoded):
    literals = [
        '"n/a"',
        '"12,50"',
        '"$8.00"',
        '"1d"',
        '"0x10"',
        '"nan"',
        '"1\\n"',
        '"."',
        "true",
        "[1]",
        '{"a":1}',
    ]
    assert decoded(map(with_price, literals), "reason") == ["bad_price"] * len(literals)


def test_rejects_payloads_that_are_not_valid_json_objects(decoded):
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "12",
            '"text"',
            "ping",
            "[]",
            f"[{{{VALID_TIME_FIELD}}}]",
        ),
        *(
            f"{{{VALID_TIME_FIELD}",
            f"{{{VALID_TIME_FIELD},}}",
            f"{{{VALID_TIME_FIELD},'a':1}}",
            with_price("NaN"),
            with_price("01"),
        ),
    ]
    assert decoded(payloads, "reason") == ["not_object"] * len(payloads)
    assert decoded(payloads, "payload") == payloads


def test_rejection_reason_is_first_failed_check(decoded):
    assert decoded(['{"price":"n/a"}', '{"price":"n/a"'], "reason") == [
        "bad_time",
        "not_object",
    ]


def test_extracts_only_top_level_fields_by_exact_name(log):
    payload = (
        f' {{{VALID_TIME_FIELD},"user_id":42,"Brand":"x","a":{{"brand":"y"}},"_malformed":1,"category_code":"",'
        + ('"event_type":"\\ud83d\\uded2 \\""} ')
    )
    events = get_valid_events(decode(log([payload])))
    assert rows(events, "user_id", "brand", "category_code", "event_type") == [
        ("42", None, "", '🛒 "')
    ]


def test_each_message_is_either_accepted_or_rejected(log):
    messages = decode(log([with_price(1), "ping", with_price(1), None]))
    assert rows(get_valid_events(messages), "log_offset") == [(0,), (2,)]
    assert rows(get_rejected_messages(messages), "log_offset") == [(1,), (3,)]


def test_fail_mode_reports_malformed_message_regardless_of_selected_columns(log):
    assert get_valid_events(decode(log([with_price(1)]), on_error="fail")).count() == 1
    with pytest.raises(SparkRuntimeException, match='bad_price .*"log_offset":1'):
        get_valid_events(
            decode(log([with_price(1), with_price('"n/a"')]), on_error="fail")
        ).count()
    with pytest.raises(SparkRuntimeException, match="not_object"):
        decode(log(["ping"]).select("payload"), on_error="fail").count()
    with pytest.raises(ValueError, match="on_error"):
        decode(log([]), on_error="ignore")


def test_shard_without_decode_failures_is_fully_consumed(frame):
    valid_payload = with_price(1)
    messages = [make_message(valid_payload, 7), make_message(valid_payload, 3)]
    messages += [
        make_message(payload, offset, shard=1)
        for offset, payload in (
            (9, ""),
            (8, valid_payload),
            (5, None),
            (2, valid_payload),
        )
    ]
    assert set(rows(find_first_decode_failures(frame(messages, "log_messages")))) == {
        (0, 2, 0, None, 2),
        (1, 4, 2, 5, 1),
    }
