"""Small synthetic input tables for tests. All users, brands and messages are made up, including the malformed ones."""

import json
import math
import os
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime.fromtimestamp(0, UTC)

# 2024-01-01 10:00:00 UTC, a Monday.
TEN_AM_MS = 1_704_103_200_000

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    "shop_events": pa.schema(
        {
            "event_time": _TIMESTAMP_TYPE,
            "event_type": pa.string(),
            "category_code": pa.string(),
            "brand": pa.string(),
            "user_id": pa.string(),
            "price": pa.float64(),
            "received_at": _TIMESTAMP_TYPE,
        }
    ),
    "log_messages": pa.schema(
        {
            "log_offset": pa.int64(),
            "shard": pa.int64(),
            "received_at": _TIMESTAMP_TYPE,
            "payload": pa.string(),
        }
    ),
    "view_count_changes": pa.schema(
        {
            "change_seq": pa.int64(),
            "dim_name": pa.string(),
            "window_start_ms": pa.int64(),
            "dim_value": pa.string(),
            "view_count": pa.int64(),
        }
    ),
    "buyer_changes": pa.schema(
        {
            "change_seq": pa.int64(),
            "user_id": pa.string(),
            "event_time": _TIMESTAMP_TYPE,
            "purchases": pa.int64(),
            "total_spend": pa.float64(),
        }
    ),
}

# Strings that are easily confused, need escaping, or sort differently in UTF-16 than by code point.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "null",
    'say "hi"',
    "back\\slash",
    "tab\t",
    "é",
    "é",
    "한글",
    "～",
    "🛒",
]
EDGE_CASE_PRICES = [
    0.0,
    -0.0,
    -5.0,
    math.nan,
    0.1,
    0.2,
    0.30000000000000004,
    5.0,
    5.0,
    5.0,
    1e-9,
    999999.99,
    1e22,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "null",
    '[{"event_time":"2024-01-01 10:00:00 UTC"}]',
    '{"event_time":"2024-01-01 10:00:00 UTC","event_type":"vi',
    '{"event_time":"2024-02-30 10:00:00 UTC","event_type":"view","brand":"a"}',
    '{"event_time":1704103200000,"user_id":7}',
    '{"event_time":"2024-01-01 10:00:00 UTC","event_type":"purchase","user_id":7,"price":"12,50"}',
    "{}",
]


def from_epoch_ms(ms: float) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return EPOCH + timedelta(milliseconds=ms)


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a datetime to epoch milliseconds, rounding down."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def event(
    ms=TEN_AM_MS,
    kind="view",
    category="c",
    brand="b",
    user="u",
    price=1.0,
    received=None,
) -> dict:
    """Build a shop_events row. The arrival time defaults to the event time."""
    return {
        "event_time": from_epoch_ms(ms),
        "event_type": kind,
        "category_code": category,
        "brand": brand,
        "user_id": user,
        "price": price,
        "received_at": from_epoch_ms(ms if received is None else received),
    }


def make_message(payload, offset=0, shard=0, received=TEN_AM_MS) -> dict:
    """Build a raw log_messages row."""
    return {
        "log_offset": offset,
        "shard": shard,
        "received_at": from_epoch_ms(received),
        "payload": payload,
    }


def generate_edge_case_events(
    seed: int, count: int = 600, start: int = TEN_AM_MS, late_share: float = 0.25
) -> list[dict]:
    """Generate events in arrival order, with frequent ties, duplicates and timestamps on window boundaries.

    Event times fall within 1 ms of a 30-minute grid. The data is skewed: one user and one value per dimension
    each account for about a third of the rows.
    """
    rng = random.Random(seed)

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    events, now_ms = [], start
    while len(events) < count:
        is_short_gap = rng.random() < 0.99
        now_ms += (
            rng.choice([*[0] * 24, 30 * MINUTE, 30 * MINUTE, HOUR])
            if is_short_gap
            else rng.choice([1, 7]) * DAY
        )
        lateness_ms = (
            rng.choice([30 * MINUTE, HOUR, HOUR, 2 * HOUR, DAY])
            if rng.random() < late_share
            else 0
        )
        row = event(
            now_ms - lateness_ms + rng.choice([-1, 0, 0, 0, 0.5, 1, 1, 1]),
            rng.choice([*["view"] * 8, *["purchase"] * 4, "cart", "VIEW", None]),
            skewed_choice([*EDGE_CASE_STRINGS, None]),
            skewed_choice([*reversed(EDGE_CASE_STRINGS), None]),
            skewed_choice(
                [
                    "busy",
                    "42",
                    "042",
                    "",
                    None,
                    *[f"u{i}" for i in range(rng.randint(1, 40))],
                ]
            ),
            rng.choice(EDGE_CASE_PRICES),
            received=now_ms + rng.choice([0, 0, 1, 2]),
        )
        events.append(row)
        if rng.random() < 0.1:
            events.append(
                {
                    **row,
                    "received_at": row["received_at"]
                    + rng.choice([0, 1]) * timedelta(days=1),
                }
            )
    return sorted(events, key=lambda row: row["received_at"])


def as_messages(
    events: list[dict], seed: int = 0, broken_share: float = 0.1
) -> list[dict]:
    """Serialize events to raw log messages in order, varying field formats and injecting malformed payloads."""
    rng = random.Random(seed)
    messages = []
    for row in events:
        event_time = row["event_time"]
        fields = {name: value for name, value in row.items() if name != "received_at"}
        fields["event_time"] = rng.choice(
            [
                f"{event_time:%Y-%m-%d %H:%M:%S.%f} UTC",
                event_time.astimezone(timezone(timedelta(hours=9))).isoformat(),
            ]
        )
        fields["price"] = (
            "NaN"
            if math.isnan(row["price"])
            else rng.choice([row["price"], str(row["price"])])
        )
        fields["user_id"] = 42 if row["user_id"] == "42" else row["user_id"]
        payloads = [
            json.dumps(
                {"device": {"brand": "other"}, **fields},
                ensure_ascii=rng.random() < 0.5,
            )
        ]
        if rng.random() < broken_share:
            payloads.append(rng.choice(MALFORMED_PAYLOADS))
        for payload in payloads:
            offset = 3 * len(messages) + 5
            shard = rng.choice([0, 0, 1, 7])
            messages.append(
                make_message(payload, offset, shard, to_epoch_ms(row["received_at"]))
            )
    return messages


def _shuffle_with_duplicates(changes: list[dict], rng: random.Random) -> list[dict]:
    changes = changes + rng.sample(changes, len(changes) // 10)
    rng.shuffle(changes)
    return changes


def generate_count_changelog(seed: int, count: int = 400) -> list[dict]:
    """Generate an out-of-order changelog of window counts, with duplicates. Counts can increase, decrease or tie."""
    rng = random.Random(seed)
    changes = [
        {
            "change_seq": 2 * i,
            "dim_name": rng.choice(["category_code", "brand", "brand", "colour"]),
            "window_start_ms": rng.choice(
                [
                    -1,
                    TEN_AM_MS,
                    TEN_AM_MS,
                    TEN_AM_MS,
                    TEN_AM_MS + 1,
                    TEN_AM_MS + rng.randrange(20) * DAY,
                ]
            ),
            "dim_value": rng.choice(EDGE_CASE_STRINGS),
            "view_count": rng.randrange(6),
        }
        for i in range(count)
    ]
    return _shuffle_with_duplicates(changes, rng)


def generate_buyer_changelog(seed: int, count: int = 200) -> list[dict]:
    """Generate an out-of-order changelog of buyer totals, with duplicates. Totals can increase or decrease."""
    rng = random.Random(seed)
    changes = [
        {
            "change_seq": 3 * i,
            "user_id": rng.choice(
                [
                    "busy",
                    "busy",
                    "",
                    "042",
                    f"u{rng.randrange(60)}",
                    f"u{rng.randrange(60)}",
                ]
            ),
            "event_time": from_epoch_ms(TEN_AM_MS - rng.randrange(DAY)),
            "purchases": rng.randrange(13),
            "total_spend": rng.choice([None, 0.1, 12.5, 300.0]),
        }
        for i in range(count)
    ]
    return _shuffle_with_duplicates(changes, rng)


def add_file(data_dir: Path, table: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a table. Modification times are a second apart so streams read files in write order."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:04d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)
    os.utime(path, (TEN_AM_MS // 1000 + file_index,) * 2)
    return path


def split_rows(rows: list, num_chunks: int) -> list[list]:
    """Split rows into contiguous chunks of roughly equal size."""
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]
