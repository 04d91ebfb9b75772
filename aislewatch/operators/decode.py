"""Decode raw JSON messages into typed events.

A message is a row with a ``payload``. Its other columns are source metadata and are passed through.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import event_ms, hour_label, hour_of_day, parse_timestamp
from aislewatch.schemas import EVENT_COLUMNS

ERROR_POLICIES = ("quarantine", "fail")

_NUM_SALT_BUCKETS = 256

_TEXT_FIELDS = ("event_type", "category_code", "brand", "user_id")
_PRICE_PATTERN = r"^([+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?|NaN)\z"

# Every field is read as a string, because producers write user ids and prices both as numbers and as strings.
_RAW_EVENT_SCHEMA = ", ".join(
    f"{name} string" for name in (*EVENT_COLUMNS, "_malformed")
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row.

    Catalyst inlines a projected expression into every filter on it, which would parse each message several times.
    A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def _fields() -> Column:
    return F.from_json("payload", _RAW_EVENT_SCHEMA, _STRICT_JSON_OPTIONS)


def _is_json_object() -> Column:
    return F.col("_fields").isNotNull() & F.col("_fields._malformed").isNull()


def _metadata_columns(df: DataFrame) -> list[str]:
    return [
        name for name in df.columns if name not in (*EVENT_COLUMNS, "payload", "reason")
    ]


def decode(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Decode batch or streaming messages. Split the result with ``get_valid_events`` and ``get_rejected_messages``.

    A valid message gets the six event columns. An invalid one keeps its ``payload`` and gets a ``reason``:
    ``not_object``, ``bad_time`` or ``bad_price``. With ``on_error="fail"`` it fails the job instead.
    """
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ERROR_POLICIES}, not {on_error!r}")
    metadata_cols = _metadata_columns(messages)
    price = F.col("_fields.price")
    event = F.struct(
        _is_json_object().alias("is_object"),
        parse_timestamp(F.col("_fields.event_time")).alias("event_time"),
        *[F.col("_fields")[name].alias(name) for name in _TEXT_FIELDS],
        F.when(price.isNull(), 0.0)
        .when(price.rlike(_PRICE_PATTERN), price.try_cast("double"))
        .alias("price"),
    )
    reason = (
        F.when(~F.col("_event.is_object"), "not_object")
        .when(F.col("_event.event_time").isNull(), "bad_time")
        .when(F.col("_event.price").isNull(), "bad_price")
    )
    parsed = messages.withColumn("_fields", _fields()).withColumn(
        "_event", _evaluate_once(event)
    )
    if on_error == "fail":
        error_message = F.concat_ws(
            " ",
            F.lit("Undecodable message:"),
            reason,
            F.to_json(F.struct(*metadata_cols)),
        )
        validated_event = F.when(reason.isNull(), F.col("_event")).otherwise(
            F.raise_error(error_message)
        )
        parsed = parsed.withColumn("_event", _evaluate_once(validated_event))
    payload = F.when(reason.isNotNull(), F.col("payload"))
    return parsed.select(
        *metadata_cols, "_event.*", payload.alias("payload"), reason.alias("reason")
    ).drop("is_object")


def get_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded, typed events."""
    return decoded.filter(F.col("reason").isNull()).drop("payload", "reason")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that could not be decoded, with their source metadata, raw payload and reason."""
    return decoded.filter(F.col("reason").isNotNull()).drop(*EVENT_COLUMNS)


def prune_decoded(
    decoded: DataFrame, event_filter: Column, event_cols: Collection[str]
) -> DataFrame:
    """Keep rejected messages and events matching ``event_filter``, and null out the columns a row does not need.

    Rejected messages keep their source metadata, payload and reason, and events keep ``event_cols``.
    """
    is_rejected = F.col("reason").isNotNull()
    rejected_cols = {*_metadata_columns(decoded), "payload", "reason"}
    projection = [
        F.when(
            F.when(is_rejected, name in rejected_cols).otherwise(name in event_cols),
            F.col(name),
        ).alias(name)
        for name in decoded.columns
        if name in rejected_cols or name in event_cols
    ]
    return decoded.filter(is_rejected | event_filter).select(projection)


def observe_decode_metrics(decoded: DataFrame) -> DataFrame:
    """Report the ``messages`` and ``rejects`` of each micro-batch in a query's progress, under ``decode``."""
    return decoded.observe(
        "decode", F.count("*").alias("messages"), F.count("reason").alias("rejects")
    )


def normalize_times(messages: DataFrame) -> DataFrame:
    """Return each raw time string with its parsed timestamp, epoch milliseconds and hour (null if unparseable)."""
    return (
        messages.withColumn("_fields", _evaluate_once(_fields()))
        .filter(_is_json_object() & F.col("_fields.event_time").isNotNull())
        .select(
            *_metadata_columns(messages), F.col("_fields.event_time").alias("raw_time")
        )
        .withColumn("event_time", parse_timestamp(F.col("raw_time")))
        .withColumns(
            {"event_ms": event_ms(), "hour_label": hour_label(hour_of_day(event_ms()))}
        )
    )


def find_first_decode_failures(messages: DataFrame) -> DataFrame:
    """Find each shard's first undecodable message, where a fail-fast reader would stop.

    Two aggregations replace a per-shard sort, and the second reads offsets only. The join between them
    is salted, because shards are few and skewed.
    """
    invalid_offset = F.when(F.col("reason").isNotNull(), F.col("log_offset"))
    failures = (
        decode(messages)
        .groupBy("shard")
        .agg(
            F.count("reason").alias("invalid_messages"),
            F.min(invalid_offset).alias("first_invalid_offset"),
        )
    )
    is_before_failure = F.col("first_invalid_offset").isNull() | (
        F.col("log_offset") < F.col("first_invalid_offset")
    )
    return (
        messages.withColumn(
            "salt", F.pmod(F.hash("log_offset"), F.lit(_NUM_SALT_BUCKETS))
        )
        .join(
            failures.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
            ),
            ["shard", "salt"],
        )
        .groupBy(failures.columns)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_before_failure).alias("read_before_stop"),
        )
        .select(
            "shard",
            "messages",
            "invalid_messages",
            "first_invalid_offset",
            "read_before_stop",
        )
    )
