"""Time arithmetic on epoch milliseconds, so that results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

HOUR_LABELS = tuple(f"{hour:02d}" for hour in range(24))

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse ``2024-04-01 10:00:00 UTC`` or an ISO-8601 instant at microsecond precision; otherwise return null.

    The format is validated first because a plain cast also accepts dates, named zones and times without a zone.
    """
    iso_text = F.replace(
        F.replace(text, F.lit(" UTC"), F.lit("Z")), F.lit(" "), F.lit("T")
    )
    return F.when(
        iso_text.rlike(_ISO_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp")
    )


def to_epoch_ms(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (dt - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def event_ms() -> Column:
    """Return the event time from the producer's clock, floored to epoch milliseconds."""
    return F.unix_millis("event_time")


def received_ms() -> Column:
    """Return the log ingestion time, floored to epoch milliseconds."""
    return F.unix_millis("received_at")


def period_number(epoch_ms: Column, period_ms: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp. Period 0 starts at the epoch."""
    return F.floor(epoch_ms / period_ms)


def period_start(epoch_ms: Column, period_ms: int) -> Column:
    """Return the start of the fixed-length period containing the timestamp."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(period_ms))


def hour_of_day(epoch_ms: Column) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(period_number(epoch_ms, HOUR_MS), F.lit(24)).cast("int")


def hour_label(hour: Column) -> Column:
    """Format an hour of day as a zero-padded two-digit string."""
    return F.lpad(hour.cast("string"), 2, "0")


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(period_number(epoch_ms, DAY_MS).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))
