"""Jobs that compute the full revision history of the charts and counts from a stored log.

Each job writes its result to a table under ``out_dir``. Rerunning on the same or an extended log overwrites it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from aislewatch.operators import charts, revisions
from aislewatch.operators.decode import get_valid_events, decode, prune_decoded
from aislewatch.operators.feeds import DIMENSIONS, has, is_view
from aislewatch.plans import sql_parts as sql
from aislewatch.sinks.quarantine import quarantine
from aislewatch.sinks.reports import overwrite_report
from aislewatch.sources.tables import log_messages
from aislewatch.workspace import cached, new_run_dir

_PLACE_IN_LOG = ("received_at", "shard", "log_offset")

_REFRESH_SQL = f"(floor({sql.epoch_ms('received_at')} / 300000)::BIGINT + 1) * 300000"


@contextmanager
def _decode_log_events(
    spark: SparkSession, data_dir: str, out_dir: str, is_wanted: Column, *columns: str
) -> Iterator[DataFrame]:
    """Decode the log once, quarantine invalid messages and yield the valid events matching ``is_wanted``.

    The result includes the event type, the event and arrival timestamps, and ``columns``.
    """
    columns = ("event_time", "event_type", "received_at", *columns)
    with cached(
        prune_decoded(decode(log_messages(spark, data_dir)), is_wanted, columns)
    ) as decoded:
        quarantine(decoded, f"{out_dir}/quarantine")
        yield get_valid_events(decoded)


def chart_revision_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_ms: int = revisions.REFRESH_MS,
) -> DataFrame:
    """Return all messages a dashboard would receive when refreshed every ``refresh_ms`` (five minutes by default).

    ``revision`` is the refresh time in epoch milliseconds, and each chart covers the messages received before it.
    A chart is emitted only when it changes, and its highest revision is its final state.
    """
    out_dir = out_dir or new_run_dir(spark, "chart_revision_feed")
    with _decode_log_events(
        spark,
        data_dir,
        out_dir,
        is_view() | has("user_id"),
        *DIMENSIONS,
        "user_id",
        "price",
    ) as events:
        feed = revisions.chart_revisions(events, refresh_ms).withColumnRenamed(
            "refresh_ms", "revision"
        )
        return overwrite_report(feed, f"{out_dir}/topics", partition_by=["topic"])


def sliding_count_changelog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_ms: int = revisions.REFRESH_MS,
) -> DataFrame:
    """Build a per-refresh changelog of the streaming sliding window counts underlying both top 10 charts."""
    out_dir = out_dir or new_run_dir(spark, "sliding_count_changelog")
    with _decode_log_events(spark, data_dir, out_dir, is_view(), *DIMENSIONS) as events:
        changes = revisions.count_changes(events, refresh_ms).withColumnRenamed(
            "views", "view_count"
        )
        return overwrite_report(
            changes, f"{out_dir}/changelog", partition_by=["dim_name"]
        )


SLIDING_COUNT_CHANGELOG_SQL = f"""
WITH {sql.timed_events_cte(sql.LOG_EVENTS)}, {sql.VIEWS_CTE}, {sql.STREAM_TIME_CTE},
shown AS (SELECT dim_name, dim_value, t, clock, {_REFRESH_SQL} AS shown_ms FROM clocked),
opened AS (
    SELECT dim_name, dim_value, end_ms, min(shown_ms) AS opened_ms
    FROM (SELECT *, t AS end_ms FROM shown WHERE t = clock
          UNION ALL SELECT *, t + 3600001 FROM shown WHERE t + 3600000 >= clock)
    GROUP BY ALL),
gains AS (
    SELECT dim_name, dim_value, end_ms - 3600000 AS window_start_ms, greatest(shown_ms, opened_ms) AS refresh_ms,
           count(*) AS gain
    FROM opened JOIN shown USING (dim_name, dim_value)
    WHERE t BETWEEN end_ms - 3600000 AND end_ms AND clock <= end_ms GROUP BY ALL)
SELECT * EXCLUDE (gain),
       sum(gain) OVER (PARTITION BY dim_name, dim_value, window_start_ms ORDER BY refresh_ms)::BIGINT AS view_count
FROM gains"""


def lifetime_chart_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a revision whenever a message changes one of the three lifetime charts, with that message's log position."""
    out_dir = out_dir or new_run_dir(spark, "lifetime_chart_changelog")
    with _decode_log_events(
        spark, data_dir, out_dir, has("user_id"), *_PLACE_IN_LOG, "user_id", "price"
    ) as events:
        changelog = revisions.lifetime_chart_revisions(events, _PLACE_IN_LOG)
    changelog = changelog.select(
        "topic", "revision", "shard", "log_offset", "received_at", "value"
    )
    return overwrite_report(changelog, f"{out_dir}/topics", partition_by=["topic"])


def _revisions_sql(chart: charts.Chart, events_sql: str, data_expr: str) -> str:
    """Build a query that returns one chart revision per row of ``events_sql``.

    ``data_expr`` computes the bar values using the cumulative window ``so_far`` over those rows.
    """
    return f"""
    SELECT '{chart.topic}' AS topic, row_number() OVER so_far AS revision, shard, log_offset, {sql.utc_timestamp("received_at")},
           {sql.chart_json("topic", repr(chart.title), repr(list(chart.labels)), data_expr)} AS value
    FROM ({events_sql}) WINDOW so_far AS (ORDER BY received_at, shard, log_offset)"""


def _numbered_events_sql(condition: str, per: str = "user_id") -> str:
    return f"""SELECT *, row_number() OVER (PARTITION BY {per} ORDER BY received_at, shard, log_offset) AS k
    FROM timed WHERE user_id IS NOT NULL AND {condition}"""


_HOURLY_BARS = ", ".join(
    f"count(*) FILTER (hour_label = '{hour}') OVER so_far"
    for hour in charts.HOURLY_USERS.labels
)
_FREQUENCY_BARS = ", ".join(
    f"count(*) FILTER (k = {bucket_min}) OVER so_far - count(*) FILTER (k = {next_bucket_min}) OVER so_far"
    for bucket_min, next_bucket_min in ((1, 2), (2, 6), (6, 11), (11, "NULL"))
)
_DECILE_BARS = ", ".join(
    f"({decile + 1} * count(*) OVER so_far + 9) // 10 - ({decile} * count(*) OVER so_far + 9) // 10"
    for decile in range(10)
)
_LIFETIME_REVISIONS = sql.union(
    _revisions_sql(
        charts.HOURLY_USERS,
        _numbered_events_sql("true", "user_id, hour_label") + " QUALIFY k = 1",
        f"[{_HOURLY_BARS}]",
    ),
    _revisions_sql(
        charts.PURCHASE_FREQUENCY,
        _numbered_events_sql("event_type = 'purchase'") + " QUALIFY k IN (1, 2, 6, 11)",
        f"[{_FREQUENCY_BARS}]",
    ),
    _revisions_sql(
        charts.SPEND_DECILES,
        _numbered_events_sql(sql.IS_PAID) + " QUALIFY k = 1",
        f"[{_DECILE_BARS}]",
    ),
)

LIFETIME_CHART_CHANGELOG_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.timed_events_cte("(FROM decoded WHERE reason IS NULL)")}
{_LIFETIME_REVISIONS}"""
