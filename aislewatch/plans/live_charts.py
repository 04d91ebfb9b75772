"""Jobs that run the streaming charts over all available data in a stored log and return the published messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.operators import charts
from aislewatch.plans import sql_parts as sql
from aislewatch.sinks.topics import ParquetPublisher
from aislewatch.sources.event_log import EventLog
from aislewatch.sources.tables import stream_table, table_path
from aislewatch.streaming.count_charts import start_count_charts
from aislewatch.streaming.dashboard import DashboardSettings, start_dashboard
from aislewatch.streaming.runtime import StreamSettings
from aislewatch.streaming.shard_charts import start_shard_charts
from aislewatch.workspace import new_run_dir

_MESSAGE = ("topic", "key", "value")


def _run_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    topics: Sequence[str],
    **options,
) -> DataFrame:
    """Start or resume the dashboard query on the log files and return the latest message per topic and key."""
    out_dir = out_dir or new_run_dir(spark, "live_charts")
    log = EventLog(table_path(data_dir, "log_messages"))
    publisher = ParquetPublisher(f"{out_dir}/topics")
    stream_settings = StreamSettings(f"{out_dir}/checkpoint")
    settings = DashboardSettings(
        log, publisher, f"{out_dir}/quarantine", stream_settings, topics, **options
    )
    start_dashboard(spark, settings).awaitTermination()
    return publisher.latest(spark)


def _run_and_get_latest_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    topics: Sequence[str],
    **options,
) -> DataFrame:
    return _run_dashboard(spark, data_dir, out_dir, topics, **options).select(*_MESSAGE)


def category_views_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the top 10 category charts. Late views count only toward windows that are still open."""
    return _run_and_get_latest_messages(
        spark, data_dir, out_dir, [charts.CATEGORY_VIEWS.topic]
    )


CATEGORY_VIEWS_STREAM_SQL = sql.live_view_chart("category_code")


def brand_views_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the top 10 brand charts. Late views count only toward windows that are still open."""
    return _run_and_get_latest_messages(
        spark, data_dir, out_dir, [charts.BRAND_VIEWS.topic]
    )


BRAND_VIEWS_STREAM_SQL = sql.live_view_chart("brand")


def hourly_users_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the chart of distinct users per hour of day."""
    return _run_and_get_latest_messages(
        spark, data_dir, out_dir, [charts.HOURLY_USERS.topic]
    )


HOURLY_USERS_STREAM_SQL = sql.hourly_users_chart(sql.LOG_EVENTS)


def purchase_frequency_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the chart of buyers per purchase frequency bucket. Each buyer counts only in their current bucket."""
    return _run_and_get_latest_messages(
        spark, data_dir, out_dir, [charts.PURCHASE_FREQUENCY.topic]
    )


PURCHASE_FREQUENCY_STREAM_SQL = sql.purchase_frequency_chart(sql.LOG_EVENTS)


def spend_decile_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the chart of paying customers per spend decile. Nothing is published before the first paid purchase."""
    return _run_and_get_latest_messages(
        spark, data_dir, out_dir, [charts.SPEND_DECILES.topic]
    )


SPEND_DECILE_STREAM_SQL = sql.spend_decile_chart(sql.LOG_EVENTS)


def per_key_charts_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream active users and purchase frequency as one message per bar, for per-key consumers."""
    topics = [charts.HOURLY_USERS.topic, charts.PURCHASE_FREQUENCY.topic]
    return _run_and_get_latest_messages(spark, data_dir, out_dir, topics, per_key=True)


PER_KEY_CHARTS_STREAM_SQL = sql.union(
    sql.hourly_users_per_key(sql.LOG_EVENTS),
    sql.purchase_frequency_per_key(sql.LOG_EVENTS),
)


def dashboard_app(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all five charts in one checkpointed query and return the latest messages with their serialized keys."""
    return _run_dashboard(spark, data_dir, out_dir, charts.TOPICS).select(
        *_MESSAGE, F.hex("key_bytes").alias("key_hex")
    )


DASHBOARD_APP_SQL = f"""
SELECT *, if(key = 'all', hex(key), lpad(hex(try_cast(key AS BIGINT)), 16, '0')) AS key_hex
FROM ({sql.union(CATEGORY_VIEWS_STREAM_SQL, BRAND_VIEWS_STREAM_SQL, sql.lifetime_charts(sql.LOG_EVENTS))})"""


def shard_catchup_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream both view charts, tracking stream time per shard so a lagging shard's backlog is not treated as late."""
    out_dir = out_dir or new_run_dir(spark, "shard_charts")
    # The files in a stored table are not guaranteed to be in offset order.
    messages = EventLog(table_path(data_dir, "log_messages")).uncut().stream(spark)
    publisher = ParquetPublisher(f"{out_dir}/topics")
    stream_settings = StreamSettings(f"{out_dir}/checkpoint")
    start_shard_charts(
        messages, publisher, f"{out_dir}/quarantine", stream_settings
    ).awaitTermination()
    return publisher.latest(spark).select(*_MESSAGE)


SHARD_CATCHUP_STREAM_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.timed_events_cte("(FROM decoded WHERE reason IS NULL)")}, {sql.VIEWS_CTE},
clocked AS (SELECT *, max(t) OVER (PARTITION BY dim_name, shard ORDER BY log_offset) AS clock FROM views),
{sql.OPENED_WINDOWS_CTE}
{sql.ranking_charts("live_windows")}"""


def backfill_then_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the three lifetime charts from the stored events, then stream updates from the log."""
    history_path = table_path(data_dir, "shop_events")
    return _run_and_get_latest_messages(
        spark, data_dir, out_dir, charts.LIFETIME_TOPICS, history=history_path
    )


BACKFILL_THEN_STREAM_SQL = sql.lifetime_charts(
    f"(FROM shop_events UNION ALL BY NAME FROM {sql.LOG_EVENTS})"
)


def charts_from_count_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update both top 10 charts incrementally from the window count changelog."""
    out_dir = out_dir or new_run_dir(spark, "count_charts")
    changes = stream_table(spark, data_dir, "view_count_changes")
    publisher = ParquetPublisher(f"{out_dir}/topics")
    start_count_charts(
        changes, publisher, StreamSettings(f"{out_dir}/checkpoint")
    ).awaitTermination()
    return publisher.latest(spark).select(*_MESSAGE)


CHARTS_FROM_COUNT_CHANGES_SQL = f"""
WITH {sql.LATEST_COUNTS_CTE},
charted AS (SELECT *, view_count AS views FROM latest_counts WHERE dim_name IN ('category_code', 'brand'))
{sql.ranking_charts("charted")}"""
