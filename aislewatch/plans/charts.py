"""Batch jobs that rebuild the dashboard charts. Each overwrites its topic directory and returns the written messages."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.operators import charts
from aislewatch.operators.decode import get_valid_events, decode, prune_decoded
from aislewatch.operators.feeds import has, is_view
from aislewatch.plans import sql_parts as sql
from aislewatch.schemas import EVENT_COLUMNS
from aislewatch.sinks.quarantine import quarantine
from aislewatch.sinks.topics import ParquetPublisher
from aislewatch.sources.event_log import EventLog
from aislewatch.sources.tables import shop_events
from aislewatch.workspace import cached, new_run_dir, run_concurrently


def _replace_topics(
    spark: SparkSession, messages: Mapping[str, DataFrame], out_dir: str | None
) -> DataFrame:
    publisher = ParquetPublisher(f"{out_dir or new_run_dir(spark, 'charts')}/topics")
    run_concurrently(
        spark,
        [
            partial(publisher.replace, topic, topic_df)
            for topic, topic_df in messages.items()
        ],
    )
    return (
        publisher.history(spark)
        .filter(F.col("topic").isin(*messages))
        .select("topic", "key", "value")
    )


def _rebuild_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None, *topics: str
) -> DataFrame:
    events = shop_events(spark, data_dir)
    return _replace_topics(
        spark,
        {topic: charts.CHART_BUILDERS[topic](events) for topic in topics},
        out_dir,
    )


def category_views_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Chart the top 10 categories by views per one-hour sliding window, keyed by window start. Includes all late views."""
    return _rebuild_topics(spark, data_dir, out_dir, charts.CATEGORY_VIEWS.topic)


CATEGORY_VIEWS_CHART_SQL = sql.view_chart("category_code")


def brand_views_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Chart the top 10 brands by views per one-hour sliding window, keyed by window start. Includes all late views."""
    return _rebuild_topics(spark, data_dir, out_dir, charts.BRAND_VIEWS.topic)


BRAND_VIEWS_CHART_SQL = sql.view_chart("brand")


def hourly_users_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a single chart of distinct users per UTC hour of day."""
    return _rebuild_topics(spark, data_dir, out_dir, charts.HOURLY_USERS.topic)


HOURLY_USERS_CHART_SQL = sql.hourly_users_chart()


def purchase_frequency_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a single chart of buyers per purchase frequency bucket."""
    return _rebuild_topics(spark, data_dir, out_dir, charts.PURCHASE_FREQUENCY.topic)


PURCHASE_FREQUENCY_CHART_SQL = sql.purchase_frequency_chart()


def spend_decile_chart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a single chart of paying customers per spend decile."""
    return _rebuild_topics(spark, data_dir, out_dir, charts.SPEND_DECILES.topic)


SPEND_DECILE_CHART_SQL = sql.spend_decile_chart()


def hourly_users_chart_per_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish active users as one message per hour of day, for consumers that assemble the chart by key."""
    messages = charts.hourly_users_chart(shop_events(spark, data_dir), per_key=True)
    return _replace_topics(spark, {charts.HOURLY_USERS.topic: messages}, out_dir)


HOURLY_USERS_CHART_PER_KEY_SQL = sql.hourly_users_per_key()


def purchase_frequency_chart_per_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one message per bucket for per-key consumers, counting purchases that moved a user into or kept them in it."""
    messages = charts.purchase_frequency_chart(
        shop_events(spark, data_dir), measure="landings", per_key=True
    )
    return _replace_topics(spark, {charts.PURCHASE_FREQUENCY.topic: messages}, out_dir)


PURCHASE_FREQUENCY_CHART_PER_KEY_SQL = sql.purchase_frequency_per_key()


def chart_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all five topics from the stored events in one run."""
    return _rebuild_topics(spark, data_dir, out_dir, *charts.TOPICS)


CHART_MESSAGES_SQL = sql.all_charts("shop_events")


def replay_log(
    spark: SparkSession, log: EventLog, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all five topics from a raw log, decoding it once and quarantining the invalid messages."""
    out_dir = out_dir or new_run_dir(spark, "replay_log")
    with cached(
        prune_decoded(
            decode(log.read(spark)), is_view() | has("user_id"), EVENT_COLUMNS
        )
    ) as decoded:
        quarantine(decoded, f"{out_dir}/quarantine")
        messages = {
            topic: build(get_valid_events(decoded))
            for topic, build in charts.CHART_BUILDERS.items()
        }
        return _replace_topics(spark, messages, out_dir)
