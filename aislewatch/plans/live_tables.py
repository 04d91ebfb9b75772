"""Jobs that stream all available data from a source table into a live table and return the result.

Rerunning with the same ``out_dir`` resumes from the checkpoint and processes only new files. If ``interval`` is set,
the job polls for new files until it is stopped.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislewatch.plans import sql_parts as sql
from aislewatch.sources.tables import stream_table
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
from aislewatch.workspace import new_run_dir


class LiveTable(Protocol):
    """A persisted table and the streaming query that updates it."""

    def start(
        self, stream_df: DataFrame, settings: StreamSettings, /
    ) -> StreamingQuery:
        """Start or resume the query."""

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""


def _run_live_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    interval: str | None,
    open_table: Callable[[SparkSession, str], LiveTable],
    source: str = "shop_events",
) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "live_table")
    table = open_table(spark, f"{out_dir}/table")
    settings = StreamSettings(f"{out_dir}/checkpoint", interval)
    table.start(stream_table(spark, data_dir, source), settings).awaitTermination()
    return table.read()


def buyer_totals_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the log into the per-buyer purchase count, spend and frequency bucket underlying both purchase charts."""
    return _run_live_table(
        spark, data_dir, out_dir, interval, LiveBuyerTotals, source="log_messages"
    )


BUYER_TOTALS_STREAM_SQL = f"""
WITH {sql.timed_events_cte(sql.LOG_EVENTS)}, {sql.BUYERS_CTE}
SELECT user_id, purchases, spend::DOUBLE AS total_spend, bucket FROM buyers"""


def upsert_buyer_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each buyer's latest totals from a changelog with out-of-order and duplicate records."""
    return _run_live_table(
        spark, data_dir, out_dir, interval, BuyerTotalsMirror, source="buyer_changes"
    )


UPSERT_BUYER_TOTALS_SQL = f"""
SELECT user_id, change_seq, {sql.utc_timestamp("event_time")}, purchases, total_spend FROM buyer_changes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_seq DESC) = 1"""


def hopping_leaderboard_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Rank the top 10 categories and brands by views in one-hour hopping windows with a 10-minute slide."""
    return _run_live_table(spark, data_dir, out_dir, interval, HoppingLeaderboard)


HOPPING_LEADERBOARD_STREAM_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}
SELECT dim_name, window_start_ms,
       row_number() OVER (PARTITION BY dim_name, window_start_ms ORDER BY count(*) DESC, dim_value)::INT AS rank,
       dim_value, count(*) AS views
FROM (SELECT dim_name, dim_value, (floor(t / 600000)::BIGINT - unnest(range(6))) * 600000 AS window_start_ms FROM views)
GROUP BY dim_name, window_start_ms, dim_value QUALIFY rank <= 10"""


def heavy_viewer_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """For each date, flag users who inflate the view charts with 20 or more views in a one-hour sliding window."""
    return _run_live_table(spark, data_dir, out_dir, interval, HeavyViewerAlerts)


HEAVY_VIEWER_ALERTS_STREAM_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}
SELECT user_id, event_date, min(t) AS first_alert_ms, max(n) AS peak_views
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE 3600000 PRECEDING) AS n
      FROM timed WHERE event_type = 'view' AND user_id IS NOT NULL)
WHERE n >= 20 GROUP BY ALL"""


def purchase_view_match_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match each purchase to the buyer's views of the same brand in the preceding hour."""
    return _run_live_table(spark, data_dir, out_dir, interval, PurchaseViewMatches)


PURCHASE_VIEW_MATCH_STREAM_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE},
bought AS (SELECT user_id, brand, t AS purchase_ms, count(*) AS purchases FROM timed
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND brand IS NOT NULL GROUP BY ALL)
SELECT bought.*, count(t) AS prior_views, max(t) AS last_view_ms
FROM bought LEFT JOIN (FROM timed WHERE event_type = 'view') viewed
  ON viewed.user_id = bought.user_id AND viewed.brand = bought.brand AND t BETWEEN purchase_ms - 3600000 AND purchase_ms
GROUP BY ALL"""


def active_users_timeline_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count distinct active users per date and hour."""
    return _run_live_table(spark, data_dir, out_dir, interval, ActiveUserTimeline)


ACTIVE_USERS_TIMELINE_STREAM_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}
SELECT event_date, hour_label, count(DISTINCT user_id) AS active_users FROM timed WHERE user_id NOT NULL GROUP BY ALL"""


def approx_hourly_users_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Estimate active users per hour of day using fixed-size state."""
    return _run_live_table(spark, data_dir, out_dir, interval, ApproxHourlyUsers)


def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize user events on inactivity gaps longer than 30 minutes, and count views and purchases per session."""
    return _run_live_table(spark, data_dir, out_dir, interval, UserSessions)


USER_SESSIONS_STREAM_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE},
paused AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause FROM timed WHERE user_id IS NOT NULL)
SELECT user_id, min(t) AS start_ms, max(t) AS end_ms, count(*) AS events,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM paused)
GROUP BY user_id, visit"""


def abandoned_carts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Find cart additions with no purchase or removal within an hour. A late-arriving match retracts the row."""
    return _run_live_table(spark, data_dir, out_dir, interval, AbandonedCarts)


ABANDONED_CARTS_STREAM_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}
SELECT user_id, brand, t AS cart_ms, count(*) AS additions FROM timed cart
WHERE event_type = 'cart' AND user_id IS NOT NULL AND brand IS NOT NULL
  AND t + 3600000 < (SELECT max({sql.epoch_ms("received_at")}) FROM shop_events)
  AND NOT EXISTS (FROM timed later WHERE later.user_id = cart.user_id AND later.brand = cart.brand
                  AND later.event_type IN ('purchase', 'uncart') AND later.t BETWEEN cart.t AND cart.t + 3600000)
GROUP BY ALL"""
