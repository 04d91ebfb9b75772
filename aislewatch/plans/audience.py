"""Jobs that report user activity over time."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.operators import audience
from aislewatch.plans import sql_parts as sql
from aislewatch.sources.tables import shop_events


def hourly_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour of day and user in the active-users chart, for export as audiences."""
    return audience.hourly_user_sets(shop_events(spark, data_dir))


HOURLY_USER_SETS_SQL = f"WITH {sql.TIMED_EVENTS_CTE} SELECT DISTINCT hour_label, user_id FROM timed WHERE user_id IS NOT NULL"


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active-users chart as 24 rows, one per hour of day."""
    return audience.hourly_active_users(shop_events(spark, data_dir))


HOURLY_ACTIVE_USERS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.HOURS_CTE}
SELECT hour_label, count(DISTINCT user_id) AS active_users FROM hours LEFT JOIN timed USING (hour_label)
GROUP BY hour_label QUALIFY sum(active_users) OVER () > 0"""


def hourly_users_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users by hour of day and purchase frequency bucket."""
    return audience.hourly_users_by_frequency(shop_events(spark, data_dir))


HOURLY_USERS_BY_FREQUENCY_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.BUYERS_CTE}, {sql.BUCKETS_CTE},
cells AS (SELECT bucket, printf('%02d', unnest(range(24))) AS hour_label
          FROM (SELECT bucket FROM buckets UNION ALL SELECT 'none')),
active AS (SELECT coalesce(bucket, 'none') AS bucket, hour_label, user_id FROM timed LEFT JOIN buyers USING (user_id))
SELECT bucket, hour_label, count(DISTINCT user_id) AS active_users
FROM cells LEFT JOIN active USING (bucket, hour_label)
GROUP BY bucket, hour_label QUALIFY sum(active_users) OVER () > 0"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users, plus new users, for each date."""
    return audience.rolling_active_users(shop_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE},
days AS (SELECT DISTINCT user_id, event_date AS active_on, min(event_date) OVER (PARTITION BY user_id) AS first_on
         FROM timed WHERE user_id IS NOT NULL)
SELECT event_date, count(DISTINCT user_id) FILTER (active_on = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_on = event_date) AS new_users
FROM (SELECT DISTINCT active_on AS event_date FROM days) JOIN days ON active_on BETWEEN event_date - 27 AND event_date
GROUP BY event_date"""
