"""Purchase frequency and retention jobs."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.operators import frequency
from aislewatch.plans import sql_parts as sql
from aislewatch.sources.tables import shop_events


def user_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's lifetime purchase count and frequency bucket."""
    return frequency.user_purchase_counts(shop_events(spark, data_dir))


USER_PURCHASE_COUNTS_SQL = f"WITH {sql.TIMED_EVENTS_CTE}, {sql.BUYERS_CTE} SELECT user_id, purchases, bucket FROM buyers"


def purchase_frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four frequency buckets as rows, with both ``users`` and ``landings`` for reconciliation across consumers."""
    return frequency.purchase_frequency_buckets(shop_events(spark, data_dir))


PURCHASE_FREQUENCY_BUCKETS_SQL = f"""
WITH {sql.BUCKETS_CTE},
numbered AS (SELECT row_number() OVER (PARTITION BY user_id) AS k, count(*) OVER (PARTITION BY user_id) AS total
             FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL)
SELECT bucket, count(*) FILTER (k = total) AS users, count(k) AS landings
FROM buckets LEFT JOIN numbered ON bucket = {sql.frequency_bucket("k")}
GROUP BY bucket QUALIFY sum(landings) OVER () > 0"""


def purchase_frequency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the purchase frequency histogram."""
    return frequency.purchase_frequency_history(shop_events(spark, data_dir))


PURCHASE_FREQUENCY_HISTORY_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.BUCKETS_CTE},
bought AS (FROM timed WHERE event_type = 'purchase' AND user_id IS NOT NULL),
dates AS (SELECT DISTINCT event_date AS as_of_date FROM bought),
standings AS (SELECT as_of_date, user_id, {sql.frequency_bucket("count(*)")} AS bucket
              FROM dates JOIN bought ON event_date <= as_of_date GROUP BY as_of_date, user_id)
SELECT as_of_date, bucket, count(user_id) AS users
FROM (SELECT as_of_date, unnest((SELECT list(bucket) FROM buckets)) AS bucket FROM dates)
LEFT JOIN standings USING (as_of_date, bucket) GROUP BY ALL"""


def brand_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a purchase frequency histogram per brand as a measure of loyalty."""
    return frequency.brand_purchase_frequency(shop_events(spark, data_dir))


BRAND_PURCHASE_FREQUENCY_SQL = f"""
WITH {sql.BUCKETS_CTE},
loyalty AS (SELECT brand, user_id, count(*) AS n, {sql.frequency_bucket("count(*)")} AS bucket FROM shop_events
            WHERE event_type = 'purchase' AND user_id IS NOT NULL AND brand IS NOT NULL GROUP BY brand, user_id)
SELECT brand, bucket, count(user_id) AS users, coalesce(sum(n), 0)::BIGINT AS purchases
FROM (SELECT brand, unnest((SELECT list(bucket) FROM buckets)) AS bucket FROM (SELECT DISTINCT brand FROM loyalty))
LEFT JOIN loyalty USING (brand, bucket) GROUP BY ALL"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for buyer cohorts defined by week of first purchase."""
    return frequency.weekly_retention(shop_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE},
bought AS (SELECT user_id, date_trunc('week', event_date)::DATE AS monday FROM timed
           WHERE event_type = 'purchase' AND user_id IS NOT NULL),
members AS (SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
            FROM bought GROUP BY user_id)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS buyers, cohort_size,
       buyers / cohort_size AS retention
FROM bought JOIN members USING (user_id) GROUP BY cohort_week, weeks_since, cohort_size"""
