"""Jobs that compare brands and categories."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.operators import browsing, popularity
from aislewatch.plans import sql_parts as sql
from aislewatch.sources.tables import shop_events


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed brands per category and day, with their share of the category's views."""
    return popularity.top_brands_per_category(shop_events(spark, data_dir))


TOP_BRANDS_PER_CATEGORY_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE},
shares AS (SELECT event_date, category_code, brand, count(*) AS views,
                  count(*) / sum(count(*)) OVER (PARTITION BY event_date, category_code) AS share
           FROM timed WHERE event_type = 'view' AND category_code IS NOT NULL
           GROUP BY event_date, category_code, brand)
SELECT event_date, category_code,
       row_number() OVER (PARTITION BY event_date, category_code ORDER BY views DESC, brand)::INT AS rank,
       brand, views, share
FROM shares WHERE brand IS NOT NULL QUALIFY rank <= 10"""


def trending_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten brands with the largest hour-over-hour increase in views for each clock hour."""
    return popularity.trending_brands(shop_events(spark, data_dir))


TRENDING_BRANDS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE},
hourly AS (SELECT brand, floor(t / 3600000)::BIGINT * 3600000 AS hour_start_ms, count(*) AS views
           FROM timed WHERE event_type = 'view' AND brand IS NOT NULL GROUP BY ALL),
compared AS (SELECT this.*, coalesce(prior.views, 0) AS previous_views
             FROM hourly this LEFT JOIN hourly prior
               ON prior.brand = this.brand AND prior.hour_start_ms = this.hour_start_ms - 3600000)
SELECT hour_start_ms,
       row_number() OVER (PARTITION BY hour_start_ms ORDER BY views - previous_views DESC, brand)::INT AS rank,
       brand, views, previous_views
FROM compared WHERE views > previous_views QUALIFY rank <= 10"""


def view_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the viewer-to-buyer conversion rate for each category and brand."""
    return popularity.view_purchase_conversion(shop_events(spark, data_dir))


VIEW_PURCHASE_CONVERSION_SQL = """
WITH acts AS (
    FROM (SELECT 'category_code' AS dim_name, category_code AS dim_value, * FROM shop_events
          UNION ALL SELECT 'brand', brand, * FROM shop_events)
    WHERE dim_value IS NOT NULL AND user_id IS NOT NULL AND event_type IN ('view', 'purchase')),
marked AS (
    SELECT *, count(*) FILTER (event_type = 'view')
                  OVER (PARTITION BY dim_name, dim_value, user_id ORDER BY event_time) AS views_so_far
    FROM acts)
SELECT dim_name, dim_value, count(DISTINCT user_id) FILTER (event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       count(DISTINCT user_id) FILTER (event_type = 'purchase' AND views_so_far > 0) AS converted,
       converted / nullif(viewers, 0) AS conversion_rate
FROM marked GROUP BY dim_name, dim_value"""


def brand_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's PageRank in the graph of brand-to-brand browsing transitions."""
    return browsing.brand_browse_rank(shop_events(spark, data_dir))


def brand_browse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of brands linked by frequent browsing transitions."""
    return browsing.brand_browse_groups(shop_events(spark, data_dir))


BRAND_BROWSE_GROUPS_SQL = """
WITH RECURSIVE viewed AS (FROM shop_events WHERE event_type = 'view' AND user_id IS NOT NULL AND brand IS NOT NULL),
moves AS (
    SELECT lag(brand) OVER own AS a, brand AS b FROM viewed
    WINDOW own AS (PARTITION BY user_id ORDER BY event_time, brand)
    QUALIFY a <> b AND epoch_us(event_time) - lag(epoch_us(event_time)) OVER own <= 3600000000),
links AS (
    FROM (SELECT a, b, count(*) AS n FROM (SELECT a, b FROM moves UNION ALL SELECT b, a FROM moves) GROUP BY ALL)
    QUALIFY n >= 2 AND 20 * n >= sum(n) OVER (PARTITION BY a) AND 20 * n >= sum(n) OVER (PARTITION BY b)),
reach(brand, other) AS (
    SELECT DISTINCT brand, brand FROM viewed UNION SELECT brand, b FROM reach JOIN links ON a = other)
SELECT brand, min(other) AS group_brand, count(*) AS group_size FROM reach GROUP BY brand"""
