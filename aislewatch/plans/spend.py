"""Customer spend and spend decile jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.functions.tiers import DECILE_LABELS, bucket_label
from aislewatch.functions.time import to_epoch_ms
from aislewatch.operators import spend
from aislewatch.plans import sql_parts as sql
from aislewatch.sinks.reports import overwrite_report
from aislewatch.sources.tables import shop_events
from aislewatch.workspace import new_run_dir

PERIOD_SPLIT = datetime(2024, 3, 11, tzinfo=UTC)


def user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying user's lifetime spend."""
    totals = spend.user_spend(shop_events(spark, data_dir))
    return totals.select("user_id", F.col("spend").cast("double").alias("total_spend"))


USER_SPEND_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.BUYERS_CTE} SELECT user_id, spend::DOUBLE AS total_spend FROM buyers WHERE spend IS NOT NULL"""


def user_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying user's rank and decile by lifetime spend."""
    return spend.user_spend_deciles(shop_events(spark, data_dir))


USER_SPEND_DECILES_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.SPENDERS_CTE}
SELECT user_id, spend::DOUBLE AS total_spend, position, decile, printf('P%d-%d', 10 * decile, 10 * decile + 10) AS label
FROM spenders"""


def decile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decile chart's customer counts as ten rows, one per decile."""
    return spend.decile_histogram(shop_events(spark, data_dir)).select(
        F.col("slot").alias("decile"),
        bucket_label(F.col("slot"), DECILE_LABELS).alias("label"),
        F.col("users").alias("customers"),
    )


DECILE_COUNTS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.DECILE_BARS_CTE} SELECT slot AS decile, label, n AS customers FROM bars QUALIFY sum(n) OVER () > 0"""


def decile_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend range and revenue share of each decile."""
    return spend.decile_revenue_share(shop_events(spark, data_dir))


DECILE_REVENUE_SHARE_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.SPENDERS_CTE}
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS share,
       sum(revenue) OVER (ORDER BY decile) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT range::INT AS decile, count(user_id) AS customers, coalesce(sum(spend), 0)::DOUBLE AS revenue,
             min(spend)::DOUBLE AS min_spend, max(spend)::DOUBLE AS max_spend
      FROM range(10) LEFT JOIN spenders ON spenders.decile = range GROUP BY range)
QUALIFY sum(customers) OVER () > 0"""


def decile_migration(
    spark: SparkSession, data_dir: str, split: datetime = PERIOD_SPLIT
) -> DataFrame:
    """Count customers per decile transition between the periods before and after ``split``."""
    return spend.decile_migration(shop_events(spark, data_dir), split)


DECILE_MIGRATION_SQL = f"""
WITH earlier AS (WITH {sql.timed_events_cte(f"shop_events WHERE t < {to_epoch_ms(PERIOD_SPLIT)}")}, {sql.SPENDERS_CTE} FROM spenders),
later AS (WITH {sql.timed_events_cte(f"shop_events WHERE t >= {to_epoch_ms(PERIOD_SPLIT)}")}, {sql.SPENDERS_CTE} FROM spenders)
SELECT coalesce(earlier.decile, -1) AS from_decile, coalesce(later.decile, -1) AS to_decile, count(*) AS customers
FROM earlier FULL JOIN later USING (user_id) GROUP BY ALL"""


def frequency_decile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers by frequency bucket and spend decile to separate frequent low spenders from infrequent high spenders."""
    return spend.frequency_decile_matrix(shop_events(spark, data_dir))


FREQUENCY_DECILE_MATRIX_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.SPENDERS_CTE}
SELECT buyers.bucket, coalesce(decile, -1) AS decile, count(*) AS customers,
       coalesce(sum(buyers.spend), 0)::DOUBLE AS revenue
FROM buyers LEFT JOIN spenders USING (user_id) GROUP BY ALL"""


def decile_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by views for each spend decile."""
    return spend.decile_top_brands(shop_events(spark, data_dir))


DECILE_TOP_BRANDS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.SPENDERS_CTE}
SELECT decile, row_number() OVER (PARTITION BY decile ORDER BY count(*) DESC, brand)::INT AS rank, brand,
       count(*) AS views, count(DISTINCT user_id) AS viewers
FROM timed JOIN spenders USING (user_id) WHERE event_type = 'view' AND brand IS NOT NULL
GROUP BY decile, brand QUALIFY rank <= 10"""


def sales_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales report by date, category and brand, including all subtotals. A rerun overwrites it."""
    report_path = f"{out_dir or new_run_dir(spark, 'sales_rollup')}/report"
    return overwrite_report(
        spend.sales_rollup(shop_events(spark, data_dir)),
        report_path,
        partition_by=["grain"],
    )


SALES_ROLLUP_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}
SELECT ['event_date+category_code+brand', 'event_date+category_code', 'event_date+brand', 'event_date',
        'category_code+brand', 'category_code', 'brand', 'all']
       [grouping(event_date, category_code, brand) + 1] AS grain,
       event_date, category_code, brand, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum({sql.PAID_AMOUNT})::DOUBLE AS revenue
FROM timed WHERE {sql.IS_PAID} AND user_id IS NOT NULL
GROUP BY CUBE (event_date, category_code, brand) HAVING count(*) > 0"""
