"""Jobs that produce, compact and apply changelogs."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.operators import changelog
from aislewatch.plans import sql_parts as sql
from aislewatch.sources.tables import read_table, shop_events
from aislewatch.streaming.buyer_totals import IncrementalBuyerTotals
from aislewatch.workspace import new_run_dir


def latest_view_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the changelog of window counts into a table with the latest count per window and dimension value."""
    table_path = f"{out_dir or new_run_dir(spark, 'latest_view_counts')}/view_counts"
    latest_counts = changelog.get_latest_view_counts(
        read_table(spark, data_dir, "view_count_changes")
    )
    latest_counts.write.parquet(table_path, mode="overwrite")
    return spark.read.schema(latest_counts.schema).parquet(table_path)


LATEST_VIEW_COUNTS_SQL = f"WITH {sql.LATEST_COUNTS_CTE} SELECT * FROM latest_counts"


def merge_buyer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, load: int = 1
) -> DataFrame:
    """Initialize buyer totals from the changelog, then merge in the purchases from the stored events.

    For an incremental load, run it on the next period's tables with the same ``out_dir`` and the next ``load`` number.
    """
    totals_store = IncrementalBuyerTotals(
        spark, f"{out_dir or new_run_dir(spark, 'merge_buyer_totals')}/totals"
    )
    totals_store.open(read_table(spark, data_dir, "buyer_changes"))
    totals_store.merge(shop_events(spark, data_dir), load)
    return totals_store.read()


MERGE_BUYER_TOTALS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.BUYERS_CTE},
opening AS (FROM buyer_changes QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY change_seq DESC) = 1)
SELECT user_id, coalesce(opening.purchases, 0) + coalesce(buyers.purchases, 0) AS purchases,
       CASE WHEN opening.total_spend IS NOT NULL OR spend IS NOT NULL
            THEN coalesce(opening.total_spend, 0) + coalesce(spend, 0)::DOUBLE END AS total_spend,
       CASE WHEN opening.purchases IS NULL THEN 'insert' WHEN buyers.purchases IS NULL THEN 'keep'
            ELSE 'update' END AS action
FROM opening FULL JOIN buyers USING (user_id)"""


def buyer_total_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one changelog record per purchase, with the buyer's running purchase count and spend."""
    return changelog.buyer_total_changelog(shop_events(spark, data_dir))


BUYER_TOTAL_CHANGELOG_SQL = f"""
SELECT user_id, count(*) OVER so_far AS purchases, {sql.utc_timestamp("received_at")}, {sql.utc_timestamp("event_time")},
       (sum({sql.PAID_AMOUNT}) OVER so_far)::DOUBLE AS total_spend
FROM shop_events WHERE event_type = 'purchase' AND user_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY received_at, event_time, price ROWS UNBOUNDED PRECEDING)"""


def frequency_bucket_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the buyer changelog into frequency bucket additions and retractions, with running bucket sizes."""
    return changelog.frequency_bucket_moves(
        read_table(spark, data_dir, "buyer_changes")
    )


FREQUENCY_BUCKET_MOVES_SQL = f"""
WITH steps AS (
    SELECT *, lag(bucket) OVER (PARTITION BY user_id ORDER BY change_seq) AS old_bucket
    FROM (SELECT DISTINCT change_seq, user_id, {sql.frequency_bucket("purchases")} AS bucket
          FROM buyer_changes WHERE purchases >= 1)),
moves AS (
    SELECT change_seq, bucket, user_id, 1 AS delta FROM steps WHERE bucket IS DISTINCT FROM old_bucket
    UNION ALL SELECT change_seq, old_bucket, user_id, -1 FROM steps WHERE bucket <> old_bucket)
SELECT *, (sum(delta) OVER (PARTITION BY bucket ORDER BY change_seq))::BIGINT AS bucket_users FROM moves"""
