"""Approximate aggregation jobs that use bounded memory in exchange for a documented error margin."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.operators import estimates
from aislewatch.sinks.keyed_table import KeyedTable
from aislewatch.sources.tables import shop_events
from aislewatch.workspace import new_run_dir


def approx_brand_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert daily viewer sketches per brand, then merge them to estimate weekly and all-time distinct viewers.

    A run with the same ``out_dir`` merges its events into the stored sketches, so raw events need not be retained.
    """
    path = f"{out_dir or new_run_dir(spark, 'approx_brand_audience')}/daily_audiences"
    table = KeyedTable(
        spark,
        path,
        estimates.DAILY_AUDIENCE_SCHEMA,
        estimates.merge_daily_audiences,
        ["event_date"],
    )
    table.upsert(
        estimates.daily_brand_audiences(shop_events(spark, data_dir)),
        table.last_revision() + 1,
    )
    return estimates.brand_audience_by_period(table.read())


def approx_spend_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine spend decile boundaries, so customers can be assigned a decile without a global sort."""
    return estimates.approx_spend_cutoffs(shop_events(spark, data_dir))


def approx_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the brands with at least 1% of each day's views (heavy hitters), without counting the long tail."""
    return estimates.approx_top_brands(shop_events(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of event arrival delay."""
    return estimates.approx_arrival_delay(shop_events(spark, data_dir))
