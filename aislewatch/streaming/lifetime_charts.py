"""Streaming updates for the three lifetime charts: active users, purchase frequency and spend deciles.

Per-user counters are kept in Spark's state store. A batch processes only the users whose counters it changed, so its
cost does not depend on the total number of users.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewatch.functions.tiers import (
    frequency_bucket_index,
    running_bucket_deltas,
    histogram_deltas,
)
from aislewatch.operators.charts import (
    HOURLY_USERS,
    PURCHASE_FREQUENCY,
    SPEND_DECILES,
    Chart,
    build_histogram_messages,
)
from aislewatch.operators.spend import distribute_over_deciles
from aislewatch.operators.tallies import sum_counter_increments
from aislewatch.sinks.keyed_table import KeyedTable
from aislewatch.streaming.runtime import is_new_key


def _is_frequency_topic() -> Column:
    return F.col("topic") == PURCHASE_FREQUENCY.topic


def get_counter_updates(increments: DataFrame) -> DataFrame:
    """Sum streaming increments, keeping the updates that can change a bar: purchase counts and any new counter."""
    counters = sum_counter_increments(
        increments.withColumn("_now", F.current_timestamp()),
        is_new_key("_now").alias("_is_new"),
    )
    return counters.filter(F.col("_is_new") | _is_frequency_topic()).drop("_is_new")


class LiveLifetimeCharts:
    """Converts each batch's counter updates into messages for the charts that changed.

    With ``per_key``, active users and purchase frequency are published one bar per message, and the latter counts
    how often a running purchase count fell in each bucket instead of counting users.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        topics: Sequence[str],
        per_key: bool = False,
    ):
        self._bars = KeyedTable(
            spark,
            state_path,
            "topic string, slot int, height bigint, is_revised boolean",
        )
        self._charts = [
            chart
            for chart in (HOURLY_USERS, PURCHASE_FREQUENCY, SPEND_DECILES)
            if chart.topic in topics
        ]
        self._per_key = per_key

    def revise(
        self, counters: DataFrame, purchase_increments: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Apply a batch's ``get_counter_updates`` output and purchase frequency increments; return chart messages."""
        deltas = counters.filter(~_is_frequency_topic()).select(
            "topic", F.col("tally").alias("slot"), F.lit(1).alias("delta")
        )
        if purchase_increments is not None:
            deltas = deltas.unionByName(
                self._buyer_moves(counters, purchase_increments)
            )
        bars = (
            deltas.unionByName(self._bars.read(batch_id - 1), allowMissingColumns=True)
            .groupBy("topic", "slot")
            .agg(
                F.sum(F.coalesce("delta", "height")).alias("height"),
                (F.sum("delta") != 0).alias("is_revised"),
            )
        )
        self._bars.replace(bars, batch_id)
        # The three charts store only 29 bars in total, so coalesce to one partition to avoid further shuffles.
        bars = self._bars.read(batch_id).coalesce(1)
        return reduce(
            DataFrame.unionByName,
            [self._messages(bars, chart) for chart in self._charts],
        )

    def _buyer_moves(self, counters: DataFrame, increments: DataFrame) -> DataFrame:
        """Compute frequency bucket deltas. A buyer's previous count is their counter minus the batch's increments."""
        old_count = F.sum("events") - F.sum("added")
        new_count = F.sum("events")
        deltas = (
            running_bucket_deltas(old_count, new_count)
            if self._per_key
            else histogram_deltas(
                frequency_bucket_index(old_count), frequency_bucket_index(new_count)
            )
        )
        combined = counters.unionByName(
            increments.withColumnRenamed("events", "added"), allowMissingColumns=True
        )
        buyer_deltas = (
            combined.filter(_is_frequency_topic())
            .groupBy("topic", "user_id")
            .agg(deltas.alias("moves"))
        )
        return buyer_deltas.select("topic", F.inline("moves"))

    def _messages(self, bars: DataFrame, chart: Chart) -> DataFrame:
        chart_bars = bars.filter(F.col("topic") == chart.topic)
        if chart is SPEND_DECILES:
            payer_count = chart_bars.filter("is_revised").select(
                F.col("height").alias("users")
            )
            return build_histogram_messages(distribute_over_deciles(payer_count), chart)
        if not self._per_key:
            chart_bars = chart_bars.withColumn(
                "is_revised", F.max("is_revised").over(Window.partitionBy("topic"))
            )
        return build_histogram_messages(
            chart_bars.filter("is_revised"), chart, "height", self._per_key
        )
