"""Streaming tables of active user counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch.functions.time import (
    HOUR_MS,
    event_ms,
    hour_label,
    hour_of_day,
    period_start,
    utc_date,
)
from aislewatch.operators.audience import HOURS_PER_DAY
from aislewatch.operators.estimates import approx_hourly_histogram
from aislewatch.operators.feeds import filter_user_events
from aislewatch.operators.slots import fill_missing_slots
from aislewatch.sinks.keyed_table import KeyedTable, keep_latest_revision
from aislewatch.streaming.pruning import prune_to_batch_keys
from aislewatch.streaming.runtime import (
    StreamSettings,
    deduplicate_keys,
    start_multiplexed_stream,
)


class ActiveUserTimeline:
    """Maintains the exact distinct user count for every clock hour. The state is one small row per user and hour."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "hour_start_ms bigint, active_users bigint"
        self._table = KeyedTable(
            spark,
            path,
            schema,
            keep_latest_revision("hour_start_ms"),
            sort_by=["hour_start_ms"],
        )

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of events."""
        user_events = filter_user_events(events).withColumn(
            "hour_start_ms", period_start(event_ms(), HOUR_MS)
        )
        return start_multiplexed_stream(
            {"new": deduplicate_keys(user_events, ["hour_start_ms", "user_id"])},
            self._add,
            settings,
        )

    def read(self) -> DataFrame:
        """Return ``active_users`` per UTC date and hour."""
        hour_start = F.col("hour_start_ms")
        return self._table.read().select(
            utc_date(hour_start).alias("event_date"),
            hour_label(hour_of_day(hour_start)).alias("hour_label"),
            "active_users",
        )

    def _add(self, branch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        increments = branch_dfs["new"].select(
            "hour_start_ms", F.lit(1).alias("active_users")
        )
        stored_counts = self._table.read(
            batch_id - 1,
            prune_to_batch_keys(increments, ["hour_start_ms"], "hour_start_ms"),
        )
        updated_counts = (
            stored_counts.unionByName(increments)
            .groupBy("hour_start_ms")
            .agg(F.sum("active_users").alias("active_users"))
        )
        self._table.upsert(updated_counts, batch_id)


class ApproxHourlyUsers:
    """Estimates distinct users per hour of day. The state is 24 sketches, regardless of the number of users."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, "hour_label string, approx_users bigint")

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of events."""
        return start_multiplexed_stream(
            {"hours": approx_hourly_histogram(events)},
            self._store,
            settings,
            mode="complete",
        )

    def read(self) -> DataFrame:
        """Return ``approx_users`` for each of the 24 hours, or no rows if no user has been seen yet."""
        return self._table.read()

    def _store(self, branch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        hourly_counts = fill_missing_slots(
            branch_dfs["hours"], HOURS_PER_DAY, ["approx_users"]
        )
        self._table.replace(
            hourly_counts.withColumn("hour_label", hour_label(F.col("slot"))), batch_id
        )
