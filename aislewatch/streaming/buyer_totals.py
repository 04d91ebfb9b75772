"""Materialized tables of each buyer's lifetime purchases and spend."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch.functions.tiers import frequency_bucket
from aislewatch.operators.changelog import latest_per_key
from aislewatch.operators.decode import (
    get_valid_events,
    decode,
    prune_decoded,
    observe_decode_metrics,
    get_rejected_messages,
)
from aislewatch.operators.feeds import is_purchase
from aislewatch.operators.spend import buyer_totals
from aislewatch.sinks.keyed_table import KeyedTable, keep_latest_revision
from aislewatch.sinks.quarantine import quarantine
from aislewatch.streaming.runtime import (
    StreamSettings,
    share_stream,
    start_multiplexed_stream,
    start_stream,
)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["user_id"])


class LiveBuyerTotals:
    """Aggregates buyer totals from the raw log in the state store. Each batch upserts only the buyers it contains."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id string, purchases bigint, total_spend double"
        self._table = KeyedTable(
            spark, f"{path}/totals", schema, keep_latest_revision("user_id")
        )
        self._quarantine = f"{path}/quarantine"

    def start(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of log messages."""
        decoded = share_stream(
            prune_decoded(
                observe_decode_metrics(decode(messages)),
                is_purchase(),
                ["event_type", "user_id", "price"],
            )
        )
        branches = {
            "totals": buyer_totals(get_valid_events(decoded)),
            "rejects": get_rejected_messages(decoded),
        }
        return start_multiplexed_stream(branches, self._store, settings)

    def read(self) -> DataFrame:
        """Return each buyer's purchase count, frequency bucket and spend. Spend is null until they have paid."""
        return self._table.read().withColumn(
            "bucket", frequency_bucket(F.col("purchases"))
        )

    def _store(self, branch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        quarantine(branch_dfs["rejects"], self._quarantine, batch_id)
        self._table.upsert(
            branch_dfs["totals"].withColumn(
                "total_spend", F.col("spend").cast("double")
            ),
            batch_id,
        )


class BuyerTotalsMirror:
    """Replicates an upstream table of buyer totals from its changelog.

    Rows are merged by ``change_seq``, not arrival order, so a stale or duplicate change never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id string, change_seq bigint, event_time timestamp, purchases bigint, total_spend double"
        self._table = KeyedTable(spark, path, schema, _get_latest_changes)

    def start(self, changes: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of changes."""
        return start_stream(changes, self._add, settings)

    def read(self) -> DataFrame:
        """Return the latest change for each buyer."""
        return self._table.read()

    def _add(self, changes: DataFrame, batch_id: int) -> None:
        self._table.upsert(_get_latest_changes(changes), batch_id)


class IncrementalBuyerTotals:
    """Maintains buyer totals from an initial snapshot and incremental loads of events, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "user_id string, purchases bigint, total_spend double, first_load int, last_load int"
        self._table = KeyedTable(spark, path, schema, keep_latest_revision("user_id"))

    def open(self, buyer_changes: DataFrame) -> None:
        """Initialize the table with each buyer's latest change, unless it is already initialized."""
        if self._table.last_revision() < 0:
            load_cols = {"first_load": F.lit(0), "last_load": F.lit(0)}
            self._table.upsert(
                _get_latest_changes(buyer_changes).withColumns(load_cols), 0
            )

    def merge(self, events: DataFrame, load: int) -> None:
        """Add a load's purchases, upserting only the buyers it contains. Merging the same load again is a no-op."""
        if self._table.has_taken(load):
            return
        new_spend = F.col("new.spend").cast("double")
        merged = (
            buyer_totals(events)
            .alias("new")
            .join(self._table.read().alias("old"), "user_id", "left")
            .select(
                "user_id",
                (F.col("new.purchases") + F.coalesce("old.purchases", F.lit(0))).alias(
                    "purchases"
                ),
                F.coalesce(
                    F.col("old.total_spend") + new_spend, "old.total_spend", new_spend
                ).alias("total_spend"),
                F.coalesce("old.first_load", F.lit(load)).alias("first_load"),
                F.lit(load).alias("last_load"),
            )
        )
        self._table.upsert(merged, load)

    def read(self) -> DataFrame:
        """Return all totals with the latest load's ``action`` for each row: ``insert``, ``update`` or ``keep``."""
        latest_load = self._table.last_revision()
        action = F.when(F.col("first_load") == latest_load, "insert").when(
            F.col("last_load") == latest_load, "update"
        )
        totals = self._table.read(latest_load)
        return totals.select(
            "user_id",
            "purchases",
            "total_spend",
            action.otherwise("keep").alias("action"),
        )
