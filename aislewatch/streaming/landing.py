"""Streaming jobs that ingest the raw log into append-only event tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch import storage
from aislewatch.functions.time import event_ms, utc_date
from aislewatch.operators.decode import (
    get_valid_events,
    decode,
    prune_decoded,
    observe_decode_metrics,
)
from aislewatch.schemas import EVENT_SCHEMA, EVENT_COLUMNS, TABLE_SCHEMAS
from aislewatch.sinks.quarantine import batch_partition_path, quarantine
from aislewatch.streaming.runtime import (
    StreamSettings,
    deduplicate_keys,
    start_multiplexed_stream,
)


def start_landing(
    messages: DataFrame,
    event_table: str,
    quarantine_table: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Write each message exactly once, either as a typed event in its date partition or to quarantine.

    Batches are skewed towards one date. Rebalancing splits that date across tasks and writes one file per other date.
    """

    def write_batch(branch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        quarantine(branch_dfs["decoded"], quarantine_table, batch_id)
        partition_cols = {
            "event_date": utc_date(event_ms()),
            "batch_id": F.lit(batch_id),
        }
        writer = (
            get_valid_events(branch_dfs["decoded"])
            .withColumns(partition_cols)
            .hint("rebalance", "event_date")
            .write
        )
        writer.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(event_table, mode="overwrite")

    return start_multiplexed_stream(
        {"decoded": observe_decode_metrics(decode(messages))}, write_batch, settings
    )


def read_landed_events(spark: SparkSession, event_table: str) -> DataFrame:
    """Read the table written by ``start_landing``. Filters on ``event_date`` enable partition pruning."""
    return storage.read_parquet_or_empty(
        spark, event_table, f"{TABLE_SCHEMAS['shop_events']}, event_date date"
    )


def start_resend_removal(
    messages: DataFrame,
    event_table: str,
    quarantine_table: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Write deduplicated events. Events have no id and duplicates can be arbitrarily late, so state never expires.

    Rejected messages are unique by log position, so they can go through the same single shuffle as the events.
    """
    normalized_price = F.when(F.col("price") == 0, 0.0).otherwise(F.col("price"))
    decoded = prune_decoded(
        observe_decode_metrics(decode(messages)), F.lit(True), EVENT_COLUMNS
    ).withColumn("price", normalized_price)

    def write_batch(branch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        quarantine(branch_dfs["first"], quarantine_table, batch_id)
        events = get_valid_events(branch_dfs["first"]).select(*EVENT_COLUMNS)
        events.write.parquet(
            batch_partition_path(event_table, batch_id), mode="overwrite"
        )

    return start_multiplexed_stream(
        {"first": deduplicate_keys(decoded, decoded.columns)}, write_batch, settings
    )


def read_deduplicated_events(spark: SparkSession, event_table: str) -> DataFrame:
    """Read the table written by ``start_resend_removal``."""
    return storage.read_parquet_or_empty(spark, event_table, EVENT_SCHEMA)
