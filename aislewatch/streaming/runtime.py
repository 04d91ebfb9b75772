"""Shared runtime for starting streaming jobs.

Spark's state store holds the keyed state that a streaming aggregation can express. Everything else (a second
aggregation, a ranking, an upsert) runs per micro-batch using the batch operators. All writes are keyed by batch id,
so replaying a batch after a failure is idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch import storage
from aislewatch.workspace import (
    ADAPTIVE_SETTING,
    SHUFFLE_PARTITIONS_SETTING,
    cached,
    session_options,
    get_shuffle_partitions,
)

_STATE_STORE = "spark.sql.streaming.stateStore"

# Lifetime state outgrows the heap, so use RocksDB, with changelog checkpointing to upload only each batch's changes.
# Row count tracking for the progress report is disabled because it costs a lookup per write.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming job.

    With an ``interval`` such as ``"30 seconds"`` the job runs until stopped. Without one it processes all available
    input and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def state_path(self, name: str) -> str:
        """Return the path of the named state table under the job's checkpoint."""
        return f"{self.checkpoint}/tables/{name}"

    def pin(self, spark: SparkSession, **state_config: object) -> None:
        """Save the config that the state depends on with a new checkpoint, and raise if it differs on resume."""
        path = f"{self.checkpoint}/shape.json"
        if not storage.exists(spark, path) or not storage.list_names(
            spark, f"{self.checkpoint}/query/offsets"
        ):
            storage.write_json(spark, path, state_config)
        elif mismatches := {
            name: saved
            for name, saved in storage.read_json(spark, path).items()
            if state_config.get(name) != saved
        }:
            raise ValueError(
                f"{self.checkpoint} was started with {mismatches}. Other values take a new checkpoint."
            )


def start_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    settings: StreamSettings,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` for every micro-batch.

    Spark disables adaptive query execution for stateful streams. The handler runs ordinary batch queries that need
    it for skewed joins, so the caller's setting is restored while the handler runs.
    """
    spark = stream.sparkSession
    aqe_options = {ADAPTIVE_SETTING: spark.conf.get(ADAPTIVE_SETTING)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with session_options(batch_df.sparkSession, aqe_options):
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_options(spark, _get_unset_defaults(spark)):
        return writer.option(
            "checkpointLocation", f"{settings.checkpoint}/query"
        ).start()


def start_multiplexed_stream(
    branches: Mapping[str, DataFrame],
    handler: Callable[[Mapping[str, DataFrame], int], None],
    settings: StreamSettings,
    mode: str = "update",
) -> StreamingQuery:
    """Run named streams as one query so they advance together, passing ``handler`` each batch split by branch.

    Each batch is fully materialized exactly once, as stateful streams require, no matter how often the handler
    reads it.
    """
    branch_columns = {name: branch.columns for name, branch in branches.items()}
    tagged = [
        branch.withColumn("_branch", F.lit(name)) for name, branch in branches.items()
    ]

    def demultiplex_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            handler(
                {
                    name: batch_df.filter(F.col("_branch") == name).select(
                        branch_columns[name]
                    )
                    for name in branch_columns
                },
                batch_id,
            )

    return start_stream(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged),
        demultiplex_batch,
        settings,
        mode,
    )


def share_stream(stream: DataFrame) -> DataFrame:
    """Let several branches share a stream that is read and computed only once per batch.

    Spark reuses a shuffle exchange that branches have in common. The generator blocks filter and projection pushdown
    below the shuffle, which would make the branches' plans differ, so prune rows and columns before calling this.
    """
    return stream.hint("rebalance").select(F.inline(F.array(F.struct("*"))))


def is_new_key(batch_time_col: str) -> Column:
    """Aggregate a ``current_timestamp`` column to check whether a key first appeared in the current batch."""
    return F.min(batch_time_col) == F.max(batch_time_col)


def deduplicate_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task; an aggregation combines them map-side first.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    return (
        grouped.agg(is_new_key("_batch_time").alias("_is_new"))
        .filter("_is_new")
        .select(*keys)
    )


def _get_unset_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = {
        **_STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
