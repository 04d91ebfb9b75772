"""Streaming top-k rankings of all categories or brands over hopping windows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch.functions.time import HOUR_MS, MINUTE_MS
from aislewatch.operators.feeds import dimension_views
from aislewatch.operators.ranking import TOP_K, WINDOW_KEYS, top_k_per_window
from aislewatch.sinks.keyed_table import KeyedTable, keep_latest_revision
from aislewatch.streaming.pruning import prune_to_batch_keys
from aislewatch.streaming.runtime import StreamSettings, start_multiplexed_stream

_SCHEMA = (
    "dim_name string, window_start_ms bigint, rank int, dim_value string, views bigint"
)


class HoppingLeaderboard:
    """Maintains the ``k`` most viewed values per window. Windows never close, so late views are always counted.

    Counts are kept in the state store. They only increase, so a window's new ranking can be computed from its stored
    top ``k`` and the counts that a batch changed; the long tail of values is never read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        size_ms: int = HOUR_MS,
        hop_ms: int = 10 * MINUTE_MS,
        k: int = TOP_K,
    ):
        self._table = KeyedTable(
            spark,
            path,
            _SCHEMA,
            keep_latest_revision(*WINDOW_KEYS, "rank"),
            sort_by=["window_start_ms"],
        )
        self._window = F.window(
            "event_time", f"{size_ms} milliseconds", f"{hop_ms} milliseconds"
        )
        self._k = k

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of events."""
        counts = (
            dimension_views(events)
            .withColumn("window_start_ms", F.unix_millis(self._window["start"]))
            .groupBy(*WINDOW_KEYS, "dim_value")
            .agg(F.count("*").alias("views"))
        )
        return start_multiplexed_stream({"counts": counts}, self._rerank, settings)

    def read(self) -> DataFrame:
        """Return the current ranking for every window."""
        return self._table.read()

    def _rerank(self, branch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        updated_counts = branch_dfs["counts"]
        stored_top_k = self._table.read(
            batch_id - 1,
            prune_to_batch_keys(updated_counts, WINDOW_KEYS, "window_start_ms"),
        )
        candidates = (
            stored_top_k.unionByName(top_k_per_window(updated_counts, self._k))
            .groupBy(*WINDOW_KEYS, "dim_value")
            .agg(F.max("views").alias("views"))
        )
        self._table.upsert(top_k_per_window(candidates, self._k), batch_id)
