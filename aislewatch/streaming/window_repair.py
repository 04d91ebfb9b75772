"""A persisted table of sliding-window counts, updated by incremental loads that may include late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.operators.feeds import dimension_views
from aislewatch.operators.sliding import WINDOW_MS, with_window_spans, sweep
from aislewatch.sinks.keyed_table import KeyedTable, keep_latest_revision
from aislewatch.streaming.pruning import prune_to_affected_windows
from aislewatch.workspace import estimate_partitions

_SCHEMA = "dim_value string, window_end_ms bigint, views bigint, views_in bigint, old_views bigint, load int"


class SlidingCountTable:
    """Sliding-window counts for one dimension across all loads. Loads are numbered from 0.

    Each window also stores the view count for its last millisecond. These counts cover every view, so a load can
    recompute the affected windows from the table alone, without rereading earlier events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: str = "category_code",
        size_ms: int = WINDOW_MS,
    ):
        keys = ("dim_value", "window_end_ms")
        self._table = KeyedTable(
            spark, path, _SCHEMA, keep_latest_revision(*keys), sort_by=["window_end_ms"]
        )
        self._dimension = dimension
        self._size_ms = size_ms

    def open(self, events: DataFrame) -> None:
        """Run the initial load, unless the table is already initialized."""
        if self._table.last_revision() < 0:
            self.merge(events, load=0)

    def merge(self, events: DataFrame, load: int) -> None:
        """Upsert the windows that a load creates or increments. Replaying a merged load is a no-op."""
        if self._table.has_taken(load):
            return
        new_views = dimension_views(events, [self._dimension]).select(
            "dim_value", "event_ms", "views"
        )
        old_views = (
            self._table.read(
                narrow=prune_to_affected_windows(
                    new_views, ["dim_value"], self._size_ms, "window_end_ms"
                )
            )
            .filter(F.col("views_in") > 0)
            .select(
                "dim_value",
                F.col("window_end_ms").alias("event_ms"),
                F.col("views_in").alias("views"),
            )
        )
        views = old_views.withColumn("old", F.col("views")).unionByName(
            new_views.withColumn("old", F.lit(0))
        )
        was_stored = (F.col("old") > 0) & (F.col("old_in") + F.col("old_out") > 0)
        num_partitions = estimate_partitions(events, growth=2)
        changed_windows = (
            sweep(
                with_window_spans(views, self._size_ms),
                ["dim_value"],
                ["views", "old"],
                self._size_ms,
                num_partitions,
            )
            .withColumns(
                {"old_views": F.when(was_stored, F.col("old")), "load": F.lit(load)}
            )
            .filter(F.col("views") > F.coalesce("old_views", F.lit(0)))
        )
        self._table.upsert(changed_windows, load)

    def read(self) -> DataFrame:
        """Return the view count for every window."""
        return self._named(self._table.read()).select(
            self._dimension, "window_start_ms", "views"
        )

    def last_changes(self) -> DataFrame:
        """Return the windows updated or inserted by the latest load. ``old_views`` is null for inserts."""
        load = self._table.last_revision()
        changed_windows = self._named(
            self._table.read(load, lambda df: df.filter(F.col("load") == load))
        )
        return changed_windows.select(
            self._dimension,
            "window_start_ms",
            "old_views",
            F.col("views").alias("new_views"),
        )

    def _named(self, windows: DataFrame) -> DataFrame:
        with_start = windows.withColumn(
            "window_start_ms", F.col("window_end_ms") - self._size_ms
        )
        return with_start.withColumnRenamed("dim_value", self._dimension)
