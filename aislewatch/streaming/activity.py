"""Streaming tables built on sliding windows over each user's activity.

Each job stores event counts per key and millisecond alongside its result. A micro-batch recomputes only the time
blocks around its own events, and only for the keys it contains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch.functions.time import event_ms, received_ms
from aislewatch.operators.activity import (
    HEAVY_VIEWER_THRESHOLD,
    USER_BRAND_KEYS,
    combine_alerts,
    heavy_viewer_alerts,
    match_purchases_to_views,
    count_user_brand_events_per_ms,
    count_user_views_per_ms,
)
from aislewatch.operators.feeds import has
from aislewatch.operators.sliding import WINDOW_MS, filter_to_nearby_blocks
from aislewatch.sinks.keyed_table import KeyedTable, keep_latest_revision
from aislewatch.streaming.pruning import prune_to_affected_windows
from aislewatch.streaming.runtime import StreamSettings, start_stream
from aislewatch.workspace import cached

_CART_KEYS = (*USER_BRAND_KEYS, "cart_ms")


def _open_counts_table(
    spark: SparkSession, path: str, keys: Sequence[str], count_cols: Sequence[str]
) -> KeyedTable:
    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys, "event_ms").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )

    columns = [
        *[f"{key} string" for key in keys],
        *[f"{name} bigint" for name in ("event_ms", *count_cols)],
    ]
    return KeyedTable(spark, path, ", ".join(columns), sum_counts, sort_by=["event_ms"])


class HeavyViewerAlerts:
    """Maintains one alert per user and date on which they reached ``threshold`` views within a window.

    Additional views can only make an alert earlier or raise its peak, so alerts are merged with min and max.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = HEAVY_VIEWER_THRESHOLD,
        size_ms: int = WINDOW_MS,
    ):
        schema = (
            "user_id string, event_date date, first_alert_ms bigint, peak_views bigint"
        )
        self._alerts = KeyedTable(spark, f"{path}/alerts", schema, combine_alerts)
        self._ticks = _open_counts_table(spark, f"{path}/ticks", ["user_id"], ["views"])
        self._threshold = threshold
        self._size_ms = size_ms

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of events."""
        return start_stream(events, self._add, settings)

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()

    def _add(self, events: DataFrame, batch_id: int) -> None:
        with cached(count_user_views_per_ms(events)) as batch_counts:
            self._ticks.upsert(batch_counts, batch_id)
            stored_counts = self._ticks.read(
                batch_id - 1,
                prune_to_affected_windows(batch_counts, ["user_id"], self._size_ms),
            )
            self._alerts.upsert(
                heavy_viewer_alerts(
                    stored_counts.unionByName(batch_counts),
                    self._threshold,
                    self._size_ms,
                ),
                batch_id,
            )


class PurchaseViewMatches:
    """Matches each purchase to the buyer's views of that brand in the preceding window. Late views update the match."""

    def __init__(self, spark: SparkSession, path: str, size_ms: int = WINDOW_MS):
        schema = (
            "user_id string, brand string, purchase_ms bigint, purchases bigint, prior_views bigint, "
            "last_view_ms bigint"
        )
        self._matches = KeyedTable(
            spark,
            f"{path}/matches",
            schema,
            keep_latest_revision(*USER_BRAND_KEYS, "purchase_ms"),
        )
        self._ticks = _open_counts_table(
            spark, f"{path}/ticks", USER_BRAND_KEYS, ["views", "purchases"]
        )
        self._size_ms = size_ms

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of events."""
        return start_stream(events, self._add, settings)

    def read(self) -> DataFrame:
        """Return the current matches."""
        return self._matches.read()

    def _add(self, events: DataFrame, batch_id: int) -> None:
        with cached(count_user_brand_events_per_ms(events)) as batch_counts:
            self._matches.upsert(
                _upsert_and_rematch(self._ticks, batch_counts, batch_id, self._size_ms),
                batch_id,
            )


class AbandonedCarts:
    """Tracks cart additions whose window expired without a purchase or removal of the same brand.

    The current time is the latest arrival time across all events, so a cart expires even if its user goes inactive.
    A late purchase or removal within the window retracts the abandonment. Timestamps are negated so that the logic
    that finds views before a purchase can also find the events after a cart addition.
    """

    def __init__(self, spark: SparkSession, path: str, size_ms: int = WINDOW_MS):
        schema = "user_id string, brand string, cart_ms bigint, additions bigint, status string"
        self._carts = KeyedTable(
            spark,
            f"{path}/carts",
            schema,
            keep_latest_revision(*_CART_KEYS),
            sort_by=["cart_ms"],
        )
        self._ticks = _open_counts_table(
            spark, f"{path}/reversed_ticks", USER_BRAND_KEYS, ["views", "purchases"]
        )
        self._time = KeyedTable(spark, f"{path}/time", "now_ms bigint")
        self._size_ms = size_ms

    def start(self, events: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start the query that updates the table from a stream of events."""
        return start_stream(events, self._add, settings)

    def read(self) -> DataFrame:
        """Return the carts currently marked as abandoned."""
        return self._carts.read().filter(F.col("status") == "abandoned").drop("status")

    def _add(self, events: DataFrame, batch_id: int) -> None:
        arrival_times = events.select(received_ms().alias("now_ms")).unionByName(
            self._time.read(batch_id - 1)
        )
        self._time.replace(arrival_times.agg(F.max("now_ms").alias("now_ms")), batch_id)
        was_expired = self._is_due(batch_id - 1)
        is_expired = self._is_due(batch_id)
        with cached(_time_reversed_cart_counts(events)) as batch_counts:
            updated_carts = _upsert_and_rematch(
                self._ticks, batch_counts, batch_id, self._size_ms
            ).select(
                *USER_BRAND_KEYS,
                (-F.col("purchase_ms")).alias("cart_ms"),
                F.col("purchases").alias("additions"),
                F.when(F.col("prior_views") > 0, "settled")
                .otherwise("open")
                .alias("status"),
            )
            newly_expired = self._carts.read(
                batch_id - 1, lambda stored: stored.filter(is_expired & ~was_expired)
            )
            carts = updated_carts.unionByName(
                newly_expired.join(updated_carts, list(_CART_KEYS), "left_anti")
            )
            status = F.when(
                (F.col("status") == "open") & is_expired, "abandoned"
            ).otherwise(F.col("status"))
            self._carts.upsert(carts.withColumn("status", status), batch_id)

    def _is_due(self, batch_id: int) -> Column:
        """Return a predicate for carts whose window had expired by the end of the given batch."""
        time_row = self._time.read(batch_id).dropna().first()
        return (
            F.lit(False)
            if time_row is None
            else F.col("cart_ms") < time_row.now_ms - self._size_ms
        )


def _time_reversed_cart_counts(events: DataFrame) -> DataFrame:
    """Count cart additions as ``purchases`` and purchases or removals as ``views``, per key and negated timestamp."""
    is_cart = F.col("event_type") == "cart"
    is_purchase_or_removal = F.col("event_type").isin("purchase", "uncart")
    return (
        events.filter(has(*USER_BRAND_KEYS) & (is_cart | is_purchase_or_removal))
        .groupBy(*USER_BRAND_KEYS, (-event_ms()).alias("event_ms"))
        .agg(
            F.count_if(is_purchase_or_removal).alias("views"),
            F.count_if(is_cart).alias("purchases"),
        )
    )


def _upsert_and_rematch(
    counts_table: KeyedTable, batch_counts: DataFrame, batch_id: int, size_ms: int
) -> DataFrame:
    """Upsert a batch's event counts and recompute the matches for all purchases they can affect."""
    counts_table.upsert(batch_counts, batch_id)
    stored_counts = counts_table.read(
        batch_id - 1, prune_to_affected_windows(batch_counts, USER_BRAND_KEYS, size_ms)
    )
    matches = match_purchases_to_views(stored_counts.unionByName(batch_counts), size_ms)
    # The preceding block is read only as lookback. Exclude its purchases, since their own lookback is incomplete.
    return (
        filter_to_nearby_blocks(
            matches, "purchase_ms", batch_counts, USER_BRAND_KEYS, (0, 1), size_ms
        )
        if batch_id > 0
        else matches
    )
