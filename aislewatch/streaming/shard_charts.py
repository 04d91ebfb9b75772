"""Streaming top-ten rankings with per-shard stream time, for catching up on shards with uneven lag.

Lateness is evaluated only against earlier views in the same shard, so shards can be consumed at different rates and
a backlog can be split into batches at any offset. The trade-off is that windows are never finalized, since an idle
or new shard may still update them. Views are therefore retained, and each batch reads only the hours it affects.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch.operators.decode import (
    get_valid_events,
    decode,
    prune_decoded,
    observe_decode_metrics,
)
from aislewatch.operators.feeds import (
    DIMENSION_KEYS,
    DIMENSIONS,
    dimension_views,
    is_view,
)
from aislewatch.operators.lateness import lag_ms, with_stream_time
from aislewatch.operators.ranking import TOP_K
from aislewatch.operators.sliding import WINDOW_MS, span_length
from aislewatch.sinks.keyed_table import KeyedTable
from aislewatch.sinks.quarantine import quarantine
from aislewatch.sinks.topics import Publisher
from aislewatch.streaming.pruning import time_range_predicate
from aislewatch.streaming.runtime import StreamSettings, start_multiplexed_stream
from aislewatch.streaming.view_charts import CLOCKED_SCHEMA, revised_charts
from aislewatch.workspace import cached, estimate_partitions

logger = logging.getLogger(__name__)

_SHARD_KEYS = ("dim_name", "shard")
_MIN_OFFSET = -(2**63)


def _sum_views(views: DataFrame) -> DataFrame:
    return views.groupBy(*DIMENSION_KEYS, "event_ms", "clock_ms").agg(
        F.sum("views").alias("views")
    )


def start_shard_charts(
    messages: DataFrame,
    publisher: Publisher,
    quarantine_table: str,
    settings: StreamSettings,
    size_ms: int = WINDOW_MS,
    k: int = TOP_K,
) -> StreamingQuery:
    """Publish both view rankings from a stream of log messages. Batches must be in offset order within each shard."""
    spark = messages.sparkSession
    span_ms = span_length(size_ms)
    settings.pin(spark, window_ms=size_ms, top_k=k)
    views_table = KeyedTable(
        spark,
        settings.state_path("views"),
        CLOCKED_SCHEMA,
        _sum_views,
        sort_by=["event_ms"],
    )
    shard_state_schema = (
        "dim_name string, shard bigint, log_offset bigint, event_ms bigint"
    )
    shard_state_table = KeyedTable(
        spark, settings.state_path("clocks"), shard_state_schema
    )

    def process_batch(batch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        quarantine(batch_dfs["decoded"], quarantine_table, batch_id)
        views = dimension_views(get_valid_events(batch_dfs["decoded"]))
        shard_state = shard_state_table.read(batch_id - 1)
        _warn_on_offset_regression(views, shard_state, batch_id)
        by_shard = (
            views.select(shard_state.columns)
            .unionByName(shard_state)
            .groupBy(*_SHARD_KEYS)
        )
        shard_state_table.replace(
            by_shard.agg(
                *[F.max(name).alias(name) for name in ("log_offset", "event_ms")]
            ),
            batch_id,
        )
        num_partitions = estimate_partitions(views, growth=2)
        with cached(
            _apply_shard_stream_time(views, shard_state, size_ms, num_partitions)
        ) as new_views:
            views_table.upsert(new_views, batch_id)
            old_views = views_table.read(
                batch_id - 1,
                lambda df: df.filter(
                    time_range_predicate(new_views, "event_ms", span_ms)
                ),
            )
            publisher.publish(
                revised_charts(old_views, new_views, size_ms, k, num_partitions),
                batch_id,
            )

    columns = ["shard", "log_offset", "event_type", "event_time", *DIMENSIONS]
    return start_multiplexed_stream(
        {
            "decoded": prune_decoded(
                observe_decode_metrics(decode(messages)), is_view(), columns
            )
        },
        process_batch,
        settings,
    )


def _apply_shard_stream_time(
    views: DataFrame, shard_state: DataFrame, size_ms: int, num_partitions: int
) -> DataFrame:
    """Add per-shard stream time, drop views that are too late for any window, and aggregate the rest.

    Each shard's previous stream time is injected as a seed row that sorts first and has a null view count.
    """
    seed_rows = shard_state.withColumn("log_offset", F.lit(_MIN_OFFSET))
    seeded_views = views.unionByName(seed_rows, allowMissingColumns=True)
    timed_views = with_stream_time(
        seeded_views,
        [*_SHARD_KEYS, "dim_value"],
        _SHARD_KEYS,
        "log_offset",
        width=num_partitions,
    )
    return _sum_views(
        timed_views.filter(F.col("views").isNotNull() & (lag_ms() <= size_ms))
    )


def _warn_on_offset_regression(
    views: DataFrame, shard_state: DataFrame, batch_id: int
) -> None:
    first_offsets = views.groupBy(*_SHARD_KEYS).agg(
        F.min("log_offset").alias("first_offset")
    )
    if (
        not first_offsets.join(shard_state, list(_SHARD_KEYS))
        .filter(F.col("first_offset") < F.col("log_offset"))
        .isEmpty()
    ):
        logger.warning(
            "Batch %d goes back within a shard; such views count as that shard's newest",
            batch_id,
        )
