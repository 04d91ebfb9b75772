"""The live dashboard: one streaming query from the raw log to any of the five chart topics."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewatch import storage
from aislewatch.operators import charts
from aislewatch.operators.charts import (
    LIFETIME_TOPICS,
    TOPICS,
    VIEW_CHARTS,
    VIEW_TOPICS,
)
from aislewatch.operators.decode import (
    get_valid_events,
    decode,
    prune_decoded,
    observe_decode_metrics,
)
from aislewatch.operators.feeds import has, is_view
from aislewatch.operators.ranking import TOP_K
from aislewatch.operators.sliding import WINDOW_MS
from aislewatch.operators.tallies import (
    COUNTER_SCHEMA,
    sum_counter_increments,
    to_counter_increments,
    counter_index,
)
from aislewatch.schemas import EVENT_SCHEMA
from aislewatch.sinks.quarantine import quarantine
from aislewatch.sinks.topics import Publisher
from aislewatch.sources.event_log import EventLog
from aislewatch.streaming.lifetime_charts import LiveLifetimeCharts, get_counter_updates
from aislewatch.streaming.runtime import (
    StreamSettings,
    share_stream,
    start_multiplexed_stream,
)
from aislewatch.streaming.view_charts import LiveViewCharts
from aislewatch.workspace import run_concurrently

_FREQUENCY_TOPIC = charts.PURCHASE_FREQUENCY.topic

# Event columns required by each topic.
_COLUMNS_BY_TOPIC = {
    **{
        chart.topic: ("event_type", name, "event_time", "received_at")
        for name, chart in VIEW_CHARTS.items()
    },
    charts.HOURLY_USERS.topic: ("user_id", "event_time"),
    _FREQUENCY_TOPIC: ("user_id", "event_type"),
    charts.SPEND_DECILES.topic: ("user_id", "event_type", "price"),
}


@dataclass(frozen=True)
class DashboardSettings:
    """Source, sink and checkpoint settings for the dashboard.

    ``history`` is a Parquet table of historical events used to bootstrap the three lifetime charts. ``per_key`` is for
    consumers that expect active users and purchase frequency as one message per bar. The state depends on these two
    and on ``topics``, ``window_ms`` and ``top_k``, so resuming a checkpoint with different values raises an error.
    """

    log: EventLog
    output: Publisher
    quarantine: str
    stream: StreamSettings
    topics: Sequence[str] = TOPICS
    history: str | None = None
    on_error: str = "quarantine"
    window_ms: int = WINDOW_MS
    top_k: int = TOP_K
    per_key: bool = False

    def __post_init__(self):
        if not self.topics or not set(self.topics) <= set(TOPICS):
            raise ValueError(f"topics must be among {TOPICS}, not {self.topics!r}")

    @property
    def dimensions(self) -> list[str]:
        """The dimensions whose view charts are among the selected topics."""
        return [
            name for name, chart in VIEW_CHARTS.items() if chart.topic in self.topics
        ]

    @property
    def lifetime_topics(self) -> list[str]:
        """The selected topics that belong to lifetime charts."""
        return [topic for topic in LIFETIME_TOPICS if topic in self.topics]


def start_dashboard(spark: SparkSession, settings: DashboardSettings) -> StreamingQuery:
    """Start the query, or resume it from the checkpoint. A chart is published whenever a batch changes it."""
    dimensions = settings.dimensions
    lifetime_topics = settings.lifetime_topics
    state_path = settings.stream.state_path
    state_config = {
        name: getattr(settings, name)
        for name in ("window_ms", "top_k", "per_key", "history")
    }
    settings.stream.pin(spark, topics=sorted(set(settings.topics)), **state_config)
    view_charts = LiveViewCharts(
        spark, state_path("views"), dimensions, settings.window_ms, settings.top_k
    )
    lifetime_charts = LiveLifetimeCharts(
        spark, state_path("bars"), lifetime_topics, settings.per_key
    )

    def publish_batch(branch_dfs: Mapping[str, DataFrame], batch_id: int) -> None:
        tasks = [
            lambda: quarantine(branch_dfs["decoded"], settings.quarantine, batch_id)
        ]
        if dimensions:
            tasks.append(
                lambda: view_charts.revise(
                    get_valid_events(branch_dfs["decoded"]), batch_id
                )
            )
        if lifetime_topics:
            purchase_increments = (
                _build_counter_increments(branch_dfs, [_FREQUENCY_TOPIC])
                if _FREQUENCY_TOPIC in lifetime_topics
                else None
            )
            tasks.append(
                lambda: lifetime_charts.revise(
                    branch_dfs["tallies"], purchase_increments, batch_id
                )
            )
        _, *messages = run_concurrently(spark, tasks)
        settings.output.publish(reduce(DataFrame.unionByName, messages), batch_id)

    return start_multiplexed_stream(
        _build_branches(spark, settings), publish_batch, settings.stream
    )


def _build_branches(
    spark: SparkSession, settings: DashboardSettings
) -> dict[str, DataFrame]:
    """Build the branches the batch handler needs: decoded events and rejects, initial counters and counter updates.

    The view charts depend on arrival order, so when they are enabled a micro-batch reads the whole backlog.
    """
    log = settings.log.uncut() if settings.dimensions else settings.log
    decoded = _prune_for_topics(
        observe_decode_metrics(decode(log.stream(spark), settings.on_error)),
        settings.topics,
    )
    if not settings.lifetime_topics:
        return {"decoded": decoded}
    inputs = {"decoded": share_stream(decoded)}
    if settings.history:
        inputs["opening"] = _bootstrap_counters(spark, settings)
    handler_input = _prune_for_topics(
        inputs["decoded"],
        [name for name in (*VIEW_TOPICS, _FREQUENCY_TOPIC) if name in settings.topics],
    )
    return {
        **inputs,
        "decoded": handler_input,
        "tallies": get_counter_updates(
            _build_counter_increments(inputs, settings.lifetime_topics)
        ),
    }


def _prune_for_topics(decoded: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Keep all rejected messages, but only the events and columns that the given topics require."""
    predicates = [
        is_view() & has(name)
        for name, chart in VIEW_CHARTS.items()
        if chart.topic in topics
    ]
    predicates += [
        has("user_id") & counter_index(topic).isNotNull()
        for topic in LIFETIME_TOPICS
        if topic in topics
    ]
    columns = {name for topic in topics for name in _COLUMNS_BY_TOPIC[topic]}
    return prune_decoded(
        decoded, reduce(operator.or_, predicates, F.lit(False)), columns
    )


def _build_counter_increments(
    inputs: Mapping[str, DataFrame], topics: Sequence[str]
) -> DataFrame:
    increments = to_counter_increments(get_valid_events(inputs["decoded"]), topics)
    return (
        increments.unionByName(inputs["opening"]) if "opening" in inputs else increments
    )


def _bootstrap_counters(spark: SparkSession, settings: DashboardSettings) -> DataFrame:
    """Aggregate historical events into initial counters, once, and return them as a stream.

    The first micro-batch reads them all and the checkpoint records that, so a restart does not double-count them.
    """
    counters_path = settings.stream.state_path("opening_tallies")
    if not storage.exists(spark, f"{counters_path}/_complete"):
        history = storage.read_parquet(spark, settings.history, EVENT_SCHEMA)
        sum_counter_increments(
            to_counter_increments(history, settings.lifetime_topics)
        ).write.parquet(counters_path, mode="overwrite")
        storage.touch(spark, f"{counters_path}/_complete")
    return spark.readStream.schema(COUNTER_SCHEMA).parquet(counters_path)
