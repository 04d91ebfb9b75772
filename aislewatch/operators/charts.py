"""Build the five dashboard charts as messages with a ``topic``, a ``key`` and a JSON ``value``.

Consumers keep the latest message per topic and key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.tiers import DECILE_LABELS, FREQUENCY_LABELS, bucket_label
from aislewatch.functions.time import HOUR_LABELS
from aislewatch.operators.audience import hourly_histogram
from aislewatch.operators.frequency import (
    frequency_histogram,
    landing_histogram,
    user_purchase_counts,
)
from aislewatch.operators.ranking import TOP_K, top_k_per_window, full_ranking_window
from aislewatch.operators.sliding import WINDOW_MS, sliding_view_counts
from aislewatch.operators.slots import collect_slot_array
from aislewatch.operators.spend import decile_histogram


@dataclass(frozen=True)
class Chart:
    """A chart's topic, series title and optional fixed labels. ``type`` defaults to the topic."""

    topic: str
    title: str
    labels: tuple[str, ...] = ()
    type: str | None = None

    def header(self) -> Column:
        """Return a struct of the fields shared by all of the chart's messages."""
        fields = {
            "topic": self.topic,
            "type": self.type or self.topic,
            "title": self.title,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


# The topic names and series titles that dashboards expect.
CATEGORY_VIEWS = Chart("category_views", "Category View Per Hour")
BRAND_VIEWS = Chart("brand_views", "Brand View Per Hour")
HOURLY_USERS = Chart("hourly_users", "Hourly Active Users", HOUR_LABELS)
PURCHASE_FREQUENCY = Chart(
    "purchase_frequency", "User Purchase Frequency", FREQUENCY_LABELS
)
SPEND_DECILES = Chart("decile", "Customer Count Per Decile", DECILE_LABELS)

VIEW_CHARTS = {"category_code": CATEGORY_VIEWS, "brand": BRAND_VIEWS}
VIEW_TOPICS = tuple(chart.topic for chart in VIEW_CHARTS.values())
LIFETIME_TOPICS = (HOURLY_USERS.topic, PURCHASE_FREQUENCY.topic, SPEND_DECILES.topic)
TOPICS = (*VIEW_TOPICS, *LIFETIME_TOPICS)

WHOLE_CHART_KEY = "all"


def _build_chart_json(header: Column, labels: Column, data: Column) -> Column:
    series = F.struct(header["title"].alias("label"), data.alias("data"))
    return F.to_json(
        F.struct(
            header["type"].alias("type"),
            labels.alias("labels"),
            F.array(series).alias("datasets"),
        )
    )


def key_bytes() -> Column:
    """Serialize a message key as UTF-8 for a lifetime chart, or as eight big-endian bytes for a window start."""
    window_start = F.unhex(F.lpad(F.hex(F.col("key").try_cast("long")), 16, "0"))
    return F.when(
        F.col("topic").isin(*LIFETIME_TOPICS), F.col("key").cast("binary")
    ).otherwise(window_start)


def build_ranking_messages(
    ranked: DataFrame,
    charts: Mapping[str, Chart] = VIEW_CHARTS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build one message per dimension, window start and ``per`` group from the output of ``top_k_per_window``."""
    rankings = ranked.withColumn(
        "bars",
        F.collect_list(F.struct("dim_value", "views")).over(full_ranking_window(per)),
    )
    return build_messages_from_bars(rankings.filter(F.col("rank") == 1), charts, per)


def build_messages_from_bars(
    rankings: DataFrame,
    charts: Mapping[str, Chart] = VIEW_CHARTS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build one message per row from ``bars``, a window's ranking as an array of (``dim_value``, ``views``) structs."""
    header = F.coalesce(
        *[
            F.when(F.col("dim_name") == name, chart.header())
            for name, chart in charts.items()
        ]
    )
    return rankings.select(
        header["topic"].alias("topic"),
        F.col("window_start_ms").cast("string").alias("key"),
        *per,
        _build_chart_json(header, F.col("bars.dim_value"), F.col("bars.views")).alias(
            "value"
        ),
    )


def build_revised_ranking_messages(
    window_counts: DataFrame, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Build messages for rankings with an ``is_revised`` entry. Counts only increase, so no other ranking changed."""
    ranked = top_k_per_window(window_counts, k, per).withColumn(
        "is_revised", F.max("is_revised").over(full_ranking_window(per))
    )
    return build_ranking_messages(ranked.filter("is_revised"), per=per)


def build_histogram_json(chart: Chart, data: Column) -> Column:
    """Serialize a chart with fixed labels to JSON, given an array of its bar values."""
    return _build_chart_json(chart.header(), F.lit(list(chart.labels)), data)


def build_histogram_messages(
    histogram: DataFrame, chart: Chart, measure: str = "users", per_key: bool = False
) -> DataFrame:
    """Build the message for a histogram with one row per ``slot``, or none if it is empty. Missing slots are 0.

    With ``per_key``, each slot gets its own message, keyed by its label, in which all other slots are 0.
    """
    key = (
        bucket_label(F.col("slot"), chart.labels) if per_key else F.lit(WHOLE_CHART_KEY)
    )
    data = F.transform(
        collect_slot_array(F.col(measure), len(chart.labels)),
        lambda value: F.coalesce(value, F.lit(0)),
    )
    messages = histogram.groupBy(key.alias("key")).agg(
        build_histogram_json(chart, data).alias("value")
    )
    return messages.select(F.lit(chart.topic).alias("topic"), "key", "value")


def view_chart(
    events: DataFrame,
    dimension: str,
    chart: Chart | None = None,
    size_ms: int = WINDOW_MS,
    k: int = TOP_K,
) -> DataFrame:
    """Build the chart of the most viewed categories or brands for every sliding-window start, including late views.

    Pass a ``chart`` to override the dimension's default topic, type or title.
    """
    ranked = top_k_per_window(sliding_view_counts(events, [dimension], size_ms), k)
    return build_ranking_messages(ranked, {dimension: chart or VIEW_CHARTS[dimension]})


def hourly_users_chart(events: DataFrame, per_key: bool = False) -> DataFrame:
    """Build the chart of distinct users per UTC hour of day, over all dates and event types."""
    return build_histogram_messages(
        hourly_histogram(events), HOURLY_USERS, per_key=per_key
    )


def purchase_frequency_chart(
    events: DataFrame, measure: str = "users", per_key: bool = False
) -> DataFrame:
    """Build the chart of purchase-count buckets.

    The ``users`` measure counts the users in each bucket; ``landings`` counts the running purchase counts in it.
    """
    histogram_builders = {"users": frequency_histogram, "landings": landing_histogram}
    if measure not in histogram_builders:
        raise ValueError(
            f"measure must be one of {tuple(histogram_builders)}, not {measure!r}"
        )
    return build_histogram_messages(
        histogram_builders[measure](user_purchase_counts(events)),
        PURCHASE_FREQUENCY,
        measure,
        per_key,
    )


def spend_decile_chart(events: DataFrame) -> DataFrame:
    """Build the chart of paying customers per spend decile."""
    return build_histogram_messages(decile_histogram(events), SPEND_DECILES)


CHART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    CATEGORY_VIEWS.topic: partial(view_chart, dimension="category_code"),
    BRAND_VIEWS.topic: partial(view_chart, dimension="brand"),
    HOURLY_USERS.topic: hourly_users_chart,
    PURCHASE_FREQUENCY.topic: purchase_frequency_chart,
    SPEND_DECILES.topic: spend_decile_chart,
}
