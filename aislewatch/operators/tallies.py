"""Per-user counters for the three lifetime charts: active users, purchase frequency and spend deciles.

Each chart is a histogram of users, derived from a *counter* of each user's events in an hour of day, purchases or
paid purchases, respectively. The ``tally`` column holds the counter index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.money import is_paid
from aislewatch.functions.time import event_ms, hour_of_day
from aislewatch.operators.charts import HOURLY_USERS, PURCHASE_FREQUENCY, SPEND_DECILES
from aislewatch.operators.feeds import has, is_purchase, filter_user_events

COUNTER_KEYS = ("topic", "tally", "user_id")
COUNTER_SCHEMA = "topic string, tally int, user_id string, events bigint"


def counter_index(topic: str) -> Column:
    """Return the index of the counter an event increments, or null. A user has 24 for hourly activity, else one."""
    return {
        HOURLY_USERS.topic: hour_of_day(event_ms()),
        PURCHASE_FREQUENCY.topic: F.when(is_purchase(), 0),
        SPEND_DECILES.topic: F.when(is_purchase() & is_paid(F.col("price")), 0),
    }[topic]


def to_counter_increments(
    events: DataFrame, topics: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per event and counter it increments, retaining the event's ``passthrough_cols``."""
    stack_args = [
        column for topic in topics for column in (F.lit(topic), counter_index(topic))
    ]
    counter_cols = F.stack(F.lit(len(topics)), *stack_args).alias("topic", "tally")
    increment = F.lit(1).cast("long").alias("events")
    return (
        filter_user_events(events)
        .select(counter_cols, "user_id", increment, *passthrough_cols)
        .filter(has("tally"))
    )


def sum_counter_increments(increments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum increments per counter. In streaming ``update`` mode, this emits each changed counter's lifetime value."""
    return increments.groupBy(*COUNTER_KEYS).agg(
        F.sum("events").alias("events"), *extra_aggs
    )
