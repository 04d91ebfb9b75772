"""Event filters for each chart. Strings are compared exactly, and an empty string is not treated as null."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.money import is_paid
from aislewatch.functions.time import event_ms, hour_label, hour_of_day

DIMENSIONS = ("category_code", "brand")
DIMENSION_KEYS = ("dim_name", "dim_value")


def is_view() -> Column:
    """Return a predicate matching product views."""
    return F.col("event_type") == "view"


def is_purchase() -> Column:
    """Return a predicate matching purchases, regardless of price."""
    return F.col("event_type") == "purchase"


def has(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(
        operator.and_, [F.col(name).isNotNull() for name in columns], F.lit(True)
    )


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return events of any type with a non-null ``user_id``."""
    return events.filter(has("user_id"))


def filter_views(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return views whose required columns are non-null, adding the event time as ``event_ms``."""
    return events.filter(is_view() & has(*required_columns)).withColumn(
        "event_ms", event_ms()
    )


def filter_purchases(events: DataFrame) -> DataFrame:
    """Return purchases with a non-null ``user_id``, including free and refunded ones."""
    return events.filter(is_purchase() & has("user_id"))


def filter_paid_purchases(events: DataFrame) -> DataFrame:
    """Return purchases with a non-null ``user_id`` and a positive price."""
    return filter_purchases(events).filter(is_paid(F.col("price")))


def unpivot_dimensions(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot dimensions into ``dim_name`` and ``dim_value``, with one row per event and non-null dimension.

    This lets a job process both dimensions with one scan and one set of shuffles.
    """
    if not dimensions or not set(dimensions) <= set(DIMENSIONS):
        raise ValueError(f"dimensions must be among {DIMENSIONS}, not {dimensions!r}")
    stack_args = [
        column
        for name in dict.fromkeys(dimensions)
        for column in (F.lit(name), F.col(name))
    ]
    return (
        events.filter(reduce(operator.or_, map(has, dimensions)))
        .select(
            "*",
            F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(*DIMENSION_KEYS),
        )
        .filter(has("dim_value"))
    )


def dimension_views(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return views unpivoted by dimension, each with a ``views`` weight of 1."""
    return unpivot_dimensions(filter_views(events), dimensions).withColumn(
        "views", F.lit(1).cast("long")
    )


def route(events: DataFrame) -> DataFrame:
    """Return one row per event and matching chart feed, with that chart's grouping key. Requires no shuffle."""
    buyer_id = F.when(is_purchase(), F.col("user_id"))
    feed_keys = {
        "category_views": F.when(is_view(), F.col("category_code")),
        "brand_views": F.when(is_view(), F.col("brand")),
        "hourly_users": F.when(has("user_id"), hour_label(hour_of_day(event_ms()))),
        "purchase_frequency": buyer_id,
        "decile": F.when(is_paid(F.col("price")), buyer_id),
    }
    stack_args = [
        column for feed, key in feed_keys.items() for column in (F.lit(feed), key)
    ]
    routes = F.stack(F.lit(len(feed_keys)), *stack_args).alias("feed", "feed_key")
    return events.select(routes, "event_time", "user_id", "price").filter(
        has("feed_key")
    )
