"""Model expected hourly views as a dimension value's level times the global weekly seasonality.

Seasonality is pooled because a single category has too few views to estimate it. Hours are numbered from the epoch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import HOUR_MS, to_epoch_ms, period_number, received_ms
from aislewatch.operators.feeds import DIMENSION_KEYS, dimension_views
from aislewatch.workspace import materialize

HOURS_PER_WEEK = 7 * 24

# Weight of each week of history in a forecast, relative to the following week.
WEEKLY_DECAY = 0.9

# Weights are quantized to multiples of this, so that their sums are exact and independent of row order.
_WEIGHT_UNIT = 2.0**-20

# Pseudo-count of average traffic added to each weekday and hour of day, so that sparse data gives a flat profile.
_SMOOTHING_VIEWS = 20


@dataclass(frozen=True)
class SeasonalProfile:
    """Seasonal factors for the 168 hours of the week, and the ``hours`` that they were fitted on.

    ``exposure`` is the weighted sum of the factors over those hours. A dimension value's level is its weighted views
    in those hours divided by ``exposure``.
    """

    factors: np.ndarray
    hours: range
    exposure: float

    def factor(self) -> Column:
        """Return the seasonal factor for a row's ``hour``."""
        return F.lit(self.factors)[_hour_of_week()]


def count_hourly_views(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate ``views`` and ``first_received_ms`` per dimension value and ``hour``, materialized for reuse."""
    hour = period_number(F.col("event_ms"), HOUR_MS).alias("hour")
    by_hour = dimension_views(events, dimensions).groupBy(*DIMENSION_KEYS, hour)
    return materialize(
        by_hour.agg(
            F.sum("views").alias("views"),
            F.min(received_ms()).alias("first_received_ms"),
        )
    )


def in_hour_range(hours: range) -> Column:
    """Return whether a row's ``hour`` is in the range."""
    return F.col("hour").between(hours.start, hours.stop - 1)


def explode_hours(hours: range) -> Column:
    """Generate one row for each hour in the range."""
    return F.explode(F.sequence(F.lit(hours.start).cast("long"), F.lit(hours.stop - 1)))


def fit_seasonal_profile(
    hourly: DataFrame, hours: range, decay: float = 1.0
) -> SeasonalProfile:
    """Fit each hour-of-week factor as the product of a weekday factor and an hour-of-day factor."""
    views = np.zeros(HOURS_PER_WEEK)
    for hour_of_week, total in (
        hourly.groupBy(_hour_of_week()).agg(_decayed_view_sum(hours, decay)).collect()
    ):
        views[hour_of_week] = total
    actual = views.reshape(7, 24)
    occurrences = _decayed_hour_counts(hours, decay)
    uniform_baseline = (
        occurrences.reshape(7, 24) * views.sum() / max(occurrences.sum(), 1)
    )

    def marginal_factors(axis: int) -> np.ndarray:
        return (actual.sum(axis) + _SMOOTHING_VIEWS) / (
            uniform_baseline.sum(axis) + _SMOOTHING_VIEWS
        )

    factors = np.outer(marginal_factors(axis=1), marginal_factors(axis=0)).ravel()
    return SeasonalProfile(factors, hours, float(factors @ occurrences))


def _hour_of_week() -> Column:
    return F.pmod("hour", F.lit(HOURS_PER_WEEK)).cast("int")


def _decayed_view_sum(hours: range, decay: float) -> Column:
    """Sum the views in a range of hours, applying ``decay`` once for every whole week before its end."""
    weight = (
        F.floor(
            F.pow(decay, F.floor((hours.stop - 1 - F.col("hour")) / HOURS_PER_WEEK))
            / _WEIGHT_UNIT
        )
        * _WEIGHT_UNIT
    )
    return F.sum(F.when(in_hour_range(hours), F.col("views") * weight).otherwise(0.0))


def _decayed_hour_counts(hours: range, decay: float) -> np.ndarray:
    """Count the occurrences of each hour of the week in a range, with the same decay as ``_decayed_view_sum``."""
    week_counts = [
        len(hours[(slot - hours.start) % HOURS_PER_WEEK :: HOURS_PER_WEEK])
        for slot in range(HOURS_PER_WEEK)
    ]
    return np.append(0.0, np.cumsum(decay ** np.arange(max(week_counts))))[week_counts]


def forecast_views(
    events: DataFrame,
    cutoff: datetime,
    dimension: str = "category_code",
    decay: float = WEEKLY_DECAY,
) -> DataFrame:
    """Return forecast and actual hourly views for the week from the cutoff, for each value viewed before it.

    Levels and seasonality are fitted on all history, with each week weighted ``decay`` times the next. History starts
    at the first hour with a view received within it, since earlier timestamps come from late data and clock skew.
    """
    cutoff_hour, remainder_ms = divmod(to_epoch_ms(cutoff), HOUR_MS)
    if remainder_ms:
        raise ValueError(f"The cutoff must be on the hour, but is {cutoff}")
    hourly = count_hourly_views(events, [dimension])
    forecast_hours = range(cutoff_hour, cutoff_hour + HOURS_PER_WEEK)
    on_time_hour = F.when(
        period_number(F.col("first_received_ms"), HOUR_MS) <= F.col("hour"),
        F.col("hour"),
    )
    (history_start,) = (
        hourly.filter(F.col("hour") < cutoff_hour)
        .agg(F.coalesce(F.min(on_time_hour), F.min("hour")))
        .first()
    )
    profile = fit_seasonal_profile(
        hourly,
        range(cutoff_hour - 1 if history_start is None else history_start, cutoff_hour),
        decay,
    )
    level = _decayed_view_sum(profile.hours, decay) / profile.exposure
    return (
        hourly.filter(F.col("hour") < cutoff_hour)
        .groupBy("dim_value")
        .agg(level.alias("level"))
        .withColumn("hour", explode_hours(forecast_hours))
        .join(
            hourly.filter(in_hour_range(forecast_hours)), ["dim_value", "hour"], "left"
        )
        .select(
            F.col("dim_value").alias(dimension),
            (F.col("hour") * HOUR_MS).alias("hour_start_ms"),
            F.coalesce("views", F.lit(0)).alias("actual_views"),
            (F.col("level") * profile.factor()).alias("forecast_views"),
        )
    )
