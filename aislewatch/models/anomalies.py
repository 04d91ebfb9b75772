"""Anomaly detection for hourly view counts by category and brand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.functions.time import HOUR_MS, received_ms
from aislewatch.models.seasonality import (
    SeasonalProfile,
    explode_hours,
    count_hourly_views,
    fit_seasonal_profile,
    in_hour_range,
)
from aislewatch.operators.feeds import DIMENSION_KEYS, DIMENSIONS

# An hour is anomalous if it differs from its expected count by both this many standard deviations and this many views.
MIN_ALERT_SCORE = 5.0
MIN_ALERT_VIEWS = 10

# When estimating a series' baseline level and dispersion, clip each hour to within _CLIP_SCORE standard deviations of
# its expected count. Bursts of up to _CLIP_VIEWS views are never clipped, since a single shopper can cause them.
_CLIP_SCORE = 3.0
_CLIP_VIEWS = 50
_CLIP_PASSES = 4


def view_anomalies(
    events: DataFrame,
    min_score: float = MIN_ALERT_SCORE,
    min_views: int = MIN_ALERT_VIEWS,
) -> DataFrame:
    """Return the clock hours with a ``surge`` or ``drop`` in views per category or brand, including drops to zero."""
    hours = _get_ingestion_hours(events)
    hourly = (
        count_hourly_views(events, DIMENSIONS)
        .filter(in_hour_range(hours))
        .drop("first_received_ms")
    )
    profile = fit_seasonal_profile(hourly, hours)
    totals = hourly.groupBy(*DIMENSION_KEYS).agg(F.sum("views").alias("total"))
    zero_filled = hourly.unionByName(
        _find_zero_view_hours(hourly, totals, profile, min_views)
    )
    return (
        _with_scores(_with_clipped_views(zero_filled, profile), profile)
        .filter(
            (F.abs("score") >= min_score)
            & (F.abs(F.col("views") - F.col("expected_views")) >= min_views)
        )
        .select(
            *DIMENSION_KEYS,
            (F.col("hour") * HOUR_MS).alias("hour_start_ms"),
            F.when(F.col("score") > 0, "surge").otherwise("drop").alias("kind"),
            "views",
            "expected_views",
            "score",
        )
    )


def _get_ingestion_hours(events: DataFrame) -> range:
    """Return the full hours between the first and last event received. Zero counts outside them are not meaningful."""
    first_ms, last_ms = events.agg(F.min(received_ms()), F.max(received_ms())).first()
    return (
        range(0)
        if first_ms is None
        else range((first_ms + HOUR_MS - 1) // HOUR_MS, last_ms // HOUR_MS)
    )


def _find_zero_view_hours(
    hourly: DataFrame, totals: DataFrame, profile: SeasonalProfile, min_views: int
) -> DataFrame:
    """Return zero-view hours for series whose expected count can reach ``min_views``. Others cannot alert at zero."""
    peak_factor = float(profile.factors.max())
    return (
        totals.filter(
            F.col("total") * peak_factor >= min_views * (profile.exposure - peak_factor)
        )
        .select(*DIMENSION_KEYS, explode_hours(profile.hours).alias("hour"))
        .join(hourly, [*DIMENSION_KEYS, "hour"], "left_anti")
        .withColumn("views", F.lit(0))
    )


def _with_baseline_sums(hourly: DataFrame) -> DataFrame:
    """Add per-series sums of clipped views (``usual``) to each hourly row, for estimating level and dispersion."""
    series_window = Window.partitionBy(*DIMENSION_KEYS)
    sum_squares = F.sum(F.col("usual") ** 2 / F.col("factor"))
    return hourly.withColumns(
        {
            "total": F.sum("usual").over(series_window),
            "squares": sum_squares.over(series_window),
        }
    )


def _dispersion(
    total: Column, sum_squares: Column, level: Column, profile: SeasonalProfile
) -> Column:
    """Return the Pearson dispersion: the ratio of observed variance to Poisson variance, floored at 1."""
    return F.greatest(
        (sum_squares / level - total) / max(len(profile.hours) - 2, 1), F.lit(1.0)
    )


def _with_clipped_views(hourly: DataFrame, profile: SeasonalProfile) -> DataFrame:
    """Add ``usual``: views iteratively clipped to a band around the expected count that narrows with each refit.

    This is Huber's estimate of location and scale. Without it, one promotion would mask every outage in a series.
    """
    level = F.col("total") / profile.exposure
    expected = level * F.col("factor")
    dispersion = _dispersion(F.col("total"), F.col("squares"), level, profile)
    band = F.greatest(_CLIP_SCORE * F.sqrt(expected * dispersion), F.lit(_CLIP_VIEWS))
    hourly = hourly.withColumns(
        {"factor": profile.factor(), "usual": F.col("views").cast("double")}
    )
    for _ in range(_CLIP_PASSES):
        hourly = _with_baseline_sums(hourly).withColumn(
            "usual", F.least(F.greatest("views", expected - band), expected + band)
        )
    return _with_baseline_sums(hourly)


def _with_scores(hourly: DataFrame, profile: SeasonalProfile) -> DataFrame:
    """Add ``expected_views`` and ``score``, the signed square root of the Poisson deviance.

    Each hour is compared with a leave-one-out baseline, so a surge cannot mask itself by inflating its expected count.
    For bursty series, the score is scaled down by the dispersion of the remaining hours.
    """
    views, expected, clipped_views, factor = map(
        F.col, ("views", "expected_views", "usual", "factor")
    )
    leave_one_out_total = F.greatest(F.col("total") - clipped_views, F.lit(1))
    level = F.try_divide(leave_one_out_total, profile.exposure - factor)
    dispersion = _dispersion(
        leave_one_out_total,
        F.col("squares") - clipped_views**2 / factor,
        level,
        profile,
    )
    deviance = 2 * (
        F.when(views > 0, views * F.log(views / expected)).otherwise(0.0)
        - views
        + expected
    )
    score = F.signum(views - expected) * F.sqrt(F.abs(deviance) / dispersion)
    return hourly.withColumn("expected_views", level * factor).withColumn(
        "score", score
    )
