"""Models must beat simple baselines on held-out data, avoid leakage from future data and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aislewatch.functions.time import to_epoch_ms
from aislewatch.models import (
    anomalies,
    propensity,
    recommendations,
    seasonality,
    segments,
)
from aislewatch.plans import predictions
from aislewatch.plans import sql_parts as sql
from aislewatch.plans.predictions import CUTOFF
from tests import shop
from tests.compare import assert_matches_sql, connect_duckdb, rows
from tests.shop import DAY, HOUR, TEN_AM_MS, event

CUTOFF_MS = to_epoch_ms(CUTOFF)
NEXT_WEEK_FILTER = f"t BETWEEN {CUTOFF_MS} AND {CUTOFF_MS + 7 * DAY - 1}"


@pytest.fixture(scope="module")
def samples(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def past_only(samples, tmp_path_factory):
    """Return a data directory containing only the sample events before the cutoff."""
    folder = tmp_path_factory.mktemp("past")
    events = pq.read_table(f"{samples}/shop_events.parquet").filter(
        pc.field("event_time") < CUTOFF
    )
    pq.write_table(events, folder / "shop_events.parquet")
    return str(folder)


@pytest.fixture
def odd_events(frame):
    return frame(shop.generate_edge_case_events(61, start=CUTOFF_MS - 9 * DAY))


def test_segments_have_lower_inertia_than_engagement_quintiles(spark, samples):
    result_df = predictions.customer_segments(spark, samples)
    expected_sql = f"""
    SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           coalesce(sum({sql.PAID_AMOUNT}), 0)::DOUBLE AS total_spend
    FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_matches_sql(result_df.drop("segment"), samples, expected_sql)

    users = result_df.toArrow().to_pandas()
    features = np.log1p(users[["views", "purchases", "total_spend"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    quintiles = (features.sum(axis=1).rank(method="first") - 1) * 5 // len(users)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (nearest_centroid == users.segment).mean() >= 0.95
    assert compute_inertia(users.segment) < compute_inertia(quintiles)


def test_segmentation_handles_few_identical_or_edge_case_users(frame, odd_events):
    assert (
        rows(
            segments.segment_customers(frame([event(user=user) for user in "abc"])),
            "segment",
        )
        == [(0,)] * 3
    )
    two_segments_df = segments.segment_customers(
        frame([event(user=user) for user in "abcc"])
    )
    assert rows(two_segments_df, "user_id", "segment") == [("a", 0), ("b", 0), ("c", 1)]
    assert {
        segment
        for (segment,) in rows(segments.segment_customers(odd_events), "segment")
    } == set(range(5))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_propensity_beats_past_purchases_baseline_without_leakage(
    spark, samples, past_only
):
    result_df = predictions.purchase_propensity(spark, samples)
    expected_sql = f"""
    WITH {sql.TIMED_EVENTS_CTE}
    SELECT user_id, count(*) FILTER (event_type = 'purchase' AND t < {CUTOFF_MS}) AS past_purchases,
           count(*) FILTER (event_type = 'purchase' AND {NEXT_WEEK_FILTER}) > 0 AS purchased
    FROM timed WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(t) < {CUTOFF_MS}"""
    assert_matches_sql(result_df.drop("probability"), samples, expected_sql)

    users = result_df.toArrow().to_pandas()
    baseline = area_under_curve(users.purchased, users.past_purchases)
    assert area_under_curve(users.purchased, users.probability) > baseline
    assert ((users.probability - users.purchased) ** 2).mean() < users.purchased.var(
        ddof=0
    )
    past_only_scores = dict(
        rows(
            predictions.purchase_propensity(spark, past_only), "user_id", "probability"
        )
    )
    assert past_only_scores == pytest.approx(
        dict(zip(users.user_id, users.probability, strict=True)), rel=1e-6
    )


def test_propensity_is_valid_probability_without_training_data(frame, odd_events):
    events = [
        event(CUTOFF_MS - 1),
        event(CUTOFF_MS, "purchase"),
        event(CUTOFF_MS, user="newcomer"),
    ]
    assert rows(propensity.purchase_propensity(frame(events), CUTOFF)) == [
        ("u", 0, True, 0.5)
    ]
    assert all(
        0 <= p <= 1
        for (p,) in rows(
            propensity.purchase_propensity(odd_events, CUTOFF), "probability"
        )
    )


def get_viewed_brands(data_dir, time_filter):
    query = f"""
    WITH {sql.TIMED_EVENTS_CTE}
    SELECT user_id, list(brand) FROM timed
    WHERE event_type = 'view' AND user_id IS NOT NULL AND brand IS NOT NULL AND {time_filter} GROUP BY user_id"""
    return {
        user: set(brands)
        for user, brands in connect_duckdb(data_dir).sql(query).fetchall()
    }


def validate_recommendations(result_df, history):
    """Return recommendations by user, asserting that each list is as long as possible and has only unseen brands."""
    recommended = defaultdict(list)
    all_brands = set().union(*history.values())
    for user, rank, brand in rows(result_df):
        recommended[user].append(brand)
        assert rank == len(recommended[user])
    assert recommended.keys() <= history.keys()
    for user, seen in history.items():
        assert (
            len(recommended[user])
            == len(set(recommended[user]) & all_brands - seen)
            == min(10, len(all_brands) - len(seen))
        )
    return recommended


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, samples, past_only
):
    history = get_viewed_brands(samples, f"t < {CUTOFF_MS}")
    holdout = get_viewed_brands(samples, NEXT_WEEK_FILTER)
    recommended = validate_recommendations(
        predictions.brand_recommendations(spark, samples), history
    )
    viewer_counts = Counter(brand for brands in history.values() for brand in brands)
    by_popularity = sorted(
        viewer_counts, key=lambda brand: (-viewer_counts[brand], brand)
    )
    baseline = {
        user: list(islice((b for b in by_popularity if b not in seen), 10))
        for user, seen in history.items()
    }

    def count_hits(brands_by_user):
        return sum(
            len(holdout.get(user, set()) & set(brands))
            for user, brands in brands_by_user.items()
        )

    assert count_hits(recommended) > 1.1 * count_hits(baseline) > 100
    assert (
        validate_recommendations(
            predictions.brand_recommendations(spark, past_only), history
        )
        == recommended
    )


def test_recommendation_list_is_short_only_when_unseen_brands_are_exhausted(
    spark, tmp_path
):
    events = shop.generate_edge_case_events(62, start=CUTOFF_MS - 9 * DAY) + [
        event(CUTOFF_MS - 1, category=None, brand="unshelved")
    ]
    events += [
        event(CUTOFF_MS - 1, brand=brand, user="busy")
        for brand in shop.EDGE_CASE_STRINGS
    ]
    shop.add_file(tmp_path, "shop_events", events)
    history = get_viewed_brands(tmp_path, f"t < {CUTOFF_MS}")
    assert validate_recommendations(
        predictions.brand_recommendations(spark, str(tmp_path)), history
    )["busy"] == ["unshelved"]


def test_catch_all_category_does_not_merge_aisles(frame):
    viewer_counts = {
        "pots": {"potter": 5, "smith": 1},
        "pans": {"smith": 3, "potter": 1},
        "tents": {"camper": 5, "roper": 1},
        "ropes": {"roper": 3},
        "misc": {"potter": 2, "camper": 1},
    }
    events = [
        event(category=category, brand=brand, user=str(user))
        for category, brands in viewer_counts.items()
        for brand, count in brands.items()
        for user in range(count)
    ]
    aisle_by_brand = dict(rows(recommendations.assign_brand_aisles(frame(events))))
    assert (
        aisle_by_brand["potter"]
        == aisle_by_brand["smith"]
        != aisle_by_brand["camper"]
        == aisle_by_brand["roper"]
    )


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = f"""
    WITH {sql.TIMED_EVENTS_CTE}
    SELECT category_code, floor(t / {HOUR})::BIGINT * {HOUR}, count(*) FROM timed
    WHERE event_type = 'view' AND category_code IS NOT NULL GROUP BY ALL"""
    views = Counter(
        {
            (category, hour): n
            for category, hour, n in connect_duckdb(data_dir).sql(query).fetchall()
        }
    )
    means = Counter()
    for (category, hour), n in views.items():
        if hour < CUTOFF_MS:
            means[category] += n / 672 * (hour >= CUTOFF_MS - 672 * HOUR)

    result = rows(predictions.category_views_forecast(spark, data_dir))
    hours = range(CUTOFF_MS, CUTOFF_MS + 7 * DAY, HOUR)
    assert [row[:3] for row in result] == [
        (c, hour, views[c, hour]) for c in sorted(means) for hour in hours
    ]
    squared_error = sum((forecast - actual) ** 2 for _, _, actual, forecast in result)
    assert squared_error < sum(
        (views[category, hour - 7 * DAY] - actual) ** 2
        for category, hour, actual, _ in result
    )
    assert squared_error < sum(
        (means[category] - actual) ** 2 for category, _, actual, _ in result
    )


def test_forecast_has_no_data_leakage(spark, samples, past_only):
    full_df, past_only_df = (
        predictions.category_views_forecast(spark, folder)
        for folder in (samples, past_only)
    )
    assert rows(full_df.drop("actual_views")) == rows(past_only_df.drop("actual_views"))


def test_forecast_handles_edge_cases_and_inactive_category(frame, odd_events):
    assert (
        rows(seasonality.forecast_views(frame([event(0)]), CUTOFF), "forecast_views")
        == [(0.0,)] * 168
    )
    forecasts = rows(seasonality.forecast_views(odd_events, CUTOFF), "forecast_views")
    assert forecasts and all(0 <= views < math.inf for (views,) in forecasts)


def test_alerts_detect_injected_surge_and_outage_and_ignore_daily_seasonality(frame):
    rng, events = random.Random(63), []
    for hour in range(14 * 24):
        for category in "abc":
            baseline_views = rng.binomialvariate(200, 0.15 if hour % 24 < 12 else 0.02)
            views = {("a", 100): 150, ("b", 200): 0}.get(
                (category, hour), baseline_views
            )
            events += [
                event(
                    TEN_AM_MS + hour * HOUR + rng.randrange(HOUR),
                    category=category,
                    brand=None,
                )
            ] * views
    events += [event(0, category="a", received=TEN_AM_MS + DAY)] * 50
    assert rows(
        anomalies.view_anomalies(frame(events)),
        "dim_value",
        "hour_start_ms",
        "kind",
        "views",
    ) == [
        ("a", TEN_AM_MS + 100 * HOUR, "surge", 150),
        ("b", TEN_AM_MS + 200 * HOUR, "drop", 0),
    ]


def test_alerts_are_rare_and_require_baseline(spark, samples, frame, odd_events):
    assert 0 < predictions.view_anomaly_alerts(spark, samples).count() < 300
    assert anomalies.view_anomalies(frame([event()] * 50)).isEmpty()
    assert anomalies.view_anomalies(
        frame([event()] * 50 + [event(TEN_AM_MS + HOUR)])
    ).isEmpty()
    assert all(
        math.isfinite(score)
        for (score,) in rows(anomalies.view_anomalies(odd_events), "score")
    )


def test_sustained_surge_does_not_mask_outage_in_same_category(spark):
    hour = F.col("id")
    views = (
        F.when(hour.between(100, 111), 1000)
        .when(hour == 700, 0)
        .otherwise(90 + F.pmod(F.hash(hour), F.lit(21)))
    )
    timestamp = F.timestamp_millis(TEN_AM_MS + hour * HOUR)
    string_columns = {
        "event_type": F.lit("view"),
        "category_code": F.lit("a"),
        "brand": F.lit(None).cast("string"),
    }
    events_df = spark.range(6 * 168).withColumn(
        "copy", F.explode(F.array_repeat(hour, views))
    )
    alerts_df = anomalies.view_anomalies(
        events_df.withColumns(
            {"event_time": timestamp, "received_at": timestamp, **string_columns}
        )
    )
    expected = [
        (TEN_AM_MS + surge_hour * HOUR, "surge") for surge_hour in range(100, 112)
    ] + [(TEN_AM_MS + 700 * HOUR, "drop")]
    assert rows(alerts_df, "hour_start_ms", "kind") == expected


def test_forecast_uses_every_week_and_ignores_clock_skewed_events(frame):
    def sum_forecast(events):
        return (
            seasonality.forecast_views(frame(events), CUTOFF)
            .agg(F.sum("forecast_views"))
            .first()[0]
        )

    hourly_events = [event(CUTOFF_MS - hours * HOUR) for hours in range(1, 8 * 168 + 1)]
    assert sum_forecast(
        [*hourly_events, event(0, received=CUTOFF_MS - DAY)]
    ) == pytest.approx(168, rel=1e-4)
    assert (
        175
        < sum_forecast(hourly_events + hourly_events[-168:])
        < sum_forecast(hourly_events + hourly_events[:168])
    )
