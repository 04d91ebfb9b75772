"""Check approximate results against exact ones, using enough data to exceed sketch capacity and test error bounds."""

import random

import numpy as np
import pytest

from aislewatch.plans import audience, estimates, live_tables, spend
from aislewatch.plans import sql_parts as sql
from tests import shop
from tests.compare import connect_duckdb, rows


@pytest.fixture(scope="module", params=["sample tables", "odd rows and a long tail"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample tables":
        return str(data_root / "sf0.1")
    folder = tmp_path_factory.mktemp("estimates")
    rng = random.Random(51)
    brands = [f"small{n}" for n in range(30_000)] + [
        f"big{size}" for size in (160, 340, 2000) for _ in range(size)
    ]
    rng.shuffle(brands)
    long_tail = [
        shop.event(shop.TEN_AM_MS - 9 * shop.DAY, brand=brand, user=str(n))
        for n, brand in enumerate(brands)
    ]
    for batch in (*shop.split_rows(long_tail, 3), shop.generate_edge_case_events(52)):
        shop.add_file(folder, "shop_events", batch)
    return str(folder)


def query_exact(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_hourly_users(spark, data_dir):
    estimated = dict(rows(live_tables.approx_hourly_users_stream(spark, data_dir)))
    exact = dict(query_exact(data_dir, audience.HOURLY_ACTIVE_USERS_SQL))
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert all((estimated[hour] == 0) == (users == 0) for hour, users in exact.items())


def test_brand_audience(spark, data_dir):
    query = f"""
    WITH {sql.TIMED_EVENTS_CTE}
    SELECT brand, coalesce(monday, 'all'), count(DISTINCT user_id)
    FROM (SELECT *, date_trunc('week', event_date)::DATE::VARCHAR AS monday FROM timed
          WHERE event_type = 'view' AND brand IS NOT NULL AND user_id IS NOT NULL)
    GROUP BY brand, ROLLUP (monday)"""
    exact = {
        (brand, period): viewers
        for brand, period, viewers in query_exact(data_dir, query)
    }
    estimated = {
        (brand, period): n
        for brand, period, n in estimates.approx_brand_audience(
            spark, data_dir
        ).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        n >= 1 and abs(n - exact[key]) <= max(0.05 * exact[key], 2)
        for key, n in estimated.items()
    )


def test_stored_audiences_merge_new_events_and_ignore_duplicates(spark, tmp_path):
    for name, users in (("first", "abc"), ("second", "cd"), ("again", "abc")):
        shop.add_file(
            tmp_path / name, "shop_events", [shop.event(user=user) for user in users]
        )
        audiences_df = estimates.approx_brand_audience(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out"
        )
    assert rows(audiences_df) == [("b", "2024-01-01", 4), ("b", "all", 4)]


def test_spend_cutoffs(spark, data_dir):
    spends = np.array(
        [amount for _, amount in query_exact(data_dir, spend.USER_SPEND_SQL)]
    )
    deciles, cutoffs = zip(
        *rows(estimates.approx_spend_cutoffs(spark, data_dir)), strict=True
    )
    assert deciles == tuple(range(1, 10))
    assert list(cutoffs) == sorted(cutoffs, reverse=True)
    rank_tolerance = 0.005 * len(spends) + 1
    for decile, cutoff in zip(deciles, cutoffs, strict=True):
        assert (spends > cutoff * (1 + 1e-9)).sum() <= decile * len(
            spends
        ) / 10 + rank_tolerance
        assert (spends >= cutoff * (1 - 1e-9)).sum() >= decile * len(
            spends
        ) / 10 - rank_tolerance


def test_top_brands(spark, data_dir):
    query = f"""
    WITH {sql.TIMED_EVENTS_CTE}
    SELECT event_date, brand, count(*), sum(count(*)) OVER (PARTITION BY event_date)
    FROM timed WHERE event_type = 'view' AND brand IS NOT NULL GROUP BY event_date, brand"""
    estimated = {
        (date, brand): views
        for date, brand, views in estimates.approx_top_brands(spark, data_dir).collect()
    }
    for date, brand, views, total in query_exact(data_dir, query):
        if (date, brand) in estimated:
            assert (
                views >= 0.005 * total
                and abs(estimated.pop((date, brand)) - views) <= 0.002 * total
            )
        else:
            assert views < 0.01 * total
    assert not estimated


def test_arrival_delay(spark, data_dir):
    received_ms = sql.epoch_ms("received_at")
    query = f"SELECT {sql.utc_date(received_ms)}, list({received_ms} - {sql.epoch_ms('event_time')}) FROM shop_events GROUP BY 1"
    delays = {date: np.array(values) for date, values in query_exact(data_dir, query)}
    result = rows(estimates.approx_arrival_delay(spark, data_dir))
    assert [row[:2] for row in result] == [
        (date, p) for date in sorted(delays) for p in (50, 90, 95, 99)
    ]
    for date, percentile, event_count, delay in result:
        rank_tolerance = 0.002 * event_count + 1
        assert event_count == len(delays[date])
        min_rank = (delays[date] < delay).sum()
        max_rank = (delays[date] <= delay).sum()
        assert (
            min_rank - rank_tolerance
            <= percentile * event_count / 100
            <= max_rank + rank_tolerance
        )
