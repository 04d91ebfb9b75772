"""Tests for the brand graph algorithms against in-memory reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from aislewatch.operators import browsing, graph
from aislewatch.plans import brands
from tests import shop
from tests.compare import rows
from tests.shop import HOUR, TEN_AM_MS, event


def solve_expected_scores(events):
    """Compute the expected PageRank scores by solving the linear system directly."""
    views = sorted(
        (row["user_id"], row["event_time"], row["brand"])
        for row in events
        if row["event_type"] == "view"
        and row["user_id"] is not None
        and row["brand"] is not None
    )
    transitions = Counter(
        (brand, next_brand)
        for (user, time, brand), (next_user, next_time, next_brand) in pairwise(views)
        if user == next_user
        and brand != next_brand
        and next_time - time <= timedelta(hours=1)
    )
    brand_index = {brand: i for i, brand in enumerate({view[2] for view in views})}
    weights = np.zeros((len(brand_index), len(brand_index)))
    for (source, target), count in transitions.items():
        weights[brand_index[target], brand_index[source]] = count
    weights[:, weights.sum(axis=0) == 0] = 1
    num_brands = len(brand_index)
    scores = np.linalg.solve(
        np.eye(num_brands) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_brands, 0.15 / num_brands),
    )
    return {brand: scores[i] for brand, i in brand_index.items()}


def test_transition_requires_different_brand_within_one_hour(frame):
    views = [
        (0, "b"),
        (0, "a"),
        (0, "a"),
        (HOUR, "c"),
        (HOUR + 5, "c"),
        (2 * HOUR + 5.5, "a"),
    ]
    events = [event(TEN_AM_MS + offset, brand=brand) for offset, brand in views] + [
        event(TEN_AM_MS + 1, brand="z", user="other")
    ]
    assert rows(browsing.count_brand_transitions(frame(events))) == [
        ("a", "b", 1),
        ("b", "c", 1),
    ]


def test_pagerank_matches_reference_on_sample_data(spark, data_root):
    events = pq.read_table(data_root / "sf0.001" / "shop_events.parquet").to_pylist()
    scores = dict(rows(brands.brand_browse_rank(spark, str(data_root / "sf0.001"))))
    assert scores == pytest.approx(solve_expected_scores(events), rel=1e-7)


@pytest.mark.parametrize(
    "events",
    [
        shop.generate_edge_case_events(41),
        [event(brand=brand, user=brand) for brand in "abc"],
        [event(TEN_AM_MS + i, brand=brand) for i, brand in enumerate("abc")],
        [event(TEN_AM_MS + i, brand=brand) for i, brand in enumerate("cabab")],
        [event(TEN_AM_MS + i, brand=f"b{i}") for i in range(40)],
    ],
    ids=["odd rows", "no moves", "dead end", "cycle", "long chain"],
)
def test_pagerank_matches_reference_on_edge_cases(frame, events):
    assert dict(rows(browsing.brand_browse_rank(frame(events)))) == pytest.approx(
        solve_expected_scores(events), rel=1e-7
    )


def test_connected_components_of_long_chain_cycle_and_pair(spark):
    nodes = random.Random(42).sample(range(1000), 330)
    components = [nodes[:300], nodes[300:328], nodes[328:]]
    edges = [edge for component in components for edge in pairwise(component)] + [
        (nodes[327], nodes[300])
    ]
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        rows(graph.connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


def test_edge_requires_two_transitions_and_five_percent_of_traffic_for_both_brands(
    frame,
):
    transitions = (
        [("a", "b")] * 38
        + [("c", "b")] * 2
        + [("p", "q")] * 39
        + [("q", "r"), ("r", "q"), ("x", "y")]
    )
    events = [
        event(TEN_AM_MS + step, brand=brand, user=str(i))
        for i, pair in enumerate(transitions)
        for step, brand in enumerate(pair)
    ]
    assert rows(browsing.brand_browse_groups(frame(events))) == [
        *[(brand, "a", 3) for brand in "abc"],
        *[(brand, "p", 2) for brand in "pq"],
        *[(brand, brand, 1) for brand in "rxy"],
    ]
