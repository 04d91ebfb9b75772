"""Test source mixing against a slot-by-slot reference schedule and the Pfair lag bound."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewatch.llm import mixing, pfair
from tests.llm.corpus import collect_row_counts


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_is_always_below_one_block(shares):
    slots = mixing.schedule_pfair_period(shares)
    period = sum(shares)
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    for share, source_slots in zip(shares, slots, strict=True):
        assert all(
            abs(sum(slot < t for slot in source_slots) - Fraction(share * t, period))
            < 1
            for t in range(period)
        )
        assert len(source_slots) == share


def earliest_deadline_order(weights, doc_counts, block_docs):
    """Return the source at each position in earliest-deadline-first order, until a source is exhausted."""
    blocks_emitted, order = Counter(), []
    for slot in range(sum(doc_counts.values()) + 1):
        released = [
            source
            for source, weight in weights.items()
            if math.floor(blocks_emitted[source] / weight) <= slot
        ]
        source = min(
            released,
            key=lambda name: (
                math.ceil((blocks_emitted[name] + 1) / weights[name]),
                name is None,
                name,
            ),
        )
        num_docs = min(
            block_docs, doc_counts[source] - blocks_emitted[source] * block_docs
        )
        order += [source] * num_docs
        if num_docs < block_docs:
            return order
        blocks_emitted[source] += 1


@pytest.mark.parametrize("block_docs", [1, 4])
def test_mix_follows_deadline_order_until_a_source_is_exhausted(load, block_docs):
    doc_counts = {"web": 400, "code": 90, None: 31, "unwanted": 5}
    rows = list(
        enumerate(source for source, size in doc_counts.items() for _ in range(size))
    )
    rows[:4] = [(None, "web"), (None, "web"), (7, "web"), (7, "web")]
    docs = load(rows, "doc_id source")
    mixed = mixing.mix_sources(
        docs, {"web": 0.55, "code": 0.3, None: 0.15, "unwanted": 0}, block_docs
    ).collect()

    exact_weights = {
        "web": Fraction(55, 100),
        "code": Fraction(3, 10),
        None: Fraction(15, 100),
    }
    selected = sorted((row.position, row.source) for row in mixed if row.selected)
    assert selected == list(
        enumerate(earliest_deadline_order(exact_weights, doc_counts, block_docs))
    )
    assert Counter((row.doc_id, row.source, row.rank) for row in mixed) == Counter(
        (*row, "extra") for row in rows
    )
    for row in mixed:
        if row.source == "unwanted":
            assert (row.slot, row.position, row.selected) == (None, None, False)
        else:
            assert (
                row.release <= row.slot < row.deadline
                and row.target_weight == float(exact_weights[row.source])
            )


def test_capped_weights_downsample_only_dominant_source_regardless_of_partitioning(
    load,
):
    sources = ["hot"] * 600 + ["lone"] + [f"s{i % 8}" for i in range(240)]
    docs = load(list(enumerate(sources)), "doc_id source")
    weights = mixing.collect_capped_weights(docs)
    selected_df = mixing.select_mixed_documents(docs, weights)
    selected_rows = selected_df.collect()
    assert selected_df.columns == docs.columns
    # The cap is 2 * 841 documents divided by the source count: nine, plus a rare source that counts as 100 / 841.
    assert weights == {**Counter(sources), "hot": 184}
    # The dominant source also gets the first slot of the second period, before any other source is due.
    assert Counter(row.source for row in selected_rows) == {**weights, "hot": 185}
    assert (
        mixing.select_mixed_documents(docs.repartition(5), weights).collect()
        == selected_rows
    )


def make_source_documents(spark, sizes, lone=0):
    """Build a DataFrame with the given document count per source, plus ``lone`` single-document sources."""
    source = F.concat(F.lit("site"), "id")
    start = lone
    for name, size in sizes.items():
        source = F.when(F.col("id") >= start, F.lit(name)).otherwise(source)
        start = start + size
    return spark.range(start).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )


@pytest.mark.parametrize(
    ("sizes", "lone"),
    [({f"s{i}": 500 for i in range(20)}, 30), ({"web": 10_000, None: 1, "": 1}, 0)],
)
def test_rare_sources_do_not_limit_mix_size(spark, sizes, lone):
    docs = make_source_documents(spark, sizes, lone)
    assert (
        mixing.select_mixed_documents(docs, mixing.collect_capped_weights(docs)).count()
        == sum(sizes.values()) + lone
    )


def test_retention_rate_is_stable_as_corpus_and_long_tail_grow(spark):
    retention_rates = []
    for scale in (1, 10, 100):
        sizes = {"hot": 400 * scale} | {f"s{i}": 50 * scale for i in range(10)}
        weights = mixing.collect_capped_weights(
            make_source_documents(spark, sizes, lone=100 * scale)
        )
        retention_rates.append(sum(weights.values()) / (1000 * scale))
    # Eleven sources plus a long tail that counts as ten: only the hot source exceeds the 2/21 cap.
    assert retention_rates == pytest.approx([0.6 + 2 / 21] * 3, abs=0.001)


def test_small_sources_are_fully_retained_with_over_a_million_documents(spark):
    sizes = {"web": 500_001, "code": 500_000, "few": 17, None: 1}
    docs = make_source_documents(spark, sizes)
    weights = mixing.collect_capped_weights(docs)
    assert weights == sizes
    mixed = mixing.mix_sources(docs, weights).filter(
        "selected and release <= slot and slot < deadline"
    )
    assert dict(mixed.groupBy("source").count().collect()) == sizes


def test_distributed_frame_scheduling_matches_sequential_schedule(spark, monkeypatch):
    sizes = {"a": 90, "b": 7, "c": 90, "d": 41, "e": 2, None: 3}
    docs = make_source_documents(spark, sizes, lone=120)
    monkeypatch.setattr(pfair, "FRAME_SLOTS", 16)
    # Tasks run in separate worker processes, so this patch only breaks scheduling on the driver.
    monkeypatch.setattr(pfair, "heapq", None)
    mixed = (
        mixing.mix_sources(
            docs, mixing.build_capped_weight_table(docs, max_multiple=20)
        )
        .filter("selected")
        .collect()
    )

    doc_counts = sizes | {f"site{i}": 1 for i in range(120)}
    exact_weights = {
        source: Fraction(size, sum(doc_counts.values()))
        for source, size in doc_counts.items()
    }
    selected = sorted((row.position, row.source) for row in mixed)
    assert selected == list(
        enumerate(earliest_deadline_order(exact_weights, doc_counts, 1))
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(1, 20)), min_size=1, max_size=6),
    st.integers(1, 30),
)
def test_frame_boundaries_and_shared_lanes_do_not_change_schedule(groups, frame_length):
    lanes, shares = [], []
    for num_sources, share in groups:
        lanes.append(pfair.Lane(len(shares), num_sources, share))
        shares += [share] * num_sources
    period, running_min, order = sum(shares), {}, []
    for start in range(0, period, frame_length):
        min_backlogs = {}
        for lane, (turn, backlog) in enumerate(
            pfair.compute_min_backlogs(lanes, start - frame_length, start)
        ):
            min_backlogs[lane] = running_min[lane, turn] = min(
                backlog, running_min.get((lane, turn), backlog)
            )
        order += [
            source_id
            for source_id, _ in pfair.schedule_frame(
                lanes, start, min(start + frame_length, period), min_backlogs
            )
        ]
    exact_weights = {
        source_id: Fraction(share, period) for source_id, share in enumerate(shares)
    }
    assert order == earliest_deadline_order(exact_weights, dict(enumerate(shares)), 1)


def test_empty_input_and_empty_weighted_source(load):
    empty_df = load([], "doc_id source")
    assert mixing.mix_sources(
        empty_df, mixing.collect_capped_weights(empty_df)
    ).isEmpty()
    assert collect_row_counts(
        mixing.mix_sources(load([(1, "b")], "doc_id source"), {"a": 1, "b": 1}),
        "selected",
    ) == {(False,): 1}


@pytest.mark.parametrize(
    "weights", [{"a": -1}, {"a": math.nan}, {"a": math.pi, "b": math.e}]
)
def test_rejects_weights_that_cannot_be_scheduled_exactly(weights):
    with pytest.raises(ValueError, match="[Ww]eights"):
        mixing.to_integer_shares(weights)
