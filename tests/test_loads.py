"""Tests for sequentially numbered incremental loads and the underlying keyed table."""

import random

import pytest
from pyspark.sql import functions as F

from aislewatch.operators.sliding import sliding_view_counts
from aislewatch.sinks.keyed_table import KeyedTable, keep_latest_revision
from aislewatch.streaming import pruning
from aislewatch.streaming.buyer_totals import IncrementalBuyerTotals
from aislewatch.streaming.window_repair import SlidingCountTable
from tests import shop
from tests.compare import rows
from tests.shop import HOUR, TEN_AM_MS, event


def open_table(spark, folder):
    return KeyedTable(
        spark,
        f"{folder}/table",
        "id bigint, value int",
        keep_latest_revision("id"),
        sort_by=["id"],
    )


def values(spark, ids, value):
    return spark.range(ids.start, ids.stop, numPartitions=1).withColumn(
        "value", F.lit(value)
    )


def list_revision_dirs(folder):
    return sorted(path.name for path in (folder / "table").glob("revisions_*"))


def test_compaction_preserves_data_and_previous_revision(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for revision in range(18):
        table.upsert(values(spark, range(revision, revision + 2), revision), revision)
        if revision in (7, 8, 15):
            assert rows(table.read(revision - 1)) == [
                (n, min(n, revision - 1)) for n in range(revision + 1)
            ]
    assert rows(table.read()) == [(n, min(n, 17)) for n in range(19)]
    assert list_revision_dirs(tmp_path) == [
        "revisions_0-7",
        "revisions_16-16",
        "revisions_17-17",
        "revisions_8-15",
    ]


def test_upsert_ignores_replayed_revision_and_rejects_out_of_order_revision(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    for revision, value in ((0, 1), (1, 2), (1, 3)):
        table.upsert(values(spark, range(1), value), revision)
    assert rows(table.read()) == [(0, 2)]
    for revision in (0, 3):
        with pytest.raises(ValueError, match="is at revision 1"):
            table.upsert(values(spark, range(1), 4), revision)


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.upsert(values(spark, range(1), 1), 0)
    values(spark, range(5), 99).write.parquet(f"{tmp_path}/table/revisions_1-1")
    assert rows(table.read()) == [(0, 1)]
    table.upsert(values(spark, range(1, 2), 2), 1)
    assert rows(table.read()) == [(0, 1), (1, 2)]


def test_cleanup_removes_only_directories_written_by_current_run(spark, tmp_path):
    open_table(spark, tmp_path).replace(values(spark, range(3), 0), 0)
    table = open_table(spark, tmp_path)
    for revision in range(1, 5):
        table.replace(values(spark, range(1), revision), revision)
    assert rows(table.read()) == [(0, 4)]
    assert list_revision_dirs(tmp_path) == [
        "revisions_0-0",
        "revisions_0-3",
        "revisions_0-4",
    ]


def test_ranges_cover_every_hour_and_exclude_widest_gaps(spark):
    def compute_ranges(times):
        return pruning.compute_covering_ranges(
            spark.range(1).select(F.explode(F.lit(times)).alias("ms")), "ms"
        )

    hours = [n * n * HOUR for n in range(60)]
    ranges = compute_ranges(hours)
    assert len(ranges) == pruning.MAX_RANGES
    assert all(
        any(start <= hour and hour + HOUR <= end for start, end in ranges)
        for hour in hours
    )
    assert ranges[-1] == (hours[-1], hours[-1] + HOUR)
    assert compute_ranges([HOUR, 0]) == [(0, 2 * HOUR)]


def test_time_predicate_includes_margin_and_prunes_for_sparse_batch(spark):
    stored_df = spark.range(-3, 5).select((F.col("id") * HOUR).alias("ms"))
    batch_df = spark.range(2).select((F.col("id") * HOUR).alias("ms"))
    assert rows(
        stored_df.filter(pruning.time_range_predicate(batch_df, "ms", HOUR))
    ) == [(-HOUR,), (0,), (HOUR,), (2 * HOUR,)]
    sparse_df = (
        spark.range(60_000)
        .filter("id != 1")
        .select((F.col("id") * 2 * HOUR).alias("ms"))
    )
    assert rows(stored_df.filter(pruning.time_range_predicate(sparse_df, "ms"))) == [
        (0,),
        (4 * HOUR,),
    ]


def test_incremental_totals_carry_forward_and_ignore_replayed_load(
    spark, tmp_path, frame
):
    initial_changes = [
        {
            "change_seq": seq,
            "user_id": user,
            "event_time": shop.from_epoch_ms(TEN_AM_MS),
            "purchases": count,
            "total_spend": spend,
        }
        for seq, user, count, spend in (
            (2, "old", 3, 7.5),
            (1, "old", 9, 99.0),
            (3, "idle", 1, None),
        )
    ]
    first_load_df = frame(
        [
            event(kind="purchase", user="old", price=2.5),
            event(kind="purchase", user="new", price=0.0),
        ]
    )
    for _ in range(2):
        table = IncrementalBuyerTotals(spark, f"{tmp_path}/ledger")
        table.open(frame(initial_changes, "buyer_changes"))
        table.merge(first_load_df, load=1)
        totals = set(rows(table.read()))
        assert totals == {
            ("old", 4, 10.0, "update"),
            ("idle", 1, None, "keep"),
            ("new", 1, None, "insert"),
        }
    table.merge(frame([event(kind="purchase", user="new", price=4.0)]), load=2)
    table.merge(first_load_df, load=1)
    assert set(rows(table.read())) == {
        ("old", 4, 10.0, "keep"),
        ("idle", 1, None, "keep"),
        ("new", 2, 4.0, "update"),
    }


def test_incremental_counts_match_full_recompute_and_report_only_changes(
    spark, tmp_path, frame
):
    events = shop.generate_edge_case_events(31)
    random.Random(32).shuffle(events)
    table, before = SlidingCountTable(spark, f"{tmp_path}/counts"), {}
    for load_id, (start, end) in enumerate([(0, 400), (400, 585), (585, len(events))]):
        for _ in range(2):
            table.merge(frame(events[start:end]), load_id)
        recomputed_df = sliding_view_counts(frame(events[:end]), ["category_code"])
        expected = rows(recomputed_df, "dim_value", "window_start_ms", "views")
        assert rows(table.read()) == expected
        after = {(value, start_ms): views for value, start_ms, views in expected}
        changes = {
            (*key, before.get(key), views)
            for key, views in after.items()
            if before.get(key) != views
        }
        assert set(rows(table.last_changes())) == changes
        before = after
