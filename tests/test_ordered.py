"""Test block-wise ordered operators, using a small block size so that groups span multiple blocks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from aislewatch.operators import ordered
from aislewatch.workspace import session_options
from tests.compare import rows


@pytest.fixture(autouse=True)
def many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 3)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def data():
    rng = random.Random(1)
    return [
        (
            rng.choice("aaabc") if n else "lone",
            n,
            rng.choice([None, -2, 5]) if n > 150 else None,
        )
        for n in range(500)
    ]


@pytest.fixture
def table(spark, data):
    return spark.createDataFrame(
        random.Random(2).sample(data, len(data)), "key string, n int, amount int"
    )


def group_by_key(data):
    return [list(group) for _, group in groupby(sorted(data), key=lambda row: row[0])]


def test_positions(table, data):
    expected = [
        (row[1], i, len(group))
        for group in group_by_key(data)
        for i, row in enumerate(reversed(group))
    ]
    result_df = ordered.with_positions(table, ["key"], [F.desc("n")])
    assert rows(result_df, "n", "position", "group_size") == sorted(expected)


def test_running_sums_are_null_until_first_non_null_value(table, data):
    expected = {}
    for group in group_by_key(data):
        sums = accumulate(
            (row[2] for row in group),
            lambda acc, x: acc if x is None else (acc or 0) + x,
        )
        expected |= {
            row[1]: (number, total)
            for number, (row, total) in enumerate(zip(group, sums, strict=True), 1)
        }
    result_df = ordered.with_running_sums(
        table, ["key"], ["n"], {"number": F.lit(1), "total": F.col("amount")}
    )
    assert {row.n: (row.number, row.total) for row in result_df.collect()} == expected


def test_previous_rows(table, data):
    expected = {
        row[1]: group[i - 1][1:] if i else None
        for group in group_by_key(data)
        for i, row in enumerate(group)
    }
    result_df = ordered.with_previous_row(table, ["key"], ["n"], ["n", "amount"])
    assert {
        row.n: row.previous and tuple(row.previous) for row in result_df.collect()
    } == expected


def test_duplicate_rows_are_spread_across_partitions_and_numbered_without_gaps(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        F.lit("hot").alias("key"), F.lit(1).alias("n")
    )
    partition_counts_df = (
        ordered._assign_sorted_blocks(duplicates_df, ["key"], ["n"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) <= 1000
    assert rows(ordered.with_positions(duplicates_df, ["key"], ["n"]), "position") == [
        (n,) for n in range(4000)
    ]
