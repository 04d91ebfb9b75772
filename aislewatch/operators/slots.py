"""Histograms over a fixed list of slots (bins), such as the 24 hours or the four frequency buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_slot_array(value: Column, slot_count: int) -> Column:
    """Aggregate rows with distinct ``slot`` values into an array indexed by slot, with null for missing slots."""
    values_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", value)))
    return F.transform(
        F.sequence(F.lit(0), F.lit(slot_count - 1)),
        lambda slot: F.try_element_at(values_by_slot, slot),
    )


def fill_missing_slots(
    histogram: DataFrame,
    slot_count: int,
    zero_fill_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a row for every missing slot in each group, with 0 in ``zero_fill_cols`` and null in other value columns.

    An empty histogram stays empty, since there is nothing to report until something has been counted.
    """
    value_cols = [name for name in histogram.columns if name not in (*group_by, "slot")]
    return (
        histogram.groupBy(*group_by)
        .agg(
            collect_slot_array(F.struct(*value_cols), slot_count).alias("_slots"),
            F.count("*").alias("_filled"),
        )
        .filter(F.col("_filled") > 0)
        .select(*group_by, F.posexplode("_slots").alias("slot", "_values"))
        .select(*group_by, "slot", "_values.*")
        .fillna(0, subset=list(zero_fill_cols))
    )
