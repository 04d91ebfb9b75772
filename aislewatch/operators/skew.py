"""Salting helpers for joins and aggregations on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.workspace import get_shuffle_partitions


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that has few rows per join key.

    Each key is salted with the hash of ``salt_by`` to spread its rows across tasks. A lookup row is replicated only
    for the salt values that occur with its key, so rare keys add no overhead. ``df`` is read twice.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(4 * get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def repartition_with_salt(
    df: DataFrame, keys: Sequence[Column | str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys``, salted with the input partition ID, and store the new partition ID in ``_task``.

    Rows with equal keys stay colocated if they come from the same input partition, while other input partitions
    send theirs elsewhere. This allows partial aggregation like a map-side combine, but with a chosen partition
    size. Grouping by ``_task`` and any other columns needs no further shuffle.

    A DataFrame that already has ``_task`` is assumed to be partitioned this way and is returned unchanged.
    """
    if "_task" in df.columns:
        return df
    partition_id = F.pmod(
        F.hash(*keys).cast("long") + F.spark_partition_id(), F.lit(num_partitions)
    ).cast("int")
    return df.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")
