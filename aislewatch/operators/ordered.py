"""Order-dependent calculations that scale to large or skewed groups.

A window function processes each group in a single task, which does not scale to a global user ranking or a hot key
with a third of the rows. These operators sort rows across the cluster and split them into small blocks. Each block
is processed independently, using one summary row from the preceding blocks. Group keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislewatch.workspace import materialize, get_shuffle_partitions

BLOCK_BITS = 16

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS_PER_RANGE = 33

Ordering = Sequence[Column | str]


def _assign_sorted_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, width: int | None = None
) -> DataFrame:
    """Add a ``_row`` ID increasing in sort order and a ``_block`` ID shared by at most 2**BLOCK_BITS adjacent rows.

    The input partition ID is the last range key, so even identical rows spread across tasks. The partition count is
    fixed because such rows compress so well that size-based coalescing would merge them again. Range boundaries
    are sampled, so the result is materialized to give every consumer and retry the same blocks.
    """
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            width or get_shuffle_partitions(df.sparkSession),
            *group_by,
            *order_by,
            "_source",
        )
        .sortWithinPartitions(*group_by, *order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("_row"))
    )
    return materialize(sorted_df).withColumn("_block", F.shiftright("_row", BLOCK_BITS))


def _preceding_blocks_window(group_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _within_block_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by, "_block").orderBy("_row")


def with_positions(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``."""
    blocks = _assign_sorted_blocks(df, group_by, order_by)
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_blocks_window(group_by)), F.lit(0)
    )
    offsets = (
        blocks.groupBy(*group_by, "_block")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .withColumn("_offset", preceding_count - F.col("_first_row"))
        .withColumn("group_size", F.sum("_rows").over(Window.partitionBy(*group_by)))
    )
    position = F.col("_row") + F.col("_offset")
    return blocks.join(offsets, [*group_by, "_block"]).select(
        *df.columns, position.alias("position"), "group_size"
    )


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add named running sums per group, including the current row. Each is null until its first non-null input."""
    return _with_running_aggregates(df, group_by, order_by, sums, F.sum).drop("_task")


def with_running_maxima(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    maxima: Mapping[str, Column],
    width: int | None = None,
) -> DataFrame:
    """Add named running maxima per group, including the current row. Each is null until its first non-null input.

    Rows are sorted into ``width`` partitions (default: the session's shuffle partitions), with the partition ID in
    ``_task``. Grouping by keys that include ``_task`` requires no shuffle.
    """
    return _with_running_aggregates(df, group_by, order_by, maxima, F.max, width)


def _with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    exprs: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    width: int | None = None,
) -> DataFrame:
    """Seed each block with an extra first row aggregating the preceding blocks. Blocks keep their range partition."""
    width = width or get_shuffle_partitions(df.sparkSession)
    blocks = _assign_sorted_blocks(df, group_by, order_by, width)
    preceding_window = _preceding_blocks_window(group_by)
    inputs = {f"_{name}": expr for name, expr in exprs.items()}
    seed_rows = (
        blocks.groupBy(*group_by, "_block")
        .agg(*[agg_func(expr).alias(name) for name, expr in inputs.items()])
        .withColumns({name: agg_func(name).over(preceding_window) for name in inputs})
    )
    running_window = _within_block_window([*group_by, "_task"]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_seed_row = F.col("_row").isNull()
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "_task",
            F.shiftright("_block", _ROW_BITS_PER_RANGE - BLOCK_BITS).cast("int"),
        )
        .repartitionById(width, "_task")
        .withColumns(
            {
                name: F.when(is_seed_row, F.col(name)).otherwise(expr)
                for name, expr in inputs.items()
            }
        )
        .withColumns({name: agg_func(name).over(running_window) for name in inputs})
        .filter(~is_seed_row)
        .select(
            *df.columns, *[F.col(f"_{name}").alias(name) for name in exprs], "_task"
        )
    )


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the given columns from the group's preceding row, or null for the first row."""
    blocks = _assign_sorted_blocks(df, group_by, order_by)
    row_struct = F.struct(*columns)
    boundary_rows = (
        blocks.groupBy(*group_by, "_block")
        .agg(F.max_by(row_struct, "_row").alias("_last"))
        .withColumn(
            "_carried",
            F.lag("_last").over(Window.partitionBy(*group_by).orderBy("_block")),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        blocks.withColumn(
            "_previous", F.lag(row_struct).over(_within_block_window(group_by))
        )
        .join(boundary_rows, [*group_by, "_block"], "left")
        .select(*df.columns, F.coalesce("_previous", "_carried").alias("previous"))
    )
