"""Top-k ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

TOP_K = 10

WINDOW_KEYS = ("window_start_ms", "dim_name")


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = TOP_K,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``rank``.

    Spark applies the limit before and after the shuffle, so even a huge group shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def view_ranking_order() -> list[Column | str]:
    """Return the sort order for view rankings. Ties are broken by ``dim_value`` to keep results deterministic."""
    return [F.desc("views"), "dim_value"]


def top_k_per_window(
    counts: DataFrame, k: int = TOP_K, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most viewed values per window start time, dimension and any ``extra_keys``."""
    return top_k(counts, [*WINDOW_KEYS, *extra_keys], view_ranking_order(), k)


def full_ranking_window(extra_keys: Sequence[str] = ()) -> WindowSpec:
    """Return an ordered window spec over a whole ranking. It adds no shuffle or sort after ``top_k_per_window``."""
    rank_window = Window.partitionBy(*WINDOW_KEYS, *extra_keys).orderBy(
        *view_ranking_order()
    )
    return rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
