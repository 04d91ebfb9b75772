"""Compute the full revision history of the live charts from a stored event log in batch, without replaying it.

A *refresh* occurs at every multiple of an interval in arrival time and includes the events received before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.functions.tiers import (
    DECILES,
    FREQUENCY_LOWER_BOUNDS,
    decile_size,
    frequency_bucket_index,
)
from aislewatch.functions.time import (
    MINUTE_MS,
    period_number,
    period_start,
    received_ms,
)
from aislewatch.operators import charts
from aislewatch.operators.feeds import DIMENSION_KEYS, DIMENSIONS, dimension_views
from aislewatch.operators.lateness import clip_to_open_windows, with_stream_time
from aislewatch.operators.ordered import with_running_sums
from aislewatch.operators.ranking import TOP_K, WINDOW_KEYS, top_k
from aislewatch.operators.skew import repartition_with_salt
from aislewatch.operators.sliding import WINDOW_MS, time_block, span_length
from aislewatch.operators.tallies import COUNTER_KEYS, to_counter_increments
from aislewatch.workspace import estimate_partitions

REFRESH_MS = 5 * MINUTE_MS

# Number of refreshes covered by one sweep. Views for an hour's windows arrive over about 25 five-minute refreshes.
REFRESHES_PER_PAGE = 32

# Each view produces two windows per dimension, and a window's history is the size of two or three narrow rows.
_ROWS_PER_EVENT = 5 * len(DIMENSIONS)

_BAR_COLUMNS = [f"bar{slot}" for slot in range(len(charts.HOURLY_USERS.labels))]


def _next_refresh(interval_ms: int) -> Column:
    if interval_ms < 1:
        raise ValueError(f"The refresh interval must be positive, but is {interval_ms}")
    return period_start(received_ms(), interval_ms) + interval_ms


def _build_count_deltas(
    events: DataFrame, interval_ms: int, size_ms: int, num_partitions: int
) -> DataFrame:
    """Compute the count delta (``step``) per key, window end and refresh at which the views first appear (``shown``).

    ``opened`` is set to that refresh if those views open the window. A span that crosses a block boundary is added
    again at the start of the new block, which keeps blocks independent. Refreshes are numbered from the epoch.
    """
    views = F.col("views")
    block_start = period_start(F.col("until_ms"), span_length(size_ms))
    start_edge = (F.col("from_ms"), views, F.col("on_time") > 0)
    carryover_edge = (
        F.when(block_start > F.col("from_ms"), block_start),
        views,
        F.lit(False),
    )
    end_edge = (F.col("until_ms"), -views, F.lit(True))
    edges = F.stack(F.lit(3), *start_edge, *carryover_edge, *end_edge).alias(
        "window_end_ms", "step", "opens"
    )
    spans = clip_to_open_windows(
        with_stream_time(dimension_views(events), width=num_partitions), size_ms
    )
    spans = spans.withColumn(
        "shown", period_number(_next_refresh(interval_ms), interval_ms)
    )
    return (
        repartition_with_salt(spans, [*DIMENSION_KEYS, "shown"], num_partitions)
        .select("_task", *DIMENSION_KEYS, "shown", edges)
        .filter(F.col("window_end_ms").isNotNull())
        .groupBy("_task", *DIMENSION_KEYS, "shown", "window_end_ms")
        .agg(
            F.sum("step").alias("step"),
            F.when(F.max("opens"), F.col("shown")).alias("opened"),
        )
        .drop("_task")
    )


def _explode_to_pages(deltas: DataFrame) -> DataFrame:
    """Replicate each delta to every ``page`` of its block in which it is visible. Most blocks have a single page.

    A page is a range of consecutive refreshes, identified by the first. Nothing changes from its end to ``next_page``.
    """
    block_window = Window.partitionBy("block", *DIMENSION_KEYS)
    shown = F.col("shown")
    return (
        deltas.withColumn(
            "own_page",
            shown - (shown - F.min(shown).over(block_window)) % REFRESHES_PER_PAGE,
        )
        .withColumn("pages", F.sort_array(F.collect_set("own_page").over(block_window)))
        .select("*", F.posexplode("pages").alias("place", "page"))
        .filter(F.col("own_page") <= F.col("page"))
        .select(
            *deltas.columns,
            "page",
            F.get("pages", F.col("place") + 1).alias("next_page"),
        )
    )


def _build_count_histories(
    events: DataFrame, interval_ms: int, size_ms: int, num_partitions: int
) -> DataFrame:
    """Return one row per live window and page, with its ``counts`` at each refresh from ``since`` onward.

    A row is valid strictly between ``since`` and ``next_page``, with its last count carried forward. The sweep keeps
    one running sum per refresh in a page, which avoids shuffling views or windows once per refresh.
    """
    window_end = F.col("window_end_ms")
    page = F.col("page")
    opened = F.col("opened")
    deltas = _build_count_deltas(
        events, interval_ms, size_ms, num_partitions
    ).withColumn("block", time_block(window_end, size_ms))
    # With this ordering, the last row for a window end has the complete sums and the earliest opening refresh.
    page_window = Window.partitionBy("block", *DIMENSION_KEYS, "page").orderBy(
        window_end, opened.desc_nulls_first()
    )
    running_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"sum{offset}": F.expr(f"sum(if(shown < page + {offset}, step, 0))").over(
            running_window
        )
        for offset in range(REFRESHES_PER_PAGE + 1)
    }
    prior_sum, *page_sums = map(F.col, running_sums)
    first_pos = F.greatest(opened, page) - page + 1
    last_pos = F.greatest(F.array_position("sums", page_sums[-1]), first_pos)
    initial_count = F.array(F.when(opened < page, prior_sum).otherwise(0))
    return (
        _explode_to_pages(deltas.repartition(num_partitions, "block", *DIMENSION_KEYS))
        .withColumns(
            {**running_sums, "next_end_ms": F.lead(window_end).over(page_window)}
        )
        .filter(
            ~window_end.eqNullSafe(F.col("next_end_ms"))
            & opened.isNotNull()
            & (page_sums[-1] > 0)
        )
        .withColumn("sums", F.array(*page_sums))
        .select(
            *DIMENSION_KEYS,
            (window_end - size_ms).alias("window_start_ms"),
            (F.greatest(opened, page) - 1).alias("since"),
            "next_page",
            F.concat(
                initial_count,
                F.slice(
                    "sums",
                    first_pos.cast("int"),
                    (last_pos - first_pos + 1).cast("int"),
                ),
            ).alias("counts"),
        )
    )


def count_changes(
    events: DataFrame, interval_ms: int = REFRESH_MS, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Return each live window's updated ``views`` at every ``refresh_ms`` where it opens or its count increases."""
    offset = F.col("place")
    return (
        _build_count_histories(
            events, interval_ms, size_ms, estimate_partitions(events, _ROWS_PER_EVENT)
        )
        .select("*", F.posexplode("counts").alias("place", "views"))
        .filter(F.col("views") > F.get("counts", offset - 1))
        .withColumn("refresh_ms", (F.col("since") + offset) * interval_ms)
        .select(*DIMENSION_KEYS, "window_start_ms", "refresh_ms", "views")
    )


def _top_k_bars_at(histories: Column, refresh: Column, k: int) -> Column:
    """Return a window's top ``k`` dimension values at a refresh, each with ``views`` and an ``is_revised`` flag."""

    def is_valid_at_refresh(history: Column) -> Column:
        return (history["since"] < refresh) & (
            history["next_page"].isNull() | (refresh < history["next_page"])
        )

    def to_sortable_bar(history: Column) -> Column:
        counts = history["counts"]
        offset = refresh - history["since"]
        views, prev_views = (
            F.get(counts, F.least(i, F.size(counts) - 1).cast("int"))
            for i in (offset, offset - 1)
        )
        return F.struct(
            (-views).alias("fewer_views"),
            history["dim_value"].alias("dim_value"),
            views.alias("views"),
            (views > prev_views).alias("is_revised"),
        )

    ranked_bars = F.sort_array(
        F.transform(F.filter(histories, is_valid_at_refresh), to_sortable_bar)
    )
    return F.filter(F.slice(ranked_bars, 1, k), lambda bar: bar["views"] > 0)


def view_chart_revisions(
    events: DataFrame,
    interval_ms: int = REFRESH_MS,
    size_ms: int = WINDOW_MS,
    k: int = TOP_K,
) -> DataFrame:
    """Return each view chart's message at every ``refresh_ms`` where ``count_changes`` affects the chart.

    The histories of all dimension values are collected once per window start, then ranked for every refresh. Among
    values with identical histories only the first ``k`` can reach the top ``k``, so the long tail is pruned first.
    """

    def get_refreshes(history: Column) -> Column:
        return F.sequence(
            history["since"] + 1, history["since"] + F.size(history["counts"]) - 1
        )

    def build_snapshot(refresh: Column) -> Column:
        return F.struct(
            refresh * interval_ms, _top_k_bars_at(F.col("histories"), refresh, k)
        )

    num_partitions = estimate_partitions(events, _ROWS_PER_EVENT)
    history_cols = ("since", "next_page", "counts")
    histories = _build_count_histories(
        events, interval_ms, size_ms, num_partitions
    ).repartition(num_partitions, *WINDOW_KEYS)
    refreshes = F.array_distinct(F.flatten(F.transform("histories", get_refreshes)))
    rankings = (
        top_k(histories, [*WINDOW_KEYS, *history_cols], ["dim_value"], k)
        .groupBy(*WINDOW_KEYS)
        .agg(F.collect_list(F.struct("dim_value", *history_cols)).alias("histories"))
        .select(
            *WINDOW_KEYS,
            F.inline(F.transform(refreshes, build_snapshot)).alias(
                "refresh_ms", "bars"
            ),
        )
    )
    return charts.build_messages_from_bars(
        rankings.filter(F.array_contains("bars.is_revised", True)), per=["refresh_ms"]
    )


def lifetime_chart_revisions(events: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each lifetime chart's ``value`` and 1-based ``revision`` at every ``order_by`` step that changes it.

    Only the first few increments of a user's counter affect a bar, and Spark selects those before the shuffle. The
    charts are running sums of the resulting bucket transitions.
    """
    increments = top_k(
        to_counter_increments(events, charts.LIFETIME_TOPICS, order_by),
        COUNTER_KEYS,
        order_by,
        FREQUENCY_LOWER_BOUNDS[-1],
    )
    is_frequency = F.col("topic") == charts.PURCHASE_FREQUENCY.topic
    count = F.col("rank")
    transitions = increments.filter(
        F.when(is_frequency, count.isin(*FREQUENCY_LOWER_BOUNDS)).otherwise(count == 1)
    ).withColumns(
        {
            "enters": F.when(is_frequency, frequency_bucket_index(count)).otherwise(
                F.col("tally")
            ),
            "leaves": F.when(is_frequency, frequency_bucket_index(count - 1)),
        }
    )
    net_changes = [
        F.count_if(F.col("enters") == slot) - F.count_if(F.col("leaves") == slot)
        for slot in range(len(_BAR_COLUMNS))
    ]
    deltas = (
        transitions.groupBy("topic", *order_by)
        .agg(F.array(*net_changes).alias("net"))
        .filter(F.array_max("net") > 0)
    )
    sum_exprs = {
        "revision": F.lit(1),
        **{bar: F.col("net")[slot] for slot, bar in enumerate(_BAR_COLUMNS)},
    }
    bars_by_chart = {
        charts.HOURLY_USERS: _BAR_COLUMNS,
        charts.PURCHASE_FREQUENCY: _BAR_COLUMNS[: len(FREQUENCY_LOWER_BOUNDS)],
        charts.SPEND_DECILES: [
            decile_size(F.lit(decile), F.col(_BAR_COLUMNS[0]))
            for decile in range(DECILES)
        ],
    }
    payloads = [
        F.when(
            F.col("topic") == chart.topic,
            charts.build_histogram_json(chart, F.array(*heights)),
        )
        for chart, heights in bars_by_chart.items()
    ]
    totals = with_running_sums(deltas, ["topic"], order_by, sum_exprs)
    return totals.select(
        "topic", "revision", *order_by, F.coalesce(*payloads).alias("value")
    )


def chart_revisions(
    events: DataFrame,
    interval_ms: int = REFRESH_MS,
    size_ms: int = WINDOW_MS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the message for each of the five charts at every ``refresh_ms`` where it is new or has changed."""
    lifetime_revisions = lifetime_chart_revisions(
        events.withColumn("refresh_ms", _next_refresh(interval_ms)), ["refresh_ms"]
    )
    view_revisions = view_chart_revisions(events, interval_ms, size_ms, k)
    return view_revisions.unionByName(
        lifetime_revisions.drop("revision").withColumn(
            "key", F.lit(charts.WHOLE_CHART_KEY)
        )
    )
