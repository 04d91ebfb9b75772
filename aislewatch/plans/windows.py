"""Jobs that return one-hour sliding window view counts in tabular form."""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.operators import lateness, leaders, popularity, ranking, sliding
from aislewatch.operators.decode import get_valid_events, decode
from aislewatch.plans import sql_parts as sql
from aislewatch.sinks.quarantine import quarantine
from aislewatch.sources.tables import log_messages, shop_events
from aislewatch.streaming.window_repair import SlidingCountTable
from aislewatch.workspace import cached, new_run_dir


def sliding_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per category and per brand in every distinct one-hour sliding window."""
    return sliding.sliding_view_counts(shop_events(spark, data_dir))


SLIDING_VIEW_COUNTS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.WINDOWS_CTE}
SELECT dim_name, dim_value, window_start_ms, window_start_ms + 3600000 AS window_end_ms, views FROM windows"""


def window_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten values per dimension and window start, as ranked in the view charts."""
    top_k_df = ranking.top_k_per_window(sliding_view_counts(spark, data_dir))
    return top_k_df.select("dim_name", "window_start_ms", "rank", "dim_value", "views")


WINDOW_TOP_TEN_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.WINDOWS_CTE}
SELECT dim_name, window_start_ms,
       row_number() OVER (PARTITION BY dim_name, window_start_ms ORDER BY views DESC, dim_value)::INT AS rank,
       dim_value, views
FROM windows QUALIFY rank <= 10"""


def sliding_counts_no_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming job's sliding window counts (no grace period) from the stored arrival order."""
    return lateness.sliding_counts_no_grace(shop_events(spark, data_dir))


SLIDING_COUNTS_NO_GRACE_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.LIVE_WINDOWS_CTE}
SELECT dim_name, dim_value, window_start_ms, window_start_ms + 3600000 AS window_end_ms, views FROM live_windows"""


def late_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late (partially counted) and dropped views in the streaming charts, per arrival date."""
    return lateness.late_view_report(shop_events(spark, data_dir))


LATE_VIEW_REPORT_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.STREAM_TIME_CTE}
SELECT dim_name, {sql.utc_date(sql.epoch_ms("received_at"))} AS received_date, count(*) FILTER (clock = t) AS on_time,
       count(*) FILTER (clock - t BETWEEN 1 AND 3600000) AS late, count(*) FILTER (clock - t > 3600000) AS dropped,
       max(clock - t) AS max_lag_ms
FROM clocked GROUP BY ALL"""


def clock_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stream time jumps caused by producer clock skew, with the late and dropped views due to each."""
    return lateness.detect_stream_time_jumps(shop_events(spark, data_dir))


CLOCK_JUMP_REPORT_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.STREAM_TIME_CTE},
compared AS (
    SELECT *, greatest(t + 3600001 - clock, 0) AS windows_joined,
           greatest(t + 3600001 - greatest(t, max(t) FILTER (t < {sql.epoch_ms("received_at")} + 60000) OVER (
               PARTITION BY dim_name ORDER BY epoch_us(received_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0) - windows_joined AS windows_lost
    FROM clocked)
SELECT dim_name, clock AS clock_ms, min({sql.epoch_ms("received_at")}) FILTER (t = clock) AS received_ms,
       clock - received_ms AS lead_ms, count(*) FILTER (windows_lost > 0 AND windows_joined > 0) AS late,
       count(*) FILTER (windows_lost > 0 AND windows_joined = 0) AS dropped
FROM compared GROUP BY dim_name, clock HAVING lead_ms >= 60000"""


def live_replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the streaming undercount caused by late views, per category, against a full replay."""
    return lateness.live_replay_drift(shop_events(spark, data_dir))


LIVE_REPLAY_DRIFT_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.WINDOWS_CTE}, {sql.LIVE_WINDOWS_CTE}
SELECT dim_value AS category_code, count(*) AS replay_windows, count(*) FILTER (live.views IS NULL) AS missing_windows,
       count(*) FILTER (live.views < replay.views) AS short_windows,
       max(replay.views - coalesce(live.views, 0)) AS max_shortfall
FROM windows replay LEFT JOIN live_windows live USING (dim_name, dim_value, window_start_ms)
WHERE dim_name = 'category_code' GROUP BY dim_value"""


def repair_sliding_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, load: int = 1
) -> DataFrame:
    """Initialize category counts from the stored events, merge in the log's views, and return the changed windows.

    To merge another log segment, run the job on that segment with the same ``out_dir`` and the next ``load``.
    """
    out_dir = out_dir or new_run_dir(spark, "repair_sliding_counts")
    count_table = SlidingCountTable(spark, f"{out_dir}/counts")
    count_table.open(shop_events(spark, data_dir))
    with cached(decode(log_messages(spark, data_dir))) as decoded_df:
        quarantine(decoded_df, f"{out_dir}/quarantine", load)
        count_table.merge(get_valid_events(decoded_df), load)
    return count_table.last_changes()


REPAIR_SLIDING_COUNTS_SQL = f"""
WITH old_state AS (WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.WINDOWS_CTE} FROM windows),
new_state AS (WITH {sql.timed_events_cte(f"(FROM shop_events UNION ALL BY NAME FROM {sql.LOG_EVENTS})")}, {sql.VIEWS_CTE},
              {sql.WINDOWS_CTE} FROM windows)
SELECT dim_value AS category_code, window_start_ms, old_state.views AS old_views, new_state.views AS new_views
FROM new_state LEFT JOIN old_state USING (dim_name, dim_value, window_start_ms)
WHERE dim_name = 'category_code' AND old_views IS DISTINCT FROM new_views"""


def trailing_hour_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by trailing-hour views at each view time, including those not viewed just then."""
    return leaders.trailing_top_k(shop_events(spark, data_dir))


TRAILING_HOUR_TOP_CATEGORIES_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, viewed AS (FROM timed WHERE event_type = 'view' AND category_code IS NOT NULL)
SELECT as_of_ms, row_number() OVER (PARTITION BY as_of_ms ORDER BY count(*) DESC, category_code)::INT AS rank,
       category_code, count(*) AS views
FROM (SELECT DISTINCT t AS as_of_ms FROM viewed) JOIN viewed ON t BETWEEN as_of_ms - 3600000 AND as_of_ms
GROUP BY as_of_ms, category_code QUALIFY rank <= 10"""


def peak_view_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding window with the most views for each category and brand."""
    return popularity.peak_view_windows(shop_events(spark, data_dir))


PEAK_VIEW_WINDOWS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}
SELECT dim_name, dim_value, max(n) AS peak_views, first(t ORDER BY n DESC, t) AS window_end_ms, count(*) AS total_views
FROM (SELECT *, count(*) OVER (PARTITION BY dim_name, dim_value ORDER BY t RANGE 3600000 PRECEDING) AS n FROM views)
GROUP BY ALL"""


def sliding_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct viewers per category and window, to distinguish broad interest from repeat views."""
    return popularity.sliding_distinct_viewers(shop_events(spark, data_dir))


SLIDING_DISTINCT_VIEWERS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}, {sql.VIEWS_CTE}, {sql.WINDOWS_CTE}
SELECT dim_value AS category_code, window_start_ms, views, viewers FROM windows WHERE dim_name = 'category_code'"""
