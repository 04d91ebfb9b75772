"""Shared DuckDB SQL fragments for the ``*_SQL`` statements defined alongside the jobs.

The ``*_CTE`` constants define common table expressions, and the functions build expressions or queries.
"""


def epoch_ms(timestamp: str) -> str:
    """Convert a timestamp to epoch milliseconds, rounding down. DuckDB's own ``epoch_ms`` rounds to nearest."""
    return f"floor(epoch_us({timestamp}) / 1000)::BIGINT"


def utc_date(millis: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor(({millis}) / 86400000)::INT)"


def utc_hour(millis: str) -> str:
    """Format epoch milliseconds as a two-digit UTC hour."""
    return f"strftime(make_timestamp(({millis}) * 1000), '%H')"


def utc_timestamp(column: str) -> str:
    """Convert a column to a timezone-naive UTC timestamp, preserving its name."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


def frequency_bucket(count: str) -> str:
    """Map a purchase count to its frequency bucket label."""
    return (
        f"CASE WHEN {count} > 10 THEN '10회 이상' WHEN {count} > 5 THEN '6-10회' "
        f"WHEN {count} > 1 THEN '2-5회' WHEN {count} = 1 THEN '1회' END"
    )


def timed_events_cte(source: str = "shop_events") -> str:
    """Build the ``timed`` CTE, which adds epoch milliseconds ``t``, UTC date and UTC hour to each event."""
    return f"""timed AS (
    SELECT *, {utc_date("t")} AS event_date, {utc_hour("t")} AS hour_label
    FROM (SELECT *, {epoch_ms("event_time")} AS t FROM {source}))"""


def chart_json(topic: str, title: str, labels: str, data: str) -> str:
    """Build the expression for a chart's JSON payload. All four arguments are SQL expressions."""
    return f"to_json({{type: {topic}, labels: {labels}, datasets: [{{label: {title}, data: {data}}}]}})::VARCHAR"


def union(*queries: str) -> str:
    """Combine complete queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({query})" for query in queries)


TIMED_EVENTS_CTE = timed_events_cte()

# DuckDB treats ``isnan`` as false when a Parquet file's statistics omit NaN, so check the string value instead.
IS_PAID = "event_type = 'purchase' AND price > 0 AND price::VARCHAR NOT LIKE '%nan'"
PAID_AMOUNT = f"CASE WHEN {IS_PAID} THEN coalesce(try_cast(price::VARCHAR AS DECIMAL(28, 6)), 0) END"

HOURS_CTE = "hours AS (SELECT printf('%02d', range) AS hour_label FROM range(24))"
BUCKETS_CTE = "buckets(slot, bucket) AS (VALUES (0, '1회'), (1, '2-5회'), (2, '6-10회'), (3, '10회 이상'))"

DECODED_CTE = r"""fields AS (
    SELECT *, doc ->> 'event_time' AS raw_time, doc ->> 'price' AS raw_price,
           replace(replace(doc ->> 'event_time', ' UTC', 'Z'), ' ', 'T') AS iso
    FROM (SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
          FROM log_messages)),
typed AS (
    SELECT shard, log_offset, received_at, payload, doc, raw_time,
           CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(regexp_replace(iso, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS event_time,
           doc ->> 'event_type' AS event_type, doc ->> 'category_code' AS category_code,
           doc ->> 'brand' AS brand, doc ->> 'user_id' AS user_id,
           CASE WHEN raw_price IS NULL THEN 0
                WHEN regexp_full_match(raw_price, '[-+0-9.eE]+|NaN') THEN try_cast(raw_price AS DOUBLE) END AS price
    FROM fields),
decoded AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'not_object' WHEN event_time IS NULL THEN 'bad_time'
                   WHEN price IS NULL THEN 'bad_price' END AS reason
    FROM typed)"""

LOG_EVENTS = f"""(WITH {DECODED_CTE}
    SELECT event_time, event_type, category_code, brand, user_id, price, received_at
    FROM decoded WHERE reason IS NULL)"""

VIEWS_CTE = """views AS (
    SELECT 'category_code' AS dim_name, category_code AS dim_value, * FROM timed
    WHERE event_type = 'view' AND category_code IS NOT NULL
    UNION ALL
    SELECT 'brand', brand, * FROM timed WHERE event_type = 'view' AND brand IS NOT NULL)"""

WINDOWS_CTE = """windows AS (
    SELECT dim_name, dim_value, window_start_ms, count(*) AS views, count(DISTINCT user_id) AS viewers
    FROM (SELECT dim_name, dim_value, t - 3600000 AS window_start_ms FROM views
          UNION SELECT dim_name, dim_value, t + 1 FROM views)
    JOIN views USING (dim_name, dim_value)
    WHERE t BETWEEN window_start_ms AND window_start_ms + 3600000
    GROUP BY ALL)"""

STREAM_TIME_CTE = """clocked AS (
    SELECT *, greatest(t, max(t) OVER (PARTITION BY dim_name ORDER BY epoch_us(received_at)
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS clock
    FROM views)"""

OPENED_WINDOWS_CTE = """live_windows AS (
    SELECT dim_name, dim_value, end_ms - 3600000 AS window_start_ms, count(*) AS views
    FROM (SELECT dim_name, dim_value, t AS end_ms FROM clocked WHERE t = clock
          UNION SELECT dim_name, dim_value, t + 3600001 FROM clocked WHERE t + 3600000 >= clock)
    JOIN clocked USING (dim_name, dim_value)
    WHERE t BETWEEN end_ms - 3600000 AND end_ms AND clock <= end_ms
    GROUP BY ALL)"""

LIVE_WINDOWS_CTE = f"{STREAM_TIME_CTE}, {OPENED_WINDOWS_CTE}"

BUYERS_CTE = f"""buyers AS (
    SELECT user_id, count(*) AS purchases, {frequency_bucket("count(*)")} AS bucket, sum({PAID_AMOUNT}) AS spend
    FROM timed WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id)"""

SPENDERS_CTE = f"""{BUYERS_CTE},
spenders AS (
    SELECT *, (10 * position // count(*) OVER ())::INT AS decile
    FROM (SELECT *, row_number() OVER (ORDER BY spend DESC, user_id) - 1 AS position
          FROM buyers WHERE spend IS NOT NULL))"""

LATEST_COUNTS_CTE = """latest_counts AS (
    SELECT dim_name, window_start_ms, dim_value, view_count, change_seq FROM view_count_changes
    QUALIFY row_number() OVER (PARTITION BY dim_name, window_start_ms, dim_value ORDER BY change_seq DESC) = 1)"""


def ranking_charts(window_counts: str) -> str:
    """Build the query for top-ten chart messages from a relation of window counts."""
    title = "if(dim_name = 'brand', 'Brand View Per Hour', 'Category View Per Hour')"
    return f"""
SELECT topic, window_start_ms::VARCHAR AS key, {chart_json("topic", title, "labels[:10]", "data[:10]")} AS value
FROM (SELECT if(dim_name = 'brand', 'brand_views', 'category_views') AS topic, dim_name, window_start_ms,
             list(dim_value ORDER BY views DESC, dim_value) AS labels, list(views ORDER BY views DESC) AS data
      FROM {window_counts} GROUP BY ALL)"""


def view_chart(dimension: str, source: str = "shop_events") -> str:
    """Build the view chart query for one dimension, counting all views regardless of lateness."""
    dim_windows = f"(FROM windows WHERE dim_name = '{dimension}')"
    return f"WITH {timed_events_cte(source)}, {VIEWS_CTE}, {WINDOWS_CTE} {ranking_charts(dim_windows)}"


def live_view_chart(dimension: str) -> str:
    """Build the view chart query for one dimension, matching the final output of a streaming run over the log."""
    dim_windows = f"(FROM live_windows WHERE dim_name = '{dimension}')"
    return f"WITH {timed_events_cte(LOG_EVENTS)}, {VIEWS_CTE}, {LIVE_WINDOWS_CTE} {ranking_charts(dim_windows)}"


def _histogram_chart(topic: str, title: str) -> str:
    payload = chart_json(
        f"'{topic}'", f"'{title}'", "list(label ORDER BY slot)", "list(n ORDER BY slot)"
    )
    return f"SELECT '{topic}' AS topic, 'all' AS key, {payload} AS value FROM bars HAVING sum(n) > 0"


def hourly_users_chart(source: str = "shop_events") -> str:
    """Build the chart query for distinct users per hour of day."""
    return f"""
WITH {timed_events_cte(source)}, {HOURS_CTE},
bars AS (SELECT hour_label AS slot, hour_label AS label, count(DISTINCT user_id) AS n
         FROM hours LEFT JOIN timed USING (hour_label) GROUP BY ALL)
{_histogram_chart("hourly_users", "Hourly Active Users")}"""


def purchase_frequency_chart(source: str = "shop_events") -> str:
    """Build the chart query for users per purchase frequency bucket."""
    return f"""
WITH {timed_events_cte(source)}, {BUYERS_CTE}, {BUCKETS_CTE},
bars AS (SELECT slot, bucket AS label, count(user_id) AS n FROM buckets LEFT JOIN buyers USING (bucket) GROUP BY ALL)
{_histogram_chart("purchase_frequency", "User Purchase Frequency")}"""


def hourly_users_per_key(source: str = "shop_events") -> str:
    """Build a query that returns one message for each hour of day with active users."""
    return f"""
WITH {timed_events_cte(source)},
bars AS (SELECT hour_label, count(DISTINCT user_id) AS n, [printf('%02d', h) FOR h IN range(24)] AS labels
         FROM timed WHERE user_id IS NOT NULL GROUP BY hour_label)
SELECT 'hourly_users' AS topic, hour_label AS key,
       {chart_json("topic", "'Hourly Active Users'", "labels", "[if(h = hour_label, n, 0) FOR h IN labels]")} AS value
FROM bars"""


def purchase_frequency_per_key(source: str = "shop_events") -> str:
    """Build a query for one message per frequency bucket reached, using ``row_number`` as the running count."""
    return f"""
WITH {BUCKETS_CTE},
numbered AS (SELECT row_number() OVER (PARTITION BY user_id) AS k FROM {source}
             WHERE event_type = 'purchase' AND user_id IS NOT NULL),
bars AS (SELECT *, (SELECT list(bucket ORDER BY slot) FROM buckets) AS labels
         FROM (SELECT {frequency_bucket("k")} AS own, count(*) AS n FROM numbered GROUP BY ALL))
SELECT 'purchase_frequency' AS topic, own AS key,
       {chart_json("topic", "'User Purchase Frequency'", "labels", "[if(b = own, n, 0) FOR b IN labels]")} AS value
FROM bars"""


DECILE_BARS_CTE = f"""{SPENDERS_CTE},
bars AS (SELECT range::INT AS slot, printf('P%d-%d', 10 * range, 10 * range + 10) AS label, count(user_id) AS n
         FROM range(10) LEFT JOIN spenders ON decile = range GROUP BY ALL)"""


def spend_decile_chart(source: str = "shop_events") -> str:
    """Build the chart query for customers per spend decile, ranking every customer explicitly."""
    return f"WITH {timed_events_cte(source)}, {DECILE_BARS_CTE} {_histogram_chart('decile', 'Customer Count Per Decile')}"


def lifetime_charts(source: str) -> str:
    """Build the query for the three all-time charts."""
    return union(
        hourly_users_chart(source),
        purchase_frequency_chart(source),
        spend_decile_chart(source),
    )


def all_charts(source: str) -> str:
    """Build the query for all five charts, counting all views regardless of lateness."""
    return union(
        view_chart("category_code", source),
        view_chart("brand", source),
        lifetime_charts(source),
    )
