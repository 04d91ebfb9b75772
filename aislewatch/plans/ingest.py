"""Jobs that decode, validate, ingest and route the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.operators import decode, feeds, quality
from aislewatch.plans import sql_parts as sql
from aislewatch.schemas import EVENT_COLUMNS
from aislewatch.sinks.folders import write_partitioned
from aislewatch.sinks.quarantine import quarantine
from aislewatch.sources.tables import log_messages, shop_events, stream_table
from aislewatch.streaming import landing
from aislewatch.streaming.runtime import StreamSettings
from aislewatch.workspace import new_run_dir


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid log messages into typed events with their shard and offset."""
    events = decode.get_valid_events(decode.decode(log_messages(spark, data_dir)))
    return events.select("shard", "log_offset", *EVENT_COLUMNS)


DECODE_EVENTS_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT shard, log_offset, {sql.utc_timestamp("event_time")}, event_type, category_code, brand, user_id, price
FROM decoded WHERE reason IS NULL"""


def decode_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write messages that fail decoding to a quarantine table, with the raw payload and rejection reason."""
    quarantine_path = f"{out_dir or new_run_dir(spark, 'decode_rejects')}/quarantine"
    quarantine(decode.decode(log_messages(spark, data_dir)), quarantine_path)
    return spark.read.parquet(quarantine_path).select(
        "shard", "log_offset", "payload", "reason"
    )


DECODE_REJECTS_SQL = f"WITH {sql.DECODED_CTE} SELECT shard, log_offset, payload, reason FROM decoded WHERE reason NOT NULL"


def strict_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a job with ``on_error="fail"`` would stop in each shard, without raising on invalid messages."""
    return decode.find_first_decode_failures(log_messages(spark, data_dir))


STRICT_LOG_CHECK_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT shard, count(*) AS messages, count(reason) AS invalid_messages,
       min(log_offset) FILTER (reason IS NOT NULL) AS first_invalid_offset,
       count(*) FILTER (faults_so_far = 0) AS read_before_stop
FROM (SELECT *, count(reason) OVER (PARTITION BY shard ORDER BY log_offset) AS faults_so_far FROM decoded)
GROUP BY shard"""


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw time string in the log with its parsed timestamp, epoch milliseconds and UTC hour."""
    return decode.normalize_times(log_messages(spark, data_dir).drop("received_at"))


NORMALIZE_EVENT_TIME_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.timed_events_cte("decoded")}
SELECT shard, log_offset, raw_time, {sql.utc_timestamp("event_time")}, t AS event_ms, hour_label
FROM timed WHERE raw_time IS NOT NULL"""


def land_event_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the log into a date-partitioned event table and a quarantine table, and return daily summary counts."""
    out_dir = out_dir or new_run_dir(spark, "land_event_log")
    messages = stream_table(spark, data_dir, "log_messages")
    settings = StreamSettings(f"{out_dir}/checkpoint", interval)
    landing.start_landing(
        messages, f"{out_dir}/events", f"{out_dir}/quarantine", settings
    ).awaitTermination()
    return (
        landing.read_landed_events(spark, f"{out_dir}/events")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(feeds.is_view()).alias("views"),
            F.count_if(feeds.is_purchase()).alias("purchases"),
            F.count_distinct("user_id").alias("users"),
        )
    )


LAND_EVENT_LOG_SQL = f"""
WITH {sql.timed_events_cte(sql.LOG_EVENTS)}
SELECT event_date, count(*) AS events, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS users
FROM timed GROUP BY event_date"""


def drop_resent_events_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the log into a deduplicated event table, dropping duplicates regardless of how late they arrive."""
    out_dir = out_dir or new_run_dir(spark, "drop_resent_events")
    messages = stream_table(spark, data_dir, "log_messages")
    settings = StreamSettings(f"{out_dir}/checkpoint", interval)
    landing.start_resend_removal(
        messages, f"{out_dir}/events", f"{out_dir}/quarantine", settings
    ).awaitTermination()
    return landing.read_deduplicated_events(spark, f"{out_dir}/events")


DROP_RESENT_EVENTS_STREAM_SQL = f"""
SELECT DISTINCT {sql.utc_timestamp("event_time")}, event_type, category_code, brand, user_id, price FROM {sql.LOG_EVENTS}"""


def route_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route events to the five filtered, keyed chart feeds and write them partitioned by feed."""
    feeds_path = f"{out_dir or new_run_dir(spark, 'route_events')}/feeds"
    routed = feeds.route(shop_events(spark, data_dir))
    write_partitioned(routed, feeds_path, ["feed"], mode="overwrite")
    return spark.read.schema(routed.schema).parquet(feeds_path).select(routed.columns)


ROUTE_EVENTS_SQL = f"""
WITH {sql.TIMED_EVENTS_CTE}
SELECT feed, feed_key, {sql.utc_timestamp("event_time")}, user_id, price
FROM (SELECT 'category_views' AS feed, category_code AS feed_key, * FROM timed WHERE event_type = 'view'
      UNION ALL SELECT 'brand_views', brand, * FROM timed WHERE event_type = 'view'
      UNION ALL SELECT 'hourly_users', hour_label, * FROM timed WHERE user_id IS NOT NULL
      UNION ALL SELECT 'purchase_frequency', user_id, * FROM timed WHERE event_type = 'purchase'
      UNION ALL SELECT 'decile', user_id, * FROM timed WHERE {sql.IS_PAID})
WHERE feed_key IS NOT NULL"""


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with missing fields (skipped by the charts) and duplicates (double-counted), per arrival date."""
    return quality.event_quality_report(shop_events(spark, data_dir))


EVENT_QUALITY_REPORT_SQL = f"""
SELECT {sql.utc_date(sql.epoch_ms("received_at"))} AS received_date, count(*) AS events,
       count(*) FILTER (user_id IS NULL) AS no_user,
       count(*) FILTER (event_type = 'view' AND category_code IS NULL) AS views_no_category,
       count(*) FILTER (event_type = 'view' AND brand IS NULL) AS views_no_brand,
       count(*) FILTER (event_type = 'purchase' AND NOT ({sql.IS_PAID})) AS unpaid_purchases,
       count(*) FILTER (copy_number > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY event_time, event_type, category_code, brand, user_id, price
                                   ORDER BY received_at) AS copy_number
      FROM shop_events)
GROUP BY ALL"""


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types producers send each day, exposing schema drift that decoding silently ignores or fills in."""
    return quality.schema_drift_report(log_messages(spark, data_dir))


LOG_SCHEMA_DRIFT_SQL = f"""
WITH {sql.DECODED_CTE},
objects AS (SELECT {sql.utc_date(sql.epoch_ms("received_at"))} AS received_date, doc,
                   count(*) OVER (PARTITION BY {sql.utc_date(sql.epoch_ms("received_at"))}) AS objects
            FROM fields WHERE doc IS NOT NULL),
entries AS (SELECT *, lower(json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))) AS kind
            FROM (SELECT *, unnest(list_distinct(json_keys(doc) || {list(EVENT_COLUMNS)})) AS field_name FROM objects))
SELECT received_date, field_name, json_type, count(*) AS messages, count(*) / any_value(objects) AS share,
       field_name IN {EVENT_COLUMNS} AS in_schema,
       received_date = min(received_date) OVER (PARTITION BY field_name, json_type) AS is_new
FROM (SELECT *, CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' WHEN kind = 'varchar' THEN 'string'
                     ELSE coalesce(kind, 'missing') END AS json_type FROM entries)
GROUP BY received_date, field_name, json_type"""
