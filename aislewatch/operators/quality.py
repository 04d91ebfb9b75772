"""Data quality reports on events that the charts silently drop or double-count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewatch.functions.money import is_paid
from aislewatch.functions.time import received_ms, utc_date
from aislewatch.operators.feeds import has, is_purchase, is_view
from aislewatch.schemas import EVENT_COLUMNS


def event_quality_report(events: DataFrame) -> DataFrame:
    """Count duplicates and events missing a field required by a chart, per arrival date.

    The duplicate count is a date's total minus the distinct events first received on it, which avoids sorting.
    """
    dated_events = events.withColumn("received_date", utc_date(received_ms()))
    quality_counts = dated_events.groupBy("received_date").agg(
        F.count("*").alias("events"),
        F.count_if(~has("user_id")).alias("no_user"),
        F.count_if(is_view() & ~has("category_code")).alias("views_no_category"),
        F.count_if(is_view() & ~has("brand")).alias("views_no_brand"),
        F.count_if(is_purchase() & ~is_paid(F.col("price"))).alias("unpaid_purchases"),
    )
    first_seen_counts = (
        dated_events.groupBy(*EVENT_COLUMNS)
        .agg(F.min("received_date").alias("received_date"))
        .groupBy("received_date")
        .agg(F.count("*").alias("originals"))
    )
    duplicate_count = F.col("events") - F.coalesce("originals", F.lit(0))
    return quality_counts.join(first_seen_counts, "received_date", "left").select(
        *quality_counts.columns, duplicate_count.alias("repeats")
    )


def schema_drift_report(messages: DataFrame) -> DataFrame:
    """Count JSON objects by arrival date, top-level field and JSON type, including missing event fields."""
    parsed = messages.select(
        utc_date(received_ms()).alias("received_date"),
        F.explode(
            F.array(F.try_parse_json("payload").try_cast("map<string, variant>"))
        ).alias("fields"),
    )
    missing_fields = F.array_except(F.lit(list(EVENT_COLUMNS)), F.map_keys("fields"))
    observed_types = F.transform_values("fields", lambda _, value: _json_type(value))
    field_types = F.map_concat(
        observed_types,
        F.map_from_arrays(
            missing_fields, F.array_repeat(F.lit("missing"), F.size(missing_fields))
        ),
    )
    # Every object has exactly one entry per event field, even if missing, so any one field gives the object count.
    object_count = F.sum(
        F.when(F.col("field_name") == EVENT_COLUMNS[0], F.col("messages"))
    )
    first_seen_date = F.min("received_date").over(
        Window.partitionBy("field_name", "json_type")
    )
    return (
        parsed.filter(has("fields"))
        .select(
            "received_date", F.explode(field_types).alias("field_name", "json_type")
        )
        .groupBy("received_date", "field_name", "json_type")
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "share",
            F.col("messages") / object_count.over(Window.partitionBy("received_date")),
        )
        .withColumn("in_schema", F.col("field_name").isin(*EVENT_COLUMNS))
        .withColumn("is_new", F.col("received_date") == first_seen_date)
    )


def _json_type(value: Column) -> Column:
    type_names = {
        "VOID": "null",
        "STRI": "string",
        "BOOL": "boolean",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = F.create_map(
        *[F.lit(text) for pair in type_names.items() for text in pair]
    )
    prefix = F.coalesce(F.substring(F.schema_of_variant(value), 1, 4), F.lit("VOID"))
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))
