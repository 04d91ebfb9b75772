"""Explicit input table schemas, so jobs do not have to open files for schema inference."""

from pyspark.sql.types import StructType

EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "category_code",
    "brand",
    "user_id",
    "price",
)

EVENT_SCHEMA = "event_time timestamp, event_type string, category_code string, brand string, user_id string, price double"

TABLE_SCHEMAS = {
    "shop_events": f"{EVENT_SCHEMA}, received_at timestamp",
    "log_messages": "shard bigint, log_offset bigint, received_at timestamp, payload string",
    "view_count_changes": (
        "change_seq bigint, dim_name string, window_start_ms bigint, dim_value string, view_count bigint"
    ),
    "buyer_changes": "change_seq bigint, user_id string, event_time timestamp, purchases bigint, total_spend double",
}


def column_names(schema: str) -> list[str]:
    """Return a DDL schema's column names. Readers select these to drop columns added by partition discovery."""
    return StructType.fromDDL(schema).names
