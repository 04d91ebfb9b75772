"""Quarantine table for messages that failed to decode."""

from pyspark.sql import DataFrame

from aislewatch.operators.decode import get_rejected_messages


def batch_partition_path(table_path: str, batch_id: int) -> str:
    """Return a batch's partition path in an append-only table. Retrying the batch overwrites this partition."""
    return f"{table_path}/batch_id={batch_id}"


def quarantine(decoded_df: DataFrame, table_path: str, batch_id: int = 0) -> None:
    """Write a decoded batch's rejected messages. Rejects are rare, so rebalance to avoid many small files."""
    get_rejected_messages(decoded_df).hint("rebalance").write.parquet(
        batch_partition_path(table_path, batch_id), mode="overwrite"
    )
