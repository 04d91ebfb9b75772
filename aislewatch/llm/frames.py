"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a composite key that identifies a row even when ids are null or duplicated.

    Keys sort by ``id`` with nulls last. Rows with the same id and content share a key.
    """
    row_id = F.col(id_column).cast("long")
    content_hash = F.xxhash64(content_column)
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        content_hash.alias("content"),
    )


def doc_id_hash_bucket(num_buckets: int) -> Column:
    """Assign each document a deterministic bucket: the CRC-32 of its decimal ``doc_id`` modulo ``num_buckets``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_buckets
