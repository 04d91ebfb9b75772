"""Readers for the tables stored at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aislewatch import storage
from aislewatch.schemas import TABLE_SCHEMAS, column_names

# Approximate micro-batch input size per core when processing a backlog of files.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the storage path of a table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an entire table as a batch."""
    return storage.read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's existing files and any that are added later."""
    return stream_files(
        spark, table_path(data_dir, table_name), "parquet", TABLE_SCHEMAS[table_name]
    )


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed events table."""
    return read_table(spark, data_dir, "shop_events")


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log table."""
    return read_table(spark, data_dir, "log_messages")


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a directory or a single file, capping bytes per micro-batch unless ``options`` set another limit."""
    options = dict(options or {})
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            str(BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    if storage.is_file(spark, path):
        path = _single_file_glob(path)
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    return reader.load(path).select(column_names(schema))


def _single_file_glob(file_path: str) -> str:
    """Build a glob that matches one file, since Spark's file stream source only accepts directories and globs."""
    return re.sub(r"([^/]+)$", r"{\1}", file_path)
