"""Writer for Parquet tables with a small number of partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aislewatch.workspace import session_options

# Spark falls back to sorting a task's remaining rows at this many open files. Each open file buffers one row group.
_MAX_OPEN_FILES = 6
_ROW_GROUP_BYTES = 32 * 1024 * 1024


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "error"
) -> None:
    """Write Parquet partitioned by ``partition_by``. A task writes up to five partitions at once without sorting."""
    options = {
        "partitionOverwriteMode": "static",
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    with session_options(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
    ):
        df.write.partitionBy(*partition_by).options(**options).parquet(path, mode=mode)
