"""Report tables that are fully overwritten by each run of a batch job.

Each run writes a new ``run-<number>`` directory, and readers use the latest complete one. They never see partial
output or a mix of runs, and a failed run leaves the previous version current.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewatch import storage
from aislewatch.sinks.folders import write_partitioned

_RUN_DIR_PATTERN = re.compile(r"run-(\d+)")


def overwrite_report(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a report table with ``df`` and read it back."""
    spark = df.sparkSession
    run_dir = f"{path}/run-{max(_list_run_ids(spark, path), default=0) + 1}"
    write_partitioned(df, run_dir, partition_by)
    storage.write_json(spark, f"{run_dir}/_schema.json", df.schema.toDDL())
    storage.touch(spark, f"{run_dir}/_complete")
    return read_report(spark, path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report table from its latest completed run."""
    for run_id in sorted(_list_run_ids(spark, path), reverse=True):
        run_dir = f"{path}/run-{run_id}"
        if storage.exists(spark, f"{run_dir}/_complete"):
            return storage.read_parquet(
                spark, run_dir, storage.read_json(spark, f"{run_dir}/_schema.json")
            )
    raise FileNotFoundError(f"No run has finished writing {path}")


def _list_run_ids(spark: SparkSession, path: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_RUN_DIR_PATTERN.fullmatch, storage.list_names(spark, path))
        if match
    ]
