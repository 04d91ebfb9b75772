"""Test helpers for reading file streams and simulating crashes."""

from pathlib import Path

from aislewatch.schemas import TABLE_SCHEMAS
from aislewatch.sources.tables import stream_files, table_path

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}


def read_file_stream(spark, data_dir, table="shop_events"):
    """Read a table as a stream with one file per micro-batch."""
    return stream_files(
        spark,
        table_path(data_dir, table),
        "parquet",
        TABLE_SCHEMAS[table],
        ONE_FILE_PER_BATCH,
    )


def list_committed_batches(checkpoint_dir) -> list[int]:
    """Return the sorted batch IDs in the checkpoint's commit log."""
    return sorted(
        int(path.name)
        for path in Path(checkpoint_dir, "query", "commits").glob("[0-9]*")
    )


def remove_last_commit(checkpoint_dir) -> None:
    """Delete the last commit to simulate a crash between a batch's writes and its commit, so Spark replays it."""
    last_batch_id = list_committed_batches(checkpoint_dir)[-1]
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        Path(checkpoint_dir, "query", "commits", filename).unlink()
