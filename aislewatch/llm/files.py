"""File I/O for formats without a Spark writer, on any filesystem that Arrow can access from the executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from aislewatch import storage


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output directory, raising ``FileExistsError`` if it is not empty."""
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return storage.qualify_path(spark, folder)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(address, safe=":/@"))


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``address`` on success.

    A failed task leaves at most a hidden temporary file, and task retries are idempotent.
    """
    file_system, path = _resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
