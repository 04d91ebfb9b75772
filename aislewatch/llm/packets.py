"""Grouped processing of compressed NumPy arrays, for records too small to shuffle efficiently as rows.

A single token takes over 30 bytes as a Spark row, but about 4 bytes in a packed array. Spark groups and shuffles
the packets like any other rows.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from aislewatch.workspace import session_options, get_shuffle_partitions

PACKET_SCHEMA = "key long, kind long, sender long, body binary"

_BATCH_BYTES = 4 << 20
_ARRAY_HEADER = struct.Struct("<3sQB")

# Megabyte-sized rows need small batches and row groups. Shuffle files can be cleaned up once a step completes.
_STEP_OPTIONS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#body": "false",
    "parquet.block.size": str(4 * _BATCH_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


class Packet(NamedTuple):
    """Serialized arrays for the group ``key``. Within a group, packets are sorted by ``kind``, then ``sender``."""

    key: int
    kind: int
    sender: int
    body: bytes

    @classmethod
    def of(cls, key: int, kind: int, sender: int, *arrays: np.ndarray) -> "Packet":
        """Serialize 1-D arrays, compressing each byte plane separately and omitting all-zero high-order planes."""
        parts = []
        compressor = zstandard.ZstdCompressor(level=1)
        for array in map(np.ascontiguousarray, arrays):
            n_planes = (
                int(array.view(f"u{array.itemsize}").max(initial=0)).bit_length() + 7
            ) // 8
            parts.append(
                _ARRAY_HEADER.pack(array.dtype.str.encode(), len(array), n_planes)
            )
            for byte_index in range(n_planes):
                plane = compressor.compress(
                    array.view(np.uint8)[byte_index :: array.itemsize].copy()
                )
                parts += [len(plane).to_bytes(4, "little"), plane]
        return cls(int(key), int(kind), int(sender), b"".join(parts))

    def arrays(self) -> list[np.ndarray]:
        """Deserialize the arrays in the packet body."""
        arrays = []
        body = memoryview(self.body)
        decompressor = zstandard.ZstdDecompressor()
        while body:
            dtype, length, n_planes = _ARRAY_HEADER.unpack_from(body)
            array = np.zeros(length, dtype.decode())
            body = body[_ARRAY_HEADER.size :]
            for byte_index in range(n_planes):
                end = 4 + int.from_bytes(body[:4], "little")
                plane = decompressor.decompress(body[4:end])
                body = body[end:]
                array.view(np.uint8)[byte_index :: array.itemsize] = np.frombuffer(
                    plane, np.uint8
                )
            arrays.append(array)
        return arrays


class PacketReader:
    """Streaming reader for one group's packets, which must be consumed in ``kind`` order."""

    def __init__(self, packets: Iterator[Packet]):
        self._packets = packets
        self._next = next(packets, None)

    def each(self, kind: int) -> Iterator[Packet]:
        """Yield the packets of the given kind."""
        while self._next is not None and self._next.kind == kind:
            packet, self._next = self._next, next(self._packets, None)
            yield packet

    def only(self, kind: int, n_arrays: int) -> list[np.ndarray]:
        """Return the arrays from the single packet of this kind, or ``n_arrays`` empty arrays if it is missing."""
        packets = list(self.each(kind))
        return packets[0].arrays() if packets else [np.zeros(0, np.int64)] * n_arrays


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Packet]:
    """Convert record batches with ``PACKET_SCHEMA`` to packets."""
    return (Packet(**row) for batch in batches for row in batch.to_pylist())


def to_batches(packets: Iterable[Packet]) -> Iterator[pa.RecordBatch]:
    """Convert packets to record batches with ``PACKET_SCHEMA``."""
    buffered_rows, buffered_bytes = [], 0
    for packet in packets:
        buffered_rows.append(packet._asdict())
        buffered_bytes += len(packet.body)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows)


def per_key(
    func: Callable[[int, PacketReader], Iterable],
    *dfs: DataFrame,
    schema: str | None = None,
) -> DataFrame:
    """Shuffle packets by key and apply ``func`` to each group.

    ``func`` must yield packets, or record batches if ``schema`` is given.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(from_batches(batches), attrgetter("key"))
        results = (
            item for key, group in groups for item in func(key, PacketReader(group))
        )
        return results if schema else to_batches(results)

    partitioned_df = reduce(DataFrame.unionByName, dfs).repartition(
        get_shuffle_partitions(dfs[0].sparkSession), "key"
    )
    return partitioned_df.sortWithinPartitions("key", "kind", "sender").mapInArrow(
        process_partition, schema or PACKET_SCHEMA
    )


def checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back, truncating its lineage."""
    with session_options(df.sparkSession, _STEP_OPTIONS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
