"""Read and write a corpus as a single ordered stream of token ids in compressed binary files.

A folder contains one ``.tokens`` file per task and a Parquet ``manifest`` with one row per file segment. Each
segment holds whole documents and can be read independently. All numeric fields are little-endian:

    header     "TOKS", version, vocabulary size, document count, block count   (4 bytes each)
    documents  doc_id (8 bytes), has_id flag (1), token count (8)              (per document)
    blocks     id count, CRC-32 of the code, CRC-32 of the ids, byte length    (4 bytes each, per block)
    checksum   CRC-32 of everything above                                      (4 bytes)
    codes      the range-coded blocks; see ``range_coder``
"""

import os
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch import storage
from aislewatch.llm import files, range_coder
from aislewatch.llm.arrays import to_list_array, lengths_to_offsets
from aislewatch.llm.tokenization import Encoder, encoder_for
from aislewatch.operators.ordered import with_running_sums
from aislewatch.workspace import materialize, get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEGMENT_BYTES = 20 << 20

_MAGIC, _VERSION = b"TOKS", 1
_SEGMENT_HEADER = struct.Struct("<4s4I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_SEGMENT_SCHEMA = (
    "part long, file string, offset long, length long, n_docs long, n_tokens long"
)


def input_file_order() -> list[Column]:
    """Return ``order_by`` columns that preserve input file order for rows read directly from files."""
    file_name = F.input_file_name()
    return [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    order_by: Sequence[Column | str] = ("doc_id",),
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new folder in ascending ``order_by`` order.

    The tokenizer file is read on the driver; the default is loaded from ``TOKENIZER_DIR``. Null and empty texts
    produce only ``end_id``. Duplicate rows are preserved. Null sort keys come last, and ties are broken by a hash of
    the text. Other columns are ignored, and empty input produces an empty manifest. The manifest is written last,
    so a folder without one is incomplete.
    """
    spark = docs.sparkSession
    folder = files.require_empty_folder(spark, folder)
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = spark.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    sort_keys = [f"key{index}" for index in range(len(order_by))]
    sort_order = [F.asc_nulls_last(key) for key in sort_keys]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text", *order_by)
        .toDF("doc_id", "text", *sort_keys)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_order)
        .sortWithinPartitions(*sort_order, F.xxhash64("text"))
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_part,
        folder=folder,
        definition=definition,
        end_id=end_id,
        segment_bytes=segment_bytes,
    )
    segments = materialize(
        sorted_docs.mapInArrow(write_partition, _SEGMENT_SCHEMA)
    ).withColumn("stream", F.lit(0))
    manifest = with_running_sums(
        segments, ["stream"], ["part", "offset"], {"end": F.col("n_tokens")}
    )
    manifest.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "stream", "end"
    ).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start`` (stream offset), ``n_tokens``, ``ids_crc32`` and ``token_ids``.

    Every block is decoded and verified, even when ``with_ids`` is false and ``token_ids`` is omitted. Corrupt data
    fails the job with an error that names the file.
    """
    folder = storage.qualify_path(spark, folder)
    segments = storage.read_parquet(
        spark, f"{folder}/manifest", f"{_SEGMENT_SCHEMA}, start long"
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", token_ids array<int>" * with_ids
    )
    read_partition = partial(_read_segments, folder=folder, with_ids=with_ids)
    return segments.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).mapInArrow(read_partition, schema)


def pack_segment(documents: np.ndarray, ids: np.ndarray, vocab_size: int) -> bytes:
    """Serialize a document table and its token ids into a segment."""
    blocks = range_coder.encode(ids, vocab_size)
    block_table = np.array([(*block[:3], len(block.code)) for block in blocks], "<u4")
    header = _SEGMENT_HEADER.pack(
        _MAGIC, _VERSION, vocab_size, len(documents), len(blocks)
    )
    metadata = header + documents.tobytes() + block_table.tobytes()
    return b"".join(
        [
            metadata,
            zlib.crc32(metadata).to_bytes(4, "little"),
            *(block.code for block in blocks),
        ]
    )


def unpack_segment(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a segment into its document table and token ids."""
    magic, version, vocab_size, n_docs, n_blocks = _SEGMENT_HEADER.unpack(
        data[: _SEGMENT_HEADER.size].ljust(_SEGMENT_HEADER.size)
    )
    block_table_offset = _SEGMENT_HEADER.size + n_docs * _DOCUMENT_DTYPE.itemsize
    checksum_offset = block_table_offset + n_blocks * 16
    checksum = zlib.crc32(data[:checksum_offset]).to_bytes(4, "little")
    if (magic, version, checksum) != (
        _MAGIC,
        _VERSION,
        data[checksum_offset : checksum_offset + 4],
    ):
        raise range_coder.CorruptBlockError(
            "the header is damaged or of an unknown version"
        )
    block_table = np.frombuffer(data, "<u4", 4 * n_blocks, block_table_offset).reshape(
        -1, 4
    )
    codes = [
        data[start:end]
        for start, end in pairwise(
            checksum_offset + 4 + lengths_to_offsets(block_table[:, 3])
        )
    ]
    blocks = [
        range_coder.EncodedBlock(*entry[:3], code)
        for entry, code in zip(block_table.tolist(), codes, strict=True)
    ]
    return np.frombuffer(
        data, _DOCUMENT_DTYPE, n_docs, _SEGMENT_HEADER.size
    ), range_coder.decode(blocks, vocab_size)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into segments, flushing after the document that brings a segment to at least ``segment_bytes``."""
    buffer, remaining_bytes = [], segment_bytes
    for batch in batches:
        while len(batch):
            cum_bytes = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                + _DOCUMENT_DTYPE.itemsize
            )
            n_rows = min(np.searchsorted(cum_bytes, remaining_bytes) + 1, len(batch))
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cum_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], segment_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _tokenize(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = encoder.encode(batch["text"])
    has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents = np.rec.fromarrays(
        [batch["doc_id"].fill_null(0).to_numpy(), has_id, lengths + 1], _DOCUMENT_DTYPE
    )
    return documents, np.insert(ids, np.cumsum(lengths), end_id)


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    segment_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a single file and yield the manifest rows for its segments."""
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    encoder = encoder_for(definition.value)
    file_name = f"part-{partition_id:06d}.tokens"
    offset = 0
    segments = []
    vocab_size = max(encoder.vocabulary_size, end_id + 1)
    with files.create_file(f"{folder}/{file_name}") as stream:
        for batch in _split_into_segments(chain([first_batch], batches), segment_bytes):
            documents, ids = _tokenize(batch, encoder, end_id)
            # The range coder allocates its tables with NumPy, which cannot reuse memory retained by Arrow's pool.
            pa.default_memory_pool().release_unused()
            length = stream.write(pack_segment(documents, ids, vocab_size))
            segments.append(
                {
                    "offset": offset,
                    "length": length,
                    "n_docs": len(documents),
                    "n_tokens": len(ids),
                }
            )
            offset += length
    yield pa.RecordBatch.from_pylist(
        [{"part": partition_id, "file": file_name} | segment for segment in segments]
    )


def _read_segments(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(f"{folder}/{segment['file']}") as stream:
            data = stream.read_at(segment["length"], segment["offset"])
        try:
            documents, ids = unpack_segment(data)
        except range_coder.CorruptBlockError as error:
            raise range_coder.CorruptBlockError(
                f"{segment['file']}, segment at {segment['offset']}: {error}"
            ) from error
        offsets = lengths_to_offsets(documents["n_tokens"])
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                range_coder.ids_crc32(ids[start:end])
                for start, end in pairwise(offsets)
            ],
        }
        if with_ids:
            columns["token_ids"] = to_list_array(ids.view(np.int32), np.diff(offsets))
        yield pa.record_batch(columns)
