"""Read and write web pages as WARC archives. The reader recovers from corruption and reports skipped byte ranges."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewatch import storage
from aislewatch.llm import files
from aislewatch.llm.warc_format import (
    BLANK_LINE,
    Gap,
    Record,
    base32_sha1,
    format_record,
    recover_records,
)
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize, get_shuffle_partitions

ARCHIVE_BYTES = 1 << 30
PLACEHOLDER_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return one row per ``file``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the response
    record and the others become revisit records that refer to it. Ties produce a single response. Null ids rank
    lowest, null html is treated as empty, and a null url is written as ``about:invalid``. Characters not allowed in
    a header are percent-encoded. Other columns are ignored, and empty input writes no files.
    """
    folder = files.require_empty_folder(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.struct(
            F.unhex(F.sha1(payload)).alias("digest"),
            F.col("page_id").cast("long").alias("id"),
        ).alias("page"),
        "url",
        payload.alias("payload"),
    )
    duplicates = _find_duplicate_payloads(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
    )
    is_original = F.col("page.id").eqNullSafe(F.col("original")) & (F.col("copy") == 1)
    records = (
        hashed_pages.repartition(get_shuffle_partitions(pages.sparkSession), "page")
        .join(duplicates, "page", "left")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("page").orderBy("url"))
        )
        .withColumn("is_revisit", F.col("equals").isNotNull() & ~is_original)
        .select("page.*", "url", "payload", "copy", "original", "is_revisit")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_part,
        folder=folder,
        date=date,
        compress=compress,
        archive_bytes=archive_bytes,
    )
    return materialize(
        records.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def scan_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Scan a folder recursively for ``.warc`` and ``.warc.gz`` files, returning one row per valid record or gap.

    The result follows ``ENTRY_SCHEMA``. Gaps (corrupt byte ranges) populate only ``problem`` and their location. A
    record's payload is its block without any HTTP header, and ``payload_digest`` is the payload's Base32 SHA-1.
    Revisit records use their declared digest instead. A missing or empty folder returns no rows.
    """
    listing = storage.create_empty_df(spark, "path string")
    if storage.exists(spark, folder):
        listing = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
    paths = listing.select("path").repartitionByRange(
        get_shuffle_partitions(spark), "path"
    )
    entries = paths.mapInArrow(
        partial(_scan_files, with_payloads=with_payloads),
        from_arrow_schema(ENTRY_SCHEMA),
    )
    return entries.withColumn("page_id", F.col("page_id").try_cast("long"))


def read_archives(
    spark: SparkSession, folder: str, quarantine_path: str, with_payloads: bool = True
) -> DataFrame:
    """Return the valid records from ``scan_archives``, writing gaps to a new Parquet folder at ``quarantine_path``."""
    entries = materialize(scan_archives(spark, folder, with_payloads))
    is_gap = F.col("problem").isNotNull()
    entries.where(is_gap).select("file", "offset", "length", "problem").write.parquet(
        quarantine_path
    )
    return entries.where(~is_gap).drop("problem")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response record to fill in ``payload``, ``payload_bytes`` and ``original_page_id``.

    These columns are null for revisits whose response is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    originals = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_page_id"),
        "payload_bytes",
        "payload",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload")
    resolved = salted_join(
        revisits,
        originals.dropDuplicates(["refers_to"]),
        "refers_to",
        "record_id",
        "left",
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_duplicate_payloads(hashed_pages: DataFrame) -> DataFrame:
    """Return each ``page`` with a duplicated payload, its occurrence count (``equals``) and the ``original`` id."""
    pages = materialize(hashed_pages.select("page", "page.digest"))
    originals = pages.groupBy("digest").agg(
        F.max("page.id").alias("original"), F.count("*").alias("equals")
    )
    return (
        salted_join(pages, originals.where(F.col("equals") > 1), "digest", "page")
        .drop("digest")
        .distinct()
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    is_revisit = page["is_revisit"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page["digest"], page["id"], page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": (
            PLACEHOLDER_URL
            if page["url"] is None
            else quote(page["url"], safe=string.punctuation)
        ),
        "WARC-Payload-Digest": base32_sha1(page["digest"]),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(date, page["digest"], page["original"], 1)
            if is_revisit
            else None
        ),
        "Page-ID": page["id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    return format_record(
        fields,
        http_header + BLANK_LINE + (b"" if is_revisit else page["payload"]),
        compress,
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compress: bool,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's pages, rolling over to a new archive when the current one reaches ``archive_bytes``."""
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    records = (_format_page_record(page, date, compress) for page in pages)
    for file_index, first_record in enumerate(records):
        file_name = f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc{'.gz' * compress}"
        n_records = n_bytes = 0
        with files.create_file(f"{folder}/{file_name}") as stream:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "records": [n_records], "bytes": [n_bytes]}
        )


def _to_entry_row(entry: Record | Gap, with_payloads: bool) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    fields, payload = entry.fields, entry.block
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(BLANK_LINE)[2]
    is_revisit = fields["warc-type"] == "revisit"
    digest = (
        fields.get("warc-payload-digest", "")
        if is_revisit
        else base32_sha1(hashlib.sha1(payload).digest())
    )
    return {
        "offset": entry.offset,
        "length": entry.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "date": fields["warc-date"],
        "url": (
            url if (url := fields.get("warc-target-uri")) != PLACEHOLDER_URL else None
        ),
        "page_id": fields.get("page-id"),
        "payload_digest": digest.partition(":")[2] or None,
        "payload_bytes": len(payload),
        "payload": payload if with_payloads else None,
    }


def _scan_files(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        rows, batch_bytes = [], 0
        with files.open_file(path) as stream:
            for entry in recover_records(stream):
                rows.append({"file": path} | _to_entry_row(entry, with_payloads))
                batch_bytes += entry.length + rows[-1].get("payload_bytes", 0)
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
