"""Test WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from aislewatch.llm import jobs, warc, warc_format
from aislewatch.llm.warc_format import Gap, Record, format_record, recover_records
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, generate_text

COLUMNS = "page_id url html"
PAGES = [
    *[
        (i, f"http://example.com/{i}", f"<p>{generate_text(i % 20)}</p>")
        for i in range(30)
    ],
    *[(i, "http://example.com/hot", "<p>copy</p>") for i in range(100, 130)],
    (200, None, None),
    (201, "", ""),
    (
        202,
        "http://example.com/a b\r\nWARC-Type: x/é",
        "\r\n\r\nWARC/1.1\r\n\r\n한글 🛒\x00",
    ),
    (203, "http://example.com/long", generate_text("long", 30_000)),
    *[(204, "http://example.com/twice", "twice")] * 2,
    (204, "http://example.com/other", "same id"),
    (None, "http://example.com/none", "<p>copy</p>"),
    (None, "http://example.com/none", "no id"),
]


def make_record(index, compress):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{index}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(
        fields, f"WARC/1.0\r\n{generate_text(index, 40 * index)}".encode(), compress
    )


def salvage_records(data):
    return list(recover_records(pa.BufferReader(data)))


def test_all_pages_round_trip_with_payloads(spark, tmp_path):
    corpus.write(
        tmp_path, "pages", corpus.make_table_with_conflicting_columns(PAGES, COLUMNS)
    )
    out_dir = tmp_path / "a folder"
    expected = Counter()
    responses = {}
    for page_id, _, html in sorted(
        PAGES, key=lambda page: (page[0] is not None, page[0]), reverse=True
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", responses[payload])
            if payload in responses
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
        responses.setdefault(payload, page_id)
    assert (
        collect_row_counts(jobs.page_archives(spark, str(tmp_path), str(out_dir)))
        == expected
    )
    assert spark.read.parquet(f"{out_dir}/quarantine").isEmpty()

    records = warc.resolve_revisits(
        warc.read_archives(spark, f"{out_dir}/archives", f"{tmp_path}/gaps")
    ).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in records) == Counter(
        (p[0], p[2] or "") for p in PAGES
    )
    assert len({row.record_id for row in records}) == len(PAGES)
    assert {None, "http://example.com/a%20b%0D%0AWARC-Type:%20x/%C3%A9"} < {
        row.url for row in records
    }
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (out_dir / "archives").glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
        and decompressed.count(b"<p>copy</p>") == 1
    )


@pytest.mark.parametrize("compress", [True, False], ids=["gzip", "plain"])
def test_recovers_all_intact_records_and_accounts_for_every_byte(compress):
    records = [make_record(i, compress) for i in range(12)]
    rng = random.Random(5)
    archive = b"".join(records)
    byte_ranges = list(pairwise(accumulate(map(len, records), initial=0)))
    blocks = [item.block for item in salvage_records(archive)]
    for _ in range(150):
        start = rng.randrange(len(archive))
        end = start + rng.choice([0, 1, 30, 2000, len(archive)])
        junk = rng.choice(
            [b"", b"?", b"\x1f\x8b\x08junk", b"WARC/1.1\r\n", bytes(9000)]
        )
        corrupted = archive[:start] + junk + archive[end:]
        items = salvage_records(corrupted)
        intact_blocks = {
            block
            for block, (low, high) in zip(blocks, byte_ranges, strict=True)
            if high <= start or low >= end
        }
        assert (
            intact_blocks
            <= {item.block for item in items if isinstance(item, Record)}
            <= set(blocks)
        )
        assert [*(item.offset for item in items), len(corrupted)] == [
            0,
            *accumulate(item.length for item in items),
        ]


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/7.1", "no version line"),
        (b"WARC-Date:", b"WARC-Date", "malformed field"),
        (b"WARC-Type", b"WARC-Typo", "required field is missing or repeated"),
        (b"Content-Length: ", b"Content-Length: -", "length is not a number"),
        (b"Content-Length: ", b"Content-Length: 99", "record is cut off"),
        (b".\r\n\r\n", b"..\r\n\r\n", "record does not end at its length"),
        (b".\r\n\r\n", b"!\r\n\r\n", "block digest differs"),
    ],
)
def test_reports_reason_for_each_validation_failure(old, new, problem):
    corrupted = make_record(1, False).replace(old, new, 1)
    gap, recovered = salvage_records(corrupted + make_record(2, False))
    assert (
        gap == Gap(0, len(corrupted), problem)
        and recovered.fields["warc-record-id"] == "<urn:test:2>"
    )


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "deflated"])
@pytest.mark.parametrize("tail", [b"", b"\xff" * 70_000], ids=["cut off", "corrupt"])
def test_recovers_records_before_corruption_in_single_member_gzip(level, tail):
    records = [make_record(i, False) for i in range(30)]
    archive = gzip.compress(b"".join(records), level)
    prefix = archive[: len(archive) * 2 // 3]
    intact_bytes = len(zlib.decompressobj(31).decompress(prefix))
    expected = [
        i
        for i, end in enumerate(accumulate(map(len, records)))
        if end + 10 <= intact_bytes
    ]
    items = salvage_records(prefix + tail + make_record(99, True))
    record_ids = [
        item.fields["warc-record-id"] for item in items if isinstance(item, Record)
    ]
    assert len(expected) > 15 and record_ids == [
        f"<urn:test:{i}>" for i in [*expected, 99]
    ]
    assert [item[:2] for item in items if isinstance(item, Gap)] == [
        (0, len(prefix + tail))
    ]


def test_corruption_inside_large_gzip_member_preserves_earlier_records(monkeypatch):
    monkeypatch.setattr(warc_format, "_WINDOW_BYTES", 10_000)
    records = [make_record(i, False) for i in range(30)]
    rng = random.Random(6)
    archive = gzip.compress(b"".join(records))
    blocks = [item.block for item in salvage_records(archive + make_record(99, True))]
    assert len(blocks) == 31
    for _ in range(60):
        start = rng.randrange(20, len(archive) - 100)
        intact_bytes = len(zlib.decompressobj(31).decompress(archive[:start]))
        num_intact = sum(
            end + 10 <= intact_bytes for end in accumulate(map(len, records))
        )
        items = salvage_records(
            archive[:start]
            + rng.randbytes(50)
            + archive[start + 50 :]
            + make_record(99, True)
        )
        recovered = [item.block for item in items if isinstance(item, Record)]
        assert (
            recovered[:num_intact] == blocks[:num_intact]
            and recovered[-1] == blocks[-1]
        )
        assert Counter(recovered) <= Counter(blocks) and any(
            isinstance(item, Gap) for item in items
        )


def test_corrupt_gzip_member_yields_only_verified_records():
    record_without_digest = make_record(1, False).replace(
        b"WARC-Block-Digest", b"X-Former-Digest"
    )
    member = gzip.compress(
        record_without_digest + make_record(2, False) + make_record(3, False)
    )
    recovered, gap = salvage_records(member[:-8] + bytes(8))
    assert recovered.fields["warc-record-id"] == "<urn:test:2>" and gap == Gap(
        0, len(member), "gzip member is corrupt"
    )


def test_large_gzip_member_is_streamed_with_bounded_memory():
    record, num_copies = make_record(100, False), 6000
    data = gzip.compress(record * num_copies, 1)
    tracemalloc.start()
    type_counts = Counter(type(item) for item in recover_records(pa.BufferReader(data)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert type_counts == {Record: num_copies} and peak < len(record) * num_copies / 4


def test_gaps_in_stored_archives_are_logged(spark, load, tmp_path):
    pages = load(PAGES[:60], COLUMNS)
    archive_dir = tmp_path / "archives"
    manifest = warc.write_archives(
        pages, str(archive_dir), min_revisit_bytes=100, archive_bytes=2000
    ).collect()
    assert sum(row.records for row in manifest) == 60 and len(manifest) > 10
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(archive_dir))
    corrupt_path = archive_dir / manifest[0].file
    [lost_record, *_] = salvage_records(data := corrupt_path.read_bytes())
    corrupt_path.write_bytes(data[:40] + bytes(8) + data[48:])

    records = warc.read_archives(spark, str(archive_dir), f"{tmp_path}/gaps")
    assert (
        records.count() == 59
        and records.filter("page_id >= 100 AND record_type = 'revisit'").isEmpty()
    )
    [gap] = spark.read.parquet(f"{tmp_path}/gaps").collect()
    assert (
        gap.file.endswith(corrupt_path.name)
        and (gap.offset, gap.length) == (0, lost_record.length)
        and "gzip" in gap.problem
    )


def test_empty_input(spark, tmp_path):
    corpus.write(tmp_path, "pages", corpus.make_table([], COLUMNS))
    assert jobs.page_archives(spark, str(tmp_path)).isEmpty()
