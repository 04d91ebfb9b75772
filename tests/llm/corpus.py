"""Small corpora. All words and documents here are made up for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ka lo mi ne su ta ri po vé gü an el".split()
WORDS = [
    "the",
    "of",
    "and",
    "to",
    *(a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]),
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]

COLUMN_TYPES = {
    "text": pa.string(),
    "source": pa.string(),
    "url": pa.string(),
    "html": pa.string(),
    "kind": pa.string(),
    "embedding": pa.list_(pa.float64()),
}

# Names that the operators use for their outputs or on the way, and one that is awkward to quote.
CONFLICTING_COLUMNS = [
    "score",
    "predicted",
    "key",
    "row",
    "node",
    "_salt",
    "copy",
    "rank",
    "position",
    "secrets",
    "start",
    "a.b",
]


def generate_text(seed, words=80):
    """Sentences and lines of Zipf-distributed words."""
    rng = random.Random(seed)
    ends = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=words)
    return (
        "".join(map(str.__add__, rng.choices(WORDS, _ZIPF_WEIGHTS, k=words), ends))
        .strip(" ,.\n")
        .capitalize()
        + "."
    )


def edge_case_documents():
    """(doc_id, text) with nulls, empty and very long texts, repeated rows and repeated ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "Word"),
        (904, "ÉCOLE İ 한글\xa0🛒 x\x00y \x1f"),
        (905, generate_text("long", 30_000)),
        (906, generate_text("twice")),
        (906, generate_text("twice")),
        (907, generate_text("one of two")),
        (907, generate_text("the other")),
        (None, generate_text("no id")),
        (None, None),
        (-3, generate_text("negative")),
    ]


def make_table(rows, columns="doc_id text"):
    """Tuples as an Arrow table. Columns are integers unless ``TYPES`` says otherwise."""
    names = columns.split()
    schema = pa.schema({name: COLUMN_TYPES.get(name, pa.int64()) for name in names})
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def make_table_with_conflicting_columns(rows, columns="doc_id text"):
    """The same, with extra columns whose names clash."""
    result = make_table(rows, columns)
    for name in CONFLICTING_COLUMNS:
        if name not in result.column_names:
            result = result.append_column(
                name, pa.array(["extra"] * len(rows), pa.string())
            )
    return result


def write(folder, name, content, files=3):
    """Store a table as several files, so that its rows lie in several partitions."""
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True)
    for number in range(files):
        dealt = pa.array(range(number, len(content), files), pa.int64())
        pq.write_table(content.take(dealt), path / f"{number}.parquet")
    return str(path)


def collect_row_counts(frame, *columns):
    """A small frame's rows with their multiplicities."""
    return Counter(map(tuple, frame.select(*columns or ["*"]).collect()))


def connected_components(count, links):
    """The set of indices that each index is connected with."""
    groups = [{index} for index in range(count)]
    for a, b in links:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    return groups


def min_non_null_id(ids):
    """The least id that is not null, if there is one."""
    return min((value for value in ids if value is not None), default=None)
