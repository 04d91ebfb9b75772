"""Test winnowing-based decontamination against a brute-force n-gram comparison."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewatch.llm import decontamination, jobs
from tests.llm import corpus
from tests.llm.corpus import collect_row_counts, edge_case_documents, generate_text


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def compute_expected_overlaps(docs, benchmark, window):
    """Yield (doc_id, word count, matched positions, matched item IDs) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions |= set(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), frozenset(matched_positions), frozenset(
            item_ids - {None}
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=12, max_size=40), st.integers(1, 12))
def test_window_fingerprint_is_independent_of_position(words, window):
    hashes = np.array(words, np.uint64)
    for start, (position, fingerprint) in enumerate(
        zip(*decontamination.winnow(hashes, window), strict=True)
    ):
        [offset], [slice_fingerprint] = decontamination.winnow(
            hashes[start : start + window], window
        )
        assert (start + offset, slice_fingerprint) == (position, fingerprint)


@pytest.mark.parametrize("window", [5, 10])
def test_matches_brute_force_on_small_vocabulary(load, window):
    rng = random.Random(window)
    vocabulary = "abcd" if window == 5 else "ab"
    docs = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(70))))
        for doc_id in range(80)
    ]
    benchmark = [
        (item_id, " ".join(rng.choices(vocabulary, k=rng.randrange(window - 2, 22))))
        for item_id in range(12)
    ]
    actual_rows = decontamination.find_contamination(
        load(docs), load(benchmark, "item_id text"), window
    ).collect()
    covered_positions = [
        [position for span in row.spans for position in range(*span)]
        for row in actual_rows
    ]
    assert [row.n_hit for row in actual_rows] == [
        len(set(positions)) for positions in covered_positions
    ]
    assert Counter(
        (row.doc_id, row.n_words, frozenset(positions), frozenset(row.item_ids))
        for row, positions in zip(actual_rows, covered_positions, strict=True)
    ) == Counter(compute_expected_overlaps(docs, benchmark, window))


def test_edge_case_documents_and_benchmark_items(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(25))
    benchmark = [
        (10, passage),
        (9, passage),
        (9, passage),
        (2, "한글\xa0🛒"),
        (None, "no such id"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (1, f"{generate_text('long', 30_000)} {passage.upper().replace(' ', '_, ')}"),
        (2, " ".join(passage.split()[3:12])),
        (3, " ".join(passage.split()[3:13])),
        (907, "there is no such id"),
        (None, passage),
        *edge_case_documents(),
    ]
    input_dfs = [
        spark.read.parquet(
            corpus.write(
                tmp_path, "documents", corpus.make_table_with_conflicting_columns(docs)
            )
        ),
        spark.read.parquet(
            corpus.write(
                tmp_path,
                "benchmark",
                corpus.make_table_with_conflicting_columns(benchmark, "item_id text"),
            )
        ),
    ]
    expected = list(compute_expected_overlaps(docs, benchmark, 10))

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    assert collect_row_counts(jobs.benchmark_overlap(spark, str(tmp_path))) == Counter(
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hash_item_ids(item_ids),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in expected
    )
    clean_df = decontamination.drop_contaminated(*input_dfs)
    assert clean_df.schema == input_dfs[0].schema
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        doc for doc, row in zip(docs, expected, strict=True) if not row[2]
    )


def test_empty_tables(load):
    assert decontamination.find_contamination(
        load([]), load([(1, "a b")], "item_id text")
    ).isEmpty()
    [row] = decontamination.find_contamination(
        load([(1, "a b")]), load([], "item_id text")
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [], False)
