"""Test tokenization, range coding and token files with lossless round trips. All corruption is simulated."""

import os
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from aislewatch.llm import range_coder, token_files, tokenization
from aislewatch.llm.range_coder import IDS_PER_BLOCK
from tests.llm.corpus import edge_case_documents, generate_text

VOCABULARY = 50_257


@cache
def encoders(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return tokenization.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(text, name=token_files.DEFAULT_TOKENIZER):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


TEXT_FRAGMENTS = [
    *" \n\t.,'s1é한🛒\x00\x1c\x7f\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
]
TEXT_FRAGMENTS += [" ", " ", "word", "'ll", "<|endoftext|>"]
TEXTS = (
    st.none()
    | st.text(max_size=20)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@pytest.mark.parametrize("name", [token_files.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=250)
@given(texts=st.lists(TEXTS, max_size=6))
def test_cached_encoder_matches_reference_tokenizer(name, texts):
    ids, lengths = encoders(name)[0].encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    expected = [reference_token_ids(text, name) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_CACHE_BYTES", 100)
    for text in (generate_text(1), generate_text(2)):
        assert encoders(token_files.DEFAULT_TOKENIZER)[0].encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


def make_second_order_sequence(length):
    """Generate IDs that are determined by the previous two IDs but poorly predicted by the previous one alone."""
    ids = [0, 1]
    while len(ids) < length:
        ids.append((ids[-1] + 3 * ids[-2]) % 11)
    return np.array(ids)


RNG = np.random.default_rng(0)


@pytest.mark.parametrize(
    ("ids", "vocabulary", "most_bits"),
    [
        pytest.param(np.zeros(0, int), 1, 0, id="nothing"),
        pytest.param(np.array([VOCABULARY - 1]), VOCABULARY, 64, id="one id"),
        pytest.param(np.zeros(IDS_PER_BLOCK + 1, int), 1, 0.1, id="constant"),
        pytest.param(
            RNG.integers(0, 1 << 21, 3 * IDS_PER_BLOCK), 1 << 21, 22, id="noise"
        ),
        pytest.param(
            RNG.geometric(0.1, 20 * IDS_PER_BLOCK - 7), VOCABULARY, 5.3, id="order 0"
        ),
        pytest.param(
            np.ravel(RNG.integers(0, 64, (3000, 1)) + [0, 100]),
            VOCABULARY,
            4.5,
            id="order 1",
        ),
        pytest.param(
            make_second_order_sequence(IDS_PER_BLOCK), VOCABULARY, 0.5, id="order 2"
        ),
    ],
)
def test_range_coder_round_trips_within_bit_budget(ids, vocabulary, most_bits):
    blocks = range_coder.encode(ids, vocabulary)
    assert np.array_equal(range_coder.decode(blocks, vocabulary), ids)
    assert 8 * sum(len(block.code) for block in blocks) <= most_bits * len(ids)


def test_blocks_are_independent_and_validated():
    ids = np.array(
        reference_token_ids(generate_text("long", 6000))[: 2 * IDS_PER_BLOCK + 50]
    )
    _, middle, last = range_coder.encode(ids, VOCABULARY)
    assert range_coder.encode(ids[IDS_PER_BLOCK : 2 * IDS_PER_BLOCK], VOCABULARY) == [
        middle
    ]
    assert np.array_equal(range_coder.decode([last], VOCABULARY), ids[-50:])
    for corrupt_block in (
        last._replace(code=last.code[::-1]),
        last._replace(ids_crc=1),
    ):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode([corrupt_block], VOCABULARY)
    with pytest.raises(ValueError, match="vocabulary"):
        range_coder.encode(np.array([VOCABULARY]), VOCABULARY)


def test_edge_case_documents_round_trip_in_order_and_corruption_is_detected(
    spark, load, tmp_path
):
    rows = [(i, generate_text(i)) for i in range(40)] + edge_case_documents()
    token_files.write_tokens(load(rows), str(tmp_path), segment_bytes=2000)
    result = sorted(
        token_files.read_tokens(spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in result] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n)
    )
    assert [row.start for row in result] == list(
        accumulate((row.n_tokens for row in result[:-1]), initial=0)
    )
    assert Counter((row.doc_id, *row.token_ids) for row in result) == Counter(
        (n, *reference_token_ids(t), 0) for n, t in rows
    )
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.token_ids))
        for row in result
    )

    corrupt_path = min(tmp_path.glob("*.tokens"))
    corrupt_path.write_bytes(corrupt_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match=f"{corrupt_path.name}.*damaged"):
        token_files.read_tokens(spark, str(tmp_path), with_ids=False).collect()
    with pytest.raises(range_coder.CorruptBlockError, match="header"):
        token_files.unpack_segment(b"TOKS")


def test_empty_input(spark, load, tmp_path):
    token_files.write_tokens(load([]), str(tmp_path))
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
