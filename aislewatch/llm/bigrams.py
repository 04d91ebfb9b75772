"""Corpus-wide word and bigram counts, partitioned over a 2D grid to avoid hot keys.

Documents are batched into chunks. Words are identified by a 64-bit hash, which is range-partitioned into stripes.
Each stripe assigns its own word IDs starting at 1, with 0 reserved for out-of-vocabulary words. A bigram belongs to
the grid cell whose row is the stripe of its context and whose column is the stripe of its word. This spreads even
the most frequent word over a full row and column, and each cell needs statistics from only two stripes.
"""

from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewatch.llm import packets
from aislewatch.llm.arrays import iter_utf8, hash_words
from aislewatch.llm.packets import PacketReader, Packet, per_key

# An empty token cannot collide with a real word. It also serves as the context of a document's first word.
END_TOKEN = b""

_MERGE_THRESHOLD = 1 << 20


class PacketKind(IntEnum):
    """Packet payload types, in the order the processing steps consume them."""

    VOCABULARY = 0
    CHUNK_WORDS = 1
    CHUNK = 2
    NUMBERS = 3
    PAIRS = 4
    PAIR_TABLES = 5
    CONTEXTS = 6
    ROOT = 7
    OCCURRENCES = 8
    CONTEXT_TALLY = 9
    WORD_TALLY = 10
    TOTALS = 11
    SCORES = 12


def filter_by_kind(df: DataFrame, *kinds: PacketKind) -> DataFrame:
    """Return the packets of the given kinds."""
    return df.filter(F.col("kind").isin([int(kind) for kind in kinds]))


class Chunk(NamedTuple):
    """A document batch. ``tokens`` index its distinct words, each with a stripe, word ID and training count."""

    doc_ids: np.ndarray
    has_id: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    stripes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    def pairs_by_cell(
        self, stripes: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each grid cell with its bigram keys and the position of each bigram's second token."""
        token_stripes = self.stripes.astype(np.min_scalar_type(stripes**2))[self.tokens]
        word_ids = self.numbers.astype(np.uint32)[self.tokens]
        cells = np.roll(token_stripes, 1) * stripes + token_stripes
        order = np.argsort(cells, kind="stable")
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(cells[order])) + 1, len(order)]
        ):
            positions = order[start:end]
            yield cells[positions[0]], encode_bigram_keys(
                word_ids[positions - 1], word_ids[positions]
            ), positions


def encode_bigram_keys(context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Encode each bigram in a cell as a sortable 64-bit key."""
    return context_ids.astype(np.int64) << 32 | word_ids


def pack_bigrams(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted bigram keys into delta-encoded context IDs and plain word IDs for better compression."""
    return np.diff(keys >> 32, prepend=0).astype(np.uint32), keys.astype(np.uint32)


def chunk_documents(
    docs_df: DataFrame, stripes: int, tokens_per_chunk: int
) -> DataFrame:
    """Build ``CHUNK`` packets of about ``tokens_per_chunk`` tokens, plus their per-stripe ``CHUNK_WORDS`` packets."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
        number = TaskContext.get().partitionId() << 32
        ids = []
        hashed_docs = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), iter_utf8(batch["text"]), strict=True
            ):
                ids.append(doc_id)
                hashed_docs.append(hash_words([*text.lower().split(), END_TOKEN]))
                # Apply a minimum size to short documents to account for per-document overhead.
                size += max(len(hashed_docs[-1]), 16)
                if size >= tokens_per_chunk:
                    yield from _build_chunk_packets(number, ids, hashed_docs, stripes)
                    number = number + 1
                    ids = []
                    hashed_docs = []
                    size = 0
        if ids:
            yield from _build_chunk_packets(number, ids, hashed_docs, stripes)

    input_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    return input_df.mapInArrow(
        lambda batches: packets.to_batches(chunk_partition(batches)),
        packets.PACKET_SCHEMA,
    )


def _build_chunk_packets(
    number: int, ids: list[int | None], hashed_docs: list[np.ndarray], stripes: int
) -> Iterator[Packet]:
    encoded = pa.array(np.concatenate(hashed_docs).view(np.int64)).dictionary_encode()
    hashes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    tokens = ranks.astype(np.int32)[encoded.indices.to_numpy()]
    doc_ids = np.array([doc_id or 0 for doc_id in ids])
    has_id = np.array([doc_id is not None for doc_id in ids])
    yield Packet.of(
        number,
        PacketKind.CHUNK,
        0,
        doc_ids,
        has_id,
        np.array([len(doc) for doc in hashed_docs]),
        tokens,
    )
    counts = np.bincount(tokens)
    stripe_ids, starts = np.unique(
        ((hashes >> 32) + (1 << 31)) * stripes >> 32, return_index=True
    )
    for stripe, (start, end) in zip(
        stripe_ids, pairwise([*starts, len(hashes)]), strict=True
    ):
        yield Packet.of(
            stripe, PacketKind.CHUNK_WORDS, number, hashes[start:end], counts[start:end]
        )


def count_words(chunks_df: DataFrame) -> DataFrame:
    """Return a ``VOCABULARY`` packet per stripe, containing its sorted word hashes and their counts."""

    def merge_word_counts(stripe: int, inbox: PacketReader) -> Iterator[Packet]:
        partial_counts = (
            packet.arrays() for packet in inbox.each(PacketKind.CHUNK_WORDS)
        )
        yield Packet.of(stripe, PacketKind.VOCABULARY, 0, *_sum_by_key(partial_counts))

    return per_key(merge_word_counts, filter_by_kind(chunks_df, PacketKind.CHUNK_WORDS))


def assign_word_ids(chunks_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Look up each chunk's words in the vocabulary and return ``CHUNK`` packets with all ``Chunk`` fields set."""

    def look_up_words(stripe: int, inbox: PacketReader) -> Iterator[Packet]:
        vocab_hashes, counts = inbox.only(PacketKind.VOCABULARY, 2)
        padded_hashes = np.r_[0, vocab_hashes]
        counts = np.r_[0, counts]
        for packet in inbox.each(PacketKind.CHUNK_WORDS):
            hashes, _ = packet.arrays()
            word_ids = np.searchsorted(vocab_hashes, hashes, side="right")
            word_ids *= padded_hashes[word_ids] == hashes
            yield Packet.of(
                packet.sender,
                PacketKind.NUMBERS,
                stripe,
                np.full(len(hashes), stripe),
                word_ids,
                counts[word_ids],
            )

    def enrich_chunk(chunk: int, inbox: PacketReader) -> Iterator[Packet]:
        (docs_packet,) = inbox.each(PacketKind.CHUNK)
        lookup_results = zip(
            *(packet.arrays() for packet in inbox.each(PacketKind.NUMBERS)), strict=True
        )
        words_packet = Packet.of(
            chunk, PacketKind.CHUNK, 0, *map(np.concatenate, lookup_results)
        )
        yield words_packet._replace(body=docs_packet.body + words_packet.body)

    word_ids_df = per_key(
        look_up_words, vocab_df, filter_by_kind(chunks_df, PacketKind.CHUNK_WORDS)
    )
    return per_key(
        enrich_chunk, filter_by_kind(chunks_df, PacketKind.CHUNK), word_ids_df
    )


def map_chunks(
    chunks_df: DataFrame, func: Callable[[int, Chunk], Iterable[Packet]]
) -> DataFrame:
    """Flat-map each chunk from ``assign_word_ids`` to packets, without a shuffle."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = packets.from_batches(batches)
        return packets.to_batches(
            output
            for packet in inputs
            for output in func(packet.key, Chunk(*packet.arrays()))
        )

    return chunks_df.mapInArrow(map_partition, packets.PACKET_SCHEMA)


def count_bigrams(chunks_df: DataFrame, stripes: int) -> DataFrame:
    """Aggregate the chunks from ``assign_word_ids`` into a ``PAIRS`` packet of packed bigrams and counts per cell."""
    return per_key(
        _merge_bigram_counts,
        map_chunks(chunks_df, partial(_count_chunk_bigrams, stripes)),
    )


def _count_chunk_bigrams(stripes: int, number: int, chunk: Chunk) -> Iterator[Packet]:
    for cell, keys, _ in chunk.pairs_by_cell(stripes):
        keys, counts = np.unique(keys, return_counts=True)
        yield Packet.of(cell, PacketKind.PAIRS, number, *pack_bigrams(keys), counts)


def _merge_bigram_counts(cell: int, inbox: PacketReader) -> Iterator[Packet]:
    partial_counts = (packet.arrays() for packet in inbox.each(PacketKind.PAIRS))
    keys, counts = _sum_by_key(
        (encode_bigram_keys(deltas.cumsum(), word_ids), counts)
        for deltas, word_ids, counts in partial_counts
    )
    yield Packet.of(cell, PacketKind.PAIRS, 0, *pack_bigrams(keys), counts)


def _sum_by_key(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by key. Memory usage scales with the number of distinct keys, not the input size."""

    def merge(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        group_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[group_starts], np.add.reduceat(counts, group_starts)

    buffer, num_pending = [], 0
    for batch in partial_counts:
        buffer.append(batch)
        num_pending += len(batch[0])
        if num_pending > max(_MERGE_THRESHOLD, len(buffer[0][0])):
            buffer, num_pending = [merge(buffer)], 0
    return merge(buffer)
