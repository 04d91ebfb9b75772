"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sequence of ``window`` words is fingerprinted by its minimum k-gram hash. Identical windows select the same
k-gram, so every shared span of that length has a common fingerprint, while only about 2/7 of k-grams are retained.
The corpus is scanned once. Its fingerprints are prefiltered with a bounded-size Bloom filter and joined to the
benchmark fingerprints. Each seed match is then extended to full windows and compared word by word, so hash
collisions cannot affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.llm.arrays import iter_utf8, hash_words
from aislewatch.llm.frames import row_key
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize

WINDOW_WORDS = 10

# The filter uses 256 bits per benchmark fingerprint, capped at 32 MB. Hitting the cap only lets more false
# positives reach the join.
MAX_FILTER_WORDS = 1 << 22

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces. Non-ASCII bytes are treated as word characters.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_KGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 512

_WINDOW_STRUCT = pa.struct(
    [
        ("fingerprint", pa.int64()),
        ("offset", pa.int32()),
        ("length", pa.int32()),
        ("words", pa.utf8()),
    ]
)
_SEED_STRUCT = pa.struct(
    [
        ("fingerprint", pa.int64()),
        ("position", pa.int32()),
        ("first", pa.int32()),
        ("near", pa.utf8()),
    ]
)
_WINDOWS_TYPE = (
    "array<struct<fingerprint: long, offset: int, length: int, words: string>>"
)
_SCAN_SCHEMA = (
    "key struct<unnamed: boolean, id: long, content: long>, n_words long, "
    "seeds array<struct<fingerprint: long, position: int, first: int, near: string>>"
)


def split_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def winnow(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum k-gram hash in each sliding window of ``window`` words.

    Ties resolve to the rightmost k-gram. k is half the window length, rounded up. Hashes are seeded with the window
    length to keep fingerprints for different lengths separate.
    """
    k = (window + 1) // 2
    kgram_hashes = np.full(len(hashes) - k + 1, window, np.uint64)
    for offset in range(k):
        kgram_hashes = (
            kgram_hashes * _KGRAM_HASH_MULTIPLIER
            + hashes[offset : offset + len(kgram_hashes)]
        )
    windows = np.lib.stride_tricks.sliding_window_view(kgram_hashes, window - k + 1)
    positions = np.arange(windows.shape[1] - 1, len(kgram_hashes)) - windows[
        :, ::-1
    ].argmin(axis=1)
    return positions, kgram_hashes[positions].view(np.int64)


@dataclass(frozen=True)
class _Filter:
    """A single-hash Bloom filter over a benchmark's fingerprints, plus its distinct window ``lengths``."""

    lengths: tuple[int, ...]
    bits: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame) -> "_Filter":
        lengths, n_fingerprints = windows.agg(
            F.collect_set("length"), F.approx_count_distinct("fingerprint")
        ).first()
        bits = np.zeros(min(4 * n_fingerprints + 1, MAX_FILTER_WORDS), np.int64)
        word_idx = F.pmod(F.shiftright("fingerprint", 6), F.lit(len(bits))).alias(
            "word"
        )
        masks = (
            windows.groupBy(word_idx)
            .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
            .toArrow()
        )
        bits[masks["word"].to_numpy()] = masks["bits"].to_numpy()
        return cls(tuple(sorted(lengths)), bits)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            self.bits[(fingerprints >> 6) % len(self.bits)] >> (fingerprints & 63)
        ) & 1 == 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """For each row of ``docs``, find the sequences of ``window`` words that also occur in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item shorter than ``window`` is treated as a single window,
    and an item with no words is skipped. The result contains ``doc_id``, ``n_words``, the matched word ``spans``
    (``start`` inclusive, ``end`` exclusive), the matched word count ``n_hit``, the sorted distinct ``item_ids`` and
    a ``contaminated`` flag.

    Null texts count as empty, and long texts are not truncated. Rows with null or duplicate ids are each evaluated
    on their own text. Items with a null id still match but are omitted from ``item_ids``. Other columns are ignored.
    Empty ``docs`` produces an empty result, and an empty benchmark flags no documents.
    """
    return _match_benchmark(docs, benchmark, window).select(
        F.col("key.id").alias("doc_id"),
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    flagged = (
        _match_benchmark(docs, benchmark, window).filter("contaminated").select("key")
    )
    return (
        docs.select(F.struct("*").alias("row"), row_key().alias("key"))
        .join(flagged, "key", "anti")
        .select("row.*")
    )


def _match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    windows = materialize(
        benchmark.select("item_id", F.inline(_windows_column(window)))
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_Filter.of(windows))
    texts = docs.select(row_key().alias("key"), "text")
    scanned = materialize(
        texts.mapInArrow(partial(_scan, known=broadcast_filter), _SCAN_SCHEMA)
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    matches = (
        _extend_seeds(scanned.select("key", F.inline("seeds")), windows)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(span)).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("spans", _merge_spans(F.col("spans")))
    )
    return (
        scanned.drop("seeds")
        .join(matches, "key", "left")
        .withColumn("contaminated", F.col("spans").isNotNull())
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn(
            "n_hit",
            F.aggregate(
                "spans",
                F.lit(0).cast("long"),
                lambda acc, s: acc + s["end"] - s["start"],
            ),
        )
    )


def _windows_column(window: int) -> Column:
    """Build an array column of all windows in ``text``, each with its fingerprint and that fingerprint's ``offset``."""

    def extract_windows(text: bytes) -> list[tuple]:
        words = split_words(text)
        if not (length := min(window, len(words))):
            return []
        selected_kgrams = zip(
            *(values.tolist() for values in winnow(hash_words(words), length)),
            strict=True,
        )
        return [
            (
                fingerprint,
                position - start,
                length,
                b" ".join(words[start : start + length]),
            )
            for start, (position, fingerprint) in enumerate(selected_kgrams)
        ]

    @F.arrow_udf(_WINDOWS_TYPE)
    def extract_windows_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_windows, iter_utf8(texts)),
            pa.list_(_WINDOW_STRUCT),
            size=len(texts),
        )

    return extract_windows_udf.asNondeterministic()("text")


def _scan(
    batches: Iterator[pa.RecordBatch], known: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute the word count and seed matches for each document."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            counts = []
            seeds = []
            for words in map(split_words, iter_utf8(rows["text"])):
                counts.append(len(words))
                seeds.append(list(_find_seeds(words, known.value)))
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "n_words": counts,
                    "seeds": pa.array(seeds, pa.list_(_SEED_STRUCT)),
                }
            )


def _find_seeds(words: list[bytes], known: _Filter) -> Iterator[tuple]:
    """Yield each fingerprint that passes the filter, with enough context to cover any window containing it."""
    hashes = hash_words(words)
    for length in known.lengths:
        if length > len(words):
            return
        positions, fingerprints = winnow(hashes, length)
        mask = known.may_hold(fingerprints)
        for position, fingerprint in dict(
            zip(positions[mask].tolist(), fingerprints[mask].tolist())
        ).items():
            context_start = max(position - length // 2, 0)
            yield fingerprint, position, context_start, b" ".join(
                words[context_start : position + length]
            )


def _extend_seeds(seeds: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend seeds to exact benchmark window matches, each with its ``start`` and ``length`` in the document.

    Seeds are first joined to the few distinct (offset, length) pairs for their fingerprint, which avoids join
    fan-out when many items share a phrase.
    """
    aligned = salted_join(
        seeds,
        windows.select("fingerprint", "offset", "length").distinct(),
        "fingerprint",
        "key",
    )
    start = F.col("position") - F.col("offset")
    words = F.slice(
        F.split("near", " "),
        F.greatest(start - F.col("first") + 1, F.lit(1)),
        F.col("length"),
    )
    candidates = aligned.filter(
        (start >= 0) & (F.size(words) == F.col("length"))
    ).select(
        "key", start.alias("start"), "length", F.array_join(words, " ").alias("words")
    )
    return salted_join(
        materialize(candidates),
        windows.select("words", "item_id").distinct(),
        "words",
        "key",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.element_at(acc, -1)
        extended_span = F.struct(
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(spans, F.slice(spans, 1, 1), merge_span)
