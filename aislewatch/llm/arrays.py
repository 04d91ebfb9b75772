"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_ROWS_PER_BATCH = 256


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """The values of a string column, a few at a time. Null reads as empty."""
    for start in range(0, len(texts), _ROWS_PER_BATCH):
        for text in texts.slice(start, _ROWS_PER_BATCH).to_pylist():
            yield text or ""


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """The values of a string column as UTF-8, on which ``lower`` and ``split`` act on ASCII only. Null is empty."""
    binary = texts.cast(pa.large_binary())
    for start in range(0, len(binary), _ROWS_PER_BATCH):
        for text in binary.slice(start, _ROWS_PER_BATCH).to_pylist():
            yield text or b""


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges ``start .. start + length - 1``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Cut flat values into an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def merge_components(
    labels: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Join the groups of the linked items. An item's label is the least index in its group, before and after."""
    labels = labels.copy()
    while True:
        first, second = labels[first], labels[second]
        apart = first != second
        if not apart.any():
            return labels
        first, second = first[apart], second[apart]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(shortened := labels[labels], labels):
            labels = shortened


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
