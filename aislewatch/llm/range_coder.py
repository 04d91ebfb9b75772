"""An adaptive context-mixing range coder for token ids.

Ids are encoded in blocks. The model is reset for each block, so blocks can be verified and decoded independently,
and thousands of them can be processed at once as lanes of vectorized NumPy operations.

Within a block, ids are dictionary-encoded as symbols, numbered in order of first appearance. The probability of
the next id is the sum of four weighted predictions:

- order 2: the symbol that most recently followed the previous two symbols;
- order 1: the symbol that most recently followed the previous symbol;
- order 0: all symbols, in proportion to their counts so far;
- escape: uniform over the vocabulary, for ids not yet seen in the block.

The weights are learned during coding by online expectation maximization. Only integer arithmetic and correctly
rounded floating-point operations are used, so the intervals are identical on every machine.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aislewatch.llm.arrays import lengths_to_offsets

IDS_PER_BLOCK = 4096
MAX_VOCAB_SIZE = 1 << 21
MAX_LANES = 2560

_SCALE_BITS = 26
_SCALE = 1 << _SCALE_BITS

# The coder uses a 62-bit window and renormalizes by shifting out a 32-bit digit once the range fits in 30 bits.
_FULL_RANGE = 1 << 62
_RETAINED_BITS = 30
_DIGIT_BITS = 32
_RETAINED_MASK = (1 << _RETAINED_BITS) - 1
_SPARE_BITS = _DIGIT_BITS - _RETAINED_BITS

_CONTEXT_SHARE = 0.96 * _SCALE
_MIN_WIDTH = _SCALE // 1024
_STRIDE = IDS_PER_BLOCK + 32

# Weights are updated on every id during warmup, then on every fifth id.
_LEARNING_RATE = 1 / 32
_WARMUP_STEPS = 256
_UPDATE_INTERVAL = 5

# A context entry is symbol * 4 + confidence (0 = no symbol, 1 = seen once, 2 = confirmed). Weights are indexed by
# that confidence and by whether the order's previous prediction was correct.
_INITIAL_WEIGHTS = np.outer([0.1, 0.5], [0.0, 0.5, 1.0, 0.0]).ravel()


class CorruptBlockError(ValueError):
    """Raised when stored token ids do not match their checksum."""


class EncodedBlock(NamedTuple):
    """Up to ``IDS_PER_BLOCK`` encoded ids, with CRC-32 checksums of the encoded bytes and the original ids."""

    n_ids: int
    code_crc: int
    ids_crc: int
    code: bytes


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode(ids: np.ndarray, vocab_size: int) -> list[EncodedBlock]:
    """Encode ids in the range 0 to ``vocab_size - 1`` into blocks. Only the last block may be partial."""
    if not 0 < vocab_size <= MAX_VOCAB_SIZE or (
        len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(f"Ids must lie in a vocabulary of at most {MAX_VOCAB_SIZE}")
    chunks = [
        ids[start : start + IDS_PER_BLOCK]
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]
    codes = [
        code
        for group in _split_into_lane_groups(chunks)
        for code in _encode_lanes(group, vocab_size)
    ]
    return [
        EncodedBlock(len(chunk), zlib.crc32(code), ids_crc32(chunk), code)
        for chunk, code in zip(chunks, codes, strict=True)
    ]


def decode(blocks: Sequence[EncodedBlock], vocab_size: int) -> np.ndarray:
    """Decode any subset of the blocks from a single ``encode`` call, verifying their checksums."""
    for index, block in enumerate(blocks):
        if zlib.crc32(block.code) != block.code_crc:
            raise CorruptBlockError(f"block {index} is damaged")
    offsets = lengths_to_offsets([block.n_ids for block in blocks])
    ids = np.empty(offsets[-1], np.uint32)
    chunks = (
        chunk
        for group in _split_into_lane_groups(blocks)
        for chunk in _decode_lanes(group, vocab_size)
    )
    for index, (block, chunk) in enumerate(zip(blocks, chunks, strict=True)):
        if ids_crc32(chunk) != block.ids_crc:
            raise CorruptBlockError(
                f"block {index} decodes to other ids than were written"
            )
        ids[offsets[index] : offsets[index + 1]] = chunk
    return ids


def _split_into_lane_groups[T](items: Sequence[T]) -> list[Sequence[T]]:
    n_groups = -(-len(items) // MAX_LANES)
    return [
        items[len(items) * group // n_groups : len(items) * (group + 1) // n_groups]
        for group in range(n_groups)
    ]


class _ContextMixer:
    """Vectorized probability models, one lane per block. Two-row arrays hold order 2, then order 1.

    Symbol intervals are laid out on the probability scale in symbol order. Each has its order-0 width plus the
    width of every higher order that predicts it. Escape intervals occupy the top of the scale.
    """

    def __init__(self, n_lanes: int, vocab_size: int):
        self.vocabulary = vocab_size
        self.rows = np.arange(n_lanes) * _STRIDE
        self.symbols_seen = np.zeros(n_lanes, np.int16)
        self._counts = np.ones(n_lanes * _STRIDE, np.int16)
        self._below = np.zeros(n_lanes * _STRIDE, np.int16)
        self._entries = np.zeros(2 * n_lanes * _STRIDE, np.int16)
        self._entry_rows = np.arange(2 * n_lanes).reshape(2, n_lanes) * _STRIDE
        self._contexts = np.zeros((2, n_lanes), np.int16)
        self._weights = np.tile(_INITIAL_WEIGHTS, 2 * n_lanes).astype(np.float32)
        self._weight_rows = np.arange(2 * n_lanes).reshape(2, n_lanes) * len(
            _INITIAL_WEIGHTS
        )
        self._outcomes = np.zeros((2, n_lanes), np.int16)
        self._step = self._next_refresh = 0

    def _refresh(self) -> None:
        """Rebuild the cumulative order-0 counts at increasing intervals. In between, new symbols have a count of 1."""
        self._next_refresh = min(self._step + max(self._step // 2, 16), IDS_PER_BLOCK)
        width = int(self.symbols_seen.max()) + self._next_refresh - self._step + 1
        cum_counts = self._below.reshape(-1, _STRIDE)[:, : width + 1]
        np.cumsum(
            self._counts.reshape(-1, _STRIDE)[:, :width],
            axis=1,
            dtype=np.int16,
            out=cum_counts[:, 1:],
        )
        self._summed, self._owners = cum_counts, None
        self._total = np.full(len(self.rows), self._step + 1, np.float32)
        escape_prob = (0.7 * self.symbols_seen + 3.6) / (self._step + 4)
        self._escape_share = (escape_prob / self.vocabulary).astype(np.float32)
        self._count_share = (0.999 - escape_prob).astype(np.float32)

    def predict(self) -> None:
        """Compute each prediction's interval width for the next id."""
        if self._step == self._next_refresh:
            self._refresh()
        self._entry_at = self._entry_rows + self._contexts
        entries = self._entries.take(self._entry_at)
        self._predicted = entries >> 2
        self._weight_at = self._weight_rows + ((entries & 3) + self._outcomes)
        self._used_weights = self._weights.take(self._weight_at)
        shares = self._used_weights * _CONTEXT_SHARE
        shares[1] *= 1 - self._used_weights[0]
        self._widths = shares.astype(np.int32) + _MIN_WIDTH
        remaining = (
            _SCALE - self.vocabulary - _STRIDE - self._widths[0] - self._widths[1]
        ).astype(np.float32)
        self._unit = (remaining * self._count_share / self._total).astype(np.int32) + 1
        self._escape = (remaining * self._escape_share).astype(np.int32) + 1
        self._escapes_from = _SCALE - self._escape * self.vocabulary

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol whose interval contains each point, and its token id (valid only for new symbols)."""
        if self._owners is None:
            self._owners = np.empty(len(self.rows) * _STRIDE, np.int16)
            symbols = np.arange(self._summed.shape[1] - 1, dtype=np.int16)
            for lookup, counts in zip(
                self._owners.reshape(-1, _STRIDE), np.diff(self._summed), strict=True
            ):
                lookup[: self._next_refresh] = symbols.repeat(counts)[
                    : self._next_refresh
                ]
        context_starts = self._below.take(self.rows + self._predicted) * self._unit
        order1_first = self._predicted[1] <= self._predicted[0]
        context_starts[0] += self._widths[1] * order1_first
        context_starts[1] += self._widths[0] * ~order1_first
        skipped_widths = np.minimum(
            np.maximum(points - context_starts, 0), self._widths
        )
        is_new = points >= self._escapes_from
        offsets = np.where(
            is_new,
            points - self._escapes_from,
            points - skipped_widths[0] - skipped_widths[1],
        )
        slots = (offsets / np.where(is_new, self._escape, self._unit)).astype(np.int32)
        known_symbols = self._owners.take(self.rows + slots * ~is_new)
        return np.where(is_new, self.symbols_seen + 1, known_symbols), slots

    def advance(
        self, symbols: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's current interval, and update the model with the symbol."""
        indices = self.rows + symbols
        is_new = symbols > self.symbols_seen
        is_hit = self._predicted == symbols
        preceding = self._widths * (self._predicted < symbols)
        hit_widths = self._widths * is_hit
        cum_counts = self._below.take(indices)
        counts = self._below[1:].take(indices) - cum_counts
        starts = np.where(
            is_new,
            self._escapes_from + ids * self._escape,
            cum_counts * self._unit + preceding[0] + preceding[1],
        )
        sizes = np.where(
            is_new, self._escape, counts * self._unit + hit_widths[0] + hit_widths[1]
        )

        if self._step < _WARMUP_STEPS or self._step % _UPDATE_INTERVAL == 0:
            responsibilities = hit_widths.astype(np.float32) / sizes.astype(np.float32)
            errors = responsibilities - self._used_weights
            errors[1] += self._used_weights[1] * responsibilities[0]
            self._weights[self._weight_at] = (
                self._used_weights + _LEARNING_RATE * errors
            )
        hits = is_hit.astype(np.int16)
        self._entries[self._entry_at] = hits + (symbols * 4 + 1)
        self._outcomes = hits * 4
        self._contexts[0] = (self._contexts[1] * 2531 + symbols) & (IDS_PER_BLOCK - 1)
        self._contexts[1] = symbols
        self._counts[indices] = self._counts.take(indices) + ~is_new
        self._total += is_new
        self.symbols_seen += is_new
        self._step += 1
        return starts, sizes


def _encode_lanes(chunks: Sequence[np.ndarray], vocab_size: int) -> list[bytes]:
    n_lanes, n_steps = len(chunks), len(chunks[0])
    ids = np.zeros((n_lanes, _STRIDE), np.int32)
    symbols = np.zeros((n_lanes, _STRIDE), np.int16)
    for lane, chunk in enumerate(chunks):
        ids[lane, : len(chunk)] = chunk
        symbols[lane, :n_steps] = (
            pa.array(ids[lane, :n_steps]).dictionary_encode().indices.to_numpy() + 1
        )

    mixer = _ContextMixer(n_lanes, vocab_size)
    lows = np.zeros(n_lanes, np.int64)
    ranges = np.full(n_lanes, _FULL_RANGE)
    digits, cursors = np.zeros((n_steps + 2) * n_lanes, np.int64), np.arange(n_lanes)
    for step in range(n_steps):
        mixer.predict()
        starts, sizes = mixer.advance(symbols[:, step].copy(), ids[:, step])
        ranges >>= _SCALE_BITS
        lows += ranges * starts
        ranges *= sizes
        renorm_lanes = np.flatnonzero(ranges <= _RETAINED_MASK)
        renorm_lows = lows[renorm_lanes]
        write_pos = cursors[renorm_lanes]
        digits[write_pos], cursors[renorm_lanes] = (
            renorm_lows >> _RETAINED_BITS,
            write_pos + n_lanes,
        )
        lows[renorm_lanes] = (renorm_lows & _RETAINED_MASK) << _DIGIT_BITS
        ranges[renorm_lanes] <<= _DIGIT_BITS
    digits[cursors], digits[cursors + n_lanes] = (
        lows >> _RETAINED_BITS,
        (lows & _RETAINED_MASK) << _SPARE_BITS,
    )

    # A digit may have overflowed by one bit, so propagate the carry into the preceding digits.
    lengths = cursors // n_lanes + 2
    digits = digits.reshape(-1, n_lanes)[: lengths.max()]
    for pos in range(len(digits) - 1, 0, -1):
        digits[pos - 1] += digits[pos] >> _DIGIT_BITS
    return [
        code[:length].tobytes()
        for code, length in zip(digits.astype("<u4").T, lengths, strict=True)
    ]


def _decode_lanes(blocks: Sequence[EncodedBlock], vocab_size: int) -> list[np.ndarray]:
    n_lanes = len(blocks)
    n_steps = max(block.n_ids for block in blocks)
    digits = np.frombuffer(
        b"".join([*(block.code for block in blocks), bytes(4)]), "<u4"
    )
    aligned_digits = digits[:-1] << _RETAINED_BITS | digits[1:] >> _SPARE_BITS
    cursors = lengths_to_offsets([len(block.code) // 4 for block in blocks])[:-1] + 1
    values = (
        digits[cursors - 1].astype(np.int64) << _RETAINED_BITS
        | digits[cursors] >> _SPARE_BITS
    )

    mixer = _ContextMixer(n_lanes, vocab_size)
    ranges = np.full(n_lanes, _FULL_RANGE)
    symbols = np.empty((n_lanes, _STRIDE), np.int16)
    symbol_to_id = np.empty(n_lanes * _STRIDE, np.uint32)
    for step in range(n_steps):
        mixer.predict()
        ranges >>= _SCALE_BITS
        decoded_symbols, ids = mixer.find((values // ranges).astype(np.int32))
        # The next unused symbol's entry is overwritten at every step until a new id is actually assigned to it.
        symbols[:, step], symbol_to_id[1:][mixer.rows + mixer.symbols_seen] = (
            decoded_symbols,
            ids,
        )
        starts, sizes = mixer.advance(decoded_symbols, ids)
        values -= ranges * starts
        ranges *= sizes
        renorm_lanes = np.flatnonzero(ranges <= _RETAINED_MASK)
        read_pos = cursors[renorm_lanes]
        values[renorm_lanes], cursors[renorm_lanes] = (
            values[renorm_lanes] << _DIGIT_BITS | aligned_digits[read_pos],
            read_pos + 1,
        )
        ranges[renorm_lanes] <<= _DIGIT_BITS
    del mixer
    return [
        symbol_to_id[lane * _STRIDE :].take(symbols[lane, : block.n_ids])
        for lane, block in enumerate(blocks)
    ]
