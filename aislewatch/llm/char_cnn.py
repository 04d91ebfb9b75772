"""A character-level CNN that classifies a text span using its surrounding context.

Each character is encoded as a learned embedding plus fixed indicators for character class and span membership.
A single convolutional layer with ReLU activation is max- and mean-pooled over the regions before, inside and after
the span. The pooled features feed a linear output layer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from aislewatch.llm.arrays import lengths_to_offsets, sigmoid

KERNEL_SIZE = 5
NUM_FILTERS = 32
EMBEDDING_DIM = 10

# ASCII characters map to their code points, with 0 used for padding. All other characters share the last index.
_VOCAB_SIZE = 129
_CHAR_CLASS_FEATURES = np.array(
    [
        [
            char.islower(),
            char.isupper(),
            char.isdigit(),
            char.isspace(),
            char in "0123456789abcdefABCDEF",
        ]
        for char in map(chr, range(_VOCAB_SIZE))
    ],
    np.float32,
)
_INPUT_CHANNELS = EMBEDDING_DIM + _CHAR_CLASS_FEATURES.shape[1] + 1
_PADDING = "\0" * (KERNEL_SIZE // 2)
_BATCH_SIZE = 32


class Excerpt(NamedTuple):
    """A non-empty text span and its surrounding context."""

    before: str
    inside: str
    after: str


class Network(NamedTuple):
    """The network weights, or their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def margins(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return the log-odds for each excerpt."""
        logits = [
            _ForwardPass(self, excerpts[start : start + 256]).margins
            for start in range(0, len(excerpts), 256)
        ]
        return np.concatenate([np.zeros(0), *logits])

    def gradients(self, excerpts: Sequence[Excerpt], labels: np.ndarray) -> "Network":
        """Compute the gradients of the mean logistic loss."""
        return _ForwardPass(self, excerpts).backward(labels)


class _ForwardPass:
    """A forward pass over variable-length excerpts, concatenated with padding so no kernel spans two excerpts."""

    def __init__(self, network: Network, excerpts: Sequence[Excerpt]):
        regions = [
            part
            for before, inside, after in excerpts
            for part in (_PADDING + before, inside, after + _PADDING)
        ]
        self.network = network
        self.lengths = np.array([len(region) for region in regions])
        self.codes = np.minimum(
            np.frombuffer("".join(regions).encode("utf-32-le"), np.uint32),
            _VOCAB_SIZE - 1,
        )
        span_mask = np.repeat(np.arange(len(regions)) % 3 == 1, self.lengths)
        inputs = np.column_stack(
            [network.embedding[self.codes], _CHAR_CLASS_FEATURES[self.codes], span_mask]
        )
        inputs = np.pad(
            inputs * (self.codes > 0)[:, None], [(len(_PADDING), len(_PADDING)), (0, 0)]
        )
        self.windows = np.hstack(
            [inputs[offset : offset + len(self.codes)] for offset in range(KERNEL_SIZE)]
        )
        self.responses = np.maximum(
            self.windows @ network.filters + network.filter_bias, 0
        )
        starts = lengths_to_offsets(self.lengths)[:-1]
        self.peaks = np.maximum.reduceat(self.responses, starts)
        means = np.add.reduceat(self.responses, starts) / self.lengths[:, None].astype(
            np.float32
        )
        self.pooled = np.hstack([self.peaks, means]).reshape(len(excerpts), -1)
        self.margins = self.pooled @ network.output + network.output_bias

    def backward(self, labels: np.ndarray) -> Network:
        d_logits = ((sigmoid(self.margins) - labels) / len(labels)).astype(
            self.pooled.dtype
        )
        d_max, d_mean = np.hsplit(
            np.outer(d_logits, self.network.output).reshape(len(self.lengths), -1), 2
        )
        is_max = self.responses == np.repeat(self.peaks, self.lengths, axis=0)
        d_max /= np.add.reduceat(
            is_max, lengths_to_offsets(self.lengths)[:-1], dtype=np.float32
        )
        d_mean /= self.lengths[:, None]
        d_conv = np.repeat(d_max, self.lengths, axis=0) * is_max + np.repeat(
            d_mean, self.lengths, axis=0
        )
        d_conv *= self.responses > 0
        d_windows = (d_conv @ self.network.filters.T).reshape(
            -1, KERNEL_SIZE, _INPUT_CHANNELS
        )
        d_inputs = np.zeros(
            (len(self.codes) + KERNEL_SIZE - 1, EMBEDDING_DIM), d_logits.dtype
        )
        for offset in range(KERNEL_SIZE):
            d_inputs[offset : offset + len(self.codes)] += d_windows[
                :, offset, :EMBEDDING_DIM
            ]
        d_chars = d_inputs[len(_PADDING) : -len(_PADDING)] * (self.codes > 0)[:, None]
        d_embedding = np.column_stack(
            [np.bincount(self.codes, channel, _VOCAB_SIZE) for channel in d_chars.T]
        )
        d_filters = self.windows.T @ d_conv
        return Network(
            d_embedding,
            d_filters,
            d_conv.sum(axis=0),
            d_logits @ self.pooled,
            d_logits.sum(keepdims=True),
        )


def init_network(rng: np.random.Generator) -> Network:
    """Create a network with randomly initialized weights."""
    shapes = [
        (_VOCAB_SIZE, EMBEDDING_DIM),
        (KERNEL_SIZE * _INPUT_CHANNELS, NUM_FILTERS),
        NUM_FILTERS,
        6 * NUM_FILTERS,
        1,
    ]
    stddevs = [0.2, 0.15, 0.01, 0.02, 0.01]
    return Network(
        *(
            rng.normal(0, *spec).astype(np.float32)
            for spec in zip(stddevs, shapes, strict=True)
        )
    )


def train(
    excerpts: Sequence[Excerpt], labels: np.ndarray, epochs: int, seed: int = 0
) -> Network:
    """Train a network with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    order = np.concatenate([rng.permutation(len(excerpts)) for _ in range(epochs)])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, start in enumerate(range(0, len(order), _BATCH_SIZE), 1):
        batch_indices = order[start : start + _BATCH_SIZE]
        gradients = network.gradients(
            [excerpts[i] for i in batch_indices], labels[batch_indices]
        )
        step_size = (
            0.015 * (1 - start / len(order)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
