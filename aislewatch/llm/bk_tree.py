"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched one level at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from aislewatch.llm.arrays import expand_ranges

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 16


def build_trees(values: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Insert each value into the tree given by ``roots`` and return the index of each value's parent.

    A node has at most one child per Hamming distance; if that child already exists, insertion descends into it.
    A root is its own parent.
    """
    parents = roots.astype(np.int64)
    pending = np.flatnonzero(parents != np.arange(len(values)))
    while len(pending):
        edges = parents[pending] * _NUM_DISTANCES + np.bitwise_count(
            values[pending] ^ values[parents[pending]]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents


@dataclass(frozen=True)
class Forest:
    """BK-trees stored in flat arrays. ``edges`` holds sorted (parent, distance) keys, aligned with ``children``."""

    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, parents: np.ndarray) -> "Forest":
        """Build a searchable forest from unsigned values and the parent indices returned by ``build_trees``."""
        children = np.flatnonzero(parents != np.arange(len(values)))
        parent_indices = parents[children].astype(np.int64)
        edges = parent_indices * _NUM_DISTANCES + np.bitwise_count(
            values[children] ^ values[parent_indices]
        )
        order = np.argsort(edges)
        return cls(values, edges[order], children[order])

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search from each query's root and yield batches of (query, node) indices for all nodes within ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node only needs to follow the edges from
        ``d - radius`` to ``d + radius``.
        """
        stack = [(np.arange(len(queries)), roots.astype(np.int64))]
        while stack:
            query_indices, nodes = stack.pop()
            if len(query_indices) > _VISITS_PER_BATCH:
                stack += zip(
                    np.array_split(query_indices, 2),
                    np.array_split(nodes, 2),
                    strict=True,
                )
                continue
            distances = np.bitwise_count(
                queries[query_indices] ^ self.values[nodes]
            ).astype(np.int64)
            is_match = distances <= radius
            yield query_indices[is_match], nodes[is_match]
            starts = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            if (edge_counts := ends - starts).any():
                stack.append(
                    (
                        np.repeat(query_indices, edge_counts),
                        self.children[expand_ranges(starts, edge_counts)],
                    )
                )
