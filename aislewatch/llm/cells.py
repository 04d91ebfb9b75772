"""Partition vectors into cells with hierarchical spherical k-means, adding levels until the cells are small enough.

The top level is fitted on a bounded sample and broadcast. Lower levels are fitted per cell on the executors, so the
number of cells can scale with the data. At each level, a vector is assigned to its top-k nearest cells.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.llm.arrays import to_list_array
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize

# Keep splitting cells while the mean number of blocks per cell exceeds this limit.
MAX_MEAN_BLOCKS = 4
MAX_BRANCHES = 256

_FIT_ROWS_PER_CELL = 32
_ROWS_PER_PART = 8192
_SIMILARITIES_PER_BATCH = 1 << 21


def assign_cells(
    nodes_df: DataFrame,
    min_cosine: float,
    per_vector: int,
    max_fit_rows: int,
    block_rows: int,
) -> DataFrame:
    """Assign ``cells`` to each (``node``, ``embedding``) row and explode to one row per ``cell``, with its ``size``.

    Node IDs must be unique and sort randomly with respect to their vectors (e.g. hashes). Vectors must be
    finite and non-zero.
    """
    num_nodes = nodes_df.count()
    centroids = _fit_top_level(nodes_df, num_nodes, min_cosine, max_fit_rows)
    centroids_bc = nodes_df.sparkSession.sparkContext.broadcast(centroids)
    entries_df, sizes_df = _explode_and_count_cells(
        nodes_df.withColumn("cells", _nearest_top_level_cells(centroids_bc, per_vector))
    )
    # Safe to broadcast: there is one row per centroid, and the centroid count is bounded by the sample size.
    entries_df = entries_df.join(F.broadcast(sizes_df), "cell")
    mean_blocks = num_nodes * min(per_vector / len(centroids), 1) / block_rows
    while mean_blocks > MAX_MEAN_BLOCKS:
        reassigned_df = nodes_df.join(
            _split_cells(entries_df, min_cosine, per_vector, block_rows), "node"
        )
        entries_df = salted_join(
            *_explode_and_count_cells(reassigned_df), "cell", "node"
        )
        mean_blocks /= MAX_BRANCHES
    return entries_df


def spherical_k_means(
    points: np.ndarray, num_cells: int, num_iterations: int = 10
) -> np.ndarray:
    """Fit centroids to unit vectors given in random order. Each centroid is the normalized sum of its cluster."""
    centroids = points[:num_cells].copy()
    for _ in range(num_iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_clusters(points, centroids), points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = sums[is_nonzero] / np.linalg.norm(
            sums[is_nonzero], axis=1, keepdims=True
        )
    return centroids


def deduplicate_centroids(
    points: np.ndarray, centroids: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Remove near-duplicate centroids, keeping those with the largest clusters.

    A large group of near-duplicate vectors gets centroids in proportion to its size. Keeping them all would split
    the group randomly across many cells, so most of its pairs would never be compared.
    """
    is_candidate = np.ones(len(centroids), bool)
    selected = []
    for cell in np.argsort(
        -np.bincount(_assign_clusters(points, centroids), minlength=len(centroids)),
        kind="stable",
    ):
        if is_candidate[cell]:
            selected.append(cell)
            is_candidate &= centroids @ centroids[cell] < min_cosine
    return centroids[selected]


def to_normalized_matrix(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """Convert vectors to L2-normalized matrix rows, then zero-pad or truncate them to ``dim`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _iter_similarities(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = _SIMILARITIES_PER_BATCH // len(centroids) + 1
    return (
        points[start : start + batch_size] @ centroids.T
        for start in range(0, len(points), batch_size)
    )


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            similarities.argmax(axis=1)
            for similarities in _iter_similarities(points, centroids)
        ]
    )


def _find_nearest_centroids(
    vectors: pa.Array, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of the ``k`` nearest centroids, with one row per vector."""
    k = min(k, len(centroids))
    indices = []
    cosines = []
    for similarities in _iter_similarities(
        to_normalized_matrix(vectors, centroids.shape[1]).astype(np.float32), centroids
    ):
        indices.append(np.argpartition(-similarities, k - 1)[:, :k].copy())
        cosines.append(np.take_along_axis(similarities, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(cosines)


def _fit_centroids(sample: pa.Table, num_cells: int, min_cosine: float) -> np.ndarray:
    points = to_normalized_matrix(
        sample.sort_by("node")["embedding"].combine_chunks()
    ).astype(np.float32)
    return deduplicate_centroids(
        points, spherical_k_means(points, num_cells), min_cosine
    )


def _fit_top_level(
    nodes_df: DataFrame, num_nodes: int, min_cosine: float, max_fit_rows: int
) -> np.ndarray:
    """Fit top-level centroids on a hash-based sample. Their count scales with the square root of ``num_nodes``."""
    num_cells = min(
        math.ceil(3 * math.sqrt(num_nodes)), math.ceil(min(num_nodes, max_fit_rows) / 8)
    )
    sample_size = min(_FIT_ROWS_PER_CELL * num_cells, max_fit_rows)
    sample_df = (
        nodes_df.filter(
            F.pmod(F.xxhash64("node"), F.lit(num_nodes or 1)) < 2 * sample_size
        )
        .orderBy("node")
        .limit(sample_size)
    )
    sample = sample_df.select("node", "embedding").toArrow()
    return (
        _fit_centroids(sample, num_cells, min_cosine)
        if len(sample)
        else np.ones((1, 1))
    )


def _nearest_top_level_cells(centroids_bc: Broadcast, k: int) -> Column:
    """Return the indices of the ``k`` centroids nearest to each ``embedding``."""

    @F.arrow_udf("array<long>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            _find_nearest_centroids(vectors, centroids_bc.value, k)[0]
        )

    return find_nearest_cells("embedding")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _explode_and_count_cells(assigned_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    entries_df = materialize(assigned_df).withColumn("cell", F.explode("cells"))
    return entries_df, entries_df.groupBy("cell").agg(F.count("*").alias("size"))


def _split_cells(
    entries_df: DataFrame, min_cosine: float, per_vector: int, block_rows: int
) -> DataFrame:
    """Return each ``node``'s nearest ``cells`` among the branches (child cells) of its current cells.

    Each cell gets one branch per block, fitted on a bounded sample. Its rows are assigned in parts of bounded size.
    """

    def fit_branches(sample: pa.Table) -> pa.Table:
        centroids = _fit_centroids(sample, sample["branches"][0].as_py(), min_cosine)
        parent_columns = {
            name: sample[name][: len(centroids)] for name in ("cell", "parts")
        }
        return pa.table(
            {
                **parent_columns,
                "branch": np.arange(len(centroids)),
                "centroid": _matrix_to_list_array(centroids),
            }
        )

    def assign_branches(part: pa.Table, branches: pa.Table) -> pa.Table:
        centroids = to_normalized_matrix(
            branches.sort_by("branch")["centroid"].combine_chunks()
        )
        vectors = part["embedding"].combine_chunks()
        indices, cosines = _find_nearest_centroids(
            vectors, centroids if len(branches) else np.ones((1, 1)), per_vector
        )
        rows = part.select(["node", "cell"]).take(
            np.repeat(np.arange(len(part)), indices.shape[1])
        )
        return rows.append_column("branch", [indices.ravel()]).append_column(
            "cosine", [cosines.ravel()]
        )

    entries_df = entries_df.select(
        "node",
        "embedding",
        "cell",
        F.pmod(F.xxhash64("cell", "node"), "size").alias("draw"),
        F.least(F.ceil(F.col("size") / block_rows), F.lit(MAX_BRANCHES)).alias(
            "branches"
        ),
        F.ceil(F.col("size") / _ROWS_PER_PART).alias("parts"),
    )
    samples_by_cell = entries_df.filter(
        F.col("draw") < _FIT_ROWS_PER_CELL * F.col("branches")
    ).groupBy("cell")
    centroids_df = materialize(
        samples_by_cell.applyInArrow(
            fit_branches, "cell long, parts long, branch long, centroid array<float>"
        )
    )
    centroids_by_part = centroids_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).groupBy("cell", "part")
    entries_by_part = entries_df.withColumn(
        "part", F.col("draw") % F.col("parts")
    ).groupBy("cell", "part")
    candidates_df = entries_by_part.cogroup(centroids_by_part).applyInArrow(
        assign_branches, "node string, cell long, branch long, cosine double"
    )
    ranked_cells = F.sort_array(
        F.collect_list(F.struct("cosine", F.xxhash64("cell", "branch").alias("cell"))),
        asc=False,
    )
    return candidates_df.groupBy("node").agg(
        F.slice(ranked_cells, 1, per_vector)["cell"].alias("cells")
    )
