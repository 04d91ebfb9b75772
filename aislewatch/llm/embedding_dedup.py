"""Near-duplicate embedding detection within spherical k-means cells (based on Abbas et al., "SemDeDup", 2023).

Identical vectors are first deduplicated into a single node. Each node is assigned to several nearest cells to catch
pairs that straddle a cell boundary. Cells are hash-partitioned into bounded-size blocks, and each block pair is
compared with one matrix multiplication. Tasks emit edge counts and only the edges needed to preserve connectivity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewatch.llm.arrays import merge_components, lengths_to_offsets
from aislewatch.llm.cells import assign_cells, to_normalized_matrix
from aislewatch.llm.components import with_representatives
from aislewatch.llm.frames import row_key
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize, get_shuffle_partitions

MIN_COSINE = 0.95

_MATCH_SCHEMA = "node string, leader string, links long"


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cells_per_vector: int = 5,
    max_fit_rows: int = 100_000,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows, returning ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors match if they share a cell and their double-precision cosine similarity is at least ``min_cosine``.
    ``component_id`` is the minimum id in the connected component, and the row with that id is kept. Top-level cells
    are fitted on at most ``max_fit_rows`` distinct vectors, but all rows are assigned and compared.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, never match. Neither do vectors
    of different dimensions. Duplicate rows match each other and are all kept if they have the minimum id. Null ids
    sort last, so ``component_id`` is null only if every id in the component is null. Other columns are ignored, and
    empty input produces an empty result.
    """

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, min_cosine)

    keyed = vectors.select(
        row_key("vec_id", "embedding").alias("key"),
        _embedding_hash().alias("node"),
        "embedding",
    )
    by_node = keyed.filter(F.col("node").isNotNull()).groupBy("node")
    nodes = materialize(
        by_node.agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("copies")
        )
    )
    assignments = assign_cells(
        nodes, min_cosine, cells_per_vector, max_fit_rows, block_rows
    )
    matches = materialize(
        _group_by_block_pair(assignments, block_rows).applyInArrow(
            compare_block_pair, _MATCH_SCHEMA
        )
    )

    edges = matches.filter(F.col("node") != F.col("leader")).select(
        F.col("node").alias("a"), F.col("leader").alias("b")
    )
    duplicate_counts = nodes.filter(F.col("copies") > 1).select(
        "node", (F.col("copies") - 1).alias("links")
    )
    degrees = (
        matches.drop("leader")
        .unionByName(duplicate_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )
    members = salted_join(
        materialize(keyed.drop("embedding")), degrees, "node", "key", "left"
    )
    return with_representatives(members, edges).select(
        F.col("key.id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("representative.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("representative.id")).alias("kept"),
    )


def _embedding_hash() -> Column:
    """Return a 128-bit hash of ``embedding``, or null if the vector cannot be normalized."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    hashes = [F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in range(2)]
    return F.when(
        is_finite & F.exists("embedding", lambda x: x != 0), F.concat_ws(":", *hashes)
    )


def _group_by_block_pair(assignments: DataFrame, block_rows: int) -> GroupedData:
    """Group nodes by ``cell``, vector dimension and block pair, including each block paired with itself."""
    block_pairs = (
        assignments.withColumn("blocks", F.ceil(F.col("size") / block_rows))
        .withColumn("block", F.pmod(F.xxhash64("node", "cell"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("length", F.size("embedding"))
        .drop("size", "blocks", "other")
    )
    group_keys = ["cell", "low", "high", "length"]
    return block_pairs.repartition(
        get_shuffle_partitions(assignments.sparkSession), *group_keys
    ).groupBy(*group_keys)


def _compare_blocks(table: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched node's degree (``links``) and component root (``leader``) within a block pair.

    To avoid double counting, a node pair that shares multiple cells is counted only in the cell with the lowest id.
    """
    table = table.sort_by("node")
    cell, low, high = (table[name][0].as_py() for name in ("cell", "low", "high"))
    block_ids = table["block"].to_numpy()
    copies = table["copies"].to_numpy()
    unit_vectors = to_normalized_matrix(table["embedding"].combine_chunks())
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    rows, columns = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    src, dst = left[rows], right[columns]

    cells = _to_padded_matrix(table["cells"].combine_chunks())
    for cell_ids in cells.T:
        shares_lower_cell = (cell_ids[src] < cell) & (
            cell_ids[src, None] == cells[dst]
        ).any(axis=1)
        src = src[~shares_lower_cell]
        dst = dst[~shares_lower_cell]
    degrees = np.bincount(src, copies[dst], len(table)) + np.bincount(
        dst, copies[src], len(table)
    )
    roots = table["node"].take(merge_components(np.arange(len(table)), src, dst))
    return pa.table(
        {"node": table["node"], "leader": roots, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a list array to a matrix, padding shorter rows with their last value."""
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    indices = offsets[:-1, None] + np.arange(np.diff(offsets).max())
    return lists.flatten().to_numpy()[np.minimum(indices, offsets[1:, None] - 1)]
