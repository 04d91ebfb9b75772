"""Near-duplicate document detection using SimHash and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates share one node. The bits are split into blocks, and two
near-duplicate fingerprints differ in at most ``radius`` of them, so each combination of all but ``radius`` blocks
forms a bucket key (Manku, Jain and Das Sarma, 2007). Each bucket is hash-partitioned into shards of bounded size,
with one BK-tree per shard. A shard is searched in the task that builds it, and the trees of an oversized bucket are
broadcast to its other shards. The search is exact, and tasks emit only enough edges to connect their matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aislewatch.llm import bk_tree
from aislewatch.llm.arrays import (
    iter_utf8,
    to_list_array,
    merge_components,
    lengths_to_offsets,
)
from aislewatch.llm.components import select_representatives, with_representatives
from aislewatch.llm.frames import row_key
from aislewatch.operators.skew import salted_join
from aislewatch.workspace import materialize, get_shuffle_partitions

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
SHARD_SIZE = 2048
MAX_BROADCAST_NODES = 1_000_000

# Bucket keys use enough bits that at most roughly this many unrelated fingerprints collide in one bucket.
_TARGET_BUCKET_SIZE = 256
_SHARD_SCHEMA = "bucket long, shard long, shards long, nodes array<long>, parents array<int>, leaders array<long>"


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint, setting each bit that is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with too few words forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint_column(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the ``simhash`` of a text column, treating nulls as empty strings."""

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_utf8(texts)], pa.int64()
        )

    return compute_fingerprints(text)


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected when their Hamming distance is at most ``radius``. Null and empty texts have
    fingerprint zero and are clustered like any other; long texts are not truncated. Duplicate rows and rows sharing
    an id each get the result for their own text. Null ids are never the minimum, so ``component_id`` is null only
    when all ids in the component are null. Other columns are ignored, and empty input produces an empty result.
    """
    return with_representatives(
        *_build_similarity_graph(docs, shingle_words, radius)
    ).select(
        F.col("key.id").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.col("representative.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` component: the one with the minimum id, columns unchanged."""
    representatives = select_representatives(
        *_build_similarity_graph(docs, shingle_words, radius)
    )
    retained_docs = docs.select(
        F.struct("*").alias("row"), row_key().alias("key")
    ).join(representatives, "key", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        retained_docs.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def _build_similarity_graph(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from row key to fingerprint (``node``) and the edges between fingerprints."""
    doc_nodes = materialize(
        docs.select(
            row_key().alias("key"),
            fingerprint_column("text", shingle_words).alias("node"),
        )
    )
    return doc_nodes, find_hamming_edges(doc_nodes.select("node"), radius)


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all ``node`` pairs within ``radius`` bits.

    The trees of oversized buckets are broadcast if they total at most ``max_broadcast_nodes`` nodes, at 20 bytes
    per node. Otherwise a shuffle join is used.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"The radius must be from 0 to 31 bits, not {radius}")
    nodes = materialize(fingerprints.distinct())
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    masks = [
        F.lit(mask).cast("long") for mask in build_bucket_masks(nodes.count(), radius)
    ]
    bucket_keys = F.array(
        *[F.xxhash64(mask, F.col("node").bitwiseAND(mask)) for mask in masks]
    )
    bucketed_nodes = nodes.select("node", F.explode(bucket_keys).alias("bucket"))
    oversized_buckets = materialize(
        bucketed_nodes.groupBy("bucket").count().filter(F.col("count") > shard_size)
    )
    oversized_node_count = oversized_buckets.agg(F.sum("count")).first()[0] or 0
    if can_broadcast := oversized_node_count <= max_broadcast_nodes:
        bucketed_nodes = bucketed_nodes.join(
            F.broadcast(oversized_buckets), "bucket", "left"
        )
    else:
        bucketed_nodes = salted_join(
            bucketed_nodes, oversized_buckets, "bucket", "node", "left"
        )
    shards = (
        bucketed_nodes.withColumn(
            "shards", F.coalesce(F.ceil(F.col("count") / shard_size), F.lit(1))
        )
        .withColumn("shard", F.pmod(F.xxhash64("node", "bucket"), "shards"))
        .repartition(n_partitions, "bucket", "shard")
        .groupBy("bucket", "shard", "shards")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .filter((F.size("nodes") > 1) | (F.col("shards") > 1))
    )
    trees = materialize(
        shards.mapInArrow(
            partial(_build_and_search_shards, radius=radius), _SHARD_SCHEMA
        )
    )
    edges = trees.select(
        F.inline(F.arrays_zip(F.col("nodes").alias("a"), F.col("leaders").alias("b")))
    )
    if oversized_node_count:
        edges = edges.unionByName(
            _find_cross_shard_edges(
                trees.filter(F.col("shards") > 1), radius, can_broadcast
            )
        )
    return edges.filter(F.col("a") != F.col("b"))


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build signed bit masks such that any two values within ``radius`` bits match under at least one mask.

    Larger inputs get more and wider masks to keep buckets small. This does not affect which values are connected.
    """
    n_key_blocks = 1
    while n_key_blocks < 4 and n_fingerprints > _TARGET_BUCKET_SIZE * 2 ** (
        64 * n_key_blocks / (radius + n_key_blocks)
    ):
        n_key_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, 64, radius + n_key_blocks))
        for block in range(radius + n_key_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_cross_shard_edges(
    shards: DataFrame, radius: int, can_broadcast: bool
) -> DataFrame:
    """Find edges by searching for each shard's nodes in the trees of lower-numbered shards in the same bucket."""
    trees = shards.select(
        "bucket", F.col("shard").alias("tree"), "nodes", "parents", "leaders"
    )
    return (
        shards.filter(F.col("shard") > 0)
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("shard") - 1)))
        .select(
            "bucket",
            "tree",
            F.col("nodes").alias("probes"),
            F.col("leaders").alias("probe_leaders"),
        )
        .repartition(get_shuffle_partitions(shards.sparkSession), "bucket", "tree")
        .join(
            F.broadcast(trees) if can_broadcast else trees.hint("merge"),
            ["bucket", "tree"],
        )
        .mapInArrow(partial(_search_across_shards, radius=radius), "a long, b long")
    )


def _build_and_search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Append each shard's BK-tree (``parents``) and each node's shard-local component representative (``leaders``)."""
    for batch in batches:
        sizes = batch["nodes"].value_lengths().to_numpy()
        nodes = batch["nodes"].flatten().to_numpy()
        values = nodes.view(np.uint64)
        roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        parents = bk_tree.build_trees(values, roots)
        components = np.arange(len(values))
        for probe_indices, match_indices in bk_tree.Forest.of(values, parents).search(
            values, roots, radius
        ):
            if (components[probe_indices] != components[match_indices]).any():
                components = merge_components(components, probe_indices, match_indices)
        batch = batch.append_column(
            "parents", to_list_array((parents - roots).astype(np.int32), sizes)
        )
        yield batch.append_column("leaders", to_list_array(nodes[components], sizes))


def _search_across_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe one shard's tree with another shard's nodes and connect the representatives of matching components."""
    columns = ("nodes", "parents", "leaders", "probes", "probe_leaders")
    for batch in batches:
        for row in range(len(batch)):
            nodes, parents, leaders, probes, probe_leaders = (
                batch[name][row].values.to_numpy() for name in columns
            )
            unique_leaders, inverse = np.unique(
                np.concatenate([leaders, probe_leaders]), return_inverse=True
            )
            components = np.arange(len(unique_leaders))
            tree = bk_tree.Forest.of(nodes.view(np.uint64), parents)
            for probe_indices, match_indices in tree.search(
                probes.view(np.uint64), np.zeros(len(probes)), radius
            ):
                components = merge_components(
                    components,
                    inverse[len(nodes) + probe_indices],
                    inverse[match_indices],
                )
            is_merged = components != np.arange(len(unique_leaders))
            yield pa.record_batch(
                {
                    "a": unique_leaders[is_merged],
                    "b": unique_leaders[components[is_merged]],
                }
            )
