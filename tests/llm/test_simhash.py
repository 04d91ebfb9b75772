"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from aislewatch.llm import bk_tree, simhash
from tests.llm.corpus import (
    collect_row_counts,
    connected_components,
    min_non_null_id,
    edge_case_documents,
    generate_text,
)

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(hashes, radius):
    return [
        (a, b)
        for a, b in combinations(range(len(hashes)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= radius
    ]


def make_clustered_hashes(seed, count):
    """Generate distinct hashes by repeatedly flipping a few bits of an earlier hash."""
    rng = random.Random(seed)
    hashes = [0, ALL_BITS, rng.getrandbits(64)]
    while len(hashes) < count:
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(hashes))


@pytest.mark.parametrize("radius", [0, 4, 9, 64])
def test_forest_radius_search_matches_brute_force_within_queried_tree(radius):
    hashes = make_clustered_hashes(radius, 300) + [0, 0]
    hash_array = np.array(hashes, np.uint64)
    roots = np.arange(len(hashes)) // 200 * 200
    batches = bk_tree.Forest.of(
        hash_array, bk_tree.build_trees(hash_array, roots)
    ).search(hash_array, roots, radius)
    actual = sorted(
        (a, b)
        for probes, nodes in batches
        for a, b in zip(probes, nodes, strict=True)
        if a < b
    )
    assert actual == [
        (a, b) for a, b in find_near_pairs(hashes, radius) if roots[a] == roots[b]
    ]


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**10, 10**12])
def test_near_duplicate_hashes_share_a_bucket_at_any_corpus_size(fingerprints):
    masks = simhash.build_bucket_masks(fingerprints, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(
    "max_broadcast_nodes", [10**6, 0], ids=["trees broadcast", "trees shuffled"]
)
def test_sharding_skewed_bucket_preserves_connected_components(
    load, max_broadcast_nodes
):
    hashes = make_clustered_hashes(1, 500)
    nodes = load([(value - (value >> 63 << 64),) for value in hashes], "node").select(
        "node"
    )
    edges = simhash.find_hamming_edges(
        nodes, shard_size=12, max_broadcast_nodes=max_broadcast_nodes
    ).collect()
    index_pairs = [
        (hashes.index(a & ALL_BITS), hashes.index(b & ALL_BITS)) for a, b in edges
    ]
    assert connected_components(len(hashes), index_pairs) == connected_components(
        len(hashes), find_near_pairs(hashes, 4)
    )


def test_matches_brute_force_on_duplicates_near_duplicates_and_edge_cases(load):
    original = generate_text("original", 500)
    rows = [(i, f"{original} {generate_text(i, i % 9 + 1)}") for i in range(40)]
    rows += [
        (100 + i, generate_text("copied").upper() if i % 2 else generate_text("copied"))
        for i in range(40)
    ]
    rows += [(200 + i, generate_text(i)) for i in range(20)] + edge_case_documents()
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected_components(len(rows), find_near_pairs(fingerprints, 4))
    assert len({fingerprints[member] for member in components[0]}) > 5
    component_ids = [
        min_non_null_id(rows[member][0] for member in component)
        for component in components
    ]

    docs = load(rows)
    actual = Counter(
        (doc_id, fingerprint & ALL_BITS, component_id)
        for doc_id, fingerprint, component_id in simhash.cluster_by_simhash(
            docs
        ).collect()
    )
    assert actual == Counter(
        zip([doc_id for doc_id, _ in rows], fingerprints, component_ids, strict=True)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (component_ids[i],) for i in {min(component) for component in components}
    )


def test_empty_input(load):
    assert simhash.drop_near_duplicates(load([])).isEmpty()
