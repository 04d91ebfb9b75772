"""Test embedding clustering against a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import permutations

import numpy as np

from aislewatch.llm.cells import assign_cells, spherical_k_means
from aislewatch.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import collect_row_counts, connected_components, min_non_null_id

COLUMNS = "vec_id embedding"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    def to_unit_vector(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return normalize(np.array(vector) / max(map(abs, vector))) if is_valid else None

    points = {
        i: point
        for i, (_, vector) in enumerate(rows)
        if (point := to_unit_vector(vector)) is not None
    }
    edges = [
        (a, b)
        for (a, p), (b, q) in permutations(points.items(), 2)
        if len(p) == len(q) and p @ q >= 0.95
    ]
    degrees = Counter(a for a, _ in edges)
    component_ids = [
        min_non_null_id(rows[member][0] for member in component)
        for component in connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], degrees[i], component_ids[i], row[0] == component_ids[i])
        for i, row in enumerate(rows)
    )


def test_matches_brute_force_on_duplicates_dense_cell_chain_and_edge_cases(load):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(100, 16)))
    chain = [base_vectors[2]]
    for _ in range(20):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    dense_cluster = rotate_to_cosine(np.tile(base_vectors[1], (120, 1)), 0.975, rng)
    rows = list(
        enumerate(
            np.vstack(
                [
                    base_vectors,
                    np.tile(base_vectors[0], (100, 1)),
                    3 * dense_cluster,
                    chain,
                ]
            ).tolist()
        )
    )
    invalid = [
        None,
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    rows += list(
        enumerate([*invalid, [1e300, 1e300], [1e-300, 1e-300], [1.0, 1.0, 0.0]], 1000)
    )
    rows += [rows[5], (None, rows[6][1]), (None, None), (7, rows[8][1])]
    assert collect_row_counts(
        cluster_embeddings(load(rows, COLUMNS), block_rows=40)
    ) == brute_force_dedup(rows)


def test_links_pairs_just_above_threshold_but_not_just_below(load):
    rng = np.random.default_rng(2)
    points = normalize(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            points,
            rotate_to_cosine(points[:1000], 0.9501, rng),
            rotate_to_cosine(points[1000:], 0.9499, rng),
        ]
    )
    clusters_df = cluster_embeddings(load(list(enumerate(vectors.tolist())), COLUMNS))
    component_by_id = dict(clusters_df.select("vec_id", "component_id").collect())
    assert sum(component_by_id[1500 + i] == i for i in range(1000)) >= 990
    assert all(component_by_id[i] == i for i in range(2500, 3000))


def compute_link_recall(clusters_df, vectors):
    """Return link recall overall and for isolated pairs, asserting that no vector exceeds its true link count."""
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    actual = clusters_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (actual <= expected).all()
    return actual.sum() / expected.sum(), (actual[expected == 1] == 1).mean()


def make_pairs_and_dense_cluster(seed):
    """Generate 1,000 pairs just above the similarity threshold and 1,000 distinct near-duplicates of one vector."""
    rng = np.random.default_rng(seed)
    points = normalize(rng.normal(size=(1001, 64)))
    dense_cluster = rotate_to_cosine(np.tile(points[0], (1000, 1)), 0.99, rng)
    return np.vstack(
        [points[1:], rotate_to_cosine(points[1:], 0.9501, rng), dense_cluster]
    )


def test_link_recall_when_one_third_of_rows_are_near_duplicates(load):
    vectors = make_pairs_and_dense_cluster(4)
    overall_recall, pair_recall = compute_link_recall(
        cluster_embeddings(load(list(enumerate(vectors.tolist())), COLUMNS)), vectors
    )
    assert overall_recall >= 0.9999 and pair_recall >= 0.99


def test_link_recall_with_two_levels_of_cells(load):
    vectors = make_pairs_and_dense_cluster(5)
    clusters_df = cluster_embeddings(
        load(list(enumerate(vectors.tolist())), COLUMNS),
        max_fit_rows=160,
        block_rows=128,
    )
    overall_recall, pair_recall = compute_link_recall(clusters_df, vectors)
    assert overall_recall >= 0.9999 and pair_recall >= 0.98


def test_cell_size_is_bounded_when_input_exceeds_fit_sample(load):
    vectors = [
        *np.random.default_rng(6).normal(size=(9000, 16)).tolist(),
        [1.0],
        [1.0] * 40,
    ]
    nodes = load(list(enumerate(vectors)), COLUMNS).selectExpr(
        "md5(string(vec_id)) AS node", "embedding"
    )
    assignments_df = assign_cells(
        nodes, 0.95, per_vector=2, max_fit_rows=16, block_rows=100
    )
    table = assignments_df.select("node", "size").toArrow()
    assert Counter(Counter(table["node"].to_pylist()).values()) == {2: len(vectors)}
    assert table["size"].to_numpy().max() <= 200


def test_centroids_converge_to_cluster_directions():
    points = rotate_to_cosine(
        np.tile(np.eye(8)[:3], (200, 1)), 0.9, np.random.default_rng(3)
    )
    assert np.allclose(spherical_k_means(points, 3), np.eye(8)[:3], atol=0.05)


def test_empty_input(load):
    assert cluster_embeddings(load([], COLUMNS)).isEmpty()
