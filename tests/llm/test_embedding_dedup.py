import math

import numpy as np
import pytest

from cabclock.llm import embedding_dedup, queries
from cabclock.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from cabclock.llm.embedding_dedup import group_similar_embeddings
from cabclock.sources.dataset import read_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import parametrize_data_dirs, collect_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(-1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(list(rows), SCHEMA).coalesce(2)


def cluster_brute_force(
    vectors: np.ndarray, labels: np.ndarray, candidate_mask=True
) -> list[tuple]:
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & candidate_mask
    )
    np.fill_diagonal(adjacency, False)
    return list(
        zip(
            adjacency.sum(axis=1),
            reference_connected_components(len(labels), zip(*np.nonzero(adjacency))),
        )
    )


def test_hadamard_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron([[1, 1], [1, -1]], matrix)

    assert np.array_equal(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize(
    ("dimensions", "corpus_size", "cosine"),
    [
        (3, 100, 0.93),
        (64, 100, 0.93),
        (300, 100, 0.93),
        (64, 10**9, 0.93),
        (64, 100, 0.8),
    ],
)
def test_multi_probe_lsh_raises_recall_to_target_at_threshold(
    dimensions, corpus_size, cosine
):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeHash.tuned(corpus_size, cosine)
    vectors = unit(rng.normal(size=(1500, dimensions)))
    left, right = lsh.buckets(vectors), lsh.buckets(
        rotate_vectors(vectors, cosine, rng)
    )
    left, right = (
        buckets.reshape(-1, lsh.tables, lsh.probes) for buckets in (left, right)
    )

    recall = (
        ((left[..., :1] == right) | (left == right[..., :1])).any(axis=(1, 2)).mean()
    )
    single_probe_recall = (left[..., 0] == right[..., 0]).any(axis=1).mean()

    assert recall >= 0.99 > single_probe_recall


@pytest.mark.parametrize(
    ("tables", "hashes", "bucket_bytes"), [(8, 3, 3), (9, 3, 4), (24, 5, 5)]
)
def test_bucket_pack_unpack_round_trip(tables, hashes, bucket_bytes):
    lsh = CrossPolytopeHash(tables, hashes)
    buckets = lsh.buckets(unit(np.random.default_rng(4).normal(size=(200, 64))))

    packed = lsh.pack(buckets)

    assert packed.nbytes == bucket_bytes * buckets.size
    assert np.array_equal(lsh.unpack(packed), buckets)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # Two adjacent float32 values that put the cosine similarity on either side of the threshold.
    tangent = math.sqrt(1 - 0.93**2) / 0.93
    nearest = np.float32(tangent)
    adjacent = np.nextafter(nearest, np.float32(float(nearest) < tangent))
    inside, outside = sorted([float(nearest), float(adjacent)])
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, inside], 1),
        (2, [1.0, 0.0], 2),
        (3, [1.0, outside], 2),
    ]

    clusters_df = group_similar_embeddings(
        spark.createDataFrame(rows, SCHEMA.replace("double", "float"))
    )

    assert collect_sorted_by_id(clusters_df, "component_id") == [0, 0, 2, 3]


def test_candidate_pairs_are_counted_once_in_dense_sparse_and_chained_clusters(spark):
    rng = np.random.default_rng(2)
    lsh = CrossPolytopeHash.tuned(1000, 0.93)
    base_vectors = unit(rng.normal(size=(150, 64)))
    chain = [base_vectors[3]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    vectors = np.vstack(
        [
            base_vectors,
            np.tile(base_vectors[0], (120, 1)),
            rotate_vectors(
                np.tile(base_vectors[0], (200, 1)),
                rng.uniform(0.94, 0.9999, (200, 1)),
                rng,
            ),
            rotate_vectors(np.tile(base_vectors[1], (100, 1)), 0.966, rng),
            5
            * rotate_vectors(
                base_vectors[10:70], rng.uniform(0.92, 0.94, (60, 1)), rng
            ),
            chain,
        ]
    )
    vectors, labels = rng.permutation(vectors), (rng.random(len(vectors)) < 0.1).astype(
        int
    )

    clusters_df = group_similar_embeddings(table(spark, vectors, labels), block_rows=64)

    actual = collect_sorted_by_id(clusters_df, "n_links", "component_id")
    buckets = lsh.buckets(unit(vectors))
    probe_hits = np.array(
        [np.isin(buckets, row[:: lsh.probes]).any(axis=1) for row in buckets]
    )
    assert actual == cluster_brute_force(vectors, labels, probe_hits | probe_hits.T)
    assert sum(n for n, _ in actual) >= 0.99 * sum(
        n for n, _ in cluster_brute_force(vectors, labels)
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, captured_tiles = np.random.default_rng(3), []
    vectors = rotate_vectors(np.tile(unit(rng.normal(size=64)), (1500, 1)), 0.995, rng)
    original_tiles_fn = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles_fn(*args))
        or captured_tiles[0],
    )

    clusters_df = group_similar_embeddings(table(spark, vectors, np.zeros(1500, int)))

    assert collect_rows(clusters_df, "n_links", "component_id") == {(1499, 0): 1500}
    assert captured_tiles[0].isEmpty()


def test_handles_invalid_vectors_nulls_duplicates_and_extreme_magnitudes(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(22, [1.0, 2.0, 0.0], 1), (23, [-1.0, -2.0], 1), (24, [1.0, 2.0], 2)]
    singletons = {(vec_id, 0, vec_id): 1 for vec_id, _, _ in rows}
    rows += [(31, [1.0, 2.0], 1)] * 2 + [
        (30, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)

    clusters_df = group_similar_embeddings(
        with_conflicting_columns(embeddings_df, "vector", "digest", "n_links", "node")
    )

    assert collect_rows(clusters_df) == singletons | {
        (30, 3, 30): 1,
        (31, 3, 30): 2,
        (32, 3, 30): 1,
    }


def test_empty_input_returns_no_clusters(spark):
    assert group_similar_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []


@parametrize_data_dirs("sf0.1")
def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_by_id(
        read_table(spark, data_dir, "embeddings"), "embedding", "label"
    )
    expected = cluster_brute_force(*map(np.array, zip(*rows)))

    actual = collect_sorted_by_id(
        queries.embedding_duplicates(spark, data_dir), "n_links", "component_id", "kept"
    )

    assert actual == [
        (n_links, min_id, min_id == vec_id)
        for vec_id, (n_links, min_id) in enumerate(expected)
    ]
