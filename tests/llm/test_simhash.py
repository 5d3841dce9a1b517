import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cabclock.llm import queries, simhash
from cabclock.operators import joins
from cabclock.sources.dataset import read_table
from cabclock.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    collect_sorted_by_id,
    create_documents_df,
    documents,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import parametrize_data_dirs, collect_rows


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = tokenize_ascii(text)
    starts = range(max(1, len(words) - size + 1)) if words else []
    shingles = [b" ".join(words[start : start + size]) for start in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], "u8")
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_brute_force(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(len(fingerprints), edges)


def generate_fingerprints(max_distance: int) -> list[int]:
    """Generate pairs on either side of the Hamming threshold, a chain and a dense cluster.

    Bit flips cover different regions of the 64-bit fingerprint.
    """
    rng = random.Random(max_distance)

    def flip_bits(value: int, n_flips: int, bit_positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_flips))

    fingerprints = [0, 2**64 - 1]
    for i in range(240):
        bit_positions = [range(64), range(54, 64), range(48, 60), range(10)][i % 4]
        base = rng.getrandbits(64)
        fingerprints += [
            base,
            flip_bits(base, max(0, max_distance + 1 - i % 3), bit_positions),
        ]
    for _ in range(12):
        fingerprints.append(flip_bits(fingerprints[-1], max_distance))
    fingerprints += [
        flip_bits(fingerprints[2], rng.randint(0, 5)) for _ in range(150)
    ] + [fingerprints[4]] * 300
    rng.shuffle(fingerprints)
    return fingerprints


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "just four words tie",
        "a b " * 500,
        generate_text(1, 200_000 if size == 3 else 9),
    ]

    actual = collect_sorted_by_id(
        simhash.with_fingerprint(documents(spark, texts), size), "fingerprint"
    )

    assert [value % 2**64 for value in actual] == [
        plain_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "variants_per_task"),
    [(0, 10**6), (2, 10**6), (3, 10**6), (4, 10**6), (3, 40_000)],
)
def test_clusters_match_brute_force(spark, max_distance, variants_per_task):
    fingerprints = generate_fingerprints(max_distance)
    signed_rows = enumerate(np.array(fingerprints, "u8").view("i8").tolist())
    fingerprints_df = materialize(
        spark.createDataFrame(list(signed_rows), "doc_id long, fingerprint long")
    )

    clusters_df = simhash.group_fingerprints(
        fingerprints_df, max_distance, variants_per_task
    )

    assert collect_sorted_by_id(clusters_df, "component_id") == cluster_brute_force(
        fingerprints, max_distance
    )


def test_deduplication_keeps_one_row_per_cluster_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    long_text = generate_text(1, 5000)
    short_text = generate_text(2, 50)
    rows = [
        (3, long_text),
        (3, long_text),
        (5, f"{long_text} More."),
        (6, long_text.upper()),
        (7, None),
        (8, " "),
    ]
    rows += [
        (None, short_text),
        (10, long_text),
        *[(doc_id, short_text) for doc_id in range(10, 60)],
    ]
    conflicting_columns = "fingerprint", "component_id", "count", "stays"

    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), *conflicting_columns)
    )

    expected_rows = [(3, long_text), (7, None), (10, short_text)]
    assert collect_rows(deduplicated_df) == {
        (*row, *["clutter"] * 4): 1 for row in expected_rows
    }


def test_rows_with_null_id_are_assigned_a_cluster_by_fingerprint(spark):
    rows = [(4, "a b c"), (None, "A  b c"), (None, "something else")]

    clusters_df = simhash.group_near_duplicates(create_documents_df(spark, rows))

    assert collect_rows(clusters_df, "doc_id", "component_id") == {
        (4, 4): 1,
        (None, 4): 1,
        (None, None): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


@parametrize_data_dirs("sf0.01")
def test_query_matches_brute_force(spark, data_dir):
    fingerprints = list(
        map(
            plain_fingerprint,
            collect_sorted_by_id(read_table(spark, data_dir, "documents"), "text"),
        )
    )

    actual = collect_sorted_by_id(
        queries.simhash_duplicates(spark, data_dir), "fingerprint", "component_id"
    )

    assert actual == list(
        zip(
            [f"{value:016x}" for value in fingerprints],
            cluster_brute_force(fingerprints, 3),
        )
    )
