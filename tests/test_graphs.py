import random

import numpy as np
import pytest

from cabclock.operators import joins
from cabclock.operators.components import component_roots
from cabclock.operators.random_walk import visit_shares
from cabclock.places import queries
from cabclock.places.hotspots import find_busy_regions
from tests.support import (
    build_cell_sql,
    has_position,
    parametrize_data_dirs,
    collect_rows,
    fetch_sql_rows,
    trip,
    create_trips_df,
)


def exact_stationary_distribution(edges: list[tuple], follow: float = 0.85) -> dict:
    """Solve for the random walk's stationary distribution using its dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    transitions = follow * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    transitions += (1 - transitions.sum(axis=1, keepdims=True)) / max(len(nodes), 1)
    probabilities = np.linalg.solve(
        np.eye(len(nodes)) - transitions.T + 1, np.ones(len(nodes))
    )
    return dict(zip(nodes, probabilities))


def test_component_root_is_min_node_id_for_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(-(2**61), 2**61), 900)
    chains = [nodes[:700], nodes[700:898], nodes[898:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]

    roots_df = component_roots(
        spark.createDataFrame([*edges, *edges, (1, 1)], "a long, b long")
    )

    expected = {
        (node, min(chain)): 1
        for chain in chains
        for node in chain
        if node != min(chain)
    }
    assert collect_rows(roots_df) == expected


def test_busy_regions_connect_diagonal_neighbours_and_winding_paths(spark):
    path_cells = [(x, x % 2) for x in range(-3, 30)] + [(30, y) for y in range(2, 9)]
    path_cells += [(x, 9) for x in range(-5, 30)]
    busy_cells = dict.fromkeys(path_cells, (7, 7, 8)) | {(0, 5): (9, 3, 9, 3)}
    sparse_cells = {(0, y): (1,) for y in (2, 3, 4)}
    trips = [
        trip(
            f"2024-01-15 0{hour}:00",
            pickup_longitude=(x + 0.5) / 1000,
            pickup_latitude=latitude,
        )
        for (x, y), hours in (busy_cells | sparse_cells).items()
        for latitude in [(y + 0.5) / 1000]
        for hour in hours
    ]

    regions_df = find_busy_regions(create_trips_df(spark, trips))

    assert collect_rows(regions_df) == {
        (-5, 9, len(path_cells), 3 * len(path_cells), 7): 1,
        (0, 5, 1, 4, 3): 1,
    }


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_pagerank_handles_self_loops_rank_sinks_and_dangling_nodes(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    edges = [(1, 1, 900), (1, 2, 5), (1, 3, 1), (2, 1, 3)]
    edges += [(4, 4, 1), (5, 6, 1), (6, 5, 1), (7, 5, 2)]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")

    actual = dict(visit_shares(edges_df, follow=0.6).collect())

    assert actual == pytest.approx(
        exact_stationary_distribution(edges, follow=0.6), rel=0.001
    )


@parametrize_data_dirs("sf0.01", "awkward", "empty")
def test_cell_scores_match_stationary_distribution_within_tolerance(spark, data_dir):
    trips = fetch_sql_rows(
        data_dir,
        f"""SELECT {build_cell_sql("pickup")}, {build_cell_sql("dropoff")} FROM trips
        WHERE {has_position("pickup")} AND {has_position("dropoff")}""",
    )

    actual = {
        row[:2]: row.score for row in queries.cell_flow_rank(spark, data_dir).collect()
    }

    assert actual == pytest.approx(
        exact_stationary_distribution([(r[:2], r[2:], 1) for r in trips]), rel=0.001
    )
    assert sum(actual.values()) == pytest.approx(1 if trips else 0, rel=1e-12)
