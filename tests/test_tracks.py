"""Tests for connected components and wall tracks against a brute-force reference implementation."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, pairwise

from tests.builders import (
    timestamp_at,
    row_counts,
    frame,
    collect_rows,
    book_level,
    silver,
)
from tidebook.operators.components import find_connected_components
from tidebook.operators.tracks import build_wall_tracks


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_match_reference_for_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(599, leaf) for leaf in range(300, 600)]
    random_edges = [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)
    ]
    edges = chain_edges + star_edges + random_edges * 2

    roots_df = find_connected_components(
        frame(spark, {"node": "int", "other": "int"}, edges)
    )
    components = reference_components(range(900), edges)
    assert row_counts(roots_df) == {
        (node, min(nodes)): 1
        for nodes in components
        for node in nodes
        if node != min(nodes)
    }


def test_track_time_and_price_tolerances_are_inclusive(spark):
    sightings = [(0, "1000"), (60, "1005"), (60, "1010.02500001"), (120.000001, "1005")]
    tracks_df = build_wall_tracks(
        silver(
            spark,
            [book_level(second, "buy", price, 200) for second, price in sightings] * 2,
        )
    )
    assert sorted(
        collect_rows(tracks_df, "first_seen", "first_price", "high_price", "sightings")
    ) == [
        (timestamp_at(0), 1_000, 1_005, 2),
        (timestamp_at(60), Decimal("1010.02500001"), Decimal("1010.02500001"), 1),
        (timestamp_at(120.000001), 1_005, 1_005, 1),
    ]


def test_tracks_match_brute_force_reference_on_dense_data(spark):
    rng = random.Random(8)
    sightings = {
        (rng.randrange(-1_500, 1_500, 10), Decimal(rng.randrange(2_000, 2_200)) / 2)
        for _ in range(800)
    }
    edges = [
        (src, dst)
        for src, dst in combinations(sightings, 2)
        if abs(src[0] - dst[0]) <= 60
        and max(src[1], dst[1]) <= min(src[1], dst[1]) * Decimal("1.005")
    ]
    components = reference_components(sightings, edges)

    tracks_df = build_wall_tracks(
        silver(
            spark,
            [book_level(second, "sell", price, 200) for second, price in sightings],
        )
    )
    expected = Counter(
        (
            timestamp_at(min(nodes)[0]),
            min(nodes)[1],
            timestamp_at(max(nodes)[0]),
            len(nodes),
        )
        for nodes in components
    )
    assert (
        row_counts(tracks_df, "first_seen", "first_price", "last_seen", "sightings")
        == expected
    )
