"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2016), stored in flat arrays.

Nodes are supplied in random order, and each layer holds the first ``1 / degree`` of the nodes in the layer below, so
node 0 is the entry point and each layer is a contiguous block of rows. Each row is an adjacency list padded with -1.
Searches run in vectorized batches, as do insertions, whose batches are kept small relative to the graph.
Similarity is the inner product, including during construction (Morozov and Babenko, 2018).
"""

import numpy as np

from tidebook.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets

# Maximum number of searches per batch. Each uses one byte per node in the shard.
_INSERT_BATCH_SIZE = 256
# Number of top unexpanded nodes that each search expands per step.
_STRIDE = 4


def build_graph(points: np.ndarray, degree: int, beam_width: int) -> np.ndarray:
    """Build the adjacency lists for all layers, bottom layer first, with ``2 * degree`` slots per node."""
    neighbours = np.full(
        (sum(_layer_sizes(len(points), degree)), 2 * degree), -1, np.int32
    )
    # Reserve the last column for a ring through each layer, which keeps every node reachable.
    layers = _split_layers(neighbours[:, :-1], len(points))

    num_inserted = 1
    while num_inserted < len(points):
        batch = np.arange(
            num_inserted,
            min(
                len(points),
                num_inserted + min(_INSERT_BATCH_SIZE, 1 + num_inserted // 8),
            ),
        )
        entries = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            nodes = batch[batch < len(layer)]
            entries, scores = _search_layer(
                layer,
                points,
                points[batch],
                entries[:, 0],
                beam_width if len(nodes) else 1,
            )
            if len(nodes):
                selected = _select_diverse_neighbours(
                    points, entries[: len(nodes)], scores[: len(nodes)], degree
                )
                layer[nodes, :degree] = selected
                _add_reverse_links(layer, points, nodes, selected)
        num_inserted += len(batch)
    for layer in _split_layers(neighbours, len(points)):
        layer[:, -1] = np.roll(np.arange(len(layer)), -1)
    return neighbours


def search(
    neighbours: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return ``beam_width`` approximate nearest neighbours per query, best first and padded with -1."""
    results = []
    for start in range(0, len(queries), _INSERT_BATCH_SIZE):
        batch = queries[start : start + _INSERT_BATCH_SIZE]
        entries = np.zeros((len(batch), 1), np.int32)
        for level, layer in reversed(
            list(enumerate(_split_layers(neighbours, len(vectors))))
        ):
            entries, _ = _search_layer(
                layer, vectors, batch, entries[:, 0], 1 if level else beam_width
            )
        results.append(entries)
    return np.concatenate(results)


def _layer_sizes(num_nodes: int, degree: int) -> list[int]:
    return [
        num_nodes,
        *(_layer_sizes(num_nodes // degree, degree) if num_nodes >= 2 * degree else []),
    ]


def _split_layers(neighbours: np.ndarray, num_nodes: int) -> list[np.ndarray]:
    return np.split(
        neighbours,
        lengths_to_offsets(_layer_sizes(num_nodes, (neighbours.shape[1] + 1) // 2))[
            1:-1
        ],
    )


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
) -> np.ndarray:
    """Compute ``points[nodes[i]] @ queries[query_ids[i]]`` in chunks that fit in the CPU cache."""
    products = np.empty(len(nodes))
    chunk_size = max(1, 32_768 // points.shape[1])
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.einsum(
            "nd,nd->n",
            points.take(nodes[chunk], 0),
            queries.take(query_ids[chunk], 0),
            out=products[chunk],
        )
    return products


def _search_layer(
    layer: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-first search from each query's entry point until its top ``beam_width`` nodes are all expanded."""
    active = np.arange(len(queries))
    nodes = np.full((len(active), beam_width), -1, np.int32)
    scores = np.full((len(active), beam_width), -np.inf)
    nodes[:, 0], scores[:, 0] = entries, _inner_products(
        points, entries, queries, active
    )
    frontier = nodes >= 0
    # The extra column marks the -1 padding as already visited.
    visited = np.zeros((len(active), len(layer) + 1), bool)
    visited[active, entries] = visited[:, -1] = True
    while len(active):
        slots = np.argsort(~frontier[active], axis=1, kind="stable")[:, :_STRIDE]
        rows = active[:, None]
        candidates = np.where(
            frontier[rows, slots][..., None], layer[nodes[rows, slots]], -1
        ).reshape(len(active), -1)
        frontier[rows, slots] = False
        candidates.sort(axis=1)
        unvisited = ~visited[rows, candidates]
        unvisited[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        query_ids = np.repeat(active, unvisited.sum(axis=1))
        new_nodes = candidates[unvisited]
        visited[query_ids, new_nodes] = True
        new_scores = np.full(candidates.shape, -np.inf)
        new_scores[unvisited] = _inner_products(points, new_nodes, queries, query_ids)

        # Prune before merging: only the few candidates that beat the beam's lowest score can enter it.
        better = new_scores > scores[active, -1:]
        indices = np.argsort(~better, axis=1, kind="stable")[
            :, : better.sum(axis=1).max()
        ]
        better, candidates, new_scores = (
            np.take_along_axis(x, indices, 1) for x in (better, candidates, new_scores)
        )
        merged = np.hstack([scores[active], np.where(better, new_scores, -np.inf)])
        top_k = (
            np.argsort(-merged, axis=1, kind="stable")[:, :beam_width]
            + merged.shape[1] * np.arange(len(active))[:, None]
        )
        scores[active] = merged.take(top_k)
        nodes[active] = np.hstack([nodes[active], candidates]).take(top_k)
        frontier[active] = np.hstack([frontier[active], better]).take(top_k)
        active = active[frontier[active].any(axis=1)]
    return nodes, scores


def _select_diverse_neighbours(
    points: np.ndarray, candidates: np.ndarray, scores: np.ndarray, max_degree: int
) -> np.ndarray:
    """Greedily select each node's candidates, best first, skipping any closer to a selected one than to the node."""
    selected = np.full((len(candidates), max_degree), -1, np.int32)
    chunk_size = max(1, (1 << 19) // (candidates.shape[1] * points.shape[1]))
    for start in range(0, len(candidates), chunk_size):
        chunk = slice(start, start + chunk_size)
        vectors = points[candidates[chunk]]
        eligible = candidates[chunk] >= 0
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[chunk, None, :]
        rows = np.arange(len(vectors))
        for slot in range(max_degree):
            first = eligible.argmax(axis=1)
            selected[chunk, slot] = np.where(
                eligible[rows, first], candidates[chunk][rows, first], -1
            )
            eligible &= ~dominates[rows, first]
            eligible[rows, first] = False
    return selected


def _add_reverse_links(
    layer: np.ndarray, points: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
) -> None:
    """Link the selected neighbours back to ``new_nodes`` and prune any adjacency lists that overflow."""
    sources = np.repeat(new_nodes, selected.shape[1])
    targets = selected.ravel()
    sources = sources[targets >= 0]
    targets = targets[targets >= 0]
    order = np.lexsort((-_inner_products(points, sources, points, targets), targets))
    bounds = run_offsets(targets[order])
    width = layer.shape[1]
    nodes = targets[order][bounds[:-1]]
    rows = offsets_to_row_indices(bounds)
    slots = np.arange(len(order)) - bounds[rows]
    reverse_links = np.full((len(nodes), slots.max() + 1), -1, np.int32)
    reverse_links[rows, slots] = sources[order]

    links = -np.sort(-np.hstack([layer[nodes], reverse_links[:, :width]]), axis=1)
    layer[nodes] = links[:, :width]
    overfull = nodes[links[:, width] >= 0]
    links = links[links[:, width] >= 0]
    scores = _inner_products(
        points, links.ravel(), points, np.repeat(overfull, links.shape[1])
    ).reshape(links.shape)
    order = np.argsort(-scores, axis=1)
    layer[overfull] = _select_diverse_neighbours(
        points,
        np.take_along_axis(links, order, 1),
        np.take_along_axis(scores, order, 1),
        width,
    )
