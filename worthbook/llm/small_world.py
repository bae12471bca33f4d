"""Hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

Implements Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Searches run in batches so that they can be
vectorized. Node IDs are assigned in descending level order, so each layer contains a prefix of the
nodes. A layer is stored as a matrix with one row of neighbours per node, padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SEARCH_BATCH_SIZE = 512
_EXPANDED_PER_STEP = 4
# Gather vectors in chunks of this size so that they fit in the CPU cache.
_COMPONENTS_PER_CHUNK = 1 << 15
# The expanded flag (lowest bit of a beam entry), and the sentinel for node -1, which sorts last.
_EXPANDED, _NO_ENTRY = 1, np.iinfo(np.int64).max


def sample_levels(n_nodes: int, max_links: int, seed: int) -> np.ndarray:
    """Sample each node's top level. A layer has about ``1 / max_links`` of the nodes below it."""
    return np.random.default_rng(seed).geometric(1 - 1 / max_links, n_nodes) - 1


def build(
    vectors: np.ndarray, levels: np.ndarray, max_links: int, beam_width: int
) -> list[np.ndarray]:
    """Build the graph layers, bottom layer first. Nodes must be sorted by descending level."""
    layers = [
        np.full(
            (np.count_nonzero(levels >= level), max_links if level else 2 * max_links),
            -1,
            np.int32,
        )
        for level in range(levels[0] + 1)
    ]
    n_inserted = 1
    while n_inserted < len(vectors):
        batch = np.arange(
            n_inserted,
            min(
                len(vectors), n_inserted + min(n_inserted // 4 + 1, _SEARCH_BATCH_SIZE)
            ),
        )
        for layer, candidates in _descend_layers(
            vectors, layers, vectors[batch], beam_width, levels[n_inserted]
        ):
            new_nodes = batch[batch < len(layer)]
            if len(new_nodes):
                _insert_nodes(
                    vectors, layer, new_nodes, candidates[: len(new_nodes)], max_links
                )
        n_inserted += len(batch)
    return layers


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found per query, nearest first, padded with -1."""
    neighbours = np.empty((len(queries), beam_width), np.int32)
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        *_, (_, neighbours[batch]) = _descend_layers(
            vectors, layers, queries[batch], beam_width, wide_from=0
        )
    return neighbours


def _descend_layers(
    vectors: np.ndarray,
    layers: list[np.ndarray],
    queries: np.ndarray,
    beam_width: int,
    wide_from: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search the layers from the top down, yielding each with the nodes found in it.

    Levels above ``wide_from`` use greedy search, and the rest use beam search.
    """
    entries = _encode_entries(vectors, queries, np.zeros((len(queries), 1), np.int32))
    for level in reversed(range(len(layers))):
        width = beam_width if level <= wide_from else 1
        entries = _search_layer(vectors, layers[level], queries, entries, width)
        yield layers[level], _decode_nodes(entries)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Run best-first search from ``entries`` until the ``width`` best nodes are all expanded."""
    entries = np.pad(
        entries, [(0, 0), (0, width - entries.shape[1])], constant_values=_NO_ENTRY
    )
    # The extra column is a sentinel for the padding index -1.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True
    np.put_along_axis(visited, _decode_nodes(entries), True, axis=1)
    active = np.arange(len(queries))
    while len(active):
        beams = entries[active]
        rows = np.arange(len(active))
        discovered = []
        is_unexpanded = beams & _EXPANDED == 0
        for _ in range(min(width, _EXPANDED_PER_STEP)):
            best = rows, is_unexpanded.argmax(axis=1)
            is_unexpanded[best] = False
            beams[best] |= _EXPANDED
            neighbours = layer.take(_decode_nodes(beams[best]), axis=0)
            flat_indices = active[:, None] * visited.shape[1] + neighbours
            discovered.append(np.where(visited.take(flat_indices), -1, neighbours))
            visited.put(flat_indices, True)
        new_entries = _encode_entries(vectors, queries[active], np.hstack(discovered))
        entries[active] = beams = np.sort(np.hstack([beams, new_entries]), axis=1)[
            :, :width
        ]
        active = active[(beams & _EXPANDED == 0).any(axis=1)]
    return np.where(entries == _NO_ENTRY, entries, entries ^ _EXPANDED)


def _encode_entries(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Encode each node as an int64 that sorts by distance from its row's query.

    The high 32 bits hold the distance, whose bit pattern sorts like its value. The low 32 bits
    hold the node ID shifted left by one.
    """
    flat_indices, similarities = _sparse_cosine_similarities(vectors, queries, nodes)
    distances = np.maximum(1 - similarities, 0).view(np.int32).astype(np.int64)
    entries = np.full(nodes.shape, _NO_ENTRY)
    entries.put(flat_indices, distances << 32 | nodes.take(flat_indices) << 1)
    return entries


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _cosine_similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return each query's cosine similarity to the nodes in its row, with -inf for padding."""
    similarities = np.full(nodes.shape, -np.inf, np.float32)
    similarities.put(*_sparse_cosine_similarities(vectors, queries, nodes))
    return similarities


def _sparse_cosine_similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of each non-padding node and its similarity to its row's query."""
    flat_indices = np.flatnonzero(nodes >= 0)
    node_ids = nodes.take(flat_indices)
    rows = flat_indices // nodes.shape[1]
    similarities = np.empty(len(flat_indices), np.float32)
    chunk_size = _COMPONENTS_PER_CHUNK // vectors.shape[1] + 1
    for start in range(0, len(flat_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.vecdot(
            vectors.take(node_ids[chunk], 0),
            queries.take(rows[chunk], 0),
            out=similarities[chunk],
        )
    return flat_indices, similarities


def _top_k_indices(similarities: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-similarities, axis=1, kind="stable")[:, :k]


def _insert_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    candidates: np.ndarray,
    max_links: int,
) -> None:
    """Insert nodes into a layer with bidirectional links.

    Graph search cannot find nodes from the same batch, so those are compared pairwise.
    """
    batch_similarities = np.where(
        new_nodes[:, None] > new_nodes,
        vectors[new_nodes] @ vectors[new_nodes].T,
        -np.inf,
    )
    batch_neighbours = new_nodes[_top_k_indices(batch_similarities, max_links)]
    selected = _select_neighbours(
        vectors,
        new_nodes,
        np.hstack(
            [
                candidates,
                np.where(batch_neighbours < new_nodes[:, None], batch_neighbours, -1),
            ]
        ),
        max_links,
    )
    layer[new_nodes, : selected.shape[1]] = selected

    sources, slots = np.nonzero(selected >= 0)
    target_order = np.argsort(selected[sources, slots], kind="stable")
    sources, targets = (
        new_nodes[sources[target_order]],
        selected[sources, slots][target_order],
    )
    edge_ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
    for start in range(0, edge_ranks.max() + 1, max_links):
        in_round = (edge_ranks >= start) & (edge_ranks < start + max_links)
        nodes, rows = np.unique(targets[in_round], return_inverse=True)
        incoming = np.full((len(nodes), max_links), -1, np.int32)
        incoming[rows, edge_ranks[in_round] - start] = sources[in_round]
        merged = -np.sort(-np.hstack([layer[nodes], incoming]), axis=1)
        max_degree = layer.shape[1]
        layer[nodes] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] >= 0)
        for chunk in np.array_split(
            overflow_rows, len(overflow_rows) // _SEARCH_BATCH_SIZE + 1
        ):
            layer[nodes[chunk]] = _select_neighbours(
                vectors, nodes[chunk], merged[chunk], max_degree
            )


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to ``k`` neighbours per node using the HNSW diversity heuristic.

    Prefer candidates that are closer to the node than to any neighbour already selected, then
    fill the remaining slots with the nearest pruned candidates.
    """
    similarities = _cosine_similarities(vectors, vectors[nodes], candidates)
    order = _top_k_indices(similarities, 4 * k)
    candidates = np.take_along_axis(candidates, order, axis=1)
    similarities = np.take_along_axis(similarities, order, axis=1)
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > similarities[:, None, :]
    )
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_selected = ~is_pruned[:, rank, None]
        is_pruned[:, rank + 1 :] |= is_selected & dominates[:, rank, rank + 1 :]
    selected_indices = np.argsort(is_pruned, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(candidates, selected_indices, axis=1)
