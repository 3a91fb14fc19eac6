"""A hierarchical navigable small-world graph over unit vectors.

Every node is linked to close nodes in different directions. Layers above hold
ever fewer nodes, so a search crosses the space in few steps before it explores
the bottom layer with a beam. Vectors closer than a given cosine to a node join
it instead of becoming nodes, so a crowd of near copies takes up one place.
Searches and insertions go through many vectors at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Links per node and layer; nodes a layer holds for each one in the layer above.
LINKS = 24
FAN = 16
#: Beam of insertions, and vectors inserted or searched at once.
BUILD_WIDTH = 32
AT_ONCE = 1024
#: Open nodes that each search follows in one step.
_STEPS = 4


class Graph(NamedTuple):
    """Nodes by falling level; ``layers`` has their links from the bottom up, -1 for none."""

    points: np.ndarray
    layers: list[np.ndarray]


def _explore(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` closest nodes that each query reaches in one layer from ``start``, and their cosines; -1 for none."""
    # The column past the end stands for "no node".
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    ids = np.full((len(queries), width), -1)
    cosines = np.full(ids.shape, -np.inf, np.float32)
    unread = np.zeros(ids.shape, bool)
    row, near = np.arange(len(queries)), start
    while len(row):
        near = np.sort(near, axis=1)
        fresh = ~seen[row[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        r, c = np.nonzero(fresh)
        seen[row[r], near[r, c]] = True
        found = np.full(near.shape, -np.inf, np.float32)
        found[r, c] = np.einsum("ij,ij->i", points[near[r, c]], queries[row[r]])
        all_ids = np.concatenate([ids[row], near], 1)
        all_cosines = np.concatenate([cosines[row], found], 1)
        best = np.argpartition(-all_cosines, width - 1, axis=1)[:, :width]
        take = lambda x: np.take_along_axis(x, best, 1)
        cosines[row], is_unread = take(all_cosines), take(np.concatenate([unread[row], fresh], 1))
        ids[row] = np.where(cosines[row] > -np.inf, take(all_ids), -1)
        order = np.argpartition(-np.where(is_unread, cosines[row], -np.inf), min(_STEPS, width) - 1, axis=1)[:, :_STEPS]
        go = np.take_along_axis(is_unread, order, 1)
        near = np.where(go[:, :, None], links[np.take_along_axis(ids[row], order, 1)], -1).reshape(len(row), -1)
        np.put_along_axis(is_unread, order, False, 1)
        unread[row] = is_unread
        more = go.any(1)
        row, near = row[more], near[more]
    order = np.argsort(-cosines, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(cosines, order, 1)


def search(graph: Graph, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes found closest to each query, best first, and their cosines; a beam of all nodes compares with all."""
    if width >= len(graph.points):
        cosines = queries @ graph.points.T
        order = np.argsort(-cosines, axis=1, kind="stable")
        return order, np.take_along_axis(cosines, order, 1)
    start = np.zeros((len(queries), 1), np.int64)
    for links in graph.layers[:0:-1]:
        start = _explore(graph.points, links, queries, start, 4)[0]
    return _explore(graph.points, graph.layers[0], queries, start, width)


def _spread(points: np.ndarray, ids: np.ndarray, cosines: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates: first those closer to the row's node than to a better candidate."""
    order = np.argsort(-cosines, axis=1, kind="stable")[:, :2 * LINKS]
    ids, cosines = np.take_along_axis(ids, order, 1), np.take_along_axis(cosines, order, 1)
    there = points[ids]
    between = there @ there.transpose(0, 2, 1)
    closest = np.full(ids.shape, -np.inf, np.float32)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        chosen[:, i] = closest[:, i] < cosines[:, i]
        closest = np.where(chosen[:, i, None], np.maximum(closest, between[:, i]), closest)
    rank = np.where(cosines > -np.inf, cosines + 4 * chosen, -np.inf)
    order = np.argsort(-rank, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(rank, order, 1) > -np.inf, np.take_along_axis(ids, order, 1), -1)


def _link(points: np.ndarray, links: np.ndarray, nodes: np.ndarray, ids: np.ndarray, cosines: np.ndarray) -> None:
    """Links new ``nodes`` with some of their candidates, both ways."""
    out = _spread(points, ids, cosines, LINKS // 2)
    links[nodes, :out.shape[1]] = out
    row, column = np.nonzero(out >= 0)
    target, source = out[row, column], nodes[row]
    closeness = np.einsum("ij,ij->i", points[target], points[source])
    order = np.lexsort([-closeness, target])
    target, source = target[order], source[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    old, at = np.unique(target, return_inverse=True)
    extra = np.full((len(old), LINKS), -1)
    extra[at[rank < LINKS], rank[rank < LINKS]] = source[rank < LINKS]
    for start in range(0, len(old), AT_ONCE):
        some = old[start:start + AT_ONCE]
        both = np.sort(np.concatenate([links[some], extra[start:start + AT_ONCE]], 1), axis=1)
        good = (both >= 0) & (np.diff(both, axis=1, prepend=-1) != 0)
        close = np.where(good, np.einsum("ijk,ik->ij", points[both], points[some]), -np.inf)
        kept = _spread(points, both, close, LINKS)
        links[some] = -1
        links[some, :kept.shape[1]] = kept


def _closest_of(points: np.ndarray, nodes: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's closest others in ``among``, a range of nodes that holds it."""
    cosines = points[nodes] @ points[among].T
    cosines[np.arange(len(nodes)), nodes - among[0]] = -np.inf
    best = np.argpartition(-cosines, min(LINKS, len(among)) - 1, axis=1)[:, :LINKS]
    return among[best], np.take_along_axis(cosines, best, 1)


def build(vectors: np.ndarray, near: float) -> tuple[Graph, np.ndarray, np.ndarray]:
    """(graph, the vector at each node, the node of each vector) for unit ``vectors``."""
    vectors = vectors.astype(np.float32)
    level = np.random.default_rng(len(vectors)).geometric(1 - 1 / FAN, len(vectors)) - 1
    points, at = np.zeros_like(vectors), np.empty(len(vectors), np.int64)
    node, n, layers = np.empty(len(vectors), np.int64), 0, []
    for height in range(level.max(), -1, -1):
        links = np.full((len(vectors), LINKS), -1)
        for start in range(0, n, AT_ONCE):
            some = np.arange(start, min(start + AT_ONCE, n))
            _link(points, links, some, *_closest_of(points, some, np.arange(n)))
        waiting = np.flatnonzero(level == height)
        while len(waiting):
            size = min(AT_ONCE, max(n, 64))
            batch, waiting = waiting[:size], waiting[size:]
            ids, cosines = np.empty((len(batch), 0), np.int64), np.empty((len(batch), 0), np.float32)
            if n:
                ids, cosines = search(Graph(points[:n], [links[:n], *layers]), vectors[batch], BUILD_WIDTH)
                ids, cosines = ids[:, :BUILD_WIDTH], cosines[:, :BUILD_WIDTH]
                joins = cosines[:, 0] >= near
                node[batch[joins]] = ids[joins, 0]
                batch, ids, cosines = batch[~joins], ids[~joins], cosines[~joins]
            free = np.ones(len(batch), bool)
            close, first = vectors[batch] @ vectors[batch].T >= near, []
            for i in range(len(batch)):
                if free[i]:
                    joined = close[i] & free
                    joined[i] = True
                    node[batch[joined]] = n + len(first)
                    free &= ~joined
                    first.append(i)
            new = np.arange(n, n + len(first))
            points[new], at[new] = vectors[batch[first]], batch[first]
            n += len(first)
            if len(new):
                mates, mate_cosines = _closest_of(points, new, new)
                _link(points, links, new, np.concatenate([ids[first], mates], 1), np.concatenate([cosines[first], mate_cosines], 1))
        layers.insert(0, links[:n].copy())
    return Graph(points[:n].copy(), layers), at[:n], node
