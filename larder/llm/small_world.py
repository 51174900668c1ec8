"""A hierarchical navigable small-world graph over unit vectors, in NumPy.

Nodes are inserted in batches that are searched together, so each step of a search is one
array operation for many queries.  Nodes are numbered so that layer k holds the first
``sizes[k]`` of them; every layer keeps up to ``DEGREE`` diverse neighbours for each node.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
#: Each layer holds one in so many nodes of the layer below.
THINNING = 16
BATCH = 512
#: Beam nodes expanded in one step.
EXPANDED = 4
BUILD_BEAM = 48


def diverse(vectors: np.ndarray, nodes: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours for each of ``nodes``, from candidates ``ids`` (-1: none).

    A candidate closer to a chosen neighbour than to the node itself is put last, so that
    groups of near copies keep links to the rest of the graph.
    """
    order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * DEGREE]
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[ids]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        blocked = (chosen[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
        chosen[:, k] = (ids[:, k] >= 0) & ~blocked
    rank = np.where(ids < 0, 2, np.where(chosen, 0, 1))
    order = np.argsort(rank, axis=1, kind="stable")[:, :DEGREE]
    out = np.full((len(nodes), DEGREE), -1, np.int32)
    out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` closest nodes found for each query, best first, and their cosines."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    ids = np.full((len(queries), width), -1, np.int64)
    near = np.full((len(queries), width), -2.0, np.float32)
    ids[:, : start.shape[1]] = start[:, :width]
    seen[rows, ids] = True
    near = np.where(ids >= 0, np.einsum("bkd,bd->bk", vectors[ids], queries), near)
    done = ids < 0
    while not done.all():
        pick = np.argsort(np.where(done, 3.0, -near), axis=1, kind="stable")[:, :EXPANDED]
        source = np.where(np.take_along_axis(done, pick, 1), -1, np.take_along_axis(ids, pick, 1))
        np.put_along_axis(done, pick, True, 1)
        new = np.where(source[:, :, None] >= 0, links[source], -1).reshape(len(queries), -1)
        new = np.sort(np.where(seen[rows, new], -1, new), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[rows, new] = True
        new_near = np.where(new >= 0, np.einsum("bkd,bd->bk", vectors[new], queries), -2.0)
        ids, near = np.concatenate([ids, new], 1), np.concatenate([near, new_near], 1)
        done = np.concatenate([done, new < 0], 1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :width]
        ids, near, done = (np.take_along_axis(x, best, 1) for x in (ids, near, done))
    return ids, near


def layer_sizes(n: int) -> list[int]:
    """Nodes in each layer, the smallest layer first."""
    sizes = [n]
    while sizes[-1] > 4 * THINNING:
        sizes.append(sizes[-1] // THINNING)
    return sizes[::-1]


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Descend through ``layers`` and return the closest nodes of the last one."""
    start = np.zeros((len(queries), 1), np.int64)
    for links in layers[:-1]:
        start = beam_search(vectors, links, queries, start, 8)[0]
    return beam_search(vectors, layers[-1], queries, start, width)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour lists of every layer over ``vectors`` (unit length, in random order)."""
    layers: list[np.ndarray] = []
    for size in layer_sizes(len(vectors)):
        links = np.full((size, DEGREE), -1, np.int32)
        layers.append(links)
        at = 0
        while at < size:
            batch = np.arange(at, min(size, at + max(1, min(at, BATCH)) if at else min(size, BATCH // 8)))
            peers = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(peers, -2.0)
            best = np.argsort(-peers, axis=1)[:, :DEGREE]
            ids, near = batch[best], np.take_along_axis(peers, best, 1)
            ids = np.where(near > -2.0, ids, -1)
            if at:
                old, old_near = search(vectors, layers, vectors[batch], BUILD_BEAM)
                ids, near = np.concatenate([ids, old], 1), np.concatenate([near, old_near], 1)
            links[batch] = diverse(vectors, batch, ids, near)
            link_back(vectors, links, batch)
            at = batch[-1] + 1
    return layers


def link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray) -> None:
    """Offer each node of ``batch`` as a neighbour to its own neighbours."""
    source, target = np.repeat(batch, DEGREE), links[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    if not len(target):
        return
    near = np.einsum("kd,kd->k", vectors[source], vectors[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    offered = np.full((len(nodes), DEGREE), -1, np.int64)
    fits = place < DEGREE
    offered[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
    known = links[nodes]
    offered[(offered[:, :, None] == known[:, None, :]).any(axis=2)] = -1
    ids = np.concatenate([known, offered], 1)
    near = np.where(ids >= 0, np.einsum("bkd,bd->bk", vectors[ids], vectors[nodes]), -2.0)
    links[nodes] = diverse(vectors, nodes, ids, near)
