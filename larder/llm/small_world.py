"""Hierarchical navigable small-world graphs in flat numpy arrays.

Nodes are ordered by level, highest first, so each level is a prefix of the
node list and its links one array of node numbers, -1 where a place is free.
All queries of a block walk the graph together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 24
LEVEL_RATIO = 16
CANDIDATES = 48
_BLOCK = 256


@dataclass
class Graph:
    """unit: normalised vectors; links: per level from the bottom, places for each node's neighbours."""

    unit: np.ndarray
    links: list[np.ndarray]


def build(unit: np.ndarray) -> Graph:
    """Link every node of each level with near nodes in different directions.

    ``unit`` must be in random order; the first sixteenth of a level also
    belongs to the next one. Neighbours within a level are found exactly, by
    matrix products over blocks.
    """
    links, n = [], len(unit)
    while True:
        links.append(_level(unit[:n]))
        if n <= LEVEL_RATIO:
            return Graph(unit, links)
        n = -(-n // LEVEL_RATIO)


def _level(unit: np.ndarray) -> np.ndarray:
    n, wanted = len(unit), min(CANDIDATES, len(unit) - 1)
    forward = np.full((n, LINKS), -1, dtype=np.int32)
    if wanted < 1:
        return np.full((n, 2 * LINKS), -1, dtype=np.int32)
    for first in range(0, n, _BLOCK):
        own = unit[first : first + _BLOCK]
        near = own @ unit.T
        near[np.arange(len(own)), np.arange(first, first + len(own))] = -np.inf
        found = np.argpartition(-near, wanted - 1, axis=1)[:, :wanted]
        score = np.take_along_axis(near, found, axis=1)
        order = np.argsort(-score, axis=1)
        found, score = np.take_along_axis(found, order, axis=1), np.take_along_axis(score, order, axis=1)
        between = unit[found] @ unit[found].transpose(0, 2, 1)
        # A candidate nearer to a chosen neighbour than to the node is reached through that one.
        covered, filled = np.zeros(found.shape, dtype=bool), np.zeros(len(own), dtype=np.int64)
        chosen = np.zeros(found.shape, dtype=bool)
        for spare in (False, True):  # places left over go to the nearest covered ones
            for c in range(wanted):
                take = np.flatnonzero(~chosen[:, c] & (spare | ~covered[:, c]) & (filled < LINKS))
                forward[first + take, filled[take]] = found[take, c]
                filled[take] += 1
                chosen[take, c] = True
                if not spare:
                    covered[take] |= between[take, c] > score[take]
    sources, places = np.nonzero(forward >= 0)
    targets = forward[sources, places]
    order = np.argsort(targets, kind="stable")
    targets, sources = targets[order], sources[order]
    rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
    back = np.full((n, LINKS), -1, dtype=np.int32)
    fits = rank < LINKS
    back[targets[fits], rank[fits]] = sources[fits]
    return np.concatenate([forward, back], axis=1)


def search(graph: Graph, queries: np.ndarray, breadth: int) -> np.ndarray:
    """Up to ``breadth`` near nodes for each unit query, nearest first, -1 where fewer were found."""
    return np.concatenate([_walk(graph, queries[i : i + _BLOCK], breadth) for i in range(0, len(queries), _BLOCK)])


def _walk(graph: Graph, queries: np.ndarray, breadth: int) -> np.ndarray:
    all_rows = np.arange(len(queries))
    top = len(graph.links[-1])
    nodes = np.full((len(queries), breadth), -1, dtype=np.int32)
    score = np.full((len(queries), breadth), -np.inf, dtype=np.float32)
    entries = min(top, breadth)
    nodes[:, :entries] = np.arange(entries)
    score[:, :entries] = queries @ graph.unit[:entries].T
    for links in reversed(graph.links):
        seen = np.zeros((len(queries), len(links)), dtype=bool)
        rows, places = np.nonzero(nodes >= 0)
        seen[rows, nodes[rows, places]] = True
        closed = nodes < 0
        while True:
            best = np.where(closed, -np.inf, score).argmax(axis=1)
            live = all_rows[~closed[all_rows, best]]
            if not len(live):
                break
            closed[live, best[live]] = True
            near = links[nodes[live, best[live]]]
            fresh = (near >= 0) & ~seen[live[:, None], near]
            seen[live[:, None], np.where(near >= 0, near, nodes[live, best[live]][:, None])] = True
            near_score = np.where(fresh, np.einsum("qmd,qd->qm", graph.unit[near], queries[live]), -np.inf).astype(np.float32)
            # A node may stand among both forward and backward links.
            both_nodes = np.concatenate([nodes[live], np.where(fresh, near, -1)], axis=1)
            both_score = np.concatenate([score[live], near_score], axis=1)
            both_closed = np.concatenate([closed[live], ~fresh], axis=1)
            keep = np.argpartition(-both_score, breadth - 1, axis=1)[:, :breadth]
            nodes[live] = np.take_along_axis(both_nodes, keep, axis=1)
            score[live] = np.take_along_axis(both_score, keep, axis=1)
            closed[live] = np.take_along_axis(both_closed, keep, axis=1)
    return np.take_along_axis(nodes, np.argsort(-score, axis=1), axis=1)
