"""A hierarchical navigable small-world graph over vectors of equal length, in numpy.

Every level is one flat array of neighbours, padded with -1.  Searches and
insertions run for many vectors at once, each with a beam of its own.
"""

from __future__ import annotations

import dataclasses

import numpy as np

NEIGHBOURS = 16
INSERT_BEAM = 64
BATCH = 512


def beam(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes that each query reaches from its start, and their similarities.

    Each round opens the four best nodes of a beam that are still closed, and
    ends when a beam has none.  Missing nodes are -1.
    """
    rows = np.arange(len(queries))
    ids = np.full((len(queries), width), -1)
    like = np.full((len(queries), width), -np.inf, np.float32)
    closed = np.zeros((len(queries), width), bool)
    ids[:, 0], like[:, 0], closed[:, 0] = start, np.einsum("qd,qd->q", vectors[start], queries), True
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[rows, start] = True
    step = min(4, width)
    while True:
        rank = np.where(closed, like, -np.inf)
        best = np.argpartition(-rank, step - 1, axis=1)[:, :step]
        going = np.flatnonzero(np.take_along_axis(closed, best, 1).any(1))
        if not len(going):
            return ids, like
        opened = np.take_along_axis(ids[going], best[going], 1)
        fresh = np.take_along_axis(closed[going], best[going], 1)
        closed[going[:, None], best[going]] = False
        around = np.where(fresh[:, :, None], near[opened], -1).reshape(len(going), -1)
        around[(around >= 0) & seen[going[:, None], around]] = -1
        around = np.sort(around, 1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        some = around >= 0
        at, _ = np.nonzero(some)
        seen[going[at], around[some]] = True
        alike = np.full(around.shape, -np.inf, np.float32)
        alike[some] = np.einsum("qd,qd->q", vectors[around[some]], queries[going[at]])
        every = np.concatenate([like[going], alike], 1)
        top = np.argpartition(-every, width - 1, axis=1)[:, :width]
        like[going] = np.take_along_axis(every, top, 1)
        ids[going] = np.take_along_axis(np.concatenate([ids[going], around], 1), top, 1)
        closed[going] = np.take_along_axis(np.concatenate([closed[going], some], 1), top, 1)


def spread(vectors: np.ndarray, of: np.ndarray, ids: np.ndarray, like: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each row, nearest first, preferring those not nearer to a chosen one.

    The rest of the places go to the nearest that were passed over.
    """
    order = np.argsort(-like, 1, kind="stable")
    ids, like = np.take_along_axis(ids, order, 1), np.take_along_axis(like, order, 1)
    there = vectors[np.maximum(ids, 0)]
    between = there @ there.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    hidden = (ids < 0) | (ids == of[:, None])
    passed = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        take = ~hidden[:, k] & ~passed[:, k] & (chosen.sum(1) < most)
        chosen[:, k] = take
        passed |= take[:, None] & (between[:, k] > like)
    rank = np.where(hidden, 2, np.where(chosen, 0, 1))
    order = np.argsort(rank, 1, kind="stable")[:, :most]
    found = np.take_along_axis(np.where(hidden, -1, ids), order, 1)
    return np.pad(found, ((0, 0), (0, most - found.shape[1])), constant_values=-1)


@dataclasses.dataclass
class GraphIndex:
    """Nodes are ordered so that every level holds the first ones; ``levels`` go from the bottom up."""

    vectors: np.ndarray
    levels: list[np.ndarray]

    def enter(self, queries: np.ndarray, above: int) -> np.ndarray:
        """The node at which each query enters the level below ``above``, found by descending."""
        at = np.zeros(len(queries), np.int64)
        for near in reversed(self.levels[above:]):
            at = beam(self.vectors[: len(near)], near, queries, at, 4)
            at = at[0][np.arange(len(queries)), at[1].argmax(1)]
        return at

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` most similar nodes found for each query, in no order, and their similarities."""
        found = [
            beam(self.vectors, self.levels[0], part, self.enter(part, 1), width)
            for part in np.split(queries, range(BATCH, len(queries), BATCH))
        ]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def build(vectors: np.ndarray) -> GraphIndex:
    """Insert vectors (at least one, in an order that owes nothing to their values), a batch at a time.

    The top level is built first; each one below starts from its nodes.
    """
    sizes = [len(vectors)]
    while sizes[-1] > NEIGHBOURS * 4:
        sizes.append(sizes[-1] // NEIGHBOURS)
    index = GraphIndex(vectors, [np.full((n, NEIGHBOURS * (1 if k else 2)), -1) for k, n in enumerate(sizes)])
    for level in reversed(range(len(sizes))):
        near, done = index.levels[level], 0
        while done < len(near):
            new = np.arange(done, min(done + max(min(done, BATCH), 64), len(near)))
            _insert(index, level, near, done, new)
            done = int(new[-1]) + 1
    return index


def _insert(index: GraphIndex, level: int, near: np.ndarray, done: int, new: np.ndarray) -> None:
    """Link new nodes to the nearest before them and among themselves, and back."""
    own = index.vectors[new]
    within = own @ own.T
    np.fill_diagonal(within, -np.inf)
    ids, like = np.broadcast_to(new, within.shape), within
    if len(new) > NEIGHBOURS * 2:
        top = np.argpartition(-within, NEIGHBOURS * 2, axis=1)[:, : NEIGHBOURS * 2]
        ids, like = new[top], np.take_along_axis(within, top, 1)
    if done:
        start = index.enter(own, level + 1)
        start = np.where(start < done, start, 0)
        found = beam(index.vectors[:done], near[:done], own, start, INSERT_BEAM)
        ids, like = np.concatenate([ids, found[0]], 1), np.concatenate([like, found[1]], 1)
    near[new, :NEIGHBOURS] = spread(index.vectors, new, ids, like, NEIGHBOURS)
    # Back links: every node that was named weighs its old neighbours against the new ones.
    giver, named = np.repeat(new, NEIGHBOURS), near[new, :NEIGHBOURS].ravel()
    giver, named = giver[named >= 0], named[named >= 0]
    if not len(named):
        return
    order = np.lexsort((-np.einsum("qd,qd->q", index.vectors[giver], index.vectors[named]), named))
    giver, named = giver[order], named[order]
    nodes, first, count = np.unique(named, return_index=True, return_counts=True)
    place = np.arange(len(named)) - np.repeat(first, count)
    most = near.shape[1]
    more = np.full((len(nodes), most), -1)
    fits = place < most
    more[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = giver[fits]
    more[(more[:, :, None] == near[nodes][:, None, :]).any(2)] = -1
    for part in np.split(np.arange(len(nodes)), range(BATCH, len(nodes), BATCH)):
        both = np.concatenate([near[nodes[part]], more[part]], 1)
        alike = np.einsum("nkd,nd->nk", index.vectors[np.maximum(both, 0)], index.vectors[nodes[part]])
        near[nodes[part]] = spread(index.vectors, nodes[part], both, np.where(both < 0, -np.inf, alike), most)
