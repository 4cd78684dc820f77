"""Merging Burrows-Wheeler transforms of shards of strings.

Each shard is sorted once.  The merged order of all suffixes then comes from
refining how the shards interleave: a pass moves every row to where its suffix
with one more character in front belongs, reading nothing but the transforms.
After ``n`` passes rows stand in the order of their first ``n`` characters, and
the pass that first parts two neighbours tells how long their common prefix is.
"""

from __future__ import annotations

import dataclasses

import numpy as np


@dataclasses.dataclass
class Shard:
    """Strings of non-zero bytes, each closed by a zero that sorts by its place.

    ``rows`` lists suffix starts in order, ``before`` the byte in front of each
    (zero at the start of a string), ``strings`` how many there are.
    """

    rows: np.ndarray
    before: np.ndarray
    strings: int


def sort_shard(text: np.ndarray) -> Shard:
    """Sort all suffixes by doubling the length that is compared."""
    n = len(text)
    ends = np.flatnonzero(text == 0)
    string = np.searchsorted(ends, np.arange(n))
    left = ends[string] - np.arange(n)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    wide = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    # Nothing after the closing zero counts.
    cut = np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
    wide = np.where(left == 0, np.uint64(0), (wide >> np.minimum(cut, np.uint64(63))) << np.minimum(cut, np.uint64(63)))
    order = np.argsort(wide, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.concatenate([[0], wide[order][1:] != wide[order][:-1]]))
    width, top = 8, int(left.max())
    while True:
        beyond = rank[np.minimum(np.arange(n) + width, n - 1)] + len(ends)
        key = rank * np.int64(n + len(ends) + 1) + np.where(left < width, string, beyond)
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        if width > top:
            return Shard(order, np.where(order > 0, text[order - 1], 0).astype(np.uint8), len(ends))
        width *= 2


def merged(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards up to ``depth`` characters.

    Returns the rows of all shards, numbered one shard after another, in
    merged order, and for each the length of the prefix it shares with the row
    before (``depth`` if at least that).
    """
    before = np.concatenate([s.before for s in shards])
    of = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.rows) for s in shards])
    closing = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.strings for s in shards])
    n, ends = len(of), len(closing)
    interleave, place = of, np.empty(n, np.int64)
    common = np.full(n, depth, np.int32)
    common[: ends + 1] = 0
    block = np.zeros(n, np.int32)
    for length in range(depth):
        place[np.argsort(interleave, kind="stable")] = np.arange(n)
        letters = before[place]
        source = np.argsort(letters, kind="stable")[ends:]
        interleave = np.concatenate([closing, interleave[source]])
        letters, came = letters[source], block[source]
        parted = np.ones(n, bool)
        parted[ends + 1 :] = (letters[1:] != letters[:-1]) | (came[1:] != came[:-1])
        common[parted & (common == depth)] = length
        block = np.cumsum(parted, dtype=np.int32)
    place[np.argsort(interleave, kind="stable")] = np.arange(n)
    return place, common


def repeated_intervals(common: np.ndarray, depth: int) -> np.ndarray:
    """First rows of the intervals whose suffixes share ``depth`` characters, one for every interval."""
    return np.flatnonzero(common < depth)
