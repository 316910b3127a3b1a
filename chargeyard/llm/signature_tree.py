"""Signature trees: find the similar pairs among sets from bitmaps and sizes, without comparing all of them.

Every set has a bitmap with a bit for each of its hashed tokens, at least twice as long as the set is large. A node covers neighbours in order of size and holds the
OR of their bitmaps and their range of sizes. A set meets a node only if sizes allow enough overlap and if few enough of
the set's bits are missing from the node's bitmap: each missing bit stands for a token that nothing below the node has.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16


def signature(tokens: np.ndarray) -> bytes:
    """The bitmap of a set of 64-bit hashed tokens; its length is a power of two."""
    bits = np.zeros(1 << max(7, (2 * len(tokens) - 1).bit_length()), bool)
    bits[(tokens >> np.uint64(20)).astype(np.int64) % len(bits)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _folded(bitmap: bytes, size: int) -> np.ndarray:
    """A bitmap of ``size`` bytes: the OR of a longer one's parts is the bitmap that this length would have given."""
    return np.bitwise_or.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8), axis=0)


def enough(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap reaches ``percent`` of the union, given the sum of both sizes."""
    return (100 + percent) * overlap >= percent * sizes


class SignatureTree:
    """Nodes over sets in ascending order of size, level by level from groups of ``FANOUT`` sets to the root."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray):
        self.sizes, self.bitmaps = sizes, bitmaps
        self.counts = np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.levels = []
        bits, low, high = bitmaps, sizes, sizes
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            bits, low, high = np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((bits, low, high))

    def candidates(self, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (a set of ``rows``, a later set) that their bitmaps and sizes cannot rule out."""
        left, right = rows, np.zeros(len(rows), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            below = len(self.sizes) if depth == 0 else len(self.levels[depth - 1][1])
            children = (right[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            parents = np.repeat(left, FANOUT)
            span = FANOUT**depth
            there = (children < below) & ((children + 1) * span - 1 > parents)
            left, right = parents[there], children[there]
            keep = []
            for first in range(0, len(left), 1 << 14):
                a, b = left[first: first + (1 << 14)], right[first: first + (1 << 14)]
                if depth == 0:
                    bits, low, high, own = self.bitmaps[b], self.sizes[b], self.sizes[b], self.counts[b]
                else:
                    bits, low, high = (x[b] for x in self.levels[depth - 1])
                    own = None
                shared = np.bitwise_count(self.bitmaps[a] & bits).sum(1, dtype=np.int64)
                overlap = np.minimum(self.sizes[a] - self.counts[a] + shared, high)
                if own is not None:
                    overlap = np.minimum(overlap, high - own + shared)
                keep.append(enough(overlap, self.sizes[a] + np.maximum(low, overlap), percent))
            kept = np.concatenate(keep) if keep else np.zeros(0, bool)
            left, right = left[kept], right[kept]
        return left, right


def link(ids: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], sides: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links among sets, found apart for each length of bitmap; sets little larger than such a class join it folded."""
    lengths, links = np.array([len(b) for b in bitmaps]), []
    for length in np.unique(lengths).tolist():
        own = lengths == length
        rows = np.flatnonzero(own | ((lengths == 2 * length) & (percent * sizes <= 100 * sizes[own].max())))
        if len(rows) > 1:
            folded = np.stack([_folded(bitmaps[i], length) for i in rows])
            links += _link_class(ids[rows], sizes[rows], folded, sides[rows], percent, sets and [sets[i] for i in rows])
    return links


def _link_class(ids: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray, sides: np.ndarray, percent: int, sets: list[np.ndarray] | None) -> list[tuple[int, int]]:
    """Link similar sets and return (id, smallest id of its linked group) for all but the smallest ones.

    Sets on different ``sides`` are compared, or all of them if there is but one side. With ``sets`` a link needs the
    exact overlap; without them the bitmaps decide, which may link too much but never too little. Pairs already in one
    group are not compared again, so a large group of near copies costs little more than its size.
    """
    order = np.lexsort((ids, sizes))
    ids, sizes, bitmaps, sides = ids[order], sizes[order], bitmaps[order], sides[order]
    exact = [sets[i] for i in order] if sets is not None else None
    tree, groups, two_sided = SignatureTree(sizes, bitmaps), np.arange(len(ids)), len(np.unique(sides)) > 1
    for first in range(0, len(ids), FANOUT):
        left, right = tree.candidates(np.arange(first, min(first + FANOUT, len(ids))), percent)
        open_pairs = groups[left] != groups[right]
        if two_sided:
            open_pairs &= sides[left] != sides[right]
        for a, b in zip(left[open_pairs].tolist(), right[open_pairs].tolist(), strict=True):
            if groups[a] == groups[b]:
                continue
            if exact is not None:
                overlap = len(np.intersect1d(exact[a], exact[b], assume_unique=True))
                if not enough(overlap, sizes[a] + sizes[b], percent):
                    continue
            groups[groups == groups[b]] = groups[a]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, groups, ids)
    leaders = smallest[groups]
    away = leaders != ids
    return list(zip(ids[away].tolist(), leaders[away].tolist(), strict=True))
