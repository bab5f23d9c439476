"""A hierarchical index of 64-bit fingerprints for finding all pairs within a few differing bits.

Fingerprints are sorted by their rank in the reflected Gray code, which puts similar bit patterns
side by side. Neighbouring leaves form nodes, neighbouring nodes form larger ones. A node holds the
bits that all its leaves agree on, less those its parent already holds. A search walks down from the
roots, adds up the differences met so far and drops a whole node once they exceed the limit.

All groups of a batch are indexed and searched together in numpy; pairs never cross groups.
"""

import numpy as np

FAN = 3  # a node has up to 2**FAN children
PIECE = 1 << 20  # open search states held at once


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = x.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


class GrayIndex:
    """Index over ``prints`` (uint64), sorted by group and within a group by Gray rank."""

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        self.prints = prints
        n = len(prints)
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        offset = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
        starts = [np.arange(n)]
        while len(starts[-1]) > len(first):
            at = offset[starts[-1]] >> (FAN * len(starts))
            same = (at[1:] == at[:-1]) & (offset[starts[-1]][1:] != 0)
            starts.append(starts[-1][np.r_[True, ~same]])
        self.levels = []  # from the roots down: first leaf, end, agreed bits' values, bits to compare, children
        above = np.zeros(len(first), np.uint64)
        parent_starts = None
        for start in reversed(starts):
            ones, any_ = np.bitwise_and.reduceat(prints, start), np.bitwise_or.reduceat(prints, start)
            agreed = ~(ones ^ any_)
            if parent_starts is not None:
                parent = np.searchsorted(parent_starts, start, "right") - 1
                self.levels[-1]["child"] = np.searchsorted(start, np.r_[parent_starts, n])
                held = above[parent]
            else:
                held = np.zeros(len(start), np.uint64)
            self.levels.append({"end": np.r_[start[1:], n], "bits": ones, "own": agreed & ~held})
            above, parent_starts = agreed, start
        self.root = np.searchsorted(starts[-1], np.arange(n), "right") - 1

    def pairs(self, limit: int):
        """Yield arrays ``(i, j)``, i < j, of all positions in one group within ``limit`` bits."""
        query = np.arange(len(self.prints))
        open_ = [(0, query, self.root, np.zeros(len(query), np.uint8))]
        while open_:
            depth, query, node, met = open_.pop()
            if len(query) > PIECE:
                half = len(query) // 2
                open_ += [(depth, query[:half], node[:half], met[:half]), (depth, query[half:], node[half:], met[half:])]
                continue
            level = self.levels[depth]
            met = met + np.bitwise_count((self.prints[query] ^ level["bits"][node]) & level["own"][node])
            near = (met <= limit) & (level["end"][node] > query + 1)
            query, node, met = query[near], node[near], met[near]
            if depth == len(self.levels) - 1:
                yield query, node
                continue
            first = level["child"][node]
            many = level["child"][node + 1] - first
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            open_.append((depth + 1, np.repeat(query, many), np.repeat(first, many) + step, np.repeat(met, many)))


def joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions one label, the smallest position of their set, in place."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]


def links(prints: np.ndarray, groups: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect, within each group, exactly what pairs within ``limit`` bits connect."""
    labels = np.arange(len(prints))
    if not len(prints):
        return prints, prints
    for i, j in GrayIndex(prints, groups).pairs(limit):
        joined(labels, i, j)
    tied = np.flatnonzero(labels != np.arange(len(prints)))
    return prints[tied], prints[labels[tied]]
