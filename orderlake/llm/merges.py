"""BPE merges of many short words at once, in numpy."""

from __future__ import annotations

import numpy as np

#: Symbols that are merged at a time, about.
CELLS = 1 << 17
NONE = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


class Places:
    """Finds where 64-bit keys stand in a list of distinct ones, many at once."""

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.n = n
        self.shift = np.uint64(64 - max(4, (4 * n).bit_length()))
        self.keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self.slots = np.full(1 << (64 - int(self.shift)), n, np.int32)
        self.after = np.full(n + 1, n, np.int32)
        slot = self.slot(self.keys[:n])
        order = np.argsort(slot, kind="stable")
        slot = slot[order]
        again = np.zeros(n, bool)
        again[1:] = slot[1:] == slot[:-1]
        self.slots[slot[~again]] = order[~again]
        self.after[order[np.flatnonzero(again) - 1]] = order[again]

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ keys >> HALF) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or the length of the list if it is not there."""
        at = self.slots[self.slot(keys)]
        left = np.flatnonzero((self.keys[at] != keys) & (at < self.n))
        while len(left):
            at[left] = here = self.after[at[left]]
            left = left[(self.keys[here] != keys[left]) & (here < self.n)]
        return at


class Merges:
    """Joins the best-ranked pair of neighbours in every word until none is left."""

    def __init__(self, pairs: np.ndarray, joined: np.ndarray, byte_ids: np.ndarray):
        """``pairs`` of ids in the order of their ranks, the id that each gives, and the ids of single bytes."""
        left, right = pairs.astype(np.uint64).reshape(-1, 2).T
        self.ranks = Places(left << HALF | right)
        self.joined = joined.astype(np.uint64)
        self.byte_ids = byte_ids.astype(np.uint64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks(left << HALF | right)

    def __call__(self, words: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of joined words of these sizes, one after the other, and how many each word has."""
        data = np.frombuffer(words + b"\0", np.uint8)
        begins = np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        counts = np.zeros(len(sizes), np.int64)
        done, at = [], int(np.searchsorted(sizes[order], 1))
        while at < len(order):
            least = int(sizes[order[at]])
            similar = int(np.searchsorted(sizes[order], least + least // 4, "right"))
            rows = order[at : min(similar, at + max(1, CELLS // least))]
            at += len(rows)
            places = np.arange(sizes[rows[-1]])
            inside = places < sizes[rows, None]
            table = np.where(inside, self.byte_ids[data[np.where(inside, begins[rows, None] + places, 0)]], NONE)
            self.merge(table)
            kept = table != NONE
            counts[rows] = kept.sum(1)
            done.append((rows, table[kept]))
        ids = np.empty(counts.sum(), "<u4")
        firsts = np.cumsum(counts) - counts
        for rows, some in done:
            n = counts[rows]
            ids[np.repeat(firsts[rows] - np.cumsum(n) + n, n) + np.arange(len(some))] = some
        return ids, counts

    def merge(self, table: np.ndarray) -> None:
        """Merge the rows of a table of ids in place; what a merge takes away becomes NONE."""
        height, width = table.shape
        if width < 2:
            return
        wide = width + 2
        ids = np.full((height, wide), NONE)
        ids[:, 1:-1] = table
        ranks = np.full((height, wide), self.ranks.n, np.int32)
        ranks[:, 1:-2] = self.rank(ids[:, 1:-2].ravel(), ids[:, 2:-1].ravel()).reshape(height, -1)
        after = np.tile(np.arange(1, wide + 1), (height, 1))
        before = after - 2
        rows = np.arange(height)
        whole = ids
        while len(rows):
            best = ranks.argmin(1)
            base = np.arange(len(ranks)) * wide
            flat_ids, flat_ranks, flat_after, flat_before = ids.ravel(), ranks.ravel(), after.ravel(), before.ravel()
            rank = flat_ranks[base + best]
            open_rows = rank < self.ranks.n
            if 2 * open_rows.sum() < len(ranks):
                whole[rows[~open_rows]] = ids[~open_rows]
                rows, ids, ranks, after, before = (x[open_rows] for x in (rows, ids, ranks, after, before))
                continue
            base, best, rank = base[open_rows], best[open_rows], rank[open_rows]
            here, gone = base + best, base + flat_after[base + best]
            new = self.joined[rank]
            right = flat_after[gone]
            left = flat_before[here]
            flat_ids[here], flat_ids[gone] = new, NONE
            flat_ranks[gone] = self.ranks.n
            flat_after[here] = right
            flat_before[base + right] = best
            flat_ranks[here] = self.rank(new, flat_ids[base + right])
            flat_ranks[base + left] = self.rank(flat_ids[base + left], new)
        table[:] = whole[:, 1:-1]
