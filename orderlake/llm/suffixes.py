"""Suffix arrays in numpy: refinement by doubling, and common prefixes.

``suffix_array`` refines groups of equal prefixes the way Larsson and Sadakane
do: a group's members are ordered by the ranks of the suffixes one group length
further on, so the compared length doubles each round and only groups that are
still tied take part.  ``common_prefixes`` uses the property behind Kasai's
algorithm, that one step to the right shortens a common prefix by at most one:
only positions whose left neighbours differ are compared symbol by symbol, the
others follow by a running maximum.
"""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray, length: int = 1) -> np.ndarray:
    """Start positions in the order of their suffixes.

    ``codes`` stand for the first ``length`` symbols at each position.  An empty
    array has an empty suffix array.
    """
    return ranked_suffixes(codes, length, 2 * len(codes) + length)[0]


def ranked_suffixes(codes: np.ndarray, length: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in the order of the first ``most`` symbols there, and each position's rank.

    Positions have the same rank if these symbols are equal.  ``codes`` stand for
    the first ``length`` symbols at each position, ``most`` at least.
    """
    n = len(codes)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(codes)
    by_code = codes[order]
    first = np.ones(n, bool)
    first[1:] = by_code[1:] != by_code[:-1]
    slots = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, slots, 0))
    tied = np.flatnonzero(~first | np.append(~first[1:], False))
    while len(tied) and length < most:
        at = order[tied]
        step = min(length, most - length)
        after = at + step
        key = rank[at] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key)
        at, key = at[by_key], key[by_key]
        order[tied] = at
        head = np.ones(len(tied), bool)
        head[1:] = key[1:] != key[:-1]
        rank[at] = tied[np.maximum.accumulate(np.where(head, np.arange(len(tied)), 0))]
        tied = tied[~head | np.append(~head[1:], False)]
        length += step
    return order, rank


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each slot of a suffix array, the symbols shared with the slot before; 0 for the first."""
    n = len(order)
    if n == 0:
        return np.empty(0, np.int64)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    here = np.arange(n)
    left = np.full(n, True)
    inner = (here > 0) & (before > 0)
    left[inner] = symbols[here[inner] - 1] != symbols[before[inner] - 1]
    reach = np.zeros(n, np.int64)
    a = here[left & (before >= 0)]
    b = before[a]
    shared = 0
    while len(a):
        inside = np.maximum(a, b) + shared < n
        a, b = a[inside], b[inside]
        same = symbols[a + shared] == symbols[b + shared]
        a, b = a[same], b[same]
        shared += 1
        reach[a] = shared
    reach = np.maximum.accumulate(np.where(left, reach + here, 0)) - here
    return np.maximum(reach, 0)[order]


def longest_repeats(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string there that also starts elsewhere."""
    shared = common_prefixes(symbols, order)
    repeats = np.empty(len(order), np.int64)
    repeats[order] = np.maximum(shared, np.append(shared[1:], 0)) if len(order) else 0
    return repeats


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeat of at least ``least`` symbols."""
    here = np.arange(len(repeats))
    return np.maximum.accumulate(np.where(repeats >= least, here + repeats, 0)) > here
