"""A run-length index of byte strings, and the long matches it shows."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``text`` ordered by what follows them, up to their string's end.

    ``ends`` has the end of the string each position is in. Prefixes are ranked at seven
    bytes and then at twice the length each time, until they differ or end. Equal rests
    of strings stay in text order.
    """
    n = len(text)
    index = np.arange(n)
    left = ends - index
    padded = np.r_[text.astype(np.uint64) + np.uint64(1), np.zeros(7, dtype=np.uint64)]
    # Seven 9-bit symbols; 0 stands for what lies beyond the end.
    key = np.zeros(n, dtype=np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | np.where(left > i, padded[i : i + n], np.uint64(0))
    width, longest = 7, int(left.max(initial=0))
    while True:
        order = np.argsort(key)
        ranked = key[order]
        fresh = np.r_[True, ranked[1:] != ranked[:-1]]
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(fresh).astype(np.uint64)
        if fresh.all() or width >= longest:
            return (np.sort((rank << np.uint64(32)) | index.astype(np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        then = np.where(left > width, rank[np.minimum(index + width, n - 1)], np.uint64(0))
        key = (rank << np.uint64(32)) | then
        width *= 2


def _common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Length of the common prefix at each pair of positions, up to ``limit``."""
    length = np.zeros(len(a), dtype=np.int64)
    going = np.flatnonzero(limit > 0)
    step = np.arange(64)
    while len(going):
        at = length[going]
        inside = at[:, None] + step < limit[going][:, None]
        top = len(text) - 1
        same = inside & (
            text[np.minimum(a[going][:, None] + at[:, None] + step, top)]
            == text[np.minimum(b[going][:, None] + at[:, None] + step, top)]
        )
        whole = same.all(axis=1)
        length[going] += np.where(whole, 64, (~same).argmax(axis=1))
        going = going[whole & (length[going] < limit[going])]
    return length


def matching_statistics(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, how far what follows, up to its string's end, also occurs elsewhere.

    The suffix order gives the Burrows-Wheeler transform. Where it has a run of one byte,
    the suffixes one position earlier are neighbours as well, and share one byte more. So
    only positions at the ends of runs are compared byte by byte, and all other lengths
    follow from the position before while streaming through the text. Repetitive text has
    few runs.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    order = suffix_order(text, ends)
    first = np.r_[True, ends[1:] != ends[:-1]]
    # Every string's first position has a predecessor of its own.
    transform = np.where(first[order], -1 - order, text[order - 1].astype(np.int64))
    change = transform[1:] != transform[:-1]
    longest = np.zeros(n, dtype=np.int64)
    for sampled, neighbour in ((np.r_[True, change], -1), (np.r_[change, True], 1)):
        rows = np.flatnonzero(sampled)
        length = np.full(n, -1, dtype=np.int64)
        length[order[rows]] = 0
        rows = rows[(rows + neighbour >= 0) & (rows + neighbour < n)]
        a, b = order[rows], order[rows + neighbour]
        length[a] = _common_prefix(text, a, b, np.minimum(ends[a] - a, ends[b] - b))
        last = np.maximum.accumulate(np.where(length >= 0, np.arange(n), 0))
        longest = np.maximum(longest, length[last] - (np.arange(n) - last))
    return longest
