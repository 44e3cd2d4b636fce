"""Double-array tries over word sequences, built and walked with whole-array steps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Nodes with so many children get a stretch of slots of their own.
WIDE = 12


@dataclass(frozen=True, eq=False)
class Trie:
    """Phrases as paths from ``root``; each word is a path of ``digits`` bytes.

    The child of node s for byte c is at ``base[s] + c``, if ``check`` names s there.
    ``phrase`` holds the number of the phrase that ends at a node, or -1.
    """

    words: dict[bytes, int]
    digits: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray
    size: int

    def symbols(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, 0 for words in no phrase."""
        return np.fromiter((self.words.get(w, 0) for w in words), dtype=np.int64, count=len(words))

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Nodes after one more word from each state; 0 where no phrase goes on like that."""
        for digit in range(self.digits - 1, -1, -1):
            slots = self.base[states] + (symbols >> (8 * digit) & 255)
            states = np.where(self.check[slots] == states, slots, 0)
        return states


ROOT = 1


def build(words: list[bytes], phrases: np.ndarray) -> Trie:
    """A trie of distinct phrases, given as rows of word numbers from 1 on, padded with 0."""
    digits = max(1, (len(words).bit_length() + 7) // 8)
    node, ends = np.zeros(len(phrases), dtype=np.int64), np.zeros(len(phrases), dtype=np.int64)
    parents, letters, n_nodes = [], [], 1
    for symbols in phrases.T:
        longer = np.flatnonzero(symbols)
        for digit in range(digits - 1, -1, -1):
            letter = symbols[longer].astype(np.int64) >> (8 * digit) & 255
            edges, at = np.unique(node[longer] << 8 | letter, return_inverse=True)
            parents.append(edges >> 8)
            letters.append(edges & 255)
            node[longer] = n_nodes + at
            n_nodes += len(edges)
        ends[longer] = node[longer]
    parent = np.concatenate([[0], *parents]).astype(np.int64)[1:]
    letter = np.concatenate([[0], *letters]).astype(np.int64)[1:]
    base = _place(parent, letter, n_nodes)

    slot = np.r_[ROOT, base[parent] + letter]
    size = int(max(slot.max(), base.max())) + 257
    bases, check, phrase = (np.full(size, fill, dtype=np.int32) for fill in (0, -1, -1))
    bases[slot] = base
    check[slot[1:]] = slot[parent]
    phrase[slot[ends]] = np.arange(len(phrases))
    return Trie({w: i for i, w in enumerate(words, 1)}, digits, bases, check, phrase, len(phrases))


def _place(parent: np.ndarray, letter: np.ndarray, n_nodes: int) -> np.ndarray:
    """Base of every node, so that no two edges share a slot.

    Wide nodes come first, each on 256 slots of its own. The others try random bases, all at
    once, and those that met no other edge stay. Nodes with one child fill what is free.
    ``parent`` is sorted, as edges are numbered level by level.
    """
    children = np.bincount(parent, minlength=n_nodes)
    first = np.cumsum(children) - children
    base = np.zeros(n_nodes, dtype=np.int64)
    wide = np.flatnonzero(children >= WIDE)
    base[wide] = 256 * (1 + np.arange(len(wide)))
    size = 256 * (len(wide) + 3) + 2 * len(parent)
    taken = np.zeros(size, dtype=bool)
    taken[:256] = True
    edges = np.flatnonzero(children[parent] >= WIDE)
    taken[base[parent[edges]] + letter[edges]] = True

    random, owner = np.random.default_rng(7), np.zeros(size, dtype=np.int64)
    waiting = np.flatnonzero((children > 1) & (children < WIDE))
    while len(waiting):
        edges = np.repeat(first[waiting] - np.r_[0, np.cumsum(children[waiting])[:-1]], children[waiting])
        edges += np.arange(len(edges))
        node = parent[edges]
        base[waiting] = random.integers(256, size - 256, len(waiting))
        slots = base[node] + letter[edges]
        owner[slots] = node
        clash = taken[slots] | (owner[slots] != node)
        failed = np.zeros(n_nodes, dtype=bool)
        failed[node[clash]] = True
        taken[slots[~failed[node]]] = True
        waiting = waiting[failed[waiting]]
    single = np.flatnonzero(children == 1)
    free = np.flatnonzero(~taken)
    base[single] = free[free >= 256][: len(single)] - letter[first[single]]
    return base
