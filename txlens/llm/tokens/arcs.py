"""Sparse transition tables with vectorized lookups."""

from collections.abc import Mapping

import numpy as np

from txlens.llm.arrays import GOLDEN_RATIO

NO_ARC = -1

_SLOTS_PER_ARC = 3


class ArcTable:
    """An open-addressing hash table with non-negative 64-bit integer keys and values."""

    def __init__(self) -> None:
        self._size = 0
        self._allocate(bits=10)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or NO_ARC if the key is missing."""
        return self._values[self._slots(keys)]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        self._size += len(keys)
        if self._size * _SLOTS_PER_ARC > len(self._keys):
            occupied = self._keys != NO_ARC
            keys = np.append(keys, self._keys[occupied])
            values = np.append(values, self._values[occupied])
            self._allocate((self._size * _SLOTS_PER_ARC).bit_length())
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _allocate(self, bits: int) -> None:
        self._bits = bits
        self._keys, self._values = np.full(1 << bits, NO_ARC), np.full(
            1 << bits, NO_ARC
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the empty slot where it would be inserted."""
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> (64 - self._bits)).view(
            np.int64
        )
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing := probing[self._keys[slots[probing]] != NO_ARC]):
            slots[probing] = (slots[probing] + 1) & (len(self._keys) - 1)
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots


class TokenTrie:
    """A trie of tokens keyed by symbol sequence. Node 0 is the root, and `arcs[node * width + symbol]` is a child.

    The tokens in a node's subtree are `tokens[first[node]:first[node] + size[node]]`. If the path to the node is a
    complete token, that token comes first and is stored in `spelled[node]`; otherwise `spelled[node]` is NO_ARC.
    """

    def __init__(
        self, token_symbols: Mapping[int, tuple[int, ...]], width: int
    ) -> None:
        self.tokens = sorted(token_symbols, key=token_symbols.get)
        self.arcs: dict[int, int] = {}
        self.first = [0]
        self.size = [len(token_symbols)]
        self.spelled = [NO_ARC]
        for index, token in enumerate(self.tokens):
            node = 0
            for symbol in token_symbols[token]:
                node = self.arcs.setdefault(node * width + symbol, len(self.first))
                if node == len(self.first):
                    self.first.append(index)
                    self.size.append(0)
                    self.spelled.append(NO_ARC)
                self.size[node] += 1
            self.spelled[node] = token
