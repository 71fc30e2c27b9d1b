"""A deterministic transducer that reads characters and emits the number of finalised tokens on each transition.

It is the subset construction applied to the tokenization automaton with its arcs expanded into characters. A state
is a set of partially matched candidate tokens, each with a pending count of earlier tokens not yet emitted. A
transition emits the minimum pending count. The full transducer would have billions of transitions, so each is
compiled lazily on first use and cached in a table.
"""

from collections.abc import Mapping

import numpy as np

from txlens.llm.tokens.arcs import NO_ARC, ArcTable, TokenTrie
from txlens.llm.tokens.automaton import START, TokenAutomaton

# A candidate: a trie node, the bitset of allowed tokens in its subtree, and the pending token count before them.
Guess = tuple[int, int, int]
# The automaton state and pending token count if the text ended here, plus the candidates for longer tokens.
State = tuple[int, int, tuple[Guess, ...]]

_COUNT_BITS = 24
_MAX_CHAR_BYTES = 4


class CountingTransducer:
    """Input symbols are the ids of single-character tokens, `end` for end of text, and `end + n` for an
    out-of-vocabulary character of n bytes, which falls back to n byte tokens. State 0 is the start state.
    """

    def __init__(
        self, automaton: TokenAutomaton, spellings: Mapping[int, tuple[int, ...]]
    ) -> None:
        self.end = len(automaton.labels)
        self._width = self.end + _MAX_CHAR_BYTES + 1
        self._automaton = automaton
        self._targets = automaton.targets.tolist()
        self._trie = TokenTrie(spellings, self._width)
        self._tokens = np.array(self._trie.tokens)
        self.forget()

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return len(self._table)

    def forget(self) -> None:
        """Clear the cached states and transitions. This invalidates existing state ids."""
        self._states: list[State] = [(START, 0, ())]
        self._numbers = {self._states[0]: 0}
        self._openings: dict[int, int] = {}
        self._table = ArcTable()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, symbol) pair."""
        keys = states * self._width + symbols
        arcs = self._table.get(keys)
        cache_misses = np.flatnonzero(arcs == NO_ARC)
        if len(cache_misses):
            missing_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(*divmod(key, self._width))
                    for key in missing_keys.tolist()
                ]
            )
            self._table.add(missing_keys, compiled)
            arcs[cache_misses] = compiled[inverse]
        return arcs >> _COUNT_BITS, arcs & (1 << _COUNT_BITS) - 1

    def _compile(self, state_id: int, symbol: int) -> int:
        """Compile one transition into a table entry that packs the next state id and the emitted count."""
        state, pending, candidates = self._states[state_id]
        if symbol >= self.end:
            return pending + symbol - self.end
        trie = self._trie
        advanced = [(trie.arcs[symbol], self._opening(state, symbol), pending)]
        for node, allowed, count in candidates:
            if child := trie.arcs.get(node * self._width + symbol):
                child_allowed = (
                    allowed >> (trie.first[child] - trie.first[node])
                    & (1 << trie.size[child]) - 1
                )
                advanced.append((child, child_allowed, count))
        active = []
        for node, allowed, count in advanced:
            # Exactly one candidate is complete, since a text has exactly one accepted token sequence.
            if allowed & 1 and trie.spelled[node] != NO_ARC:
                state, pending, allowed = (
                    self._targets[trie.spelled[node]],
                    count + 1,
                    allowed - 1,
                )
            if allowed:
                active.append((node, allowed, count))
        emitted = min([pending, *(count for _, _, count in active)])
        target = (
            state,
            pending - emitted,
            tuple((node, allowed, count - emitted) for node, allowed, count in active),
        )
        if (state_id := self._numbers.setdefault(target, len(self._states))) == len(
            self._states
        ):
            self._states.append(target)
        return state_id << _COUNT_BITS | emitted

    def _opening(self, state: int, symbol: int) -> int:
        """Return the bitset of tokens that start with `symbol` and have an arc from the automaton's `state`."""
        key = state * self._width + symbol
        if key not in self._openings:
            node = self._trie.arcs[symbol]
            tokens = self._tokens[self._trie.first[node] :][: self._trie.size[node]]
            bits = np.packbits(
                self._automaton.has_arc(state, tokens), bitorder="little"
            )
            self._openings[key] = int.from_bytes(bits, "little")
        return self._openings[key]
