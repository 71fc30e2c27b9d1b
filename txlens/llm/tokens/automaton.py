"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state with a self-loop
for every symbol, then rewrites the DFA for each merge of u and v into w: wherever an arc u is followed by an arc v,
a parallel arc w is added, and u is redirected to a copy of its target state that has no arc v.

Nearly every token may follow any other, so each state stores only its missing arcs. Labels are numbered so that a
token and all its right extensions from later merges form a contiguous range. Adding w alongside u then only splits
the range of u, and removing v removes a single range, regardless of the number of states or later merges.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

START = 0


class Merge(NamedTuple):
    """Token ids of a BPE merge rule."""

    left: int
    right: int
    merged: int


class TokenAutomaton(NamedTuple):
    """A DFA in which every state is accepting and all arcs for a token lead to the same state, `targets[token]`.

    `gaps` holds the sorted bounds of all excluded label ranges, encoded as `state * len(labels) + label`.
    """

    labels: np.ndarray
    targets: np.ndarray
    gaps: np.ndarray

    def has_arc(self, states: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token is a valid transition from the corresponding state."""
        return (
            np.searchsorted(
                self.gaps, states * len(self.labels) + self.labels[tokens], "right"
            )
            & 1
            == 0
        )


def _exclude_range(gaps: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    """Return the bounds of a state's excluded ranges with [`start`, `end`) merged in."""
    before = bisect_left(gaps, start)
    after = bisect_right(gaps, end)
    return (
        gaps[:before]
        + (start,) * (before % 2 == 0)
        + (end,) * (after % 2 == 0)
        + gaps[after:]
    )


def compile_merges(
    vocab_size: int, symbols: Sequence[int], merge_groups: Sequence[Sequence[Merge]]
) -> tuple[TokenAutomaton, dict[int, tuple[int, ...]]]:
    """Compile BPE merges and return the automaton and the symbol sequence of each token that labels an arc.

    `merge_groups` is ordered by priority. Merges within a group have equal priority, so the leftmost match applies
    first. Each merged token must be produced by exactly one merge, which must precede all merges that use it.
    """
    merges = list(chain.from_iterable(merge_groups))
    known_tokens = set(symbols)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"the merge that makes token {merged} is out of order or not its only one"
            )
        known_tokens.add(merged)
    range_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        range_sizes[left] += range_sizes[merged]

    start = [0] * vocab_size
    end = [0] * vocab_size
    next_label = 0
    for symbol in symbols:
        start[symbol] = next_label
        end[symbol] = next_label = next_label + range_sizes[symbol]
    target = dict.fromkeys(symbols, ())
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for group in merge_groups:
        previous_end, redirections = {}, []
        for left, right, merged in group:
            # Skip merges whose tokens can never be adjacent, since they have no effect.
            if (
                left in target
                and right in target
                and bisect_right(target[left], start[right]) % 2 == 0
            ):
                previous_end.setdefault(left, end[left])
                redirections.append(
                    (left, start[right], previous_end.get(right, end[right]))
                )
                end[merged] = end[left]
                start[merged] = end[left] = end[left] - range_sizes[merged]
                target[merged], token_symbols[merged] = (
                    target[right],
                    token_symbols[left] + token_symbols[right],
                )
        for left, *excluded_range in redirections:
            target[left] = _exclude_range(target[left], *excluded_range)

    states = {(): START}
    targets = np.array(
        [
            states.setdefault(target.get(token, ()), len(states))
            for token in range(vocab_size)
        ]
    )
    gaps = np.concatenate(
        [
            np.array(bounds, np.int64) + state * vocab_size
            for bounds, state in states.items()
        ]
    )
    return TokenAutomaton(np.array(start), targets, gaps), token_symbols
