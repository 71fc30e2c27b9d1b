"""Utilities for ragged and grouped NumPy arrays."""

from collections.abc import Sequence

import numpy as np

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_ascending(values: np.ndarray) -> bool:
    """Return whether the values are in non-decreasing order."""
    return bool((values[1:] >= values[:-1]).all())


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row in each run of equal rows."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort the rows of integer columns, compared as unsigned.

    NumPy's sort is several times faster than its argsort, so this uses a least-significant-digit radix sort
    in which each digit is sorted with its row position packed into the low bits.
    """
    positions = np.arange(len(columns[0]), dtype=np.uint64)
    position_bits = len(positions).bit_length()
    digit_bits = 64 - position_bits
    digits = [np.uint64(0)]
    used_bits = 0
    for column in reversed(columns):
        remaining = column.astype(np.uint64, copy=False)
        digits[-1] = digits[-1] | remaining << used_bits
        prev_used_bits = used_bits
        used_bits = used_bits + int(remaining.max(initial=0)).bit_length()
        while used_bits > digit_bits:
            remaining = remaining >> (digit_bits - prev_used_bits)
            digits.append(remaining)
            prev_used_bits = 0
            used_bits = used_bits - digit_bits
    order = None
    for digit in digits:
        keys = digit if order is None else digit.take(order)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        order = (
            keys.view(np.int64) if order is None else order.take(keys.view(np.int64))
        )
    return order


class _PackedRows:
    """Integer columns bit-packed into as few 64-bit `words` as possible, preserving sort order.

    Reordering rows costs a cache miss per array, so using fewer arrays is faster.
    """

    def __init__(self, columns: Sequence[np.ndarray]) -> None:
        self.words, self._fields, used_bits = [], [], 0
        for column in reversed(columns):
            bits = column.astype(np.uint64)
            width = int(bits.max(initial=0)).bit_length()
            if self.words and used_bits + width <= 64:
                bits <<= used_bits
                self.words[0] |= bits
            else:
                self.words.insert(0, bits)
                used_bits = 0
            self._fields.insert(
                0, (-len(self.words), used_bits, (1 << width) - 1, column.dtype)
            )
            used_bits += width

    def columns_of(self, words: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Unpack `words`, which may hold a subset of the rows, into columns."""
        return [
            (words[index] >> shift & mask).view(np.int64).astype(dtype, copy=False)
            for index, shift, mask, dtype in self._fields
        ]


def lexsort_rows(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the integer columns with their rows sorted in `argsort_rows` order."""
    packed = _PackedRows(columns)
    if len(packed.words) == 1:
        packed.words[0].sort()
        return packed.columns_of(packed.words)
    order = argsort_rows(packed.words)
    return packed.columns_of([word.take(order) for word in packed.words])


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of integer columns in `argsort_rows` order, and each input row's index into them."""
    packed = _PackedRows(columns)
    order = argsort_rows(packed.words)
    sorted_words = [word.take(order) for word in packed.words]
    is_first = run_starts(*sorted_words)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first.astype(np.int64)) - 1
    return (
        packed.columns_of([word.compress(is_first) for word in sorted_words]),
        inverse,
    )


def count_distinct_rows(
    columns: Sequence[np.ndarray], weights: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and their counts, optionally weighted by integer `weights`."""
    if weights is None:
        sorted_columns = lexsort_rows(columns)
    else:
        *sorted_columns, weights = lexsort_rows([*columns, weights])
    starts = np.flatnonzero(run_starts(*sorted_columns))
    offsets = np.append(starts, len(sorted_columns[0]))
    return [column.take(starts) for column in sorted_columns], (
        np.diff(offsets) if weights is None else run_sums(weights, offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
