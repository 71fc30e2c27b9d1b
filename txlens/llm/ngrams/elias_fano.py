"""Elias-Fano encoding of non-decreasing integers, with vectorized queries directly on the encoded data."""

from typing import NamedTuple, Self

import numpy as np

from txlens.llm.arrays import lengths_to_offsets


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence, using about 2 + log2(mean gap) bits per value.

    The lowest `low_width` bits of each value are packed into `low`. The high bits of value i, plus i, give the
    position of a set bit in `high`. `ranks` counts the set bits before each 64-bit word of `high`. The arrays may
    be views of a file.

    A batch of queries uses `ranks` to skip to the range of words it spans and reads only that range, so queries
    with good locality are cheap.
    """

    low_width: int
    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode one or more non-negative 64-bit integers in non-decreasing order."""
        low_width = min(max(int(values[-1]) // len(values), 1).bit_length() - 1, 56)
        low_bits = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8), 1, low_width, "little"
        )
        low = np.concatenate(
            [np.packbits(low_bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)]
        )
        positions = (values >> low_width) + np.arange(len(values))
        bitmap = np.zeros((positions[-1] // 64 + 2) * 64, bool)
        bitmap[positions] = True
        high = np.packbits(bitmap, bitorder="little").view("<u8")
        return cls(
            low_width,
            low,
            high,
            lengths_to_offsets(np.bitwise_count(high)).astype(np.uint32),
        )

    def get(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        if not len(indices):
            return indices
        first_word, last_word = (
            np.searchsorted(
                self.ranks, np.uint32([indices.min(), indices.max()]), "right"
            )
            - 1
        )
        positions = self._set_bits(first_word, last_word + 1).take(
            indices - self.ranks[first_word]
        )
        return (positions - indices) << self.low_width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        if not len(targets):
            return targets, np.zeros(0, bool)
        # A value's high part equals the number of zeros before its set bit.
        zero_counts = 64 * np.arange(len(self.high)) - self.ranks[:-1]
        first_word = max(
            np.searchsorted(zero_counts, targets.min() >> self.low_width) - 1, 0
        )
        end_word = np.searchsorted(
            zero_counts, targets.max() >> self.low_width, "right"
        )
        indices = np.arange(
            self.ranks[first_word], self.ranks[end_word], dtype=np.int64
        )
        values = (
            self._set_bits(first_word, end_word) - indices
        ) << self.low_width | self._low_bits(indices)
        insertion_points = np.searchsorted(values, targets)
        return (
            insertion_points + self.ranks[first_word],
            np.append(values, -1).take(insertion_points) == targets,
        )

    def _set_bits(self, first_word: int, end_word: int) -> np.ndarray:
        """Return the absolute positions of the set bits in `high[first_word:end_word]`."""
        bits = np.unpackbits(
            self.high[first_word:end_word].view(np.uint8), bitorder="little"
        )
        return np.flatnonzero(bits.view(bool)) + 64 * first_word

    def _low_bits(self, indices: np.ndarray) -> np.ndarray | int:
        if not self.low_width:
            return 0
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_offsets = indices * self.low_width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.low_width) - 1
        )
