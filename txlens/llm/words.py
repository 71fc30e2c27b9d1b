"""Split batches of texts into words on ASCII whitespace (spaces, tabs, line breaks and form feeds)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txlens.llm.arrays import lengths_to_offsets, concat_ranges


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. The words of text `i` are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and the text index for every n-gram of `width` words within a text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), np.repeat(
            np.arange(len(ngram_counts)), ngram_counts
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.bounds, self.values)
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))


def to_text_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert the texts to a single string array, replacing nulls with empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return combined.cast(pa.string()).fill_null("")


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split each text into words. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(to_text_array(texts))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return TokenizedTexts(
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
