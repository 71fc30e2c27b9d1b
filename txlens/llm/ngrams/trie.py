"""An Elias-Fano encoded n-gram trie that stores one shard of the model (Pibiri and Venturini, 2017).

Level k holds the k-th word of every n-gram, with siblings stored contiguously. Each word id is offset by the value
preceding its sibling group, so the level is monotonically increasing and a child lookup is one successor search
from its context's base offset. The file has one Arrow row per level and is searched in place through a memory map.
"""

import mmap
import uuid
from collections.abc import Sequence
from typing import NamedTuple, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from txlens.llm.arrays import lengths_to_offsets, distinct_rows, run_starts
from txlens.llm.ngrams.elias_fano import EliasFano

# A probability p is quantised to one byte as sqrt(-log10 p) times this scale, so high probabilities are most precise.
_CODES_PER_ROOT = 68
ABSENT_CODE = 255
PROBABILITY_ONE_CODE = 0
PROBABILITY_OF_CODE = np.append(
    10.0 ** -((np.arange(ABSENT_CODE) / _CODES_PER_ROOT) ** 2), 0.0
)

_CHUNK_SIZE = 1 << 15


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the nearest one-byte code."""
    roots = np.sqrt(np.maximum(-np.log10(probabilities), 0))
    return np.minimum(np.rint(roots * _CODES_PER_ROOT), ABSENT_CODE - 1).astype(
        np.uint8
    )


class Level(NamedTuple):
    """One trie level. The children of parent node p are the nodes `pointers[p]` to `pointers[p + 1]`, exclusive."""

    pointers: EliasFano
    words: EliasFano
    codes: np.ndarray

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        is_run_start = run_starts(parents)
        distinct = parents[is_run_start]
        inverse = np.cumsum(is_run_start) - 1
        bases = self.words.get(self.pointers.get(distinct))
        ends = self.pointers.get(distinct + 1)
        positions, is_match = self.words.successor(bases[inverse] + words + 1)
        return positions * (is_match & (positions <= ends[inverse])) - 1


class Trie(NamedTuple):
    """N-grams of one order. The last level stores probabilities, and the level before it back-off weights."""

    levels: list[Level]

    @classmethod
    def build(
        cls,
        ngrams: Sequence[np.ndarray],
        probabilities: np.ndarray,
        backoffs: np.ndarray,
    ) -> Self:
        """Build a trie from the word columns of distinct n-grams in ascending order, with one back-off per context."""
        codes = [np.zeros(0, np.uint8)] * (len(ngrams) - 2) + [
            quantise(backoffs),
            quantise(probabilities),
        ]
        levels = []
        is_new_parent = np.arange(len(ngrams[0])) == 0
        for column, level_codes in zip(ngrams, codes, strict=True):
            is_new_node = is_new_parent | run_starts(column)
            words = column[is_new_node] + 1
            is_first_child = is_new_parent[is_new_node]
            gaps = np.where(is_first_child, words, np.diff(words, prepend=0))
            pointers = np.concatenate(
                [[0], np.flatnonzero(is_first_child)[1:], [len(words)]]
            )
            levels.append(
                Level(
                    EliasFano.encode(pointers),
                    EliasFano.encode(lengths_to_offsets(gaps)),
                    level_codes,
                )
            )
            is_new_parent = is_new_node
        return cls(levels)

    def look_up(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes for each n-gram's probability and its context's back-off weight.

        A missing n-gram gets `ABSENT_CODE`, and a missing context gets `PROBABILITY_ONE_CODE`.
        """
        # Sorted n-grams share prefix lookups, and small chunks keep the working set in the CPU cache.
        distinct, inverse = distinct_rows(ngrams)
        chunk_starts = range(0, len(distinct[0]), _CHUNK_SIZE)
        codes = [
            self._walk([column[start : start + _CHUNK_SIZE] for column in distinct])
            for start in chunk_starts
        ]
        probabilities, backoffs = (
            np.concatenate(column)[inverse] for column in zip(*codes)
        )
        return probabilities, backoffs

    def _walk(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        size = len(ngrams[0])
        rows = np.arange(size)
        nodes = np.zeros(size, np.int64)
        level_matches = []
        for level, column in zip(self.levels, ngrams, strict=True):
            words = column[rows]
            is_run_start = run_starts(nodes, words)
            lookup_indices = np.flatnonzero(is_run_start)
            nodes = level.children(nodes[lookup_indices], words[lookup_indices])[
                np.cumsum(is_run_start) - 1
            ]
            matched = np.flatnonzero(nodes >= 0)
            rows, nodes = rows[matched], nodes[matched]
            level_matches.append((rows, nodes))
        backoffs = np.full(size, PROBABILITY_ONE_CODE, np.uint8)
        probabilities = np.full(size, ABSENT_CODE, np.uint8)
        for codes, level, (rows, nodes) in zip(
            (backoffs, probabilities), self.levels[-2:], level_matches[-2:]
        ):
            codes[rows] = level.codes[nodes]
        return probabilities, backoffs

    def save(self, uri: str) -> None:
        """Write the trie to a unique temporary file and rename it, so that task retries are idempotent."""
        filesystem, path = _resolve_filesystem(uri)
        rows = [
            {
                "pointers": level.pointers._asdict(),
                "words": level.words._asdict(),
                "codes": level.codes,
            }
            for level in self.levels
        ]
        table = pa.Table.from_pylist(rows)
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Memory-map a saved trie. Remote files are first copied into an anonymous memory map."""
        filesystem, path = _resolve_filesystem(uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            buffer = pa.memory_map(path)
        else:
            with filesystem.open_input_file(path) as source:
                buffer = pa.py_buffer(mmap.mmap(-1, source.size()))
                source.readinto(buffer)

        def deserialise(struct: pa.StructScalar) -> EliasFano:
            arrays = (
                struct[name].values.to_numpy() for name in ("low", "high", "ranks")
            )
            return EliasFano(struct["low_width"].as_py(), *arrays)

        rows = pa.ipc.open_file(buffer).get_batch(0).to_struct_array()
        return cls(
            [
                Level(
                    deserialise(r["pointers"]),
                    deserialise(r["words"]),
                    r["codes"].values.to_numpy(),
                )
                for r in rows
            ]
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
