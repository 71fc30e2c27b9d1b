"""Count the tokens of a SentencePiece BPE model without materialising them.

Texts are split into chunks at arbitrary characters, and all chunks in a batch run through the counting transducer
in parallel. This gives each chunk a map from entry state to exit state and token count. These maps compose
associatively, so a prefix scan yields the count before every chunk in a logarithmic number of steps (Ladner and
Fischer, 1980). One very long text is therefore processed as fast as many short ones.
"""

from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from txlens.llm.arrays import lengths_to_offsets
from txlens.llm.tasks import annotate, broadcast_object
from txlens.llm.tokens.automaton import Merge, compile_merges
from txlens.llm.tokens.transducer import CountingTransducer
from txlens.llm.words import to_text_array

SPACE_PIECE = "\u2581"

# Sentinel code point outside the Unicode range that terminates a text and pads its last chunk.
_PADDING = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_LOOK_BACK = 24
_MAX_TRANSITIONS = 1_000_000
_STATE_BITS = 32


class StateMaps(NamedTuple):
    """State maps with one row per chunk and entry state, packed as `chunk << 32 | state` in sorted `entries`.

    `exits` packs the next chunk and its entry state the same way. `counts` holds the number of tokens emitted.
    """

    entries: np.ndarray
    exits: np.ndarray
    counts: np.ndarray

    def extended(self, other: "StateMaps") -> "StateMaps":
        """Return the combined rows of both maps, sorted by entry."""
        order = np.argsort(np.append(self.entries, other.entries))
        return StateMaps(
            *(np.append(left, right)[order] for left, right in zip(self, other))
        )

    def dead_ends(self, entries: np.ndarray) -> np.ndarray:
        """Follow the maps from `entries` and return the distinct exits reached that have no matching row."""
        rows = np.arange(len(self.entries))
        next_rows = np.where(
            np.isin(self.exits, self.entries),
            np.searchsorted(self.entries, self.exits),
            rows,
        )
        for _ in range(len(rows).bit_length()):
            next_rows = next_rows[next_rows]
        return np.unique(self.exits[next_rows[np.searchsorted(self.entries, entries)]])

    def prefix_counts(self, chunk_count: int) -> np.ndarray:
        """Return the cumulative token count before each chunk and after the last, starting from the first row.

        In step r, every map spans 2^r chunks. It extends the known prefixes that far and is composed with itself.
        """
        next_rows = np.append(
            np.searchsorted(self.entries, self.exits), len(self.entries)
        )
        counts = np.append(self.counts, 0)
        rows, totals = np.zeros((2, 1), np.int64)
        while len(rows) <= chunk_count:
            rows, totals = np.append(rows, next_rows[rows]), np.append(
                totals, totals + counts[rows]
            )
            next_rows, counts = next_rows[next_rows], counts + counts[next_rows]
        return totals[: chunk_count + 1]


def _run(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.zeros(len(states), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, symbols)
        totals += emitted
    return states, totals


def state_maps(transducer: CountingTransducer, chunks: np.ndarray) -> StateMaps:
    """Build the state map of each chunk, covering enough entry states for the maps to compose.

    The state depends mostly on recent input, so the end of the previous chunk almost always predicts the entry
    state. When the prediction is wrong, the missing state is added. It is also evaluated on a growing number of
    subsequent chunks, so a long run of a repeated pattern is resolved in a few passes.
    """

    def compute_maps(entries: np.ndarray) -> StateMaps:
        chunk_ids = entries >> _STATE_BITS
        states, emitted = _run(
            transducer, entries & (1 << _STATE_BITS) - 1, chunks[chunk_ids]
        )
        return StateMaps(entries, (chunk_ids + 1) << _STATE_BITS | states, emitted)

    predicted_states, _ = _run(
        transducer, np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -_LOOK_BACK:]
    )
    maps = compute_maps(
        np.arange(len(chunks)) << _STATE_BITS | np.append(0, predicted_states)
    )
    missing = maps.dead_ends(maps.entries)
    lookahead = 1
    end = len(chunks) << _STATE_BITS
    while len(missing := missing[missing < end]):
        new_entries = np.setdiff1d(
            missing[:, None] + (np.arange(lookahead) << _STATE_BITS), maps.entries
        )
        maps = maps.extended(compute_maps(new_entries[new_entries < end]))
        missing = maps.dead_ends(missing)
        lookahead = min(4 * lookahead, len(chunks) // len(missing))
    return maps


def _last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Return the pair that BPE merges into `piece`, or None. The model file only stores merge results."""
    parts = list(piece)
    while len(parts) > 2:
        candidates = [
            (-scores[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]
        if not candidates:
            return None
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


class PieceCounter:
    """Token counter compiled from a BPE model with byte fallback, no normalisation and a dummy space prefix."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_types = model.SentencePiece
        required = (
            trainer.model_type == trainer.BPE,
            trainer.byte_fallback,
            normalizer.add_dummy_prefix,
        )
        unsupported = (
            normalizer.precompiled_charsmap,
            normalizer.remove_extra_whitespaces,
            trainer.user_defined_symbols,
        )
        if not all(required) or any(unsupported) or trainer.treat_whitespace_as_suffix:
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")
        ids = {
            entry.piece: token
            for token, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        }
        scores = {piece: model.pieces[token].score for piece, token in ids.items()}
        pairs = {
            piece: pair
            for piece in ids
            if len(piece) > 1 and (pair := _last_merge(piece, scores))
        }
        by_priority = groupby(
            sorted(pairs, key=lambda piece: (-scores[piece], len(piece))), scores.get
        )
        tiers = [
            [Merge(*map(ids.get, pairs[piece]), ids[piece]) for piece in group]
            for _, group in by_priority
        ]
        characters = {
            ord(piece): token for piece, token in ids.items() if len(piece) == 1
        }
        self._machine = CountingTransducer(
            *compile_merges(len(model.pieces), list(characters.values()), tiers)
        )

        byte_lengths = (
            np.searchsorted(_UTF8_WIDTH_THRESHOLDS, np.arange(_PADDING), "right") + 1
        )
        self._symbols = (self._machine.end + np.append(byte_lengths, 0)).astype(
            np.int32
        )
        self._symbols[list(characters)] = list(characters.values())
        self._symbols[ord(" ")] = ids[SPACE_PIECE]

    def count(self, texts: pa.Array, chunk_chars: int = 256) -> np.ndarray:
        """Return the token count of each text in a non-empty batch. `chunk_chars` does not affect the result."""
        if len(self._machine) > _MAX_TRANSITIONS:
            self._machine.forget()
        prefixed = [text and f" {text}" for text in to_text_array(texts).to_pylist()]
        padding = _PADDING.to_bytes(4, "little")
        padded = (
            text.encode("utf-32-le") + padding * (chunk_chars - len(text) % chunk_chars)
            for text in prefixed
        )
        chunks = self._symbols[np.frombuffer(b"".join(padded), "<u4")].reshape(
            -1, chunk_chars
        )
        prefix_sums = state_maps(self._machine, chunks).prefix_counts(len(chunks))
        return np.diff(
            prefix_sums[
                lengths_to_offsets(
                    np.array([len(text) // chunk_chars + 1 for text in prefixed])
                )
            ]
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text`, excluding BOS and EOS tokens.

    Null or empty text has zero tokens, and literal control tokens are treated as ordinary text. Returns one row
    per input row. Only the driver needs the model file.
    """
    counter = broadcast_object(docs.sparkSession, PieceCounter(model_path))
    return annotate(
        docs,
        "text",
        "n_tokens long",
        lambda texts: {"n_tokens": counter().count(texts)},
    )
