"""Encode and decode text with the tokenization automaton of a word-level BPE tokenizer.

The automaton accepts exactly one token sequence per word. Encoding finds the path whose labels match the word, and
decoding outputs the labels of a path. The `tokenizers` library is used only for normalization and pre-tokenization.
"""

import json
import re
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from txlens.llm.arrays import lengths_to_offsets
from txlens.llm.tasks import annotate, broadcast_object
from txlens.llm.tokens.arcs import NO_ARC, ArcTable, TokenTrie
from txlens.llm.tokens.automaton import START, Merge, TokenAutomaton, compile_merges
from txlens.llm.words import to_text_array, split_words

_WORDS_PER_CALL = 2000


class _PathFinder:
    """Vectorized longest-match search through the automaton, with backtracking.

    Only one path leads to each position in a word, so no position is entered twice and the search takes linear time.
    """

    def __init__(
        self, automaton: TokenAutomaton, token_symbols: Mapping[int, tuple[int, ...]]
    ) -> None:
        self._automaton = automaton
        self._width = len(automaton.labels)
        trie = TokenTrie(token_symbols, self._width)
        self._spelled = np.array(trie.spelled)
        self._arcs = ArcTable()
        self._arcs.add(np.array(list(trie.arcs)), np.array(list(trie.arcs.values())))
        token_ids = {symbols: token for token, symbols in token_symbols.items()}
        self._lengths, self._shorter = np.zeros(self._width, np.int64), np.full(
            self._width, NO_ARC
        )
        for token, symbols in token_symbols.items():
            prefixes = (symbols[:length] for length in range(len(symbols) - 1, 0, -1))
            self._lengths[token] = len(symbols)
            self._shorter[token] = next(
                (token_ids[prefix] for prefix in prefixes if prefix in token_ids),
                NO_ARC,
            )

    def _longest_tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position. Tokens never extend past an end-of-word symbol."""
        longest = np.empty(len(symbols), np.int32)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(starts):
            nodes = self._arcs.get(
                nodes * self._width + symbols.take(starts + depth, mode="clip")
            )
            starts = starts[nodes != NO_ARC]
            nodes = nodes[nodes != NO_ARC]
            depth = depth + 1
            tokens = self._spelled[nodes]
            longest[starts[tokens != NO_ARC]] = tokens[tokens != NO_ARC]
        return longest

    def paths(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word `symbols[offsets[i]:offsets[i + 1]]`."""
        longest = self._longest_tokens(symbols)
        outgoing, incoming = np.full((2, len(symbols)), NO_ARC, np.int32)
        # Start a new search at each boundary that no token spans. These occur between words and inside long words.
        indices = np.arange(len(symbols))
        ends = (
            np.flatnonzero(
                np.maximum.accumulate(indices + self._lengths[longest]) == indices + 1
            )
            + 1
        )
        positions = np.append(0, ends)[:-1]
        candidates = longest[positions]
        while len(positions):
            previous = incoming[positions]
            backtrack = candidates == NO_ARC
            states = np.where(
                previous == NO_ARC, START, self._automaton.targets[previous]
            )
            advance = ~backtrack & self._automaton.has_arc(states, candidates)
            outgoing[positions] = np.where(advance, candidates, NO_ARC)
            candidates = np.where(backtrack, previous, candidates)
            positions += self._lengths[candidates] * (
                advance.astype(np.int64) - backtrack
            )
            active = positions < ends
            positions = positions[active]
            ends = ends[active]
            candidates = candidates[active]
            advance = advance[active]
            incoming[positions[advance]] = candidates[advance]
            candidates = np.where(
                advance, longest[positions], self._shorter[candidates]
            )
        on_path = outgoing != NO_ARC
        return pa.ListArray.from_arrays(
            lengths_to_offsets(on_path)[offsets], outgoing[on_path]
        )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[offsets], lists.values)


def _read_definition(path: str) -> dict:
    """Load a tokenizer definition with byte-level symbols, an end-of-word suffix and no whitespace tokens or decoder."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    model = definition["model"]
    suffix = definition["model"].get("end_of_word_suffix")
    unsupported = [
        definition["decoder"],
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(
            token[option]
            for token in definition["added_tokens"]
            for option in ("normalized", "single_word")
        ),
    ]
    symbols = (symbol + end for symbol in ByteLevel.alphabet() for end in ("", suffix))
    if (
        not suffix
        or any(unsupported)
        or not all(symbol in model["vocab"] for symbol in symbols)
    ):
        raise ValueError(f"{path} is not a word-level byte-pair tokenizer")
    return definition


class WordEncoder:
    """A BPE encoder compiled from a tokenizer file. Its size depends only on the vocabulary."""

    def __init__(self, path: str) -> None:
        definition = _read_definition(path)
        model = definition["model"]
        vocab = model["vocab"]
        alphabet = ByteLevel.alphabet()
        # Symbol ids by code point: row 0 for characters within a word, row 1 for the last character.
        self._symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for symbol in alphabet:
            self._symbols[:, ord(symbol)] = (
                vocab[symbol],
                vocab[symbol + model["end_of_word_suffix"]],
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_groups = [
            [Merge(vocab[left], vocab[right], vocab[left + right])]
            for left, right in pairs
        ]
        symbols = self._symbols[:, sorted(map(ord, alphabet))].ravel().tolist()
        self._finder = _PathFinder(
            *compile_merges(max(vocab.values()) + 1, symbols, merge_groups)
        )
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        splitter_definition = {
            **definition,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_definition))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once."""
        # Split out added tokens as separate words and replace other Unicode whitespace with spaces.
        pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or r"\n"
        )
        words = split_words(
            pc.replace_substring_regex(
                to_text_array(texts), rf"({pattern})|\x{{85}}|[^ \P{{Z}}]", r" \1 "
            )
        )
        distinct_words, codes = words.coded()
        indices = (
            pc.index_in(distinct_words, pa.array(self._added, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        needs_bpe = indices < 0
        bpe_ids = self._encode_words(distinct_words.filter(needs_bpe))
        encodings = pa.concat_arrays(
            [
                pa.array([[token] for token in self._added.values()], bpe_ids.type),
                bpe_ids,
            ]
        )
        indices = np.where(
            needs_bpe, np.cumsum(needs_bpe) - 1 + len(self._added), indices
        )
        return _concat_lists(encodings.take(indices[codes]), words.bounds)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode whitespace-delimited words, which the pre-tokenizer may split further."""
        pieces = []
        counts = np.zeros(len(words), np.int64)
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            normalized = self._splitter.normalizer.normalize_str(" ".join(batch))
            pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(normalized)
            space_positions = np.flatnonzero(_code_points(normalized) == ord(" "))
            word_indices = np.searchsorted(
                space_positions, [start for _, (start, _) in pre_tokens]
            )
            counts[batch_start : batch_start + len(batch)] = np.bincount(
                word_indices, minlength=len(batch)
            )
            pieces += [piece for piece, _ in pre_tokens]
        encoded = pa.array(pieces, pa.string()).dictionary_encode()
        offsets = lengths_to_offsets(pc.utf8_length(encoded.dictionary).to_numpy())
        characters = _code_points(
            "".join(encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        symbols = self._symbols[0, characters]
        symbols[offsets[1:] - 1] = self._symbols[1, characters[offsets[1:] - 1]]
        return _concat_lists(
            self._finder.paths(symbols, offsets).take(encoded.indices),
            lengths_to_offsets(counts),
        )


class WordDecoder:
    """A decoder that maps token ids to their token strings."""

    def __init__(self, path: str) -> None:
        definition = _read_definition(path)
        labels = {token: label for label, token in definition["model"]["vocab"].items()}
        labels |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        # The trailing null entry is a sentinel for out-of-range ids.
        self._labels = pa.array(
            [labels.get(token) for token in range(max(labels) + 2)], pa.string()
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into space-separated token strings."""
        tokens = np.clip(
            token_ids.flatten().fill_null(-1).to_numpy(), -1, len(self._labels) - 1
        )
        is_known = self._labels.is_valid().to_numpy(zero_copy_only=False)[tokens]
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._labels.take(tokens[is_known])), " "
        )


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` for `text`, without truncation, padding or BOS/EOS tokens.

    Special tokens that appear in the text are recognized. A null or blank text has no tokens. Returns one row per
    input row, replacing any existing columns with the same names. The tokenizer file is only needed on the driver.
    """
    get_encoder = broadcast_object(docs.sparkSession, WordEncoder(tokenizer_path))

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = get_encoder().encode(texts)
        return {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}

    return annotate(docs, "text", "token_ids array<int>, n_tokens long", encode_batch)


def decode_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace `decoded`: the space-separated token strings for `token_ids`, including end-of-word suffixes.

    Null and unknown ids are skipped. A null or empty list decodes to an empty string.
    """
    decoder = WordDecoder(tokenizer_path)
    return annotate(
        df,
        "token_ids",
        "decoded string",
        lambda token_ids: {"decoded": decoder.decode(token_ids)},
    )
