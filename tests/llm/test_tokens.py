"""Compare the compiled tokenizers with the SentencePiece and Hugging Face reference implementations."""

from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, make_docs_df, prose, stored
from txlens.llm.queries import bpe_round_trip, token_counts
from txlens.llm.tables import PIECE_MODEL, WORD_TOKENIZER, tokenizer_path
from txlens.llm.tokens.automaton import START, Merge, compile_merges
from txlens.llm.tokens.bpe import WordEncoder, decode_tokens, encode_texts
from txlens.llm.tokens.counting import PieceCounter, count_tokens


def make_edge_case_texts():
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>x<|ENDOFTEXT|> <s> <0x0A> İ ΑΣ e\u0301 \u0301",
        "ab" * 900,
        "=" * 777,
    ]
    texts += [" " * count + suffix for count in range(50) for suffix in ("the", "\n")]
    texts += [
        "".join(rng.choices(" aabe▁.=-\n!'sé1", k=rng.randrange(200)))
        for _ in range(300)
    ]
    return texts + [
        "".join(map(chr, range(start, start + 256)))
        for start in (*range(0, 0x3100, 256), 0x1F600)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_canonical_bpe_sequences(seed):
    rng, vocab, merges = Random(seed), ["a", "b"], []
    while len(merges) < 6:
        left, right = rng.choices(range(len(vocab)), k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton, token_symbols = compile_merges(
        len(vocab), [0, 1], [[merge] for merge in merges]
    )
    for path in product(token_symbols, repeat=3):
        text = "".join(
            f"<{symbol}>" for token in path for symbol in token_symbols[token]
        )
        for left, right, merged in merges:
            text = text.replace(f"<{left}><{right}>", f"<{merged}>")
        accepted = automaton.has_arc(
            np.append(START, automaton.targets[list(path[:-1])]), np.array(path)
        ).all()
        assert accepted == (text == "".join(f"<{token}>" for token in path))


def test_token_counts_are_independent_of_chunk_boundaries():
    counter = PieceCounter(tokenizer_path(PIECE_MODEL))
    texts = make_edge_case_texts()
    reference = SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    expected = [len(reference.encode(text or "")) for text in texts]
    for chunk_chars in (1, 7, 256):
        assert counter.count(pa.array(texts), chunk_chars).tolist() == expected


def test_count_tokens_handles_edge_cases_and_long_texts(spark):
    reference = SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    texts = [*EDGE_CASE_TEXTS * 2, "a" * 300_001, " " * 100_000, prose(1, 50_000)]
    docs_df = make_docs_df(
        spark, [(None, text, "mine") for text in texts], "n_tokens string"
    )
    expected = [(None, text, len(reference.encode(text or ""))) for text in texts]
    assert sort_rows(count_tokens(docs_df, tokenizer_path(PIECE_MODEL))) == sort_rows(
        expected
    )
    assert count_tokens(docs_df.limit(0), tokenizer_path(PIECE_MODEL)).collect() == []


def test_encode_and_decode_handle_edge_cases_and_long_texts(spark):
    path = tokenizer_path(WORD_TOKENIZER)
    texts = [*make_edge_case_texts(), None, "a" * 20_001, prose(1, 50_000)]
    reference = Tokenizer.from_file(path)
    encoded_df = encode_texts(
        make_docs_df(
            spark, [(None, text, "mine") for text in texts], "token_ids string"
        ),
        path,
    )
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (None, text, ids, len(ids), reference.decode(ids, False))
        for text, ids in zip(texts, expected_ids)
    ]
    assert sort_rows(decode_tokens(encoded_df, path)) == sort_rows(expected)


def test_decode_skips_invalid_token_ids(spark):
    tokens_df = spark.sql(
        "SELECT * FROM VALUES (array(320, NULL, -4, 10000000, 49407)), (NULL) AS lists(token_ids)"
    )
    decoded_df = decode_tokens(tokens_df, tokenizer_path(WORD_TOKENIZER)).select(
        "decoded"
    )
    assert sort_rows(decoded_df) == [("",), ("a</w> <|endoftext|>",)]


def test_word_encoder_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word-level"):
        WordEncoder(tokenizer_path("byte_bpe_50k.json"))


def test_queries_match_reference_tokenizers(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    piece_tokenizer = SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    word_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected_counts, expected_digests = [], []
    for doc_id, text in rows:
        count = len(piece_tokenizer.encode(text))
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        expected_counts.append((doc_id, len(text.encode()), count, count > 4096))
        payloads = np.array(ids, "<u4"), word_tokenizer.decode(ids, False).encode()
        expected_digests.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert sort_rows(token_counts(spark, sample_dir)) == sort_rows(expected_counts)
    assert sort_rows(bpe_round_trip(spark, sample_dir)) == sort_rows(expected_digests)
