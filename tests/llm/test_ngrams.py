"""Test the compressed, sharded n-gram language model against a dictionary-based reference implementation."""

from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_docs_df,
    prose,
    stored,
    split_words,
)
from txlens.llm.ngrams.corpus import encode_corpus
from txlens.llm.ngrams.elias_fano import EliasFano
from txlens.llm.ngrams.model import (
    estimate_discounts,
    load_model,
    score_documents,
    train_model,
)
from txlens.llm.ngrams.trie import PROBABILITY_OF_CODE, quantise
from txlens.llm.queries import language_model_scores


class ReferenceModel:
    """Dictionary-based trigram model with interpolated Kneser-Ney smoothing."""

    def __init__(
        self, texts, rounded=lambda values: PROBABILITY_OF_CODE[quantise(values)]
    ):
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.words = Counter(trigram[-1] for trigram in counts.elements())
        self.total, self.orders = self.words.total(), []
        for table in (Counter(trigram[1:] for trigram in counts), counts):
            count_of_counts = Counter(table.values())
            discounts = estimate_discounts(
                [count_of_counts[frequency] for frequency in (1, 2, 3, 4)]
            ).tolist()
            totals, discount_mass = defaultdict(int), defaultdict(float)
            for ngram, count in table.items():
                totals[ngram[:-1]] += count
                discount_mass[ngram[:-1]] += discounts[min(count, 3) - 1]
            probs = [
                (count - discounts[min(count, 3) - 1]) / totals[ngram[:-1]]
                for ngram, count in table.items()
            ]
            backoffs = [discount_mass[context] / totals[context] for context in totals]
            self.orders.append(
                (
                    dict(zip(table, rounded(np.array(probs)))),
                    dict(zip(totals, rounded(np.array(backoffs)))),
                )
            )

    @staticmethod
    def trigrams(text):
        tokens = ["", "", *split_words(ascii_lower(text)), ""]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def base(self, word):
        return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def probability(self, trigram):
        prob = self.base(trigram[-1])
        for ngram, (probs, backoffs) in zip((trigram[1:], trigram), self.orders):
            prob = probs.get(ngram, 0) + backoffs.get(ngram[:-1], 1) * prob
        return prob

    def row(self, doc_id, held_out, text):
        trigrams = self.trigrams(text)
        n_in_vocab = sum(trigram[-1] in self.words for trigram in trigrams)
        unigram_score = sum(log10(self.base(trigram[-1])) for trigram in trigrams)
        score = sum(map(log10, map(self.probability, trigrams)))
        return (
            doc_id,
            held_out,
            len(trigrams),
            n_in_vocab,
            self.total,
            unigram_score,
            score,
        )


def assert_same_scores(df, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(row[:5]))
        for rows in (df.collect(), expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9, atol=1e-9
    )


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**45), min_size=1, max_size=300))
def test_elias_fano_returns_values_and_successors(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano.encode(values)
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**60]])
    assert encoded.get(np.arange(len(values))).tolist() == values.tolist()
    positions, is_equal = encoded.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("largest_gap", [1, 2, 50, 2**30])
def test_elias_fano_handles_queries_over_narrow_ranges(largest_gap):
    gaps = np.random.default_rng(0).integers(0, largest_gap, 1000, endpoint=True)
    gaps[300:500], gaps[700] = 0, 400 * largest_gap
    values = np.cumsum(gaps)
    encoded = EliasFano.encode(values)
    for indices in np.arange(len(values)).reshape(-1, 2):
        assert encoded.get(indices).tolist() == values[indices].tolist()
        for targets in (
            values[indices],
            values[indices] + 1,
            values[indices] + 200 * largest_gap,
        ):
            positions, is_equal = encoded.successor(targets)
            assert positions.tolist() == np.searchsorted(values, targets).tolist()
            assert is_equal.tolist() == [target in values for target in targets]


@pytest.mark.parametrize("context", [("", ""), ("wa", "we"), ("unseen", "wi")])
def test_probabilities_sum_to_one_within_quantisation_error(context):
    texts = [prose(seed, 200, vocabulary=12) for seed in range(9)]
    for model, atol in (
        (ReferenceModel(texts, rounded=np.asarray), 1e-9),
        (ReferenceModel(texts), 0.03),
    ):
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "?"]
        ) == pytest.approx(1, abs=atol)


@pytest.mark.parametrize("fan_out", ["1024", "2"])
def test_reloaded_sharded_model_matches_reference_on_edge_cases(
    spark, configure, tmp_path, fan_out
):
    configure("spark.txlens.messageFanOut", fan_out)
    rows = [(n, prose(n % 25, 80, vocabulary=30)) for n in range(30)] + [
        (31, prose(50, 30_000, vocabulary=200))
    ]
    rows += [
        rows[1],
        (None, "WA wa unseen"),
        *enumerate(EDGE_CASE_TEXTS, 40),
        *enumerate(EDGE_CASE_TEXTS, 41),
    ]
    docs = make_docs_df(spark, [(*row, 1) for row in rows], "held_out int")
    held_out = F.col("doc_id") % 3 == 0
    corpus = encode_corpus(docs, held_out=held_out, block_bytes=20_000)
    train_model(corpus, str(tmp_path / "a model"), shard_tokens=4000)
    model = load_model(spark, str(tmp_path / "a model"))

    is_held_out = {doc_id: doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows}
    reference = ReferenceModel(text for doc_id, text in rows if not is_held_out[doc_id])
    assert model.shards > 5 and model.vocabulary(spark).count() == len(reference.words)
    corpus = encode_corpus(docs, model.vocabulary(spark), held_out, block_bytes=15_000)
    assert_same_scores(
        score_documents(model, corpus),
        [reference.row(n, is_held_out[n], text) for n, text in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "all is unknown")]])
def test_model_with_empty_training_set_matches_reference(spark, rows):
    docs = make_docs_df(spark, rows)
    corpus = encode_corpus(docs, held_out=F.lit(True))
    assert_same_scores(
        score_documents(train_model(corpus), corpus),
        [ReferenceModel([]).row(n, True, t) for n, t in rows],
    )


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    rows = [
        (n, crc32(str(n).encode()) % 5 == 1, text)
        for n, text in stored(sample_dir, "documents", "doc_id", "text")
    ]
    reference = ReferenceModel(text for _, held_out, text in rows if not held_out)
    expected = [reference.row(*row) for row in rows]
    assert_same_scores(language_model_scores(spark, sample_dir), expected)
    assert (
        np.mean(
            [
                score > unigram_score
                for _, held_out, *_, unigram_score, score in expected
                if held_out
            ]
        )
        > 0.5
    )
