"""Test quality signals against brute-force counts, and the statistical guarantee of the calibrated cutoffs."""

from collections import Counter
from fractions import Fraction
from math import comb

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_docs_df,
    prose,
    stored,
    split_words,
)
from txlens.llm.quality import (
    allowed_rejections,
    apply_rules,
    calibrate,
    filter_by_quality,
    with_signals,
)
from txlens.llm.queries import quality_verdicts

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_labels_df(spark, rows):
    return make_docs_df(
        spark, [(doc_id, None, quality) for doc_id, quality in rows], "quality int"
    )


def test_signals_match_brute_force_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \n \na b\na b \n<é>|",
        prose(1, 100_000, 60),
        prose(2, 49),
        prose(2, 50),
    ]
    rows = list(enumerate(texts)) + [(None, "x # y")] * 2
    assert sort_rows(
        with_signals(make_docs_df(spark, rows)).select(*BASE_COLUMNS)
    ) == sort_rows([brute_force(*row) for row in rows])


@pytest.mark.parametrize("trials", [0, 1, 85, 86, 500, 3000])
def test_allowed_rejections_matches_exact_binomial_quantile(trials):
    def binomial_cdf(max_k):
        return Fraction(
            sum(comb(trials, k) * 19 ** (trials - k) for k in range(max_k + 1)),
            20**trials,
        )

    allowed = allowed_rejections(trials, risk=0.05, error=0.0125)
    assert binomial_cdf(allowed) <= Fraction(1, 80) < binomial_cdf(allowed + 1)


def test_calibrates_cutoff_per_stratum_from_its_own_labels(spark):
    def make_doc(doc_id, lang, n_symbols):
        return doc_id, prose(doc_id, 100) + "#" * n_symbols, lang, "mine", "mine"

    # In the 'code' stratum, good documents have many symbols and most bad documents are indistinguishable from them.
    good = [make_doc(n, None, 0) for n in range(150)] + [
        make_doc(200 + n, "code", 20 + n // 2) for n in range(400)
    ]
    good += [make_doc(700 + n, "rare", 0) for n in range(20)]
    bad = [
        make_doc(800 + n, lang, 900)
        for n, lang in enumerate([None, "code", "rare"] * 5)
    ]
    bad += [make_doc(900, None, 50)] + [
        make_doc(1000 + n, "code", 60) for n in range(600)
    ]
    rows = good + bad + bad[:1] + [(None, None, None, "", "")]
    docs = make_docs_df(spark, rows, "lang string, kept string, row string")
    labels = (
        [(row[0], 1) for row in good]
        + [(row[0], 0) for row in bad]
        + [(0, 0), (1, None), (None, 1)]
    )
    cutoffs = calibrate(docs, make_labels_df(spark, labels))
    by_lang = {row.stratum.lang: row for row in cutoffs.collect()}
    assert set(by_lang) == {None, "code"} and (
        by_lang[None].n_good,
        by_lang[None].tolerance,
    ) == (150, 1.0)
    assert (
        by_lang["code"].good_rejected
        <= by_lang["code"].allowed
        == allowed_rejections(400, 0.05, 0.05 / 3)
    )

    verdicts = {row.doc_id: row for row in apply_rules(docs, cutoffs).collect()}
    assert (
        sum(not verdicts[row[0]].kept for row in good) == by_lang["code"].good_rejected
    )
    assert [verdicts[doc_id].kept for doc_id in (800, 801, 802, 900, None)] == [
        False,
        False,
        True,
        False,
        False,
    ]
    assert verdicts[900].failed_rules == ["symbols"] and verdicts[900].row == "mine"
    assert sort_rows(filter_by_quality(docs, cutoffs)) == sort_rows(
        [row for row in good + bad if verdicts[row[0]].kept]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_strata_with_too_few_labels_use_pooled_cutoff(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # The texts and their symbol sequences are synthetic.
    good = [(n, prose(n, 100), ["de", "fr", None][n % 3]) for n in range(120)]
    good += [(200 + n, prose(200 + n, 100) + "#" * 39, "code") for n in range(100)]
    bad = [
        (400 + n, prose(400 + n, 100) + "#" * 30, lang)
        for n, lang in enumerate(["de", "fr", None])
    ]
    unlabelled = [(500, prose(500, 100) + "#" * 30, "it"), (501, prose(501, 100), "it")]
    docs = make_docs_df(spark, good + bad + unlabelled, "lang string")
    cutoffs = calibrate(
        docs, make_labels_df(spark, [(row[0], int(row in good)) for row in good + bad])
    )
    rejected_df = (
        apply_rules(docs, cutoffs)
        .filter("NOT kept")
        .select("doc_id", "tolerance", "failed_rules")
    )
    assert sort_rows(rejected_df) == [
        (doc_id, 1.0, ["symbols"]) for doc_id in (400, 401, 402, 500)
    ]
    assert sort_rows(filter_by_quality(docs, cutoffs)) == sort_rows(
        good + unlabelled[1:]
    )

    pooled, code = cutoffs.orderBy("stratum").collect()
    assert (
        pooled.stratum,
        pooled.n_good,
        pooled.n_bad,
        code.n_good,
        code.tolerance,
    ) == (None, 120, 3, 100, 4.0)
    assert pooled.allowed == allowed_rejections(120, 0.05, 0.05 * 3 / 4)
    assert code.allowed == allowed_rejections(100, 0.05, 0.05 / 4)


def test_query_matches_brute_force_with_few_false_rejections(spark, sample_dir):
    rows = quality_verdicts(spark, sample_dir).collect()
    expected = [
        brute_force(*row) for row in stored(sample_dir, "documents", "doc_id", "text")
    ]
    assert sort_rows([row[: len(BASE_COLUMNS)] for row in rows]) == sort_rows(expected)
    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    rejections = Counter(
        labels.get(row.doc_id) for row in rows if not row.kept and not row.base_failed
    )
    assert (
        rejections[0] > 10
        and rejections[1] <= 2
        and not any(row.kept and row.base_failed for row in rows)
    )
