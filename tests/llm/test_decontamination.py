"""Test containment search against a brute-force comparison of every document with every benchmark item."""

import re
from random import Random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_docs_df,
    prose,
    has_efficient_native_plan,
    stored,
)
from txlens.llm.decontamination import drop_contaminated, find_benchmark_items
from txlens.llm.queries import benchmark_leaks


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force(docs, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    for doc_id, text in set(docs):
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingled_items:
            if item_shingles and 5 * (
                n_shared := len(item_shingles & doc_shingles)
            ) >= 4 * len(item_shingles):
                yield doc_id, item_id, len(item_shingles), n_shared, n_shared / len(
                    item_shingles
                )


def make_items_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_finds_all_pairs_meeting_containment_threshold(spark, without_broadcast):
    rng = Random(0)
    items = [
        (n, prose(n, length))
        for n, length in enumerate([3, 5, 6, 9, 14, 19, 20, 21, 36, 37, 69, 300])
    ]
    items += [(50 + n, f"{prose(99, 30)} {prose(50 + n, 5)}") for n in range(12)]
    items += [items[4], (None, items[5][1]), (70, None), (71, "?!")]
    docs = [
        (900, items[0][1]),
        (None, items[4][1].upper()),
        (901, f"{prose(500, 40_000)} «{items[5][1]}»"),
    ]
    for _, text in items[:14]:
        words = text.split()
        min_words = -(-4 * (len(words) - 4) // 5) + 4
        edited = [word if rng.random() > 0.03 else "other" for word in words]
        for part in (
            words[:min_words],
            words[-min_words:],
            words[: min_words - 1],
            edited,
        ):
            docs.append(
                (
                    len(docs),
                    f"{prose(len(docs) + 600, 30)} {', '.join(part)}.\n{prose(len(docs) + 700, 9)}",
                )
            )
    docs += [docs[20], (20, prose(800, 50)), *enumerate(EDGE_CASE_TEXTS, 910)]
    docs_df = make_docs_df(
        spark, [(*row, 1, 2) for row in docs], "doc_key int, _salt int"
    )
    benchmark_df = make_items_df(spark, items)
    assert sort_rows(find_benchmark_items(docs_df, benchmark_df)) == sort_rows(
        brute_force(docs, items)
    )
    clean_rows = [(*row, 1, 2) for row in docs if not any(brute_force([row], items))]
    assert sort_rows(drop_contaminated(docs_df, benchmark_df)) == sort_rows(clean_rows)


def test_empty_benchmark_keeps_all_documents(spark):
    rows = [(1, prose(1, 20))]
    assert (
        sort_rows(
            drop_contaminated(make_docs_df(spark, rows), make_items_df(spark, []))
        )
        == rows
    )


def test_query_matches_brute_force_with_native_plan(spark, sample_dir):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    items = stored(sample_dir, "benchmark", "item_id", "text")
    leaks_df = benchmark_leaks(spark, sample_dir)
    assert (
        has_efficient_native_plan(leaks_df)
        and sort_rows(leaks_df) == sort_rows(brute_force(docs, items)) != []
    )
