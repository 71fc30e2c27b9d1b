"""Compare substring deduplication with a brute-force index of all word windows."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_docs_df,
    prose,
    stored,
    split_words,
)
from txlens.llm.messages import MessageExchange, pack, unpack
from txlens.llm.queries import substring_dedup
from txlens.llm.substrings import CountMinSketch, remove_repeated_passages
from txlens.llm.tasks import assign_blocks


def brute_force(rows, window_size=13):
    def get_windows(doc_id, words):
        return (
            []
            if doc_id is None
            else [
                tuple(words[i : i + window_size])
                for i in range(len(words) - window_size + 1)
            ]
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in get_windows(doc_id, split_words(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, window in enumerate(get_windows(doc_id, words))
            if min_doc_ids[window] < doc_id
        ]
        removed = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


@pytest.mark.parametrize(
    "settings",
    [{"block_bytes": 30_000}, {"block_bytes": 90_000, "counters_per_byte": 1e-4}],
)
def test_edge_cases_match_brute_force_even_with_saturated_sketch(spark, settings):
    passage = prose(1, 60)
    rows = [
        (100 + n, f"{prose(n + 2, 20)} {passage}\n{prose(n + 200, 5)}")
        for n in range(40)
    ]
    rows += [
        (-5, " ".join(passage.split()[:13])),
        (2**62, " ".join(passage.split()[:12])),
        (None, passage),
    ]
    rows += [(7, prose(9, 30))] * 2 + [
        (7, passage),
        (8, prose(10, 50_000)),
        (9, prose(10, 20_000).replace(" ", "\t")),
    ]
    rows += list(enumerate(EDGE_CASE_TEXTS * 2, 20))
    docs_df = make_docs_df(
        spark, [(*row, 1, 2) for row in rows], "block int, n_words int"
    )
    assert sort_rows(remove_repeated_passages(docs_df, **settings)) == sort_rows(
        brute_force(rows)
    )


def test_matches_brute_force_with_message_relays_and_skewed_rows(spark, configure):
    configure("spark.txlens.messageFanOut", "2")
    rows = [
        (n, f"{prose(n % 70, 40)} {prose(n + 100, n % 30)}") for n in range(150)
    ] + [(80, prose(3, 13))] * 600
    docs_df = make_docs_df(spark, rows)
    assert (
        max(
            count
            for _, count in assign_blocks(docs_df, 3000)
            .rows.groupBy("block")
            .count()
            .collect()
        )
        < 60
    )
    assert sort_rows(remove_repeated_passages(docs_df, block_bytes=3000)) == sort_rows(
        brute_force(rows)
    )


def test_message_count_is_bounded_with_million_shards():
    shards = np.append(np.random.default_rng(0).integers(0, 10**6, 500_000), [7] * 9000)
    addresses = (
        MessageExchange(shards=10**6, fan_out=1024)
        .routing(shards)
        .send(0, shards)["shard"]
        .to_pylist()
    )
    assert len(addresses) <= 1001 and [
        address for address in addresses if address >= 0
    ] == [7]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_corpus_without_complete_windows(spark, rows):
    assert sort_rows(remove_repeated_passages(make_docs_df(spark, rows))) == sort_rows(
        brute_force(rows)
    )


def test_substring_dedup_query_matches_brute_force(spark, sample_dir):
    deduped = brute_force(stored(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, n_words, n_removed, sha256(text.encode()).hexdigest())
        for doc_id, text, n_words, n_removed in deduped
    ]
    assert sort_rows(substring_dedup(spark, sample_dir)) == sort_rows(expected)


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    sketch = CountMinSketch(
        depth=2, width=60_001, post=MessageExchange(shards=3, fan_out=3)
    )
    digest_pool = rng.integers(0, 2**64, (2, 40_000), np.uint64)
    blocks = [digest_pool[:, rng.integers(0, 40_000, 3000)] for _ in range(3)]
    partials = pa.concat_tables(
        sketch.partial(block_id, digests) for block_id, digests in enumerate(blocks)
    )
    merged = pa.concat_tables(
        sketch.merge(partials.filter(pc.field("shard") == shard)) for shard in range(3)
    )
    exact_counts = Counter(np.concatenate(blocks, axis=1)[0])
    is_duplicate = np.array([exact_counts[digest] > 1 for digest in blocks[0][0]])
    is_candidate = (
        sketch.estimates(blocks[0], merged.filter(pc.field("block") == 0)) > 1
    )
    assert (
        is_candidate[is_duplicate].all() and is_candidate[~is_duplicate].mean() < 0.04
    )


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.sampled_from([1, 70]))
def test_pack_unpack_round_trip(values, repeats):
    columns = [
        np.array(values * repeats, np.int64),
        np.arange(len(values) * repeats) * 300,
    ]
    assert [column.tolist() for column in unpack(pack(*columns))] == [
        column.tolist() for column in columns
    ]
