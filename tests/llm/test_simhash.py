"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_rows,
    make_docs_df,
    prose,
    stored,
    split_words,
)
from txlens.llm.queries import simhash_groups
from txlens.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    bits = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(shingles)] for column in bits), 2
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def group_by_hamming_distance(hashes, max_distance=4):
    return find_components(
        hashes,
        (
            (a, b)
            for a in hashes
            for b in hashes
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def brute_force(rows):
    hashed_rows = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance({value for _, value in hashed_rows})
    rows_by_id_desc = sorted(
        (row for row in hashed_rows if row[0] is not None), reverse=True
    )
    min_id_by_group = {groups[value]: doc_id for doc_id, value in rows_by_id_desc}
    return [
        (doc_id, value, min_id_by_group.get(groups[value]))
        for doc_id, value in hashed_rows
    ]


def test_finds_edges_across_bit_positions_and_split_posting_lists(
    spark, without_broadcast
):
    rng, hashes = Random(0), set()
    for distance in [1, 2, 3, 4, 4, 4, 5] * 60:
        base_hash = rng.getrandbits(64)
        hashes |= {
            base_hash,
            base_hash ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        }
    hashes |= {
        sum(1 << bit for bit in rng.sample(range(10, 64), 4)) for _ in range(300)
    }
    hashes = {value - 2**63 for value in hashes}
    df = make_docs_df(spark, [(value, None) for value in hashes]).selectExpr(
        "doc_id AS fingerprint"
    )
    assert find_components(
        hashes, find_spanning_edges(df, piece_size=8).collect()
    ) == group_by_hamming_distance(hashes)


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 6])
def test_edges_respect_exact_hamming_distance_threshold(spark, distance):
    rng, hashes = Random(distance), set()
    for n_flipped in [distance, distance, distance + 1] * 200:
        base_hash = rng.getrandbits(64)
        hashes |= {
            base_hash - 2**63,
            (base_hash ^ sum(1 << bit for bit in rng.sample(range(64), n_flipped)))
            - 2**63,
        }
    df = make_docs_df(spark, [(value, None) for value in hashes]).selectExpr(
        "doc_id AS fingerprint"
    )
    assert find_components(
        hashes, find_spanning_edges(df, distance).collect()
    ) == group_by_hamming_distance(hashes, distance)


def test_groups_and_deduplicates_edge_case_rows(spark):
    long, short = prose(1, 20_000), prose(2, 300)
    rows = [
        (5, long),
        (3, f"{long} more"),
        (9, long.upper()),
        (None, long),
        (7, short),
        (7, short),
        (7, prose(3, 9)),
    ]
    rows += [(None, prose(4, 50))] * 2 + list(enumerate(EDGE_CASE_TEXTS, 20))
    docs = make_docs_df(
        spark, [(*row, "mine", 1) for row in rows], "fingerprint string, place int"
    )
    groups = [
        (doc_id, value % 2**64, min_id)
        for doc_id, value, min_id in near_duplicate_groups(docs).collect()
    ]
    assert sort_rows(groups) == sort_rows(brute_force(rows))
    expected = {
        (*row, "mine", 1)
        for row, (doc_id, _, min_id) in zip(rows, brute_force(rows))
        if doc_id == min_id
    }
    assert sort_rows(drop_near_duplicates(docs)) == sort_rows(expected)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(stored(sample_dir, "documents", "doc_id", "text"))
    assert sort_rows(simhash_groups(spark, sample_dir)) == sort_rows(
        [(a, f"{value:016x}", b) for a, value, b in expected]
    )
