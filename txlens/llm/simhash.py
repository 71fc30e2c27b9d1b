"""Near-duplicate detection with SimHash (Charikar, 2002) and a deletion-variant join (Zhang et al., 2013).

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment differs in at
most one bit. Masking that bit with a wildcard makes the segments equal, so an equi-join on all single-wildcard
variants finds every matching pair. These segments are much longer, and therefore more selective, than the d + 1
segments required for exact matching. For even d, the last segment needs no wildcard: if every other segment differs
in at least two bits, they account for the full distance and the last segment must match exactly.

Exact duplicates share a fingerprint and are indexed once. Fingerprints with the same segment value form a posting
list, which is split into bounded-size chunks. The join pairs chunks rather than fingerprints, and verification
returns a spanning forest of the matches, so a large cluster of near-duplicates is never materialized pairwise.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txlens.llm.arrays import lengths_to_offsets, concat_ranges
from txlens.llm.frames import doc_key, wrap_rows, with_salt
from txlens.llm.tasks import annotate, dropping_shuffles
from txlens.llm.words import TokenizedTexts, to_utf8_bytes, to_text_array, split_words
from txlens.network.components import assign_component_ids
from txlens.plans.lookup import lookup, salted_lookup
from txlens.plans.scratch import stage

BITS = 64
SEED = 42


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes, counting repeated shingles.
    ASCII letters are lowercased. A text with fewer than `shingle_words` words is treated as a single shingle, and
    a text with no words has fingerprint 0.
    """
    words = split_words(pc.ascii_lower(to_text_array(texts)))
    (text_bytes,) = to_utf8_bytes(
        TokenizedTexts(words.values, words.bounds[[0, -1]]).joined()
    )
    offsets = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    spans = zip(
        offsets[starts].tolist(),
        (offsets[starts + np.repeat(widths, counts)] - 1).tolist(),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(text_bytes[start:end], SEED) for start, end in spans),
        np.uint64,
        len(starts),
    )

    non_empty = np.flatnonzero(counts)
    hash_offsets = lengths_to_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in range(BITS):
        bit_counts = np.add.reduceat(hashes >> bit & 1, hash_offsets)
        fingerprints[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _segments(max_distance: int) -> list[tuple[int, int, int]]:
    """Return each segment's bit offset, width and number of wildcard positions (either its width or 0)."""
    count = max(max_distance // 2 + 1, 2)
    n_fuzzy = max(max_distance + 1 - count, 0)
    # A wildcard multiplies the matching values by about the segment width, so widen those segments to compensate.
    extra = (BITS // count).bit_length()
    bounds = (
        (BITS - extra * n_fuzzy) * index // count + extra * min(index, n_fuzzy)
        for index in range(count + 1)
    )
    return [
        (low, high - low, (high - low) * (index < n_fuzzy))
        for index, (low, high) in enumerate(pairwise(bounds))
    ]


def _build_postings(
    fingerprints: DataFrame, max_distance: int, piece_size: int
) -> DataFrame:
    """Build chunked posting lists, with the bitwise AND (`every`) and OR (`some`) of each chunk's fingerprints."""
    segments = (
        f"named_struct('shift', {shift}, 'wildcards', {wildcards}, "
        f"'value', shiftrightunsigned(fingerprint, {shift}) & {(1 << width) - 1})"
        for shift, width, wildcards in _segments(max_distance)
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(segments)}))"
    )
    salted = with_salt(
        entries, ["shift", "value"], piece_size, by=F.xxhash64("fingerprint")
    )
    return salted.groupBy("shift", "wildcards", "value", "piece").agg(
        F.collect_list("fingerprint").alias("prints"),
        F.bit_and("fingerprint").alias("every"),
        F.bit_or("fingerprint").alias("some"),
    )


def _candidate_chunk_pairs(postings: DataFrame, max_distance: int) -> DataFrame:
    """Return the fingerprints (`ours`, `theirs`) of each chunk pair that shares a variant and may contain a match."""
    variant = "if(bit < wildcards, value | shiftleft(1L, bit), value) AS variant"
    exploded = postings.withColumn(
        "bit", F.expr("explode(sequence(0, greatest(wildcards - 1, 0)))")
    )
    variants = exploded.selectExpr(
        "shift + bit AS wildcard", variant, "bit", "id", "value", "every", "some"
    )
    # Equal segments share all variants, so pair them on the first only. Bits set in every fingerprint of one chunk
    # and none of the other give a lower bound on the Hamming distance, which is exact for single-fingerprint chunks.
    pairs = (
        variants.alias("a")
        .join(variants.alias("b"), ["wildcard", "variant"])
        .filter(
            "a.id <= b.id AND (a.value != b.value OR a.bit = 0) AND (a.id != b.id OR a.every != a.some)"
            f" AND bit_count((a.every & ~b.some) | (b.every & ~a.some)) <= {max_distance}"
        )
    )
    pairs = pairs.selectExpr("a.id AS ours_id", "b.id AS theirs_id")
    for side in ("ours", "theirs"):
        pairs = lookup(
            pairs,
            postings.selectExpr(f"id AS {side}_id", f"prints AS {side}"),
            [f"{side}_id"],
            "inner",
        )
    return pairs.select("ours", "theirs")


def _union_trees(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the union-find trees connected by the given edges, in place. A parent's index is less than its child's."""
    while len(src):
        src = _find_roots(parents, src)
        dst = _find_roots(parents, dst)
        is_disjoint = src != dst
        src, dst = np.maximum(src, dst)[is_disjoint], np.minimum(src, dst)[is_disjoint]
        np.minimum.at(parents, src, dst)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = ancestors
    return ancestors


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, piece_size: int = 1024
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges that span the connected components of the near-duplicate graph.

    Two fingerprints are adjacent if they differ in at most `max_distance` bits. The input fingerprints must be
    distinct. `piece_size` bounds the work per chunk pair and does not affect the components.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be at least 0 and below {BITS} bits")

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique = np.unique(
                np.concatenate(
                    [column.flatten().to_numpy() for column in batch.columns]
                )
            )
            nodes = np.arange(len(unique))
            parents = np.arange(len(unique))
            for left, right in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                rows, cols = np.nonzero(
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                    <= max_distance
                )
                _union_trees(
                    parents,
                    np.searchsorted(unique, left)[rows],
                    np.searchsorted(unique, right)[cols],
                )
            roots = _find_roots(parents, nodes)
            yield pa.record_batch(
                {
                    "fingerprint": unique[roots != nodes],
                    "other": unique[roots[roots != nodes]],
                }
            )

    postings = stage(
        _build_postings(fingerprints, max_distance, piece_size).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    edges = _candidate_chunk_pairs(postings.frame, max_distance).mapInArrow(
        verify_pairs, "fingerprint long, other long"
    )
    with dropping_shuffles(fingerprints.sparkSession):
        return postings.succeeded_by(edges).frame


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return DataFrames of each row's fingerprint, each fingerprint's `group_id` and each group's `first` document."""
    hashed = annotate(
        docs.select(doc_key(), "text"),
        "text",
        "fingerprint long",
        lambda texts: {"fingerprint": simhashes(texts, shingle_words)},
    )
    rows = stage(hashed.drop("text")).frame
    first_doc = F.expr(
        "min(struct(doc_key.doc_id IS NULL AS lacks_id, doc_key)) AS first"
    )
    fingerprints = stage(rows.groupBy("fingerprint").agg(first_doc))

    edges = find_spanning_edges(fingerprints.frame.select("fingerprint"), max_distance)
    components = assign_component_ids(
        edges.toDF("send_id", "receive_id")
    ).withColumnRenamed("user_id", "fingerprint")
    labelled = lookup(fingerprints.frame, components, ["fingerprint"])
    members = fingerprints.succeeded_by(
        labelled.withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    ).frame
    return (
        rows,
        members.drop("first"),
        members.groupBy("group_id").agg(F.min("first").doc_key.alias("first")),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of every row.

    `component_id` is the smallest `doc_id` in the connected component, and is null only if all its ids are null.
    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are preserved;
    other columns are ignored.
    """
    rows, members, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    labels = stage(groups.selectExpr("group_id", "first.doc_id AS component_id"))
    labelled = labels.succeeded_by(
        salted_lookup(members, labels.frame, ["group_id"], "inner").drop("group_id")
    ).frame
    return salted_lookup(rows, labelled, ["fingerprint"], "inner").select(
        "doc_key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest `doc_id`, with all its columns.

    Groups are those of `near_duplicate_groups`. Null ids sort last, and ties are broken by a hash of the row's values.
    """
    *_, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = stage(groups.selectExpr("first AS doc_key")).frame
    # Spark keeps only the first row per key before the shuffle, so heavily duplicated rows do not cause skew.
    dedup_window = Window.partitionBy("doc_key").orderBy(
        F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = (
        wrap_rows(docs)
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
    )
    return deduplicated.join(canonical_keys, "doc_key").select("row.*")
