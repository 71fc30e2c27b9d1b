"""Substring deduplication across documents, using a count-min sketch as a prefilter.

1. Each block of documents counts its word windows in a local count-min sketch (Cormode and
   Muthukrishnan, 2005), keeping only the non-zero counters.
2. The partial sketches are merged. The sketch width scales with the corpus size to avoid saturation, and it is
   split into shards of bounded size, so the full sketch is never held in one place or broadcast.
3. Windows with an estimated count of 2 or more are grouped by 128-bit digest to find their minimum document id.
   A count-min sketch never underestimates, so the prefilter has no false negatives.
4. Each block removes the words covered by windows that also occur in a document with a smaller id.

Windows are deduplicated within each block before being shuffled, so even a passage found in a third of all
documents does not become a hot key. The texts are shuffled once, by block; all three passes reuse that shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from txlens.llm.arrays import lengths_to_offsets, distinct_rows, run_starts, mix64
from txlens.llm.messages import (
    MESSAGE_SCHEMA,
    MessageExchange,
    Routing,
    decode_messages,
    concat_messages,
    pack,
    create_exchange,
    build_replies,
)
from txlens.llm.tasks import MAX_BATCH_BYTES, assign_blocks
from txlens.llm.words import TokenizedTexts, to_utf8_bytes, split_words

# Counters saturate at this value, since we only need to know whether a window occurs more than once.
_REPEATED = 2
_BLOCKS_PER_SHARD = 4


@dataclass(frozen=True)
class CountMinSketch:
    """Layout of a distributed sketch: `depth` rows of `width` counters, flattened and split into shards."""

    depth: int
    width: int
    post: MessageExchange

    @property
    def shard_cells(self) -> int:
        """The number of counters in one shard."""
        return -(-self.depth * self.width // self.post.shards)

    def cells(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's counter index in every row, using double hashing."""
        high, low = digests
        cells_by_row = [
            (high + row * low) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(cells_by_row).view(np.int64)

    def partial(self, block_id: int, digests: np.ndarray) -> pa.Table:
        """Build one block's partial sketch as messages to the shards."""
        cells, counts = np.unique(self.cells(digests), return_counts=True)
        shard_ids, offsets = np.divmod(cells, self.shard_cells)
        return self.post.routing(shard_ids).send(
            block_id, offsets, np.minimum(counts, _REPEATED)
        )

    def merge(self, partials: pa.Table) -> pa.Table:
        """Merge the partial sketches for one shard and reply to each block with the totals for its counters."""
        counters = np.zeros(self.shard_cells, np.uint8)
        for offsets, counts in decode_messages(partials):
            counters[offsets] = np.minimum(counters[offsets] + counts, _REPEATED)
            # A relayed message can combine several blocks, so it may repeat an offset, once per block.
            sorted_offsets = np.sort(offsets)
            counters[sorted_offsets[~run_starts(sorted_offsets)]] = _REPEATED
        return build_replies(
            partials,
            (pack(counters[offsets]) for offsets, _ in decode_messages(partials)),
        )

    def estimates(self, digests: np.ndarray, merged_counts: pa.Table) -> np.ndarray:
        """Return the minimum merged counter for each digest in a block, given the replies to its `partial`."""
        (cells,), inverse_indices = distinct_rows([self.cells(digests)])
        (counters,) = self.post.routing(cells // self.shard_cells).receive(
            merged_counts
        )
        return counters[inverse_indices].reshape(self.depth, -1).min(axis=0)


class _Windows:
    """Sliding word windows (n-grams) over one block's documents."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self.block = docs["block"][0].as_py()
        self.width = width
        self.words = split_words(docs["text"])
        starts, row_indices = self.words.windows(width)
        has_id = docs["doc_id"].is_valid().to_numpy()[row_indices]
        self.starts = starts[has_id]
        self.doc_ids = docs["doc_id"].fill_null(0).to_numpy()[row_indices[has_id]]
        self.digests = self._digests()

    def _digests(self) -> np.ndarray:
        """Hash each window to two 64-bit halves, using a position-weighted sum of its words' 128-bit hashes."""
        vocabulary, token_ids = self.words.coded()
        hash_halves = (
            np.frombuffer(
                b"".join(map(xxh3_128_digest, to_utf8_bytes(vocabulary))), np.uint64
            )
            .reshape(-1, 2)
            .T
        )
        weights = mix64(np.arange(1, 2 * self.width + 1)).reshape(2, -1) | 1
        num_windows = max(len(token_ids) - self.width + 1, 0)
        digests = np.zeros((2, num_windows), np.uint64)
        for digest_half, hash_half, position_weights in zip(
            digests, hash_halves, weights
        ):
            token_hashes = hash_half[token_ids]
            for position, weight in enumerate(position_weights):
                digest_half += token_hashes[position : position + num_windows] * weight
        return digests.take(self.starts, axis=1)

    def without(self, window_indices: np.ndarray) -> TokenizedTexts:
        """Return the texts with all words covered by the given windows removed."""
        coverage_deltas = np.zeros(len(self.words.values) + 1, np.int32)
        coverage_deltas[self.starts[window_indices]] += 1
        coverage_deltas[self.starts[window_indices] + self.width] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        return TokenizedTexts(
            self.words.values.filter(keep_mask),
            lengths_to_offsets(keep_mask)[self.words.bounds],
        )


class _DigestGroups:
    """Entries grouped by digest: distinct digests, the minimum document id of each, and each entry's group index."""

    def __init__(self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray) -> None:
        self.digests, self.of_entry = distinct_rows([high, low])
        self.first_ids = np.full(len(self.digests[0]), np.iinfo(np.int64).max)
        np.minimum.at(self.first_ids, self.of_entry, doc_ids)


def _find_cross_block_duplicates(claims: pa.Table) -> pa.Table:
    """Reply to each block with a mask of its windows that occur in another block under a smaller document id."""
    (high, low, doc_ids), split_indices = concat_messages(claims)
    groups = _DigestGroups(high, low, doc_ids)
    return build_replies(
        claims,
        map(pack, np.split(groups.first_ids[groups.of_entry] < doc_ids, split_indices)),
    )


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 13,
    depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row, with `doc_id`, `text` (the remaining words, joined by single spaces), `n_words`
    and `n_removed`; other columns are ignored. Duplicates are detected on the original input, and null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. The sketch's `depth` and width (`counters_per_byte` of text) only affect performance.
    """
    blocks = assign_blocks(
        docs_df.select(F.col("doc_id").cast("long"), "text"), block_bytes
    )
    width = int(blocks.total_bytes * counters_per_byte) | 1
    sketch = CountMinSketch(
        depth, width, create_exchange(docs_df, -(-blocks.count // _BLOCKS_PER_SHARD))
    )
    digest_exchange = create_exchange(docs_df, blocks.count)

    def build_partial_sketch(docs: pa.Table) -> pa.Table:
        windows = _Windows(docs, window)
        return sketch.partial(windows.block, windows.digests)

    def merge_sketches(partials: pa.Table) -> pa.Table:
        return sketch.merge(partials)

    def find_candidates(
        windows: _Windows, merged_counts: pa.Table
    ) -> tuple[np.ndarray, _DigestGroups, Routing]:
        candidate_indices = np.flatnonzero(
            sketch.estimates(windows.digests, merged_counts) >= _REPEATED
        )
        groups = _DigestGroups(
            *windows.digests.take(candidate_indices, axis=1),
            windows.doc_ids[candidate_indices]
        )
        return (
            candidate_indices,
            groups,
            digest_exchange.routing(groups.digests[0] % digest_exchange.shards),
        )

    def emit_candidates(docs: pa.Table, merged_counts: pa.Table) -> pa.Table:
        windows = _Windows(docs, window)
        _, groups, routing = find_candidates(windows, merged_counts)
        return routing.send(windows.block, *groups.digests, groups.first_ids)

    def remove_duplicates(docs: pa.Table, replies: pa.Table) -> pa.Table:
        windows = _Windows(docs, window)
        candidate_indices, groups, routing = find_candidates(
            windows, replies.filter(~pc.field("is_verdict"))
        )
        (cross_block_flags,) = routing.receive(replies.filter(pc.field("is_verdict")))
        is_duplicate = (cross_block_flags[groups.of_entry] == 1) | (
            groups.first_ids[groups.of_entry] < windows.doc_ids[candidate_indices]
        )
        deduped = windows.without(candidate_indices[is_duplicate])
        word_counts = windows.words.counts
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "text": deduped.joined(),
                "n_words": word_counts,
                "n_removed": word_counts - deduped.counts,
            }
        )

    docs_by_block = blocks.rows.groupBy("block")
    partials_df = docs_by_block.applyInArrow(build_partial_sketch, MESSAGE_SCHEMA)
    counts_df = (
        sketch.post.delivered(partials_df)
        .groupBy("shard")
        .applyInArrow(merge_sketches, MESSAGE_SCHEMA)
    )
    counts_df = sketch.post.returned(partials_df, counts_df)
    candidates_df = docs_by_block.cogroup(counts_df.groupBy("block")).applyInArrow(
        emit_candidates, MESSAGE_SCHEMA
    )
    duplicate_flags_df = digest_exchange.returned(
        candidates_df,
        digest_exchange.delivered(candidates_df)
        .groupBy("shard")
        .applyInArrow(_find_cross_block_duplicates, MESSAGE_SCHEMA),
    )
    replies_df = counts_df.withColumn("is_verdict", F.lit(False)).union(
        duplicate_flags_df.withColumn("is_verdict", F.lit(True))
    )
    output_schema = "doc_id long, text string, n_words long, n_removed long"
    return docs_by_block.cogroup(replies_df.groupBy("block")).applyInArrow(
        remove_duplicates, output_schema
    )
