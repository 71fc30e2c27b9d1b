"""Encode texts as word ids. The vocabulary is a distributed table and is never collected or broadcast."""

from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txlens.llm.arrays import lengths_to_offsets, distinct_rows
from txlens.llm.messages import (
    MESSAGE_SCHEMA,
    MessageExchange,
    concat_messages,
    pack,
    create_exchange,
    build_replies,
    unpack,
)
from txlens.llm.tasks import MAX_BATCH_BYTES, assign_blocks, stage_and_clean_shuffles
from txlens.llm.words import to_utf8_bytes, to_text_array, split_words
from txlens.plans.sizing import get_shuffle_partitions

# End-of-text token, also used as padding before the start of a text. Words are never empty, so it cannot collide.
END = b""
UNKNOWN_ID = 0

_SPARK_HASH_SEED = 42
_BLOCKS_PER_SHARD = 4
_WORDS_PER_SHARD = 500_000
_BLOCK_SCHEMA = (
    "block int, train_tokens long, doc_ids array<long>, texts binary, codes binary"
)


class EncodedCorpus(NamedTuple):
    """Documents encoded as `vocabulary` ids. `blocks` has one packed row per block, which `Block` decodes.

    The vocabulary holds each training token as `word`, with its `count` and an `id`. Frequent tokens get small ids.
    """

    blocks: DataFrame
    vocabulary: DataFrame


def _tokenize_blocks(df: DataFrame, exchange: MessageExchange) -> DataFrame:
    """Tokenize each block into one row with dictionary-encoded `codes` and lookup `requests` for its distinct words."""

    def tokenize(docs: pa.Table) -> pa.Table:
        words = split_words(pc.ascii_lower(to_text_array(docs["text"])))
        held_out = docs["held_out"].to_numpy()
        distinct_words, codes = words.coded()
        codes = np.insert(codes, words.bounds[1:], len(distinct_words))
        lengths = words.counts + 1
        terms = [*to_utf8_bytes(distinct_words), END]
        counts = np.bincount(codes[np.repeat(~held_out, lengths)], minlength=len(terms))
        hashes = np.fromiter(
            map(xxh64_intdigest, terms, repeat(_SPARK_HASH_SEED)), np.uint64, len(terms)
        )
        shard_ids = hashes.view(np.int64) % exchange.shards
        requests = exchange.routing(shard_ids).send(
            docs["block"][0].as_py(), np.array(terms, object), counts
        )
        return pa.table(
            {
                "block": docs["block"][:1],
                "train_tokens": [counts.sum()],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(docs)], docs["doc_id"].combine_chunks()
                ),
                "texts": [pack(lengths, held_out)],
                "codes": [pack(codes)],
                "shards": [pack(shard_ids)],
                "requests": pa.ListArray.from_arrays(
                    [0, len(requests)], requests.to_struct_array().combine_chunks()
                ),
            }
        )

    schema = f"{_BLOCK_SCHEMA}, shards binary, requests array<struct<{MESSAGE_SCHEMA}>>"
    return df.groupBy("block").applyInArrow(tokenize, schema)


def _build_vocabulary(requests: DataFrame, exchange: MessageExchange) -> DataFrame:
    """Build the vocabulary. Ids interleave the per-shard ranks to approximate frequency order without a global sort."""

    def count_words(messages: pa.Table) -> pa.Table:
        (terms, counts), _ = concat_messages(messages)
        words = pa.array(terms, pa.binary()).dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), counts).astype(np.int64)
        word_counts = pa.table(
            {"word": words.dictionary.cast(pa.string()), "count": totals}
        ).filter(totals > 0)
        ids = (
            np.arange(len(word_counts)) * exchange.shards
            + messages["shard"][0].as_py()
            + UNKNOWN_ID
            + 1
        )
        return word_counts.sort_by([("count", "descending")]).append_column("id", [ids])

    return (
        exchange.delivered(requests)
        .groupBy("shard")
        .applyInArrow(count_words, "word string, count long, id long")
    )


def _lookup_words(
    requests: DataFrame, vocabulary: DataFrame, exchange: MessageExchange
) -> DataFrame:
    """Look up the requested words in the vocabulary and return replies with their ids and counts."""

    def lookup_in_shard(messages: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(messages):
            return messages
        (terms, _), split_indices = concat_messages(messages)
        indices = pc.index_in(
            pa.array(terms, pa.binary()), entries["word"].cast(pa.binary())
        ).fill_null(-1)
        ids = np.append(entries["id"], UNKNOWN_ID)
        counts = np.append(entries["count"], 0)
        return build_replies(
            messages,
            (
                pack(ids[chunk], counts[chunk])
                for chunk in np.split(indices.to_numpy(), split_indices)
            ),
        )

    entries = vocabulary.withColumn(
        "shard", F.pmod(F.xxhash64("word"), F.lit(exchange.shards)).cast("int")
    )
    cogrouped = (
        exchange.delivered(requests).groupBy("shard").cogroup(entries.groupBy("shard"))
    )
    return exchange.returned(
        requests, cogrouped.applyInArrow(lookup_in_shard, MESSAGE_SCHEMA)
    )


def encode_corpus(
    docs: DataFrame,
    vocabulary: DataFrame | None = None,
    held_out: Column | None = None,
    block_bytes: int = MAX_BATCH_BYTES,
) -> EncodedCorpus:
    """Encode each row's `doc_id` and `text` using a model's `vocabulary`, or one built from `docs` if none is given.

    Tokens are the ASCII-lowercased words plus one END per row. A null text is treated as empty, and other columns
    are ignored. Rows where `held_out` is true are scored but excluded from training. Each block looks up each of
    its distinct words only once, so frequent words do not become hot keys.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    blocks = assign_blocks(
        docs.select(
            F.col("doc_id").cast("long"), "text", is_held_out.alias("held_out")
        ),
        block_bytes,
    )
    vocab_size = 0 if vocabulary is None else vocabulary.count()
    exchange = create_exchange(
        docs,
        max(
            blocks.count // _BLOCKS_PER_SHARD,
            vocab_size // _WORDS_PER_SHARD,
            get_shuffle_partitions(docs),
        ),
    )

    def encode_block(row: pa.Table, replies: pa.Table) -> pa.Table:
        (codes,), (shard_ids,) = (
            unpack(row[name][0].as_py()) for name in ("codes", "shards")
        )
        lexicon, inverse = distinct_rows(
            exchange.routing(shard_ids).receive(replies, width=2)
        )
        recoded = row.drop_columns(["codes", "shards"]).append_column(
            "codes", [[pack(inverse[codes])]]
        )
        return recoded.append_column("lexicon", [[pack(*lexicon)]])

    tokens = stage_and_clean_shuffles(_tokenize_blocks(blocks.rows, exchange))
    requests = tokens.frame.select(F.inline("requests"))
    vocabulary = (
        stage_and_clean_shuffles(_build_vocabulary(requests, exchange)).frame
        if vocabulary is None
        else vocabulary
    )
    replies = _lookup_words(requests, vocabulary, exchange).groupBy("block")
    cogrouped = tokens.frame.drop("requests").groupBy("block").cogroup(replies)
    encoded = stage_and_clean_shuffles(
        cogrouped.applyInArrow(encode_block, f"{_BLOCK_SCHEMA}, lexicon binary")
    )
    tokens.release()
    return EncodedCorpus(encoded.frame, vocabulary)


class Block:
    """An unpacked row of an encoded corpus. Token i has id `ids[codes[i]]` and training count `counts[codes[i]]`."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, index: int = 0) -> None:
        self.number = rows["block"][index].as_py()
        self.lengths, self.held_out = unpack(rows["texts"][index].as_py())
        (self.codes,) = unpack(rows["codes"][index].as_py())
        self.ids, self.counts = unpack(rows["lexicon"][index].as_py())
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the codes of the n-gram ending at each token, as one column per position from left to right."""
        columns = [self.codes]
        while len(columns) < order:
            previous_codes = np.roll(columns[0], 1)
            previous_codes[self.starts] = self.codes[-1]
            columns.insert(0, previous_codes)
        return columns

    def words(self, codes: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Map columns of block-local codes to word ids."""
        return [self.ids.take(column) for column in codes]
