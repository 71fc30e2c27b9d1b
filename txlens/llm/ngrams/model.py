"""Distributed training and scoring for an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

N-grams are never pruned, so the model grows with the corpus. Each order is partitioned by context into shards of
bounded size, and each shard is a trie file on shared storage. During scoring, each block of documents sends its
distinct n-grams to their shards and interpolates the responses. Bigrams back off to add-half smoothed unigrams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.arrays import (
    GOLDEN_RATIO,
    count_distinct_rows,
    distinct_rows,
    run_starts,
    lexsort_rows,
)
from txlens.llm.messages import (
    MESSAGE_SCHEMA,
    MessageExchange,
    Routing,
    concat_messages,
    pack,
    create_exchange,
    build_replies,
)
from txlens.llm.ngrams.corpus import Block, EncodedCorpus
from txlens.llm.ngrams.trie import PROBABILITY_OF_CODE, Trie
from txlens.llm.tasks import limit_arrow_batch_size, stage_and_clean_shuffles
from txlens.plans.scratch import new_scratch_path
from txlens.sources.folders import Folder

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A model stored in the folder `uri`, with `shards` tries for each order from 2 to `order`."""

    uri: str
    order: int
    shards: int
    train_tokens: int
    vocabulary_size: int

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Read the vocabulary that must be used to encode texts for this model."""
        return spark.read.parquet(f"{self.uri}/vocabulary")

    def trie_uri(self, order: int, shard: int) -> str:
        """Return the URI of the trie file for the given order and shard."""
        return f"{self.uri}/tries/{order}-grams-{shard}.arrow"


def _assign_shards(
    exchange: MessageExchange, words: Sequence[np.ndarray]
) -> np.ndarray:
    """Assign each row to a shard by hashing the given word id columns.

    Callers use the shard id as the first grouping key, so a single sort also orders the rows for routing.
    """
    hashes = np.zeros(len(words[0]), np.uint64)
    for column in words:
        hashes += column.view(np.uint64)
        hashes *= GOLDEN_RATIO
    return ((hashes >> 32) * exchange.shards >> 32).view(np.int64)


def load_model(spark: SparkSession, path: str) -> NgramModel:
    """Load the model that `train_model` saved at `path`."""
    return NgramModel(
        Folder(spark, path).uri, **spark.read.json(f"{path}/shape").first().asDict()
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen one to four times."""
    n = np.maximum(counts_of_counts, 1)
    k = np.arange(1, 4)
    estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.clip(estimates, 0.1 * k, 0.99 * k)


def _raw_counts(
    exchange: MessageExchange, corpus: EncodedCorpus, order: int
) -> DataFrame:
    """Count the highest-order training n-grams in each block, sharding the counts by the full n-gram."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            Block(batch, index) for batch in batches for index in range(len(batch))
        ):
            is_train = np.repeat(block.held_out == 0, block.lengths)
            codes = [column[is_train] for column in block.ngrams(order)]
            (shards, *codes), counts = count_distinct_rows(
                [_assign_shards(exchange, block.words(codes)), *codes]
            )
            yield from exchange.routing(shards).send(
                block.number, *block.words(codes), counts
            ).to_batches()

    return corpus.blocks.mapInArrow(count_ngrams, MESSAGE_SCHEMA)


def _continuation_counts(
    exchange: MessageExchange, totals: DataFrame, order: int
) -> DataFrame:
    """Compute continuation counts for the next lower order: the number of distinct words preceding each n-gram."""

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = concat_messages(batch)[0][1:order]
            (shards, *words), counts = count_distinct_rows(
                [_assign_shards(exchange, words), *words]
            )
            yield from exchange.routing(shards).send(
                batch["block"][0].as_py(), *words, counts
            ).to_batches()

    return totals.select("block", "payload").mapInArrow(
        count_continuations, MESSAGE_SCHEMA
    )


def _totals(exchange: MessageExchange, partial_counts: DataFrame) -> DataFrame:
    """Sum the partial counts per n-gram and reshard them by context.

    The `spectrum` column holds the numbers of n-grams seen one to four times. Aggregating by the full n-gram
    first avoids skew by spreading a frequent context across all tasks. The context's shard then receives one
    entry per distinct following word, regardless of frequency.
    """

    def sum_counts(messages: pa.Table) -> pa.Table:
        *words, counts = concat_messages(messages)[0]
        (shards, *words), counts = count_distinct_rows(
            [_assign_shards(exchange, words[:-1]), *words], counts
        )
        outgoing = exchange.routing(shards).send(
            messages["shard"][0].as_py(), *words, counts
        )
        counts_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        return outgoing.append_column(
            "spectrum", pa.array([counts_of_counts] + [None] * (len(outgoing) - 1))
        )

    by_shard = exchange.delivered(partial_counts).groupBy("shard")
    return by_shard.applyInArrow(sum_counts, f"{MESSAGE_SCHEMA}, spectrum array<long>")


def _write_tries(model: NgramModel, order: int, totals: DataFrame) -> None:
    discounts = estimate_discounts(
        totals.agg(
            *(F.zeroifnull(F.sum(F.col("spectrum")[i])) for i in range(4))
        ).first()
    )

    def write_shard(messages: pa.Table) -> pa.Table:
        *words, counts = lexsort_rows(concat_messages(messages)[0])
        contexts = np.cumsum(run_starts(*words[:-1])) - 1
        discount = discounts[np.minimum(counts, 3) - 1]
        mass = np.bincount(contexts, counts)
        trie = Trie.build(
            words,
            (counts - discount) / mass[contexts],
            np.bincount(contexts, discount) / mass,
        )
        trie.save(model.trie_uri(order, messages["shard"][0].as_py()))
        return messages.select(["shard"])[:1]

    # Write a file even for empty shards, so that a missing file is always an error.
    empty_payload = F.lit(pack(*np.zeros((order + 1, 0), np.int64))).alias("payload")
    all_shards = totals.sparkSession.range(model.shards).select(
        F.col("id").cast("int").alias("shard"), empty_payload
    )
    delivered = (
        create_exchange(totals, model.shards)
        .delivered(totals)
        .select("shard", "payload")
    )
    stage_and_clean_shuffles(
        delivered.union(all_shards)
        .groupBy("shard")
        .applyInArrow(write_shard, "shard int")
    ).release()


def train_model(
    corpus: EncodedCorpus,
    path: str | None = None,
    order: int = 3,
    shard_tokens: int = 1_000_000,
) -> NgramModel:
    """Train a model on all documents that are not held out, and save it to the new folder `path`.

    The path defaults to scratch storage. Tasks access the folder through PyArrow, so it must be on a shared
    mount, HDFS, S3, GCS or Azure storage. There is one shard per `shard_tokens` training tokens; sharding does
    not affect scores. An empty corpus produces a model with an empty vocabulary.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = corpus.blocks.sparkSession
    limit_arrow_batch_size(spark)
    folder = Folder(spark, path or new_scratch_path(spark, "ngrams"))
    corpus.vocabulary.write.option("compression", "zstd").parquet(
        f"{folder.path}/vocabulary"
    )
    (folder / "tries").create()
    vocab_size, n_tokens = corpus.vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    n_shards = (
        corpus.blocks.agg(F.zeroifnull(F.sum("train_tokens"))).first()[0]
        // shard_tokens
        + 1
    )
    metadata = {
        "order": order,
        "shards": n_shards,
        "train_tokens": n_tokens,
        "vocabulary_size": vocab_size,
    }
    model = NgramModel(folder.uri, **metadata)

    exchange = create_exchange(corpus.blocks, n_shards)
    totals = stage_and_clean_shuffles(
        _totals(exchange, _raw_counts(exchange, corpus, order))
    )
    for n in range(order, 1, -1):
        _write_tries(model, n, totals.frame)
        prev_totals = totals
        if n > 2:
            totals = stage_and_clean_shuffles(
                _totals(exchange, _continuation_counts(exchange, prev_totals.frame, n))
            )
        prev_totals.release()
    # The metadata is written last as a completion marker: without it, the model is incomplete.
    metadata_df = spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in metadata.items())
    )
    metadata_df.write.json(f"{folder.path}/shape")
    return model


def _build_lookup_requests(
    exchange: MessageExchange, block: Block, order: int
) -> tuple[list[np.ndarray], np.ndarray, Routing]:
    """Return the codes of a block's distinct n-grams, each token's index into them, and their shard routing."""
    codes = block.ngrams(order)
    (shards, *codes), inverse = distinct_rows(
        [_assign_shards(exchange, block.words(codes[:-1])), *codes]
    )
    return codes, inverse, exchange.routing(shards)


def _lookup_ngrams(model: NgramModel, corpus: EncodedCorpus, order: int) -> DataFrame:
    """Look up every block's n-grams of the given order and return the responses from the shards."""
    exchange = create_exchange(corpus.blocks, model.shards)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            Block(batch, index) for batch in batches for index in range(len(batch))
        ):
            codes, _, routing = _build_lookup_requests(exchange, block, order)
            yield from routing.send(block.number, *block.words(codes)).to_batches()

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, trie = None, None
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                if shard != current_shard:
                    current_shard, trie = shard, Trie.open(model.trie_uri(order, shard))
                requests = batch.filter(pc.equal(batch["shard"], shard))
                words, split_points = concat_messages(requests)
                responses = (
                    np.split(codes, split_points) for codes in trie.look_up(words)
                )
                yield from build_replies(requests, map(pack, *responses)).to_batches()

    requests = corpus.blocks.mapInArrow(send_requests, MESSAGE_SCHEMA)
    # Any task can open any trie, so Spark is free to split a skewed shard's requests across partitions.
    by_shard = (
        exchange.delivered(requests)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
    )
    return exchange.returned(
        requests, by_shard.mapInArrow(handle_requests, MESSAGE_SCHEMA)
    ).withColumn("order", F.lit(order))


def score_documents(model: NgramModel, corpus: EncodedCorpus) -> DataFrame:
    """Compute each document's log10 probability. The corpus must be encoded with the model's vocabulary.

    Returns one row per input row, including duplicates and null ids, with `doc_id`, `held_out`, `n_tokens`,
    `n_known` (in-vocabulary tokens), the model's `train_tokens`, `base_score` (unigrams only) and `score`.
    A null or empty text is scored as just its end token.
    """
    exchange = create_exchange(corpus.blocks, model.shards)

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(rows)
        counts = block.counts[block.codes]
        probabilities = unigram_probs = (counts + 0.5) / (
            model.train_tokens + 0.5 * (model.vocabulary_size + 1)
        )
        for order in range(2, model.order + 1):
            _, inverse, routing = _build_lookup_requests(exchange, block, order)
            codes = routing.receive(
                responses.filter(pc.field("order") == order), width=2
            ).astype(np.uint8)
            discounted_probs, backoff = (
                PROBABILITY_OF_CODE.take(column.take(inverse)) for column in codes
            )
            probabilities = discounted_probs + backoff * probabilities
        return pa.table(
            {
                "doc_id": rows["doc_ids"][0].values,
                "held_out": block.held_out == 1,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(block.lengths), model.train_tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(
                    np.log10(np.minimum(probabilities, 1)), block.starts
                ),
            }
        )

    limit_arrow_batch_size(corpus.blocks.sparkSession)
    orders = range(model.order, 1, -1)
    responses = reduce(
        DataFrame.union,
        (
            stage_and_clean_shuffles(_lookup_ngrams(model, corpus, order)).frame
            for order in orders
        ),
    )
    return (
        corpus.blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
