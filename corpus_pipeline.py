"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, mask PII and tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the `labels` and
`benchmark` tables, and processes the full output of the previous stage. All stages except the last return the same
columns as `docs`, including any extra columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.cli import add_session_options, session_from_options
from txlens.llm import tables
from txlens.llm.decontamination import drop_contaminated
from txlens.llm.pii import mask_pii
from txlens.llm.quality import calibrate, filter_by_quality
from txlens.llm.simhash import drop_near_duplicates
from txlens.llm.tokens.bpe import decode_tokens, encode_texts
from txlens.plans.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check (e.g. null or empty text) or their language's calibrated cutoffs."""
    return filter_by_quality(docs, calibrate(docs, tables.labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 4) and keep one row per cluster, with the lowest ID."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 80% of a benchmark item's 5-word shingles. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. Null text stays null, with length 0."""
    return mask_pii(docs).withColumn(
        "n_chars", F.zeroifnull(F.length("text")).cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens` and `decoded` (the round-tripped text). Null text yields no tokens."""
    tokenizer_file = tables.tokenizer_path(tables.WORD_TOKENIZER)
    return decode_tokens(encode_texts(docs, tokenizer_file), tokenizer_file)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage and reading it back."""
    docs = tables.documents(spark, sf_dir)
    staged = None
    for _, transform in STAGES:
        result_df = transform(spark, docs, sf_dir)
        staged = staged.succeeded_by(result_df) if staged else stage(result_df)
        docs = staged.frame
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into clean, tokenized training data."
    )
    add_session_options(parser)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the result"
    )
    options = parser.parse_args(argv)
    run(session_from_options(options, "corpus pipeline"), options.data).write.parquet(
        options.save
    )


if __name__ == "__main__":
    main()
