"""Read corpus tables (`<name>.parquet` files or directories in one data directory) and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: `doc_id`, `text`, `lang`, `source`, `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id`, `quality` (1 is good, 0 is bad), `toxic`."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: `item_id`, `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url`, `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: `conv_id`, `turn`, `role`, `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
