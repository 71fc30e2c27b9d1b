"""Helpers for processing text with NumPy in Spark tasks, in bounded-size batches."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.frames import with_fields
from txlens.plans.scratch import Staged, stage

# Intermediate arrays use tens of bytes per byte of text, so this limits worker memory to a few hundred MB.
MAX_BATCH_BYTES = 4 << 20
_ROW_BYTES = 32
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `MAX_BATCH_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, MAX_BATCH_BYTES)


def annotate(
    df: DataFrame,
    column: Column | str,
    schema: str,
    compute: Callable[[pa.Array], dict[str, object]],
) -> DataFrame:
    """Apply `compute` to each batch of `column` and add the resulting columns, described by `schema`.

    Only `column` is transferred from the JVM to Python. New columns replace existing ones with the same name.
    """
    limit_arrow_batch_size(df.sparkSession)

    def compute_struct(values: pa.Array) -> pa.Array:
        return pa.record_batch(compute(values)).to_struct_array()

    # Mark the UDF nondeterministic, or predicate pushdown on a new column would evaluate it a second time.
    compute_udf = F.arrow_udf(compute_struct, schema).asNondeterministic()
    return with_fields(df, compute_udf(column))


def broadcast_object(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object whose size is independent of the corpus, and return a getter for tasks to call.

    Each worker unpickles the object once and reuses it, including any cached state, across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
            del cache["pickled"]
        return cache["value"]

    return get_value


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def stage_and_clean_shuffles(df: DataFrame) -> Staged:
    """Stage an intermediate result and delete its shuffle files to reduce peak disk usage in long jobs."""
    with dropping_shuffles(df.sparkSession):
        return stage(df)


class Blocks(NamedTuple):
    """Documents with a `block` id in [0, `count`), and their total size in bytes."""

    rows: DataFrame
    count: int
    total_bytes: int


def assign_blocks(docs: DataFrame, block_bytes: int) -> Blocks:
    """Partition documents into blocks of approximately `block_bytes`.

    Hashing on id and text spreads duplicate texts and large sources across blocks, and is deterministic on task
    retry. If duplicates of a single row would overflow a block, rows are assigned by position instead. That
    assignment is nondeterministic, so it must be staged.
    """
    row_hash = F.xxhash64("doc_id", "text")
    row_size = F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
    sizes = docs.groupBy(row_hash).agg(
        F.sum(row_size).alias("bytes"), F.max(row_size).alias("bytes_of_one")
    )
    total, max_dup_bytes = sizes.selectExpr(
        "coalesce(sum(bytes), 1)", "coalesce(max(bytes - bytes_of_one), 0)"
    ).first()
    n_blocks = -(-total // block_bytes)

    def with_block_id(hash_col: Column) -> DataFrame:
        return docs.withColumn("block", F.pmod(hash_col, F.lit(n_blocks)).cast("int"))

    if max_dup_bytes > block_bytes:
        return Blocks(
            stage(with_block_id(F.xxhash64(F.monotonically_increasing_id()))).frame,
            n_blocks,
            total,
        )
    return Blocks(with_block_id(row_hash), n_blocks, total)
