"""Size estimates and session settings for shuffles, broadcasts and skew joins."""

from pyspark.sql import DataFrame

# Rows grow to about 20 times their on-disk size once decoded, exploded by direction and sorted.
_STORED_BYTES_PER_TASK = 8 * 2**20
_MAX_TASKS = 20_000
_TINY_TABLE_MAX_BYTES = 256 * 2**10


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_min_chunk_rows(df: DataFrame) -> int:
    """Return the minimum average rows per chunk, below which further splitting costs more than it saves."""
    return int(df.sparkSession.conf.get("spark.txlens.minChunkRows", "10000"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for the DataFrame, which for a stored table is its size on disk."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the tasks needed for a target number of source bytes each, rounded up to a multiple of the core count.

    Falls back to the shuffle partition count if the size of any source table is unknown.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    if source_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return get_shuffle_partitions(df)
    cores = spark.sparkContext.defaultParallelism
    bytes_per_task = int(
        spark.conf.get("spark.txlens.storedBytesPerTask", str(_STORED_BYTES_PER_TASK))
    )
    return min((source_bytes // (bytes_per_task * cores) + 1) * cores, _MAX_TASKS)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before an explode or sort, keeping task size constant as the source tables grow.

    Adaptive query execution sizes tasks by compressed input alone, so it is relied on only for small tables.
    """
    num_tasks = estimate_task_count(df)
    is_small = num_tasks <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*keys) if is_small else df.repartition(num_tasks, *keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def is_tiny(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is small enough for repeated broadcasts to be cheap."""
    return estimate_size_bytes(df) <= _TINY_TABLE_MAX_BYTES


def is_skew_join_enabled(df: DataFrame) -> bool:
    """Return whether adaptive skew join optimization is enabled in the DataFrame's session."""
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(df.sparkSession.conf.get(key).lower() == "true" for key in config_keys)
