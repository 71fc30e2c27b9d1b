"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.plans.sizing import (
    fits_broadcast,
    is_tiny,
    get_shuffle_partitions,
    is_skew_join_enabled,
)

SALT_COLUMN = "_salt"

_MAX_FILTER_LITERALS = 20_000
# Parquet checks individual values against its page index only for IN lists up to this threshold, and uses a
# min/max range for longer ones. It recurses once per value, so the lists cannot be made arbitrarily long.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_IN_LIST_SIZE = 128


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a `dimension` that has one row per key. `how` must not keep unmatched dimension rows.

    The dimension is broadcast if it fits the threshold. Otherwise adaptive query execution (AQE) splits skewed
    partitions at no extra cost. AQE detects skew by compressed size and so misses large groups of identical rows;
    for facts that may contain those, such as raw transfers, use `salted_lookup`.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    if not is_skew_join_enabled(facts):
        return salted_lookup(facts, dimension, on, how)
    # Spark splits a skewed join only if no other operator relies on its shuffles. An extra join key ensures this.
    left, right = (
        side.withColumn(SALT_COLUMN, F.xxhash64(*on))
        for side in (facts, prefilter_for_join(dimension, facts, on))
    )
    return left.join(right, [SALT_COLUMN, *on], how).drop(SALT_COLUMN)


def lookup_often(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup`, for jobs with many joins. Only tiny tables are broadcast, to limit driver memory use."""
    if is_tiny(dimension):
        return lookup(facts, dimension, on, how)
    if is_skew_join_enabled(facts):
        left, right = (
            side.withColumn(SALT_COLUMN, F.xxhash64(*on)) for side in (facts, dimension)
        )
    else:
        hot_keys = find_hot_keys(facts, on)
        left = add_salt(facts, hot_keys, on, by=F.spark_partition_id())
        right = replicate_per_salt(dimension, hot_keys, on)
    return left.join(right.hint("merge"), [SALT_COLUMN, *on], how).drop(SALT_COLUMN)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup`, but detect and salt hot keys when the dimension is too large to broadcast.

    Only the dimension rows of hot keys are replicated. If `facts` is expensive to compute, pass the `source`
    of its keys to count them there instead.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    source = facts if source is None else source
    hot_keys = find_hot_keys(source, on)
    # Salting by input partition ID spreads even exact duplicates and is stable across task retries.
    salted = add_salt(facts, hot_keys, on, by=F.spark_partition_id())
    return salted.join(
        replicate_per_salt(prefilter_for_join(dimension, source, on), hot_keys, on),
        [*on, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)


def prefilter_for_join(
    table: DataFrame, key_source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large `table` to the join keys of `key_source`, if those keys are small enough to broadcast.

    An outer join cannot broadcast its preserved side, so without this a micro-batch would shuffle the
    whole table.
    """
    keys = key_source.select(*on).distinct()
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    return table.join(F.broadcast(keys), list(on), "left_semi")


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches at least every non-null value of the string `column` in `df`.

    Literal IN lists let the scan of a table sorted by that column skip pages with no matching values.
    Above `_MAX_FILTER_LITERALS` values the filter would cost more than it saves, so the predicate is always true.
    """
    values = (
        df.select(F.hex(column))
        .dropna()
        .distinct()
        .limit(_MAX_FILTER_LITERALS + 1)
        .toArrow()
        .column(0)
    )
    if len(values) > _MAX_FILTER_LITERALS:
        return F.lit(True)
    if df.sparkSession.conf.get(_IN_FILTER_THRESHOLD_KEY, None) is None:
        df.sparkSession.conf.set(_IN_FILTER_THRESHOLD_KEY, _IN_LIST_SIZE)
    literals = [f"string(X'{value}')" for value in sorted(values.to_pylist())]
    in_lists = (
        ", ".join(literals[start : start + _IN_LIST_SIZE])
        for start in range(0, len(literals), _IN_LIST_SIZE)
    )
    return F.expr(
        " OR ".join(f"{column} IN ({in_list})" for in_list in in_lists) or "false"
    )


def find_hot_keys(
    facts: DataFrame, on: Sequence[str], num_partitions: int = 0, min_rows: int = 0
) -> DataFrame:
    """Find keys with at least `min_rows` rows that would fill over half a partition, with salt counts in `_salts`.

    The partition count is the larger of `num_partitions` and the session's shuffle partitions. There are fewer hot
    keys than twice that, so the result is always safe to collect and broadcast.
    """
    total_rows = facts.agg(F.count("*")).scalar()
    num_salts = F.ceil(
        F.col("count")
        / total_rows
        * (2 * max(num_partitions, get_shuffle_partitions(facts)))
    ).cast("int")
    key_counts = facts.groupBy(*on).count().filter(F.col("count") >= min_rows)
    hot_keys = key_counts.select(*on, num_salts.alias("_salts")).filter("_salts > 1")
    return facts.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def add_salt(
    facts: DataFrame, hot_keys: DataFrame, on: Sequence[str], by: Column
) -> DataFrame:
    """Add a salt column, computed as the integer `by` modulo the key's salt count."""
    joined = facts.join(F.broadcast(hot_keys), list(on), "left")
    # This form prevents constant folding of the salt, which would hide that a table is partitioned by it.
    return joined.withColumn(
        SALT_COLUMN, F.pmod(by, F.coalesce("_salts", F.lit(1)))
    ).drop("_salts")


def replicate_per_salt(
    dimension: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Replicate each dimension row once per salt value of its key."""
    joined = dimension.join(F.broadcast(hot_keys), list(on), "left")
    return joined.withColumn(
        SALT_COLUMN, F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    ).drop("_salts")
