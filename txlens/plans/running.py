"""Running sums and maxima per key that avoid sorting all rows of a hot key in one task.

A plain window function sends all rows of a key to one task. Here the ordered rows are split into chunks. Each
chunk is aggregated independently, then combined with carry-over values from a small table of chunk totals.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.columns import ColumnOrName, as_column
from txlens.plans.scratch import stage
from txlens.plans.sizing import get_min_chunk_rows, get_shuffle_partitions

CHUNK_COLUMN = "_chunk"
IS_SPLIT_COLUMN = "_is_split"

# Chunks vary in size and are hash-partitioned, so several per partition are needed to balance the load.
_CHUNKS_PER_PARTITION = 8
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing

Measures = Mapping[str, ColumnOrName]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    sums: Measures | None = None,
    maxima: Measures | None = None,
    totals: Measures | None = None,
    inclusive: bool = True,
    chunk: Column | None = None,
) -> DataFrame:
    """Add aggregate columns over rows with the same non-null `keys`, sorted ascending by `order`.

    `sums` and `maxima` are cumulative and include the current row only if `inclusive`. `totals` are sums
    over the whole key. Each maps an output column name to its input; sums take integers and start at 0.

    `chunk` is an optional expression that must be non-decreasing in `order` and have a bounded number of rows
    per value. If omitted, chunks are derived from the data, which eagerly runs two lightweight passes.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    if chunk is None:
        chunked = assign_balanced_chunks(df, keys, order)
    else:
        chunked = df.withColumns({CHUNK_COLUMN: chunk, IS_SPLIT_COLUMN: F.lit(True)})
    # The leading hash speeds up the sort, as in `window_by_keys`. Storing it as a column lets the join reuse it.
    chunked = chunked.withColumn("_chunk_hash", F.xxhash64(*keys, CHUNK_COLUMN))
    chunk_key = ["_chunk_hash", *keys, CHUNK_COLUMN]
    aggregates = {name: F.sum(value) for name, value in {**sums, **totals}.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}

    chunk_window = Window.partitionBy(*chunk_key).orderBy(*order)
    running_window = chunk_window.rowsBetween(_FIRST, 0 if inclusive else -1)
    full_window = chunk_window.rowsBetween(_FIRST, _LAST)
    partial_aggregates = chunked.withColumns(
        {
            name: value.over(full_window if name in totals else running_window)
            for name, value in aggregates.items()
        }
    )

    key_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    preceding_chunks = key_window.rowsBetween(_FIRST, -1)
    all_chunks = key_window.rowsBetween(_FIRST, _LAST)
    carry_over = (
        chunked.filter(IS_SPLIT_COLUMN)
        .groupBy(*chunk_key)
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .select(
            *chunk_key,
            *(
                F.sum(name).over(preceding_chunks).alias(f"_carried_{name}")
                for name in sums
            ),
            *(
                F.max(name).over(preceding_chunks).alias(f"_carried_{name}")
                for name in maxima
            ),
            *(
                (F.sum(name).over(all_chunks) - F.zeroifnull(name)).alias(
                    f"_carried_{name}"
                )
                for name in totals
            ),
        )
    )
    return partial_aggregates.join(carry_over, chunk_key, "left").selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            f"coalesce(`{name}`, 0) + coalesce(`_carried_{name}`, 0) AS `{name}`"
            for name in [*sums, *totals]
        ),
        *(f"greatest(`{name}`, `_carried_{name}`) AS `{name}`" for name in maxima),
    )


def assign_balanced_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    min_rows: int | None = None,
) -> DataFrame:
    """Add `CHUNK_COLUMN` to number similar-sized ranges of `order`, and `IS_SPLIT_COLUMN` to flag multi-chunk keys.

    Range boundaries are sampled from the rows, so they follow the data distribution and split hot keys and hot
    timestamps. Their number is bounded by the shuffle partition count, and chunks average at least `min_rows`
    rows. A row's chunk depends on its values, so it is deterministic across passes and retries. The exception is
    a group of tied rows sampled as several boundaries: it is distributed by row position and therefore staged.
    """
    row_count = df.count()
    boundary_count = (
        min(
            _CHUNKS_PER_PARTITION * get_shuffle_partitions(df),
            row_count // (min_rows or get_min_chunk_rows(df)),
        )
        - 1
    )
    if boundary_count < 1:
        return df.selectExpr("*", f"0 AS {CHUNK_COLUMN}", f"false AS {IS_SPLIT_COLUMN}")

    # The order between keys does not matter, and their hash is the cheapest to compare.
    key_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(
        key_hash.alias("key"),
        *(
            as_column(column).alias(f"rank{index}")
            for index, column in enumerate(order)
        ),
    )
    sampled = df.select(sort_key.alias("cut")).sample(
        boundary_count / row_count, seed=0
    )
    boundaries = sampled.agg(
        F.sort_array(F.collect_list("cut")).alias("cuts")
    ).toArrow()
    boundary_keys = boundaries["cuts"][0].values.field("key").to_pylist()
    boundaries_df = df.sparkSession.createDataFrame(boundaries)
    boundary_array = boundaries_df.scalar()

    chunked = df.withColumn("_key", key_hash).selectExpr(
        "*",
        f"0 AS {CHUNK_COLUMN}",
        f"_key IN ({', '.join(map(str, sorted(set(boundary_keys)) or [0]))}) AS {IS_SPLIT_COLUMN}",
    )
    chunked = chunked.withColumn("_position", F.when(F.col(IS_SPLIT_COLUMN), sort_key))
    salted_ties = None
    if _has_duplicates(boundaries["cuts"][0].values):
        boundary_groups = boundaries_df.select(
            F.posexplode("cuts").alias(CHUNK_COLUMN, "_position")
        ).groupBy("_position")
        duplicate_boundaries = boundary_groups.agg(
            F.min(CHUNK_COLUMN).alias(CHUNK_COLUMN), F.count("*").alias("_cuts")
        ).filter("_cuts > 1")
        # The duplicates are a subset of the sampled boundaries, so they are small enough to broadcast.
        tied_rows = chunked.drop(CHUNK_COLUMN).join(
            F.broadcast(duplicate_boundaries), "_position"
        )
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_cuts").cast("int")
        salted_ties = stage(
            tied_rows.withColumn(CHUNK_COLUMN, F.col(CHUNK_COLUMN) + salt).drop("_cuts")
        ).frame
        chunked = chunked.join(
            F.broadcast(duplicate_boundaries), "_position", "left_anti"
        )

    # Binary search for the number of boundaries before each row of a split key, with one projection per step.
    current_chunk = F.col(CHUNK_COLUMN)
    row_sort_key = F.col("_position")
    for power in reversed(range(len(boundary_keys).bit_length())):
        candidate_chunk = current_chunk + 2**power
        is_past_boundary = row_sort_key > F.try_element_at(
            boundary_array, candidate_chunk
        )
        chunked = chunked.withColumn(
            CHUNK_COLUMN,
            F.when(is_past_boundary, candidate_chunk).otherwise(current_chunk),
        )
    return (chunked if salted_ties is None else chunked.unionByName(salted_ties)).drop(
        "_key", "_position"
    )


def _has_duplicates(boundaries: pa.StructArray) -> bool:
    table = pa.Table.from_struct_array(boundaries)
    return table.group_by(table.column_names).aggregate([]).num_rows < table.num_rows
