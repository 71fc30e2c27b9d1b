"""DataFrame helpers shared by the corpus operators. All of them execute entirely in the JVM."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.plans.lookup import lookup
from txlens.plans.scratch import stage


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns, replacing any columns of the same name."""
    temp_col = f"_record_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside an array function, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def doc_key() -> Column:
    """Build a join key that distinguishes documents even when `doc_id` is null or shared by different texts."""
    # Keep it nullable, like all columns read from Parquet. A nullability cast would add a shuffle to the join.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("doc_key")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add `doc_key` and nest the input columns in a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Flatten the `row` struct and append the other columns, which replace any fields of the same name."""
    added_cols = [name for name in df.columns if name != "row"]
    row_fields = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_fields), *added_cols
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the keys that have more than `limit` rows, with their `row_count`."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return stage(counts.filter(F.col("row_count") > limit)).frame


def with_salt(df: DataFrame, keys: Sequence[str], limit: int, by: Column) -> DataFrame:
    """Add the salt column `piece`, which splits each skewed key into buckets of about `limit` rows by the hash `by`."""
    with_counts = lookup(df, find_skewed_keys(df, keys, limit), keys)
    salt = F.coalesce(F.pmod(by, F.ceil(F.col("row_count") / limit)), F.lit(0))
    return with_counts.withColumn("piece", salt).drop("row_count")
