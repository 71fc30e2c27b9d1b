"""Deduplication of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest `version_column` per key, with the key's input row count in `versions`.

    Unlike a ranking window, an aggregate partially deduplicates each key before the shuffle.
    """
    latest_exprs = (
        f"max_by(`{name}`, `{version_column}`) AS `{name}`"
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(
        *map(F.expr, latest_exprs), F.count("*").alias("versions")
    )
