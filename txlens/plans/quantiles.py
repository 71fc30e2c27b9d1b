"""Exact percentiles of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.plans.running import with_running_aggregates


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_column: str, fraction: float
) -> DataFrame:
    """Compute the linearly interpolated `percentile` of `value_column`, its `maximum` and the `row_count` per key.

    Null and NaN values count towards `row_count` but are otherwise ignored. Spark's `percentile` would hold all
    values of a key in one task's memory. This instead ranks the distinct values with a chunked running count and
    interpolates between the two around the target position.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a percentile lies between 0 and 1, not at {fraction}")
    value_counts = df.groupBy(
        *keys, F.nanvl(value_column, F.lit(None)).alias("_value")
    ).count()
    valid_count = F.expr("if(_value IS NULL, 0, count)")
    ranked = with_running_aggregates(
        value_counts,
        keys,
        ["_value"],
        sums={"_up_to": valid_count},
        totals={"_usable": valid_count, "_rows": "count"},
    )
    bounds = (
        ranked.withColumn("_position", (F.col("_usable") - 1) * float(fraction))
        .groupBy(*keys)
        .agg(
            F.expr("min(_value) FILTER (WHERE _up_to > floor(_position)) AS _lower"),
            F.expr("min(_value) FILTER (WHERE _up_to > ceil(_position)) AS _upper"),
            F.expr("max(_position - floor(_position)) AS _share"),
            F.expr("max(_value) AS maximum"),
            F.expr("max(_rows) AS row_count"),
        )
    )
    percentile_expr = "if(_lower = _upper, _lower, (1 - _share) * _lower + _share * _upper) AS percentile"
    return bounds.selectExpr(*keys, percentile_expr, "maximum", "row_count")
