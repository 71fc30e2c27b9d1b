"""Dashboard views of the metric tables: one wide row per user, and the latest window rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.money import rounded_mean
from txlens.model import USER_DIRECTION_KEY, STANDARD_WINDOWS, WindowSpec

# Drill-down row limits per window label, with and without a user filter.
DETAIL_ROW_LIMIT = 20
DETAIL_ROW_LIMIT_WITHOUT_USERS = 15

# Counterparty label used in column names for each direction.
_COUNTERPARTY_LABELS = {"sent": "receivers", "received": "senders"}


def _summary_columns(specs: Sequence[WindowSpec]) -> dict[str, tuple[str, str]]:
    """Map each summary column, in output order, to its pivot key (`<period>_<direction>`) and measure."""
    columns = {}
    for direction, counterparty_label in _COUNTERPARTY_LABELS.items():
        pivot_key = f"lifetime_{direction}"
        columns[f"{pivot_key}_count"] = (pivot_key, "count")
        columns[f"{pivot_key}_avg"] = (pivot_key, "avg")
        columns[f"lifetime_distinct_{counterparty_label}"] = (pivot_key, "distinct")
    for pivot_key in (
        f"{spec.label}_{direction}"
        for spec in specs
        for direction in _COUNTERPARTY_LABELS
    ):
        columns |= {
            f"{pivot_key}_{measure}": (pivot_key, measure)
            for measure in ("avg", "count", "distinct")
        }
    return columns


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose `user_id` appears in `users`."""
    return df.join(users.select("user_id"), "user_id", "left_semi").select(*df.columns)


def build_user_summary(
    lifetime_metrics: DataFrame,
    period_metrics: DataFrame,
    users: DataFrame | None = None,
    specs: Sequence[WindowSpec] = STANDARD_WINDOWS,
) -> DataFrame:
    """Pivot to one row per user with count, average (to the cent) and distinct counterparties by period and direction.

    `period_metrics` has at most one row per `window_label`, user and direction: the latest sliding windows or the
    trailing metrics. If `users` is given, exactly those users are returned. Metrics are null where there are no legs.
    """
    metrics = lifetime_metrics.withColumn(
        "window_label", F.lit("lifetime")
    ).unionByName(period_metrics, allowMissingColumns=True)
    metrics = metrics.select(
        "user_id",
        F.concat_ws("_", "window_label", "direction").alias("cell"),
        F.col("tx_count").alias("count"),
        rounded_mean("total_amount", "tx_count").alias("avg"),
        F.col("distinct_counterparties").alias("distinct"),
    )
    if users is not None:
        metrics = filter_by_users(metrics, users).unionByName(
            users.select("user_id"), allowMissingColumns=True
        )
    return metrics.groupBy("user_id").agg(
        *(
            F.max(F.when(metrics.cell == pivot_key, metrics[measure])).alias(name)
            for name, (pivot_key, measure) in _summary_columns(specs).items()
        )
    )


def window_detail(window_metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Return the latest rows per window label for `users`, or across all users with a lower limit if it is empty."""
    if users.isEmpty():
        return get_latest_rows_per_label(window_metrics, DETAIL_ROW_LIMIT_WITHOUT_USERS)
    return get_latest_rows_per_label(
        filter_by_users(window_metrics, users), DETAIL_ROW_LIMIT
    )


def get_latest_rows_per_label(window_metrics: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows by `window_end` for each `window_label`."""
    # Spark also applies the `row_number` limit before the shuffle, so no task receives a whole table.
    label_window = Window.partitionBy("window_label").orderBy(
        F.desc("window_end"), *USER_DIRECTION_KEY
    )
    ranked = window_metrics.withColumn("_row_no", F.row_number().over(label_window))
    return ranked.filter(F.col("_row_no") <= limit).drop("_row_no")
