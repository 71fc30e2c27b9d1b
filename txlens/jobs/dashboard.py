"""Load the data for one refresh of the analyst dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.jobs.results import ResultTables
from txlens.model import STANDARD_WINDOWS, WindowSpec
from txlens.operators.activity import build_live_view
from txlens.operators.summary import filter_by_users, build_user_summary, window_detail
from txlens.operators.windows import get_latest_window_rows


@dataclass(frozen=True)
class Dashboard:
    """DataFrames for the four dashboard panels, each with at most a few dozen rows."""

    activity: DataFrame
    users: DataFrame
    summary: DataFrame
    window_detail: DataFrame


def load_dashboard(
    spark: SparkSession,
    output_path: str,
    clock: Column | None = None,
    specs: Sequence[WindowSpec] = STANDARD_WINDOWS,
) -> Dashboard:
    """Load the dashboard for refresh time `clock` (default: now) from the latest committed tables in `output_path`.

    Tables that the monitor has not written yet are treated as empty. The panels read a snapshot taken at call time
    and remain valid for `spark.txlens.retentionSeconds` while the monitor keeps running.
    """
    tables = ResultTables(spark, output_path, specs)
    users_arrow = tables.recent_users.read().toArrow()
    users = spark.createDataFrame(users_arrow)
    lifetime, windows = tables.lifetime.read(), tables.labelled_windows()
    if user_ids := users_arrow["user_id"].to_pylist():
        # Filter on the few user IDs as literals so that predicate pushdown skips most data in the large tables.
        lifetime, windows = (
            table.filter(F.col("user_id").isin(user_ids))
            for table in (lifetime, windows)
        )
    return Dashboard(
        activity=build_live_view(
            tables.recent_activity.read(),
            [F.current_timestamp() if clock is None else clock],
        ),
        users=users.orderBy(F.desc_nulls_last("last_seen"), "user_id"),
        summary=build_user_summary(
            lifetime,
            get_latest_window_rows(filter_by_users(windows, users)),
            users,
            specs,
        ),
        window_detail=window_detail(windows, users),
    )
