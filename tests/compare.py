"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = ("tx_history", "feed_records", "accounts", "payment_orders")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_canonically(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    # Floating-point columns may have rounding differences, so use them only as tie-breakers.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same schema and multiset of rows, within floating-point tolerance."""
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n{actual.take(mismatches[:2]).to_pylist()}\n"
            f"instead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_close_counts(
    actual: DataFrame,
    expected: DataFrame | pa.Table,
    keys: Sequence[str],
    approx_cols: Sequence[str],
    share: float,
) -> None:
    """Assert that approximate counts are within tolerance and all other columns match.

    Each of `approx_cols` must be within `max(3, share * expected)` of the expected value in at least 99% of rows.
    """
    sort_keys = [(key, "ascending") for key in keys]
    actual = _sort_canonically(actual).sort_by(sort_keys)
    expected = _sort_canonically(expected).sort_by(sort_keys)
    assert_same_rows(
        actual.drop_columns(approx_cols), expected.drop_columns(approx_cols)
    )
    for name in approx_cols:
        actual_counts = actual[name].to_numpy()
        expected_counts = expected[name].to_numpy()
        assert (
            np.mean(
                np.abs(actual_counts - expected_counts)
                <= np.maximum(3, share * expected_counts)
            )
            >= 0.99
        ), name


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
