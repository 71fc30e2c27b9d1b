"""General-purpose column expressions."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Compute exact integer floor division, unlike Spark's `div`, which truncates toward zero."""
    return F.call_function(
        "div", as_column(value) - F.pmod(value, divisor), F.lit(divisor)
    )


def window_by_keys(*keys: str) -> WindowSpec:
    """Return a window spec that is equivalent to `Window.partitionBy(*keys)` but sorts faster.

    Spark sorts on an eight-byte prefix of the first column and compares full rows only on ties. Most account IDs
    share a prefix, so a hash of the keys is used as the leading column.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)
