"""Per-sender features: payment amount statistics and known payees.

Log amounts are fixed-point integers, so their sums are exact and no feature depends on aggregation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.model import PAIR_KEY
from txlens.plans.lookup import salted_lookup
from txlens.plans.running import with_running_aggregates

# Fixed-point scale factor: `size` holds the log amount in thousandths.
SIZE_UNIT = 1000

_MAX_AMOUNT = 1e15
_MOMENTS = {
    "paid_count": "if(size IS NULL, 0, 1)",
    "size_sum": "size",
    "size_squares": "size * size",
}


def size() -> Column:
    """Return ln(1 + amount) scaled by `SIZE_UNIT`. Amounts are clamped to [0, `_MAX_AMOUNT`], with NaN as 0."""
    clamped_amount = f"least(greatest(nanvl(amount, 0D), 0D), {_MAX_AMOUNT}D)"
    return F.expr(f"CAST({SIZE_UNIT} * log1p({clamped_amount}) AS bigint) AS size")


def moments() -> list[Column]:
    """Return the `paid_count`, `size_sum` and `size_squares` aggregates of the `size` column."""
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in _MOMENTS.items()]


def compute_sender_stats(transfers: DataFrame) -> DataFrame:
    """Compute `moments` for each sender over all their transfers."""
    return transfers.select("send_id", size()).groupBy("send_id").agg(*moments())


def with_prior_sender_stats(transfers: DataFrame) -> DataFrame:
    """Add the sender's `moments` and `known_payee` to timestamped transfers, using only strictly earlier ones."""
    timeline = transfers.unionByName(
        transfers.select("send_id", "event_time", size()), allowMissingColumns=True
    )
    # Original rows have a null `size` and sort first, so their running sums exclude transfers with the same timestamp.
    sums = {name: F.expr(expr) for name, expr in _MOMENTS.items()}
    prior_stats = with_running_aggregates(
        timeline, ["send_id"], ["event_time", "size"], sums=sums
    ).filter("size IS NULL")
    first_payments = transfers.groupBy(*PAIR_KEY).agg(
        F.min("event_time").alias("_first_paid")
    )
    return salted_lookup(
        prior_stats, first_payments, PAIR_KEY, source=transfers
    ).selectExpr(
        "* EXCEPT (size, _first_paid)", "_first_paid < event_time AS known_payee"
    )
