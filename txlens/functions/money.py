"""Arithmetic on monetary amounts, which arrive as doubles and may be NaN or infinite."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlens.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is positive and finite.

    A plain `> 0` check would accept NaN, which Spark orders above all numbers.
    """
    return (as_column(value) > 0) & is_finite(value)


def to_hundredths(amount: ColumnOrName) -> Column:
    """Scale the amount by 100, returning an integer-valued double if it has at most two decimal places.

    Integer-valued doubles sum without rounding error, so totals do not depend on row order or micro-batch
    boundaries. Other amounts keep their fractional part, and NaN and infinite values are unchanged.
    """
    amount = as_column(amount)
    scaled = amount * 100
    rounded = F.rint(scaled)
    return F.when(rounded / 100 == amount, rounded).otherwise(scaled)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the amounts, avoiding accumulated floating-point error for those with at most two decimal places."""
    return F.sum(to_hundredths(amount)) / 100


def rounded_cents(amount: ColumnOrName) -> Column:
    """Convert the amount to whole cents as a double, rounding half away from zero."""
    amount = as_column(amount)
    cents = F.rint(amount * 100)
    # Decimal rounding is slow, so use it only for the few amounts with more than two decimal places.
    return F.when(cents / 100 == amount, cents).otherwise(
        F.rint(F.round(amount, 2) * 100)
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert the amount to bigint cents, rounding half away from zero. Non-finite amounts become null.

    Evaluation fails if the result overflows 64 bits.
    """
    return F.when(is_finite(amount), rounded_cents(amount).cast("bigint"))


def try_to_cents(amount: ColumnOrName) -> Column:
    """Convert the amount like `to_cents`, but return null on overflow."""
    return F.when(F.abs(amount) < 2**63 / 100, rounded_cents(amount).cast("bigint"))


def to_decimal_cents(amount: ColumnOrName) -> Column:
    """Convert the amount like `to_cents`, but to a decimal wide enough to sum without overflow.

    Use `try_cast` to convert the sum to bigint. A finite amount of magnitude 1e20 or more maps to a sentinel of 1e27
    cents. Any sum that includes the sentinel overflows bigint, but it can still be subtracted exactly from a running
    total.
    """
    overflow_sentinel = F.when(is_finite(amount), F.lit(Decimal(10**27)))
    return F.coalesce(
        try_to_cents(amount),
        rounded_cents(amount).try_cast("decimal(22, 0)"),
        overflow_sentinel,
    )


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count` rounded half away from zero to two places, matching decimal arithmetic."""
    # If the mean ends in half a cent, the total is a multiple of half a cent. The inner round restores that exact
    # total by removing floating-point error.
    return F.round(F.round(to_hundredths(total), 6) / as_column(count)) / 100
