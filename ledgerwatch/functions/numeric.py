"""Rounding, exact monetary aggregates, ratios and flags."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int) -> Column:
    """Scale, round half to even and unscale, as NumPy does. Adding zero turns -0.0 into 0.0."""
    factor = 10.0**digits
    return F.rint(value * factor) / factor + 0.0


def is_whole_cents(amount: Column) -> Column:
    """Check whether an amount has at most two decimal places. Ledger amounts do; message amounts may not."""
    return F.rint(amount * 100) / 100 == amount


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents. The result is integer-valued if the amount has at most two decimal places.

    Doubles add integers exactly, so sums of cents do not depend on row order.
    """
    return F.when(is_whole_cents(amount), F.rint(amount * 100)).otherwise(amount * 100)


def sum_amount(amount: Column) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(_aggregate_in_cents(F.sum, amount), F.lit(0.0))


def mean_amount(amount: Column) -> Column:
    """Average the non-null amounts. The mean of identical amounts has no rounding error."""
    return _aggregate_in_cents(F.avg, amount)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def _aggregate_in_cents(agg_fn: Callable[[Column], Column], amount: Column) -> Column:
    """Aggregate in cents, falling back to the raw amounts if an extreme message amount causes overflow."""
    exact = agg_fn(to_cents(amount)) / 100
    return F.when(is_finite(exact), exact).otherwise(agg_fn(amount))
