"""Deterministic arithmetic that is independent of partitioning and row order.

Prices often fall on half cents, and a one-cent difference can change a listing's pricing label.
Means are therefore represented as an integer sum and a count, and divided only once, at rounding
time. All rounding is half away from zero.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, expr, lit, rint, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


class Mean(NamedTuple):
    """An exact mean of integers, held as a sum and a count. ``total`` is null for empty input."""

    total: Column
    size: Column


def wide(value: Column) -> Column:
    """Widen an integer to ``decimal(38,0)`` for products that would overflow 64 bits."""
    return value.cast("decimal(38,0)")


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents * expr("0.01BD")).cast(MONEY_TYPE)


def to_scaled_integer(value: Column, scale: int) -> Column:
    """Convert a double already rounded to ``scale`` decimal places to a fixed-point integer."""
    return rint(value * 10**scale).try_cast("bigint")


def divide_rounded(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding to the nearest integer; null unless the denominator is positive."""
    doubled_quotient = call_function(
        "div", wide(numerator) * 2, when(denominator > 0, denominator)
    )
    return doubled_quotient - call_function("div", doubled_quotient, lit(2))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_measure(value: Column, scale: int) -> Column:
    """Round a double, first removing floating-point summation error so ties round consistently."""
    return F.round(F.round(value, 10), scale)


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return coalesce(money_sum(amount), lit(0).cast(MONEY_TOTAL_TYPE))


def money_mean(amount: Column) -> Column:
    """Aggregate decimal amounts into a mean, rounded exactly to the cent."""
    return from_cents(divide_rounded(F.sum(amount) * 100, count(amount)))


def rating_mean(rating: Column) -> Column:
    """Aggregate two-decimal ratings into a mean, rounded exactly to two decimal places."""
    return divide_rounded(F.sum(to_scaled_integer(rating, 2)), count(rating)) / 100
