"""Numeric expressions with explicit handling of nulls, division by zero and rounding ties."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    ceil,
    exp,
    floor,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)


def exact_ratio(numerator: Column, denominator: Column, precision: int = 19) -> Column:
    """Divide integers of up to ``precision`` digits as decimals; null if the denominator is 0.

    A double cannot represent 1,449 / 2,000 as exactly halfway between 0.724 and 0.725.
    A decimal can, so rounding the result applies the intended tie-breaking rule.
    """
    decimal_type = f"decimal({precision},0)"
    return try_divide(numerator.cast(decimal_type), denominator.cast(decimal_type))


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, the rounding mode used in retention reports."""
    return F.round(value, decimals).cast("double")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, the rounding mode used for model metrics."""
    return bround(value, decimals).cast("double")


def round_scaled(value: Column, decimals: int) -> Column:
    """Round a double as NumPy does: scale it, round half to even and scale it back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def at_least_one(count: Column) -> Column:
    """Return the greater of ``count`` and 1. As a denominator, this makes 0 / 0 evaluate to 0."""
    return greatest(count, lit(1))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for any 64-bit value."""
    return call_function("div", dividend, lit(divisor))


def clamp(value: Column, low: float, high: float | None = None) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    clamped_low = when(value < low, low)
    return (
        clamped_low if high is None else clamped_low.when(value > high, high)
    ).otherwise(value)


def interpolate(value_at: Callable[[Column], Column], position: Column) -> Column:
    """Linearly interpolate at a fractional position. Exact when both neighbours are equal."""
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability, which stays in [0, 1] even for extreme inputs."""
    return 1 / (1 + exp(-log_odds))
