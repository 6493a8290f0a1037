"""Edge-case tests for column expressions: rounding ties, boundaries, nulls and extreme values."""

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit
from cohortwatch.functions.display import format_count, format_percent
from cohortwatch.functions.numeric import (
    clamp,
    exact_ratio,
    logistic,
    round_half_away,
    round_half_even,
    round_scaled,
)
from tests.builders import frame, collect_tuples


@pytest.fixture
def x(spark):
    """Return the input column used by :func:`evaluate`."""
    return col("x")


def evaluate(spark, expression, inputs, data_type="DOUBLE"):
    """Evaluate the expression and return a mapping from each input to its result."""
    return dict(
        collect_tuples(
            frame(spark, zip(inputs), f"x {data_type}").select("x", expression)
        )
    )


@pytest.mark.parametrize(
    ("rounding", "rule"),
    [(round_half_away, ROUND_HALF_UP), (round_half_even, ROUND_HALF_EVEN)],
)
def test_exact_ties_follow_rounding_mode(spark, x, rounding, rule):
    numerators = range(-2000, 2001)
    expected = {
        n: float((Decimal(n) / 2000).quantize(Decimal("0.001"), rule))
        for n in numerators
    }
    assert (
        evaluate(spark, rounding(exact_ratio(x, lit(2000)), 3), numerators, "INT")
        == expected
    )


def test_ratio_just_below_tie_rounds_down_for_large_counts(spark, x):
    expected = {1_448_999_999_999: 0.724, 1_449_000_000_000: 0.725}
    rounded = round_half_away(exact_ratio(x, lit(2 * 10**12)), 3)
    assert evaluate(spark, rounded, expected, "BIGINT") == expected


def test_exact_ratio_returns_null_for_zero_denominator(spark, x):
    assert evaluate(spark, exact_ratio(lit(1), x), [0], "INT") == {0: None}


def test_round_scaled_rounds_half_to_even(spark, x):
    expected = {0.125: 0.12, 0.375: 0.38, 1.005: 1.0, 2.675: 2.68, None: None}
    assert evaluate(spark, round_scaled(x, 2), expected) == expected


def test_clamp_applies_bounds_and_preserves_nulls(spark, x):
    expected = {-1.0: 0.0, 2.0: 2.0, 9.0: 4.0, None: None}
    assert evaluate(spark, clamp(x, 0, 4), expected) == expected
    assert evaluate(spark, clamp(x, 0), expected) == expected | {9.0: 9.0}


def test_logistic_saturates(spark, x):
    expected = {-1e308: 0.0, 0.0: 0.5, 1e308: 1.0}
    assert evaluate(spark, logistic(x), expected) == expected


def test_formats_percentages_and_counts(spark, x):
    percents = {0.07: "7.0%", 0.0625: "6.2%", 1.0: "100.0%", 0.0: "0.0%", None: None}
    assert evaluate(spark, format_percent(x), percents) == percents
    counts = {0: "0", 1234567: "1,234,567"}
    assert evaluate(spark, format_count(x), counts, "BIGINT") == counts
