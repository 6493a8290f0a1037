"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage rounded half to even to one decimal, e.g. ``7.0%``."""
    percent = bround(fraction * 100, 1).cast("decimal(38,1)")
    return concat(percent.cast("string"), lit("%"))


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``20,000``."""
    return format_number(count, 0)
