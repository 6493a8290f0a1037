"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp. Casting to date would use the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
