"""Data quality checks and cleaning for missing or invalid values in student records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from cohortwatch.defaults import FEATURE_DEFAULTS
from cohortwatch.functions.numeric import clamp
from cohortwatch.schema import FEATURES, LABEL, STUDENTS, require_columns

# Inclusive (min, max) bounds of the numeric columns; None means no upper bound.
VALID_RANGES = {
    "age": (17, 45),
    "hs_gpa": (1.8, 4.0),
    "first_term_gpa": (0.0, 4.0),
    "unmet_need_usd": (0, 20000),
    "weekly_lms_logins": (0, None),
    "distance_from_home_mi": (0, None),
}

# Allowed values of the discrete columns.
VALID_CODES = {
    "first_gen": (0, 1),
    "credits_attempted": (12, 13, 15, 16, 18),
    LABEL: (0, 1),
}


def count_violations(students_df: DataFrame) -> DataFrame:
    """Return one row per student column with its null count, invalid count and ``passed`` flag.

    Invalid values are counted, not rejected. A missing column raises ``MissingColumnsError``.
    """
    require_columns(students_df, STUDENTS.names)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
            count_if(_is_invalid(name)).alias("n_invalid"),
        )
        for name in STUDENTS.names
    ]
    return (
        students_df.agg(array(*column_stats).alias("findings"))
        .select(inline("findings"))
        .withColumn("passed", col("n_null") + col("n_invalid") == 0)
    )


def _is_invalid(name: str) -> Column:
    value = col(name)
    if name in VALID_RANGES:
        return value != clamp(value, *VALID_RANGES[name])
    if name in VALID_CODES:
        return ~value.isin(*VALID_CODES[name])
    return lit(False)


def clip_to_valid_ranges(students_df: DataFrame) -> DataFrame:
    """Clip numeric values to their valid ranges; ``n_changed`` counts the changes per row.

    A negative distance is treated as a sign error, so it becomes its absolute value rather than 0.
    """
    cleaned_cols = {
        name: clamp(col(name), *bounds) for name, bounds in VALID_RANGES.items()
    }
    cleaned_cols["distance_from_home_mi"] = F.abs(
        col("distance_from_home_mi").cast("long")
    )
    change_flags = [
        (~value.eqNullSafe(col(name))).cast("int")
        for name, value in cleaned_cols.items()
    ]
    return students_df.withColumn("n_changed", sum(change_flags)).withColumns(
        cleaned_cols
    )


def fill_missing_features(df: DataFrame) -> DataFrame:
    """Fill null or absent features with their defaults; ``n_defaulted`` counts them per row."""
    input_cols = {
        name: col(name) if name in df.columns else lit(None) for name in FEATURES
    }
    n_defaulted = sum(value.isNull().cast("int") for value in input_cols.values())
    filled_cols = {
        name: coalesce(value, lit(FEATURE_DEFAULTS[name]))
        for name, value in input_cols.items()
    }
    return df.withColumn("n_defaulted", n_defaulted).withColumns(filled_cols)
