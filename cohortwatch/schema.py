"""Input table schemas and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# 1 = retained to the second year, 0 = dropped out, null = not known yet.
LABEL = "retained_to_year2"

# Model inputs, in feature vector order.
NUMERIC_FEATURES = (
    "age",
    "hs_gpa",
    "credits_attempted",
    "weekly_lms_logins",
    "unmet_need_usd",
    "distance_from_home_mi",
    "first_term_gpa",
)
CATEGORICAL_FEATURES = ("major", "first_gen")

FEATURE_FIELDS = (
    StructField("major", StringType()),
    StructField("age", IntegerType()),
    StructField("first_gen", IntegerType()),
    StructField("hs_gpa", DoubleType()),
    StructField("credits_attempted", IntegerType()),
    StructField("weekly_lms_logins", IntegerType()),
    StructField("unmet_need_usd", IntegerType()),
    StructField("distance_from_home_mi", IntegerType()),
    StructField("first_term_gpa", DoubleType()),
)
FEATURES = tuple(field.name for field in FEATURE_FIELDS)

_RECORD_FIELDS = (
    StructField("entry_cohort", IntegerType()),
    *FEATURE_FIELDS,
    StructField(LABEL, IntegerType()),
)

STUDENTS = StructType([StructField("student_id", LongType()), *_RECORD_FIELDS])

STUDENT_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("student_id", LongType()),
        StructField("updated_at", TimestampType()),
        *_RECORD_FIELDS,
    ]
)

# Sort key for a student's updates; the highest value is the latest.
UPDATE_ORDER = ("updated_at", "update_id")

SCORING_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("student_id", LongType()),
        StructField("requested_at", TimestampType()),
        *FEATURE_FIELDS,
    ]
)

MODEL_SCORES = StructType(
    [
        StructField("student_id", LongType()),
        StructField("model_name", StringType()),
        StructField("risk", DoubleType()),
        StructField("scored_at", TimestampType()),
    ]
)

ROSTER_LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"required columns are missing: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Iterable[str] = ()
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types.

    Missing ``optional`` columns are filled with nulls; any other missing column raises an error.
    """
    if df.schema == schema:
        return df
    missing_optional = set(optional) - set(df.columns)
    padded = df.withColumns({name: lit(None) for name in missing_optional})
    require_columns(padded, schema.names)
    return padded.select([col(field.name).cast(field.dataType) for field in schema])
