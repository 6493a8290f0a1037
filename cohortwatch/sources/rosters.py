"""Ingest uploaded cohort files, which arrive as rows of ``file_id``, ``line_no``, ``line_text``.

Each file's header defines its column order. Invalid lines never fail the load; they are
quarantined with a rejection reason.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    get,
    lit,
    size,
    transform,
    when,
)

from cohortwatch.functions.csv_text import split_record, strict_cast, strip_line
from cohortwatch.functions.numeric import integer_divide
from cohortwatch.operators.lookup import join_lookup
from cohortwatch.operators.ordering import latest_per_key
from cohortwatch.runtime import run_concurrently, materialize
from cohortwatch.schema import LABEL, STUDENTS
from cohortwatch.sources.folders import write_table

# Lines per salt bucket in the header join, used when there are too many headers to broadcast.
LINES_PER_RUN = 100_000

_LINEAGE_COLUMNS = ("file_id", "line_no")


@dataclass(frozen=True)
class RosterLoadResult:
    """The output tables of a roster load."""

    students: DataFrame
    quarantine: DataFrame


def load_rosters(lines: DataFrame, folder: str) -> RosterLoadResult:
    """Validate ``lines`` and overwrite the ``students`` and ``quarantine`` tables in ``folder``.

    Students are deduplicated by keeping the last accepted line of the latest upload.
    """
    spark = lines.sparkSession
    validated = materialize(validate_lines(lines))
    is_rejected = col("reason").isNotNull()
    accepted = validated.filter(~is_rejected).select(*STUDENTS.names, *_LINEAGE_COLUMNS)
    students = latest_per_key(accepted, "student_id", _LINEAGE_COLUMNS)
    quarantine = validated.filter(is_rejected).select(
        *_LINEAGE_COLUMNS, "reason", "line_text"
    )

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, folder, name))

    writes = [
        lambda: write_and_reload(students, "students"),
        lambda: write_and_reload(quarantine, "quarantine"),
    ]
    return RosterLoadResult(*run_concurrently(spark, writes))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns, with a ``reason`` and raw text for rejected lines.

    Blank and undecodable lines are skipped because they contain nothing to load or correct.
    """
    records = (
        lines.withColumn("text", strip_line(col("line_text")))
        .filter(col("text") != "")
        .withColumn("fields", split_record(col("text")))
    )
    is_header = col("line_no") == 1
    with_header = join_lookup(
        records.filter(~is_header),
        _parse_headers(records.filter(is_header)),
        on=["file_id"],
        how="left",
        salt=integer_divide(col("line_no"), LINES_PER_RUN),
    )
    raw_columns = {
        _text(name): get("fields", get("positions", index))
        for index, name in enumerate(STUDENTS.names)
    }
    typed_columns = {
        f.name: strict_cast(col(_text(f.name)), f.dataType) for f in STUDENTS
    }
    return (
        with_header.withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reason", _rejection_reason())
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .select(*_LINEAGE_COLUMNS, *STUDENTS.names, "reason", "line_text")
    )


def _text(name: str) -> str:
    return f"{name}_text"


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Return each file's field count, student column positions and header validity."""
    fields = col("fields")
    expected = lit(STUDENTS.names)
    n_matched = size(F.filter(fields, lambda field: array_contains(expected, field)))
    is_valid = (n_matched == len(STUDENTS)) & (
        size(array_except(expected, fields)) == 0
    )
    positions = transform(
        expected, lambda name: (array_position(fields, name) - 1).cast("int")
    )
    return headers.select(
        "file_id",
        size(fields).alias("width"),
        positions.alias("positions"),
        is_valid.eqNullSafe(True).alias("header_ok"),
    )


def _rejection_reason() -> Column:
    """Return the first rejection reason, checking structure before values, or null if valid."""
    reason = (
        when(col("header_ok").isNull() | (col("line_no") < 1), "header_absent")
        .when(~col("header_ok"), "header_mismatch")
        .when(col("fields").isNull(), "broken_quoting")
        .when(size("fields") != col("width"), "wrong_field_count")
        .when(col(_text("student_id")) == "", "missing_student_id")
    )
    for name in STUDENTS.names:
        is_malformed = (col(_text(name)) != "") & col(name).isNull()
        reason = reason.when(is_malformed, f"malformed_{name}")
    return reason.when(~col(LABEL).isin(0, 1), "invalid_label")
