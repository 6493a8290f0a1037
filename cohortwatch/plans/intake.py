"""Jobs that ingest, validate, upsert and export student records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cohortwatch.operators.quality import (
    VALID_RANGES,
    clip_to_valid_ranges,
    count_violations,
)
from cohortwatch.runtime import make_temp_path
from cohortwatch.sources.cohort_table import open_cohort_table, merge_backlog
from cohortwatch.sources.csv_files import read_cohort, write_cohort
from cohortwatch.sources.record_history import RecordHistory
from cohortwatch.sources.rosters import validate_lines, load_rosters
from cohortwatch.sources.tables import read_table


def csv_cohort_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded cohort files into one typed table with a row per student.

    Writes the table and quarantines rejected lines. Returns the student records with their source
    file and line number.
    """
    lines = read_table(spark, data_dir, "roster_lines")
    return load_rosters(lines, output_dir or make_temp_path(spark, "rosters")).students


def roster_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by file and reason, with the first line number in each group."""
    return (
        validate_lines(read_table(spark, data_dir, "roster_lines"))
        .groupBy("file_id", "reason")
        .agg(count("reason").alias("n_lines"), F.min("line_no").alias("first_line_no"))
        .filter(col("n_lines") > 0)
    )


def cohort_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cohort as CSV with a header and return the data read back from the export."""
    students = read_table(spark, data_dir, "students")
    return read_cohort(
        spark, write_cohort(students, output_dir or make_temp_path(spark, "export"))
    )


def cohort_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and out-of-domain values in each cohort column."""
    return count_violations(read_table(spark, data_dir, "students"))


def bounded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct out-of-range values and count the changes per student."""
    clipped = clip_to_valid_ranges(read_table(spark, data_dir, "students"))
    return clipped.select("student_id", *VALID_RANGES, "n_changed")


def cohort_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections, late-arriving outcomes and new students into the cohort table.

    The first run initializes the table from ``students``. The job is idempotent and safe to rerun
    after an interruption or when new updates arrive. Returns the persisted table.
    """
    table = open_cohort_table(spark, output_dir or make_temp_path(spark, "cohort"))
    table.start_from(read_table(spark, data_dir, "students"))
    merge_backlog(table, read_table(spark, data_dir, "student_updates"))
    return table.read()


def student_record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of student records for point-in-time reporting.

    The first run initializes the history from ``students``. The job is idempotent and safe to rerun
    after an interruption or when new updates arrive. Returns the persisted history.
    """
    history = RecordHistory(spark, output_dir or make_temp_path(spark, "history"))
    history.start_from(read_table(spark, data_dir, "students"))
    merge_backlog(history, read_table(spark, data_dir, "student_updates"))
    return history.read()
