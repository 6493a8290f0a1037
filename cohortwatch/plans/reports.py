"""Retention reporting and dashboard jobs."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from cohortwatch.functions.display import format_count, format_percent
from cohortwatch.functions.numeric import exact_ratio
from cohortwatch.functions.segments import student_type
from cohortwatch.operators import retention
from cohortwatch.runtime import make_temp_path, run_concurrently, materialize
from cohortwatch.schema import LABEL
from cohortwatch.sources.csv_files import read_cohort, read_csv, write_cohort, write_csv
from cohortwatch.sources.tables import read_table

# Inclusive weekly login thresholds for low and high engagement.
LOW_LOGINS, HIGH_LOGINS = 3, 9


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student counts and the overall retention rate, with formatted display values."""
    return read_table(spark, data_dir, "students").agg(
        count("*").alias("n_students"),
        count(LABEL).alias("n_labelled"),
        avg(LABEL).alias("retention_rate"),
        format_count(count("*")).alias("students_text"),
        format_percent(exact_ratio(F.sum(LABEL), count(LABEL))).alias("retention_text"),
    )


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and retention of each entry year."""
    return retention.sql_report(
        read_table(spark, data_dir, "students"), retention.BY_COHORT
    )


def retention_by_first_gen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retention of first-generation and other students, highest first."""
    return retention.sql_report(
        read_table(spark, data_dir, "students"), retention.BY_FIRST_GEN
    )


def retention_by_engagement_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the login range and retention of each equal-sized engagement quartile."""
    students = retention.with_engagement_quartile(
        read_table(spark, data_dir, "students")
    )
    return retention.sql_report(students, retention.BY_ENGAGEMENT)


def highest_dropout_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five majors with the highest dropout rate among those with 100 students or more."""
    top_majors = retention.sql_report(
        read_table(spark, data_dir, "students"), retention.HIGHEST_DROPOUT
    )
    rank_window = Window.orderBy(
        desc_nulls_last("dropout_pct"), asc_nulls_last("major")
    )
    return top_majors.select(row_number().over(rank_window).alias("place"), "*")


def ranked_segments(
    spark: SparkSession, data_dir: str, segment: str = "major", best_first: bool = True
) -> DataFrame:
    """Rank the values of the ``segment`` column by retention rate."""
    students = read_table(spark, data_dir, "students")
    return retention.league_table(students, segment, best_first).orderBy("place")


def outcome_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unmet financial need and first-term GPA between retained students and dropouts."""
    return retention.sql_report(
        read_table(spark, data_dir, "students"), retention.BY_OUTCOME
    )


def engagement_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether retention is higher for high-engagement than for low-engagement students."""
    logins = col("weekly_lms_logins")
    is_low = logins <= LOW_LOGINS
    is_high = logins >= HIGH_LOGINS
    return (
        read_table(spark, data_dir, "students")
        .agg(
            count_if(is_low).alias("n_low"),
            count_if(is_high).alias("n_high"),
            avg(when(is_low, col(LABEL))).alias("low_retention"),
            avg(when(is_high, col(LABEL))).alias("high_retention"),
        )
        .withColumn("signal_present", col("high_retention") > col("low_retention"))
    )


def retention_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention, need and GPA by entry year, major and first-gen code, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotals from null key values.
    The input is pre-aggregated at the finest grain, as the cube would otherwise expand every
    student into eight rows.
    """
    keys = ["entry_cohort", "major", "first_gen"]
    measures = [LABEL, "unmet_need_usd", "first_term_gpa"]
    pre_aggregated = (
        read_table(spark, data_dir, "students")
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            *(F.sum(name).alias(f"sum_{name}") for name in measures),
            *(count(name).alias(f"n_{name}") for name in measures),
        )
    )

    def mean(name: str) -> Column:
        return try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}"))

    cube = pre_aggregated.cube(*keys).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("n"),
        (100 * mean(LABEL)).alias("retention_pct"),
        mean("unmet_need_usd").alias("avg_unmet_need_usd"),
        mean("first_term_gpa").alias("avg_first_term_gpa"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every student with first-generation status, GPA band and engagement band."""
    students = read_table(spark, data_dir, "students")
    return students.select(
        "student_id",
        student_type(col("first_gen")).alias("student_type"),
        retention.gpa_band().alias("gpa_band"),
        retention.engagement_band(students).alias("engagement_band"),
    )


def global_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign students to equal-sized engagement quartiles."""
    students = read_table(spark, data_dir, "students").select(
        "student_id", "weekly_lms_logins"
    )
    return retention.with_engagement_quartile(students)


def panel_gpa_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard series for retention by first-term GPA band."""
    return retention.dashboard(read_table(spark, data_dir, "students"), ["gpa_band"])


def panel_first_gen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard series for retention by first-generation status."""
    return retention.dashboard(read_table(spark, data_dir, "students"), ["first_gen"])


def panel_engagement_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard series for retention by quartile band of weekly logins."""
    return retention.dashboard(
        read_table(spark, data_dir, "students"), ["engagement_quartile"]
    )


def panel_entry_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard series for retention by entry year."""
    return retention.dashboard(
        read_table(spark, data_dir, "students"), ["entry_cohort"]
    )


def retention_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish retention by GPA band, first-generation status, engagement band and entry year."""
    students = read_table(spark, data_dir, "students")
    return publish_dashboard(students, output_dir or make_temp_path(spark, "dashboard"))


def retention_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cohort to CSV and publish the standard SQL reports from that export.

    Returns every published metric as a row of ``report``, ``segment``, ``measure`` and ``value``.
    """
    output_dir = output_dir or make_temp_path(spark, "reports")
    cohort_csv = write_cohort(read_table(spark, data_dir, "students"), output_dir)
    published = run_reports(spark, cohort_csv, output_dir)
    return reduce(
        DataFrame.union, (_unpivot_report(*report) for report in published.items())
    )


def run_reports(
    spark: SparkSession,
    cohort_csv: str,
    output_dir: str,
    reports: Mapping[str, str] = retention.STANDARD_REPORTS,
) -> dict[str, DataFrame]:
    """Publish named SQL reports from a cohort CSV, materialized so it is parsed only once."""
    return publish_reports(
        materialize(read_cohort(spark, cohort_csv)), output_dir, reports
    )


def publish_reports(
    students: DataFrame,
    output_dir: str,
    reports: Mapping[str, str] = retention.STANDARD_REPORTS,
) -> dict[str, DataFrame]:
    """Write each SQL report to ``reports/<label>`` and return the persisted results by label."""
    results = retention.sql_reports(students, reports)
    write_tasks = [
        partial(_publish, result, output_dir, label)
        for label, result in results.items()
    ]
    return dict(
        zip(results, run_concurrently(students.sparkSession, write_tasks), strict=True)
    )


def publish_dashboard(students: DataFrame, output_dir: str) -> DataFrame:
    """Write the dashboard series to ``reports/dashboard`` and return them as written."""
    return _publish(retention.dashboard(students), output_dir, "dashboard")


def _publish(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    path = write_csv(report, f"{output_dir}/reports", name)
    return read_csv(report.sparkSession, path, report.schema)


def _unpivot_report(label: str, report: DataFrame) -> DataFrame:
    """Unpivot a report's numeric measures to long format, using its first column as the segment."""
    segment, *other_fields = report.schema
    measures = [
        field.name for field in other_fields if isinstance(field.dataType, NumericType)
    ]
    keys = [
        lit(label).alias("report"),
        col(segment.name).cast("string").alias("segment"),
    ]
    return report.unpivot(keys, measures, "measure", "value").withColumn(
        "value", col("value").cast("double")
    )
