"""Streaming jobs that incrementally process the warehouse feeds.

Each job streams all available input, stops and returns the persisted result. A rerun with the same
``output_dir`` processes only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.plans.inputs import load_saved_model
from cohortwatch.runtime import make_temp_path
from cohortwatch.sources.tables import read_table, stream_table
from cohortwatch.streaming.alerts import RiskAlerts
from cohortwatch.streaming.requests import (
    DailyRiskMonitor,
    LatestRiskTable,
    RequestScorer,
)
from cohortwatch.streaming.retention import LiveRetentionReport
from cohortwatch.streaming.short_lists import LiveShortLists


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests with the saved model as they arrive, and record each exactly once."""
    job_dir = output_dir or make_temp_path(spark, "request-scores")
    job = RequestScorer(spark, job_dir, load_saved_model(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "scoring_requests"))


def stream_latest_student_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each student's latest risk score from the stream of scoring requests."""
    job_dir = output_dir or make_temp_path(spark, "latest-risk")
    job = LatestRiskTable(spark, job_dir, load_saved_model(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "scoring_requests"))


def stream_daily_risk_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily volume, missing inputs and mean risk by first-gen code to detect disparities."""
    job_dir = output_dir or make_temp_path(spark, "risk-monitor")
    job = DailyRiskMonitor(spark, job_dir, load_saved_model(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "scoring_requests"))


def stream_retention_by_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep retention per entry year up to date as corrections and outcomes stream in."""
    job_dir = output_dir or make_temp_path(spark, "live-retention")
    job = LiveRetentionReport(spark, job_dir, read_table(spark, data_dir, "students"))
    return job.catch_up(stream_table(spark, data_dir, "student_updates"))


def stream_at_risk_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top 20 students by risk per model and entry year as scores stream in."""
    job_dir = output_dir or make_temp_path(spark, "live-lists")
    job = LiveShortLists(spark, job_dir, read_table(spark, data_dir, "students"))
    return job.catch_up(stream_table(spark, data_dir, "model_scores"))


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit alerts when updates raise an unlabelled student's risk to the outreach threshold."""
    job_dir = output_dir or make_temp_path(spark, "risk-alerts")
    students = read_table(spark, data_dir, "students")
    job = RiskAlerts(spark, job_dir, students, load_saved_model(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "student_updates"))
