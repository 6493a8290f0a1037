"""Warehouse readers shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortwatch.defaults import HOLDOUT_YEAR
from cohortwatch.models.base import RiskModel
from cohortwatch.models.store import load_model
from cohortwatch.operators.cohorts import filter_labelled_students
from cohortwatch.operators.score_log import get_student_scores
from cohortwatch.sources.tables import read_table, table_path


def read_holdout_scores(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read logged scores for labelled holdout students, with ``dropout`` and ``extra_cols``."""
    students = read_table(spark, data_dir, "students")
    holdout = filter_labelled_students(
        students.filter(col("entry_cohort") == HOLDOUT_YEAR)
    )
    return get_student_scores(
        read_table(spark, data_dir, "model_scores"), holdout, "dropout", *extra_cols
    )


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scoring requests, dropping ``requested_at`` and deduplicating redeliveries."""
    return (
        read_table(spark, data_dir, "scoring_requests").drop("requested_at").distinct()
    )


def load_saved_model(spark: SparkSession, data_dir: str) -> RiskModel:
    """Load the production model from the warehouse's ``model_terms`` table."""
    return load_model(spark, table_path(data_dir, "model_terms"))
