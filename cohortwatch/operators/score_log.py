"""Operators that prepare the model score log for evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from cohortwatch.operators.lookup import null_safe_join

# Grouping keys for per-model evaluation.
MODEL_KEYS = ("model_name",)


def get_valid_scores(log_df: DataFrame) -> DataFrame:
    """Return one row per model and student, dropping failed (null) scores and duplicates."""
    return (
        log_df.filter(col("risk").isNotNull())
        .select(*MODEL_KEYS, "student_id", "risk")
        .distinct()
    )


def get_student_scores(
    log_df: DataFrame, students_df: DataFrame, *student_cols: str
) -> DataFrame:
    """Join the valid scores to ``students_df``, adding its ``student_cols``.

    Scores are deduplicated before the join so that heavily duplicated rows do not cause skew.
    """
    return get_valid_scores(log_df).join(
        students_df.select("student_id", *student_cols), "student_id"
    )


def compute_coverage(log_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Count scored, failed and unattempted students for each model and entry cohort it ran on."""
    attempts_df = log_df.select(
        *MODEL_KEYS, "student_id", col("risk").isNull().alias("failed")
    )
    counts_df = (
        attempts_df.distinct()
        .join(students_df.select("student_id", "entry_cohort"), "student_id")
        .groupBy(*MODEL_KEYS, "entry_cohort")
        .agg(
            count_if(~col("failed")).alias("n_scored"),
            count_if("failed").alias("n_failed"),
        )
    )
    cohort_sizes_df = students_df.groupBy("entry_cohort").agg(
        count("*").alias("cohort_size")
    )
    n_untried = col("cohort_size") - col("n_scored") - col("n_failed")
    return null_safe_join(counts_df, cohort_sizes_df, ["entry_cohort"]).select(
        *counts_df.columns,
        n_untried.alias("n_untried"),
        (col("n_scored") / col("cohort_size")).alias("scored_share"),
    )
