"""Applying a model that already exists: the warehouse's saved model, or the fixed formula."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cohortwatch.functions.display import format_percent
from cohortwatch.functions.numeric import logistic
from cohortwatch.functions.propensity import retention_log_odds
from cohortwatch.models.importance import shuffle_importance
from cohortwatch.models.linear import LinearModel
from cohortwatch.models.store import load_model
from cohortwatch.operators.budgets import is_within_budget, rank_by_risk
from cohortwatch.operators.cohorts import get_holdout_set
from cohortwatch.operators.quality import fill_missing_features
from cohortwatch.plans.inputs import read_distinct_requests, load_saved_model
from cohortwatch.runtime import make_temp_path
from cohortwatch.schema import FEATURES, LABEL
from cohortwatch.sources.csv_files import write_csv
from cohortwatch.sources.tables import read_table, table_path

# Maximum number of risk reasons shown to an advisor per request.
MAX_REASONS = 3


def score_students(students: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk`` and ``risk_text`` columns using the model saved at ``model_path``.

    The label is not required. Null or missing features are imputed with their defaults.
    """
    scored = load_model(students.sparkSession, model_path).score(
        fill_missing_features(students)
    )
    return scored.withColumn("risk_text", format_percent(col("risk")))


def scoring_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with defaults and count the imputed values per request."""
    imputed = fill_missing_features(read_distinct_requests(spark, data_dir))
    return imputed.select("request_id", *FEATURES, "n_defaulted")


def score_new_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the saved model."""
    scored = score_students(
        read_distinct_requests(spark, data_dir), table_path(data_dir, "model_terms")
    )
    return scored.select("request_id", "student_id", "risk", "risk_text")


def risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features that increase each request's risk, for advisors."""
    model = load_saved_model(spark, data_dir)
    if not isinstance(model, LinearModel):
        raise ValueError("reasons can be read only from a linear model")
    requests = fill_missing_features(read_distinct_requests(spark, data_dir))
    return model.reasons(requests, "request_id", MAX_REASONS)


def current_cohort_outreach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top 20% of unlabelled students by risk to a ranked CSV, and return them."""
    unlabelled = read_table(spark, data_dir, "students").filter(col(LABEL).isNull())
    # Preserve the original values so that advisors do not see imputed defaults.
    with_originals = unlabelled.withColumn("on_record", struct("major", "first_gen"))
    scored = load_saved_model(spark, data_dir).score(
        fill_missing_features(with_originals)
    )
    outreach = (
        rank_by_risk(scored.select("student_id", "on_record.*", "risk"))
        .filter(is_within_budget())
        .select(
            "student_id", col("rank").alias("list_rank"), "major", "first_gen", "risk"
        )
    )
    write_csv(
        outreach.orderBy("list_rank"),
        output_dir or make_temp_path(spark, "lists"),
        "outreach",
    )
    return outreach


def permutation_importance(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Measure the drop in the saved model's holdout ROC AUC when each feature is permuted."""
    holdout = get_holdout_set(read_table(spark, data_dir, "students"))
    return shuffle_importance(holdout, load_saved_model(spark, data_dir), exact=exact)


def propensity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's retention probability from the fixed formula, without training."""
    students = read_table(spark, data_dir, "students")
    return students.select(
        "student_id", logistic(retention_log_odds()).alias("p_retained")
    )
