"""Outreach planning jobs based on the score log: contact lists, budgets and fairness metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortwatch.defaults import HOLDOUT_YEAR, OUTREACH_SHARE
from cohortwatch.functions.numeric import at_least_one
from cohortwatch.operators import budgets
from cohortwatch.operators.score_log import (
    MODEL_KEYS,
    get_student_scores,
    get_valid_scores,
)
from cohortwatch.operators.short_list import ADVISOR_FACTS, short_list
from cohortwatch.operators.summary import fairness_group
from cohortwatch.plans.inputs import read_holdout_scores
from cohortwatch.runtime import checkpoint, make_temp_path
from cohortwatch.sources.csv_files import write_csv
from cohortwatch.sources.tables import read_table

# Recall targets for an outreach programme, as percentages of all dropouts.
RECALL_TARGETS = (25, 50, 75, 90)


def _read_ranked_holdout(spark: SparkSession, data_dir: str, *facts: str) -> DataFrame:
    return budgets.rank_by_risk(
        read_holdout_scores(spark, data_dir, *facts), MODEL_KEYS
    )


def at_risk_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each model's 20 highest-risk holdout students to CSV, with attributes for advisors."""
    students = read_table(spark, data_dir, "students").filter(
        col("entry_cohort") == HOLDOUT_YEAR
    )
    scored = get_student_scores(
        read_table(spark, data_dir, "model_scores"), students, *ADVISOR_FACTS
    )
    shortlists = checkpoint(short_list(scored, MODEL_KEYS))
    write_csv(
        shortlists, output_dir or make_temp_path(spark, "lists"), "at_risk_students"
    )
    return shortlists


def outreach_list_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20% of students by risk for each model, entry year and major."""
    group_keys = ["entry_cohort", "major"]
    score_log, students = (
        read_table(spark, data_dir, name) for name in ("model_scores", "students")
    )
    ranked = budgets.rank_by_risk(
        get_student_scores(score_log, students, *group_keys), [*MODEL_KEYS, *group_keys]
    )
    return ranked.filter(budgets.is_within_budget()).select(
        *MODEL_KEYS,
        "student_id",
        *group_keys,
        col("n").alias("group_size"),
        col("rank").alias("major_rank"),
        "risk",
    )


def top_fraction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank holdout students by risk for each model and flag exactly the top 20%."""
    return _read_ranked_holdout(spark, data_dir).select(
        *MODEL_KEYS,
        "student_id",
        "risk",
        col("rank").alias("risk_rank"),
        budgets.is_within_budget().alias("flagged"),
    )


def risk_threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdout students whose risk is at or above the model's 80th percentile."""
    flagged = budgets.flag_from_quantile(
        _read_ranked_holdout(spark, data_dir), MODEL_KEYS
    )
    return flagged.select(*MODEL_KEYS, "student_id", "risk", "threshold", "flagged")


def approx_risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each budget's risk threshold over the full score log and count flagged students."""
    scores = get_valid_scores(read_table(spark, data_dir, "model_scores"))
    return budgets.approx_thresholds(scores, MODEL_KEYS)


def precision_recall_at_k(
    spark: SparkSession, data_dir: str, share: float = OUTREACH_SHARE
) -> DataFrame:
    """Compute precision and recall at one outreach budget, by default 20% of the cohort."""
    return budgets.budget_curve(
        _read_ranked_holdout(spark, data_dir), MODEL_KEYS, [share]
    )


def intervention_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for outreach budgets from 5% to 30% of the cohort."""
    return budgets.budget_curve(_read_ranked_holdout(spark, data_dir), MODEL_KEYS)


def budget_for_recall_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest outreach lists that achieve 25%, 50%, 75% and 90% recall."""
    return budgets.shortest_lists(
        read_holdout_scores(spark, data_dir), RECALL_TARGETS, MODEL_KEYS
    )


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed dropout rates by risk decile, with cumulative recall."""
    deciles = budgets.gains_table(
        _read_ranked_holdout(spark, data_dir), MODEL_KEYS, tiles=10
    )
    return deciles.withColumnRenamed("tile", "decile")


def outreach_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students and dropouts on both outreach lists, or only one, for each pair of models."""
    return budgets.list_overlap(_read_ranked_holdout(spark, data_dir))


def fairness_recall_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recall for first-generation and other students at a shared threshold."""
    flagged = budgets.flag_from_quantile(
        _read_ranked_holdout(spark, data_dir, "first_gen"), MODEL_KEYS
    )
    return budgets.recall_parity(flagged, "first_gen", MODEL_KEYS).select(
        *MODEL_KEYS,
        "first_gen",
        fairness_group(col("first_gen")).alias("group_name"),
        "threshold",
        "n_dropouts",
        "n_caught",
        "recall",
    )


def fairness_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact rate, precision and recall by budget and first-generation status."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / at_least_one(col(denominator))

    ranked = _read_ranked_holdout(spark, data_dir, "first_gen")
    return budgets.reach(ranked, [*MODEL_KEYS, "first_gen"]).select(
        *MODEL_KEYS,
        "k_frac",
        "first_gen",
        "n",
        "n_contacted",
        "n_dropouts",
        "n_hits",
        safe_ratio("n_contacted", "n").alias("contact_rate"),
        safe_ratio("n_hits", "n_contacted").alias("precision"),
        safe_ratio("n_hits", "n_dropouts").alias("recall"),
    )
