"""Jobs that evaluate logged model scores against the holdout cohort's outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from cohortwatch.defaults import AUC_DECIMALS
from cohortwatch.operators.bootstrap import auc_interval
from cohortwatch.operators.calibration import fit_sigmoids
from cohortwatch.operators.comparison import compare_roc_auc
from cohortwatch.operators.metrics import (
    compute_auc_metrics,
    estimate_auc_metrics,
    compute_roc_auc,
    compute_roc_curve,
)
from cohortwatch.operators.score_log import MODEL_KEYS, compute_coverage
from cohortwatch.operators.summary import flatten_summary, leading_model, summarise
from cohortwatch.plans.inputs import read_holdout_scores
from cohortwatch.runtime import checkpoint, make_temp_path
from cohortwatch.sources.summary_json import read_summary, write_summary
from cohortwatch.sources.tables import read_table

# Maximum acceptable approximation error per metric for routine monitoring.
MONITORING_TOLERANCES = {"roc_auc": 0.002, "pr_auc_dropout": 0.01}


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students each model left unscored, who are excluded from all its rankings."""
    log_df, students_df = (
        read_table(spark, data_dir, name) for name in ("model_scores", "students")
    )
    return compute_coverage(log_df, students_df)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC on the holdout set."""
    return compute_roc_auc(
        read_holdout_scores(spark, data_dir), MODEL_KEYS, AUC_DECIMALS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's step-wise PR AUC, with dropout as the positive class."""
    return compute_auc_metrics(
        read_holdout_scores(spark, data_dir), MODEL_KEYS, AUC_DECIMALS
    ).drop("roc_auc")


def approx_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and PR AUC from a histogram, to monitor very large holdouts."""
    return estimate_auc_metrics(
        read_holdout_scores(spark, data_dir), MODEL_KEYS, MONITORING_TOLERANCES
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with retention as the positive class."""
    return compute_roc_curve(read_holdout_scores(spark, data_dir), MODEL_KEYS)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest rounded ROC AUC, breaking ties by ascending name."""
    return (
        roc_auc(spark, data_dir)
        .filter(col("roc_auc").isNotNull())
        .agg(
            min_by("model_name", struct(-col("roc_auc"), "model_name")).alias(
                "best_model"
            ),
            F.max("roc_auc").alias("roc_auc"),
            count("*").alias("n_models"),
        )
        .filter(col("n_models") > 0)
    )


def model_quality_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and PR AUC per major, to find where a model ranks students poorly."""
    return compute_auc_metrics(
        read_holdout_scores(spark, data_dir, "major"), [*MODEL_KEYS, "major"]
    )


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95 percent bootstrap confidence interval for each model's ROC AUC.

    The intervals show the uncertainty in the choice of best model.
    """
    return auc_interval(read_holdout_scores(spark, data_dir), MODEL_KEYS)


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the best model's ROC AUC against each other model's, on students scored by both."""
    scored_df = checkpoint(read_holdout_scores(spark, data_dir))
    return compare_roc_auc(
        scored_df,
        leading_model(compute_auc_metrics(scored_df, MODEL_KEYS, AUC_DECIMALS)),
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid probability calibration to each model's scores and report the improvement."""
    return fit_sigmoids(read_holdout_scores(spark, data_dir))


def summary_json_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the best model, metrics, budget curve and fairness results as one JSON document.

    Returns the document read back and flattened to one row per metric value.
    """
    output_dir = output_dir or make_temp_path(spark, "summary")
    scored_df = checkpoint(read_holdout_scores(spark, data_dir, "first_gen"))
    metrics_df = checkpoint(compute_auc_metrics(scored_df, MODEL_KEYS, AUC_DECIMALS))
    write_summary(
        summarise(scored_df, metrics_df, leading_model(metrics_df)), output_dir
    )
    return flatten_summary(read_summary(spark, output_dir))
