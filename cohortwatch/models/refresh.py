"""Champion/challenger refresh: promote a model retrained on current data only if it is better."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from cohortwatch.defaults import AUC_DECIMALS
from cohortwatch.models.base import RiskModel
from cohortwatch.models.features import TrainingProfile
from cohortwatch.models.linear import fit_logistic
from cohortwatch.models.store import save_model
from cohortwatch.operators.cohorts import (
    filter_complete_students,
    get_holdout_set,
    get_training_set,
)
from cohortwatch.operators.metrics import compute_auc_metrics
from cohortwatch.runtime import run_concurrently, create_small_df, materialize
from cohortwatch.sources.folders import Folder, write_table

SAVED, REFIT = "saved", "refit"

_COMPARISON_SCHEMA = """
    model_name STRING, holdout_year INT, n_train BIGINT, n_holdout BIGINT,
    mean_risk DOUBLE, roc_auc DOUBLE, published BOOLEAN
"""


@dataclass(frozen=True)
class ChallengerResult:
    """The model to publish, exactly as evaluated, and a comparison with one row per model."""

    winner: RiskModel
    comparison: DataFrame


def evaluate_challenger(
    champion: RiskModel, students_df: DataFrame
) -> ChallengerResult:
    """Test ``saved`` against a new logistic model on the newest year that has both outcomes.

    The new model learns from all earlier years, and needs the higher rounded ROC area to win.
    Raises ``ValueError`` without such a year, or without both outcomes before it.
    """
    complete_df = materialize(filter_complete_students(students_df))
    has_both_classes = (F.min("dropout") < F.max("dropout")).alias("has_both")
    eligible_years_df = (
        complete_df.groupBy("entry_cohort").agg(has_both_classes).filter("has_both")
    )
    holdout_year = eligible_years_df.agg(F.max("entry_cohort")).first()[0]
    if holdout_year is None:
        raise ValueError(
            "no entry year has both outcomes, so there is nothing to test on"
        )
    train = get_training_set(complete_df, holdout_year)
    holdout = get_holdout_set(complete_df, holdout_year)
    profile = TrainingProfile.of(train)
    models = {SAVED: champion, REFIT: fit_logistic(train, profile)}

    def evaluate_model(name: str) -> dict:
        scored_df = models[name].score(holdout)
        metrics = compute_auc_metrics(scored_df, decimals=AUC_DECIMALS).first()
        return {
            "model_name": name,
            "holdout_year": holdout_year,
            "n_train": profile.classes.total,
            "n_holdout": metrics.n,
            "mean_risk": scored_df.agg(avg("risk")).first()[0],
            "roc_auc": metrics.roc_auc,
        }

    champion_row, challenger_row = run_concurrently(
        students_df.sparkSession, [partial(evaluate_model, name) for name in models]
    )
    winner = REFIT if challenger_row["roc_auc"] > champion_row["roc_auc"] else SAVED
    rows = [
        row | {"published": row["model_name"] == winner}
        for row in (champion_row, challenger_row)
    ]
    return ChallengerResult(
        models[winner],
        create_small_df(students_df.sparkSession, rows, _COMPARISON_SCHEMA),
    )


def publish(result: ChallengerResult, output_dir: str) -> DataFrame:
    """Write ``model`` then ``comparison`` to a new versioned directory and return the comparison.

    Earlier releases are never modified. A release is committed once its comparison is complete.
    """
    spark = result.comparison.sparkSession
    versions = [
        int(name) for name in Folder(spark, output_dir).names() if name.isdigit()
    ]
    release_dir = f"{output_dir}/{max(versions, default=0) + 1:06d}"
    save_model(spark, result.winner, release_dir)
    return spark.read.parquet(
        write_table(result.comparison.coalesce(1), release_dir, "comparison")
    )
