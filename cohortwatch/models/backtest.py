"""Walk-forward backtesting: train on earlier cohorts and evaluate on the next one."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from cohortwatch.models.linear import fit_logistic
from cohortwatch.operators.cohorts import (
    filter_complete_students,
    get_holdout_set,
    get_training_set,
)
from cohortwatch.operators.metrics import compute_auc_metrics
from cohortwatch.runtime import run_concurrently, create_small_df

_RESULT_SCHEMA = (
    "entry_cohort INT, n_train BIGINT, n_test BIGINT, mean_risk DOUBLE, roc_auc DOUBLE"
)


def backtest(students: DataFrame) -> DataFrame:
    """For each entry year, evaluate a logistic model fitted on all earlier years.

    A year is included only if the earlier years contain both outcomes. The models are fitted
    concurrently, each using only data from before its test year.
    """
    spark = students.sparkSession
    cohort_counts = (
        filter_complete_students(students)
        .groupBy("entry_cohort")
        .agg(count("*").alias("n"), F.sum("dropout").alias("dropouts"))
    )

    def evaluate_year(year: int, n_train: int) -> dict:
        scored = fit_logistic(get_training_set(students, year)).score(
            get_holdout_set(students, year)
        )
        metrics = compute_auc_metrics(scored).first()
        return {
            "entry_cohort": year,
            "n_train": n_train,
            "n_test": metrics.n,
            "mean_risk": scored.agg(avg("risk")).first()[0],
            "roc_auc": metrics.roc_auc,
        }

    tasks, n_earlier, earlier_dropouts = [], 0, 0
    for year, n, dropouts in sorted(cohort_counts.collect()):
        if 0 < earlier_dropouts < n_earlier:
            tasks.append(partial(evaluate_year, year, n_earlier))
        n_earlier += n
        earlier_dropouts += dropouts
    return create_small_df(spark, run_concurrently(spark, tasks), _RESULT_SCHEMA)
