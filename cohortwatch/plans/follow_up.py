"""Outcome follow-up jobs: retention forecasting, early-warning audits and model retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    sqrt,
    struct,
    trunc,
    unix_micros,
    when,
)

from cohortwatch.defaults import HOLDOUT_YEAR
from cohortwatch.functions.dates import to_utc_date
from cohortwatch.functions.numeric import logistic
from cohortwatch.models.refresh import evaluate_challenger, publish
from cohortwatch.operators.calibration import fit_sigmoids
from cohortwatch.operators.cohorts import get_current_records, filter_labelled_students
from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.operators.metrics import compute_roc_auc
from cohortwatch.operators.ordering import latest_per_key
from cohortwatch.operators.quality import fill_missing_features
from cohortwatch.plans.inputs import load_saved_model
from cohortwatch.runtime import make_temp_path, materialize
from cohortwatch.schema import LABEL, UPDATE_ORDER
from cohortwatch.sources.tables import read_table

_MICROSECONDS_PER_DAY = 86_400_000_000


def retention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast retention for each major and entry year that has unlabelled students.

    Each unlabelled student contributes a retention probability, derived from the saved model's risk
    score calibrated on the labelled holdout year. The forecast is null if calibration fails.
    """
    students = read_table(spark, data_dir, "students")
    is_unlabelled = col(LABEL).isNull()
    eligible = students.filter(is_unlabelled | col(LABEL).isin(0, 1)).withColumn(
        "on_record", col("major")
    )
    scored = load_saved_model(spark, data_dir).score(fill_missing_features(eligible))
    holdout = filter_labelled_students(
        scored.filter(col("entry_cohort") == HOLDOUT_YEAR)
    )
    fit = fit_sigmoids(holdout.withColumn("model_name", lit("saved"))).first()
    intercept, slope = (
        lit(fit and fit[name]).cast("double") for name in ("intercept", "slope")
    )
    dropout_logit = when(is_unlabelled, intercept + slope * col("risk"))

    n_retained = count_if(col(LABEL) == 1)
    expected_retained = n_retained + F.sum(logistic(-dropout_logit))
    forecast = scored.groupBy("entry_cohort", col("on_record").alias("major")).agg(
        count("*").alias("n"),
        count_if(is_unlabelled).alias("n_open"),
        n_retained.alias("n_retained"),
        expected_retained.alias("expected_retained"),
        (100 * expected_retained / count("*")).alias("forecast_pct"),
        sqrt(F.sum(logistic(-dropout_logit) * logistic(dropout_logit))).alias(
            "std_dev"
        ),
    )
    return forecast.filter(col("n_open") > 0)


def early_warning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's monthly ROC AUC and mean dropout lead time in days.

    Only students whose label arrived through the change feed are included. Each counts once per
    UTC month, using their latest request before the label was first reported.
    """
    students, updates, requests = (
        read_table(spark, data_dir, name)
        for name in ("students", "student_updates", "scoring_requests")
    )
    feed_labels = updates.groupBy("student_id").agg(
        max_by(LABEL, struct(*UPDATE_ORDER)).alias(LABEL),
        F.min(when(col(LABEL).isin(0, 1), col("updated_at"))).alias("outcome_at"),
    )
    late_labels = filter_labelled_students(feed_labels).join(
        filter_labelled_students(students), "student_id", "anti"
    )
    outcomes = materialize(late_labels.select("student_id", "dropout", "outcome_at"))

    scored = load_saved_model(spark, data_dir).score(fill_missing_features(requests))
    risks = scored.select("student_id", "request_id", "requested_at", "risk")
    matched = join_lookup(risks, outcomes, ["student_id"], salt=hash_salt("request_id"))
    month = trunc(to_utc_date(col("requested_at")), "month")
    pre_outcome = matched.filter("requested_at < outcome_at").withColumn(
        "request_month", month
    )
    latest_requests = materialize(
        latest_per_key(
            pre_outcome, ["student_id", "request_month"], ["requested_at", "request_id"]
        )
    )

    lead_days = (
        unix_micros("outcome_at") - unix_micros("requested_at")
    ) / _MICROSECONDS_PER_DAY
    monthly_stats = latest_requests.groupBy("request_month").agg(
        avg("risk").alias("mean_risk"),
        avg(when(col("dropout") == 1, lead_days)).alias("mean_lead_days"),
    )
    return monthly_stats.join(
        compute_roc_auc(latest_requests, ["request_month"]), "request_month"
    ).select(
        "request_month", "n", "n_dropouts", "mean_risk", "roc_auc", "mean_lead_days"
    )


def model_refresh_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a challenger on current records and publish the better of it and the saved model.

    Each run adds a numbered release under ``output_dir``. Returns the persisted comparison.
    """
    tables = (
        read_table(spark, data_dir, name) for name in ("students", "student_updates")
    )
    evaluation = evaluate_challenger(
        load_saved_model(spark, data_dir), get_current_records(*tables)
    )
    return publish(evaluation, output_dir or make_temp_path(spark, "refresh"))
