"""Tests that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortwatch.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    follow_up,
    follow_up_sql,
    intake,
    intake_sql,
    live,
    live_sql,
    outreach,
    outreach_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from tests.builders import build_warehouse
from tests.compare import assert_same_table, run_sql

STATEMENTS = {
    intake.csv_cohort_ingest: intake_sql.ACCEPTED_ROSTER_STUDENTS,
    intake.cohort_csv_export: intake_sql.STUDENTS_AFTER_CSV,
    intake.cohort_validation: intake_sql.VIOLATIONS_PER_COLUMN,
    intake.bounded_values: intake_sql.CLIPPED_VALUES,
    intake.cohort_upsert: intake_sql.COHORT_AFTER_UPDATES,
    intake.student_record_history: intake_sql.RECORD_VERSIONS,
    reports.cohort_overview: reports_sql.HEADLINE_FIGURES,
    reports.retention_by_cohort: reports_sql.RETENTION_BY_COHORT,
    reports.retention_by_first_gen: reports_sql.RETENTION_BY_FIRST_GEN,
    reports.retention_by_engagement_ntile: reports_sql.RETENTION_BY_ENGAGEMENT,
    reports.highest_dropout_majors: reports_sql.HIGHEST_DROPOUT_MAJORS,
    reports.ranked_segments: reports_sql.MAJORS_BY_RETENTION,
    reports.outcome_profile: reports_sql.OUTCOME_PROFILE,
    reports.engagement_contrast: reports_sql.ENGAGEMENT_CONTRAST,
    reports.retention_segment_cube: reports_sql.SEGMENT_CUBE,
    reports.student_segments: reports_sql.STUDENT_SEGMENTS,
    reports.global_ntile: reports_sql.ENGAGEMENT_TILES,
    reports.panel_gpa_band: reports_sql.GPA_BAND_SERIES,
    reports.panel_first_gen: reports_sql.FIRST_GEN_SERIES,
    reports.panel_engagement_quartile: reports_sql.ENGAGEMENT_SERIES,
    reports.panel_entry_cohort: reports_sql.ENTRY_COHORT_SERIES,
    reports.retention_dashboard: reports_sql.DASHBOARD_SERIES,
    reports.retention_report_run: reports_sql.REPORT_FIGURES,
    features.exact_quantiles: features_sql.FEATURE_QUANTILES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.cohort_holdout_split: features_sql.HOLDOUT_SPLIT,
    features.standard_scale: features_sql.STANDARD_SCORES,
    features.one_hot_encode: features_sql.CATEGORY_INDICES,
    features.feature_matrix: features_sql.MATRIX_ENTRIES,
    features.balanced_class_weights: features_sql.CLASS_WEIGHTS,
    evaluation.score_coverage: evaluation_sql.SCORE_COVERAGE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.average_precision: evaluation_sql.PR_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.best_model: evaluation_sql.BEST_MODEL,
    evaluation.model_quality_by_major: evaluation_sql.AUC_BY_MAJOR,
    evaluation.summary_json_sink: evaluation_sql.SUMMARY_FIGURES,
    outreach.at_risk_list: outreach_sql.SHORTLISTS,
    outreach.outreach_list_by_major: outreach_sql.LISTS_BY_MAJOR,
    outreach.top_fraction_flag: outreach_sql.TOP_FIFTH_FLAGS,
    outreach.risk_threshold_flag: outreach_sql.THRESHOLD_FLAGS,
    outreach.precision_recall_at_k: outreach_sql.PLANNED_BUDGET,
    outreach.intervention_budget_curve: outreach_sql.BUDGET_CURVE,
    outreach.budget_for_recall_target: outreach_sql.LISTS_FOR_RECALL_TARGETS,
    outreach.risk_decile_gains: outreach_sql.DECILE_GAINS,
    outreach.outreach_list_overlap: outreach_sql.LIST_OVERLAP,
    outreach.fairness_recall_parity: outreach_sql.RECALL_PARITY,
    outreach.fairness_by_budget: outreach_sql.REACH_BY_BUDGET_AND_GROUP,
    scoring.scoring_defaults: scoring_sql.IMPUTED_REQUESTS,
    scoring.score_new_students: scoring_sql.REQUEST_RISKS,
    scoring.risk_reasons: scoring_sql.RISK_REASONS,
    scoring.current_cohort_outreach: scoring_sql.OPEN_CASE_OUTREACH,
    scoring.propensity_score: scoring_sql.PROPENSITIES,
    follow_up.early_warning_audit: follow_up_sql.WARNINGS_BY_MONTH,
    live.stream_risk_alerts: live_sql.THRESHOLD_CROSSINGS,
    live.stream_score_requests: live_sql.RECORDED_SCORES,
    live.stream_latest_student_risk: live_sql.LATEST_STUDENT_RISKS,
    live.stream_daily_risk_monitor: live_sql.DAILY_RISKS,
    live.stream_retention_by_cohort: live_sql.RETENTION_AFTER_UPDATES,
    live.stream_at_risk_list: live_sql.SHORTLISTS_BY_COHORT,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return build_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run all jobs concurrently in one session and yield the warehouse and a future per job.

    Partition coalescing is disabled for the ``awkward`` dataset to simulate a large table.
    """
    warehouse = request.getfixturevalue(request.param)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", request.param != "awkward"
    )
    pool = ThreadPoolExecutor(4)

    def run_job(job):
        return job(session, warehouse).toArrow()

    yield warehouse, {job: pool.submit(run_job, job) for job in STATEMENTS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    warehouse, futures = runs
    assert_same_table(futures[job].result(), run_sql(warehouse, STATEMENTS[job]))
