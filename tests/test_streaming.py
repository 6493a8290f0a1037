"""Streams end in the same state whatever the order of arrival, and survive being stopped."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwatch.models.forest import ForestSettings, fit_forest
from cohortwatch.operators.cohorts import get_training_set
from cohortwatch.operators.quality import fill_missing_features
from cohortwatch.plans import live, live_sql
from cohortwatch.plans.inputs import load_saved_model
from cohortwatch.sources.tables import read_table, stream_table
from cohortwatch.streaming.alerts import RiskAlerts
from cohortwatch.streaming.requests import (
    DailyRiskMonitor,
    LatestRiskTable,
    RequestScorer,
)
from cohortwatch.streaming.retention import LiveRetentionReport
from cohortwatch.streaming.short_lists import LiveShortLists
from tests.builders import BASE_TIMESTAMP, build_warehouse, append_rows, collect_tuples
from tests.compare import assert_matches_sql

REQUESTS = "scoring_requests"
UPDATES = "student_updates"
SCORES = "model_scores"

STREAMS = {
    RequestScorer: (live.stream_score_requests, REQUESTS, live_sql.RECORDED_SCORES),
    LatestRiskTable: (
        live.stream_latest_student_risk,
        REQUESTS,
        live_sql.LATEST_STUDENT_RISKS,
    ),
    DailyRiskMonitor: (live.stream_daily_risk_monitor, REQUESTS, live_sql.DAILY_RISKS),
    LiveRetentionReport: (
        live.stream_retention_by_cohort,
        UPDATES,
        live_sql.RETENTION_AFTER_UPDATES,
    ),
    RiskAlerts: (live.stream_risk_alerts, UPDATES, live_sql.THRESHOLD_CROSSINGS),
    LiveShortLists: (live.stream_at_risk_list, SCORES, live_sql.SHORTLISTS_BY_COHORT),
}


@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.__name__)
def test_shuffled_repeated_and_interrupted_feeds(
    spark, sample, tmp_path, monkeypatch, kind
):
    job, feed, statement = STREAMS[kind]
    rows = pq.read_table(f"{sample}/{feed}.parquet").to_pylist()
    random.Random(4).shuffle(rows)
    students = pq.read_table(f"{sample}/students.parquet").to_pylist()
    folder = tmp_path / "warehouse"
    output = str(tmp_path / "output")
    warehouse = build_warehouse(folder, students=students, **{feed: rows[::3]})
    assert_matches_sql(job(spark, warehouse, output), warehouse, statement)

    apply = kind.apply

    def store_and_stop(self, batch, batch_id):
        apply(self, batch, batch_id)
        raise InterruptedError("stopped before the batch was recorded as done")

    append_rows(folder, feed, rows[1::3] + rows[::6])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(kind, "apply", store_and_stop)
        job(spark, warehouse, output)

    append_rows(folder, feed, rows[2::3] + rows[::2])
    assert_matches_sql(job(spark, warehouse, output), warehouse, statement)


def make_request(request_id):
    return {"request_id": request_id, "requested_at": BASE_TIMESTAMP}


def test_a_running_job_takes_in_files_as_they_arrive(spark, tmp_path):
    warehouse = build_warehouse(
        tmp_path, scoring_requests=[make_request(1), make_request(1)]
    )
    job = RequestScorer(
        spark, str(tmp_path / "output"), load_saved_model(spark, warehouse)
    )
    assert collect_tuples(job.result()) == []
    query = job.start(
        stream_table(spark, warehouse, REQUESTS), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_rows(tmp_path, REQUESTS, [make_request(2), make_request(1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result().select("request_id"), "request_id") == [
        (1,),
        (2,),
    ]


def test_a_forest_scores_a_stream_as_it_scores_a_table(spark, sample, tmp_path):
    train = get_training_set(read_table(spark, sample, "students"))
    forest = fit_forest(train, ForestSettings(n_trees=2, max_depth=3))
    job = RequestScorer(spark, str(tmp_path), forest)
    streamed = job.catch_up(stream_table(spark, sample, REQUESTS))
    at_once = forest.score(
        fill_missing_features(read_table(spark, sample, REQUESTS).distinct())
    )
    assert collect_tuples(streamed, "request_id") == collect_tuples(
        at_once.select(streamed.columns), "request_id"
    )


def test_days_are_utc_days_in_any_session(spark, tmp_path):
    western = spark.newSession()
    western.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    warehouse = build_warehouse(tmp_path, scoring_requests=[make_request(1)])
    (day,) = live.stream_daily_risk_monitor(western, warehouse).collect()
    assert day.request_day == BASE_TIMESTAMP.date()
