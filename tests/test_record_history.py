"""Tests for record history merge strategies and Bloom filter pruning, using synthetic updates."""

import random
from datetime import timedelta

from cohortwatch.plans import intake, intake_sql
from cohortwatch.sources import batch_log, record_history
from cohortwatch.sources.record_history import RecordHistory
from cohortwatch.sources.tables import read_table
from tests.builders import BASE_TIMESTAMP, build_warehouse, student
from tests.compare import assert_matches_sql


def build_update_heavy_warehouse(warehouse_dir):
    rng = random.Random(5)
    updates = [
        student(rng.choice([1, 1, 1, 2, 3, 9]), age=rng.choice([19, 20, None]))
        | {
            "update_id": update_id,
            "updated_at": BASE_TIMESTAMP + timedelta(rng.randrange(25)),
        }
        for update_id in range(60)
    ]
    return build_warehouse(
        warehouse_dir, students=list(map(student, range(5))), student_updates=updates
    )


def test_merges_short_histories_without_global_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_history, "sort_rows", None)
    warehouse = build_update_heavy_warehouse(tmp_path)
    history_df = intake.student_record_history(spark, warehouse)
    assert_matches_sql(history_df, warehouse, intake_sql.RECORD_VERSIONS)


def test_merges_long_and_short_histories_in_same_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_history, "RECORDS_PER_TASK", 18)
    monkeypatch.setattr(batch_log, "SIEVE_ROWS", 0)
    warehouse = build_update_heavy_warehouse(tmp_path)
    history = RecordHistory(spark, str(tmp_path / "output"))
    history.start_from(read_table(spark, warehouse, "students"))
    history.merge(read_table(spark, warehouse, "student_updates"))
    assert_matches_sql(history.read(), warehouse, intake_sql.RECORD_VERSIONS)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    table_df = spark.range(-10_000, 10_000)
    batch_df = spark.range(-10_000, 10_000, 20)
    candidate_ids = {
        row.id
        for row in batch_log._apply_bloom_filter(
            table_df, batch_df, "id", 250
        ).collect()
    }
    assert (
        candidate_ids >= set(range(-10_000, 10_000, 20)) and len(candidate_ids) < 1400
    )
