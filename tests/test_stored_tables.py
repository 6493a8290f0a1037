"""Stored tables return the same rows after out-of-order, replayed or interrupted writes."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from cohortwatch.plans import intake, intake_sql
from cohortwatch.sources import batch_log, stored
from cohortwatch.sources.batch_log import BatchLog, DeduplicatedLog
from cohortwatch.sources.stored import KeyedTable, VersionedTable
from tests.builders import frame, collect_tuples
from tests.compare import assert_matches_sql
from tests.execution import physical_plan

SCHEMA_DDL = "key INT, serial INT, note STRING"
SCHEMA = (
    StructType().add("key", "integer").add("serial", "integer").add("note", "string")
)


def make_keyed_table(spark, path):
    return KeyedTable(spark, str(path), SCHEMA, "key", ["serial"])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert collect_tuples(table.read()) == []
    old_df, new_df = (
        frame(spark, [(1, 1, note)], SCHEMA_DDL) for note in ("old", "new")
    )
    table.write(0, old_df)
    failing_df = new_df.repartition(1).withColumn(
        "note", raise_error("stopped").cast("string")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="stopped"):
        table.write(1, failing_df)
    assert collect_tuples(table.read()) == collect_tuples(old_df)
    table.write(1, new_df)
    assert (collect_tuples(table.read()), collect_tuples(table.read(before=1))) == (
        collect_tuples(new_df),
        collect_tuples(old_df),
    )


@pytest.mark.parametrize(
    "rewrite_share", [0, 1e9], ids=["always rewritten", "never rewritten"]
)
def test_merge_keeps_latest_row_in_any_batch_order(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(stored, "REWRITE_SHARE", rewrite_share)
    rng = random.Random(3)
    initial_rows = [(key, None, "start") for key in range(12)]
    updates = [
        (rng.randrange(4, 16), serial, rng.choice(["a", "b", None]))
        for serial in range(40)
    ]
    expected = sorted({row[0]: row for row in initial_rows + updates}.values())

    rng.shuffle(updates)
    make_keyed_table(spark, tmp_path).start_from(
        frame(spark, initial_rows, SCHEMA_DDL).drop("serial")
    )
    for batch in updates[:25], [], updates[20:], updates[:10]:
        make_keyed_table(spark, tmp_path).merge(frame(spark, batch, SCHEMA_DDL))
    assert collect_tuples(make_keyed_table(spark, tmp_path).read(), "key") == expected


def test_small_batch_does_not_rewrite_large_table(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.start_from(
        spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS note")
    )
    table.merge(frame(spark, [(7, 1, "new")], SCHEMA_DDL))
    assert len(list((tmp_path / "base").iterdir())) == 1
    assert table.read().count() == 50_000
    assert collect_tuples(table.read().filter("key = 7")) == [(7, 1, "new")]


def test_deduplicated_log_stores_each_key_once_on_replay(spark, tmp_path):
    log = DeduplicatedLog(spark, str(tmp_path / "ledger"), SCHEMA, "key")

    def append(batch_id, *keys):
        batch_df = frame(spark, [(key, batch_id, None) for key in keys], SCHEMA_DDL)
        return sorted(row.key for row in log.append(batch_id, batch_df).collect())

    assert append(0, 5, 5, 9) == append(0, 5, 5, 9) == [5, 9]
    assert append(1) == []
    assert append(2, 9, 1, 1) == append(2, 9, 1, 1) == [1]
    assert collect_tuples(log.read().drop("note"), "key") == [(1, 2), (5, 0), (9, 0)]


def test_batch_log_compacts_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "FAN_IN", 2)
    log = BatchLog(spark, str(tmp_path), SCHEMA, "key")
    batches = [
        frame(spark, [(1000 * batch_id, batch_id, None)], SCHEMA_DDL)
        for batch_id in range(5)
    ]
    for batch_id in range(3):
        log.append(batch_id, batches[batch_id])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(type(batches[3]), "repartitionByRange", None)
        log.append(3, batches[3])
    assert (log.next_batch_id(), log.read().count()) == (3, 3)

    for batch_id in (3, 4):
        log.append(batch_id, batches[batch_id])
    assert sorted(row.serial for row in log.read().collect()) == [0, 1, 2, 3, 4]
    assert len({file.rpartition("/")[0] for file in log.read().inputFiles()}) == 2

    matched_df = log.matching(batches[0].union(batches[4]), before=5)
    assert sorted(row.key for row in matched_df.collect()) == [0, 4000]
    assert "LessThanOrEqual(key,0)),And(GreaterThanOrEqual(key,4000)" in physical_plan(
        matched_df, "formatted"
    )


def test_interrupted_upsert_can_be_retried(spark, sample, tmp_path, monkeypatch):
    original_merge = KeyedTable.merge

    def merge_then_fail(table, batch):
        original_merge(table, batch)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        intake.cohort_upsert(spark, sample, str(tmp_path))
    result = intake.cohort_upsert(spark, sample, str(tmp_path))
    assert_matches_sql(result, sample, intake_sql.COHORT_AFTER_UPDATES)
