"""Tests for ingesting and validating cohort files, uploaded rosters and warehouse tables."""

import itertools

import pandas as pd
import pytest

from cohortwatch.plans import intake, reports
from cohortwatch.schema import LABEL, STUDENTS, MissingColumnsError
from cohortwatch.sources import rosters
from tests.builders import (
    BOM,
    HEADER,
    build_warehouse,
    make_roster_lines,
    student,
    collect_tuples,
)

RECORD = "2023,Business,19,0,3.2,15,6,5000,100,2.8,1"


def make_session_with_split_size(spark, max_partition_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


def test_validation_reports_all_missing_columns(spark, tmp_path):
    incomplete_pdf = pd.DataFrame([student(1)]).drop(columns=["age", LABEL])
    incomplete_pdf.to_parquet(tmp_path / "students.parquet")
    with pytest.raises(MissingColumnsError, match=f"age, {LABEL}"):
        intake.cohort_validation(spark, str(tmp_path))


@pytest.fixture
def uploads(tmp_path):
    """Build a warehouse of synthetic uploads with an invalid line for each rejection reason."""
    reversed_column_lines = [
        ",".join(reversed(line.split(","))) for line in (HEADER, f"1,{RECORD}")
    ]
    lines = [
        *make_roster_lines(
            1,
            f"{BOM}{HEADER}\r",
            f"1,{RECORD}\r",
            None,
            "\r",
            f'"2",{RECORD}',
            f'3,"{RECORD}',
            f"4,{RECORD},",
            f'"",{RECORD}',
            f"5,{RECORD.replace('5000', '$5000')}",
            f"2,{RECORD[:-1]}2",
            HEADER,
        ),
        *make_roster_lines(
            2,
            f"note,{reversed_column_lines[0]},note",
            f"x,{reversed_column_lines[1].replace('19', '20')},y",
        ),
        *make_roster_lines(3, f"{HEADER},age", f"6,{RECORD},19", f"7,{RECORD},19"),
        *make_roster_lines(4, "", HEADER),
    ]
    return build_warehouse(tmp_path / "warehouse", roster_lines=lines)


def assert_loads_uploads(spark, warehouse, output_dir):
    loaded_df = intake.csv_cohort_ingest(spark, warehouse, str(output_dir))
    lineage_df = loaded_df.select("student_id", "age", "file_id", "line_no")
    assert collect_tuples(lineage_df, "student_id") == [(1, 20, 2, 2), (2, 19, 1, 5)]
    quarantined_rows = collect_tuples(
        spark.read.parquet(str(output_dir / "quarantine")), "file_id", "line_no"
    )
    assert [row[:3] for row in quarantined_rows] == [
        (1, 6, "broken_quoting"),
        (1, 7, "wrong_field_count"),
        (1, 8, "missing_student_id"),
        (1, 9, "malformed_unmet_need_usd"),
        (1, 10, "invalid_label"),
        (1, 11, "malformed_student_id"),
        (3, 2, "header_mismatch"),
        (3, 3, "header_mismatch"),
        (4, 2, "header_absent"),
    ]
    assert quarantined_rows[0][3] == f'3,"{RECORD}'


def test_ingest_loads_or_quarantines_lines_idempotently(spark, uploads, tmp_path):
    intake.csv_cohort_ingest(spark, uploads, str(tmp_path))
    assert_loads_uploads(spark, uploads, tmp_path)


def test_uploads_load_when_headers_cannot_be_broadcast(
    spark, uploads, tmp_path, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(rosters, "LINES_PER_RUN", 3)
    assert_loads_uploads(spark, uploads, tmp_path)


def test_roster_rejections_are_counted_by_file_and_reason(spark, uploads):
    rejections = collect_tuples(
        intake.roster_rejections(spark, uploads), "file_id", "first_line_no"
    )
    assert len(rejections) == 8
    assert rejections[-2:] == [(3, "header_mismatch", 2, 2), (4, "header_absent", 1, 2)]


def test_sample_label_is_realistic_and_correlates_with_engagement(spark, sample):
    checks = {
        row.column_name: row
        for row in intake.cohort_validation(spark, sample).collect()
    }
    assert sorted(checks) == sorted(STUDENTS.names)
    assert checks[LABEL].n_invalid < 0.01 * checks[LABEL].n_rows
    assert 0.68 < reports.cohort_overview(spark, sample).first().retention_rate < 0.84
    assert reports.engagement_contrast(spark, sample).first().signal_present
