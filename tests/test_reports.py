"""Tests for retention report edge cases and user-defined reports."""

from cohortwatch.plans import reports
from tests.brute_force import read_csv_rows
from tests.builders import collect_tuples
from tests.execution import physical_plan


def test_reports_follow_documented_sort_order(spark, sample):
    *years, last = (
        row[0] for row in collect_tuples(reports.retention_by_cohort(spark, sample))
    )
    assert (years, last) == (sorted(years), None)
    rates = [
        row.retention_pct
        for row in reports.retention_by_first_gen(spark, sample).collect()
    ]
    assert rates == sorted(rates, reverse=True)


def test_single_report_preserves_existing_temp_view(spark, sample):
    spark.range(3).createOrReplaceTempView("students")
    assert reports.retention_by_cohort(spark, sample).count() > 0
    assert spark.table("students").columns == ["id"]


def test_report_prunes_unused_columns(spark, sample):
    plan = physical_plan(reports.retention_by_cohort(spark, sample), "formatted")
    assert "ReadSchema: struct<entry_cohort:int,retained_to_year2:int>" in plan


def test_global_ntile_does_not_shuffle(spark, sample):
    assert "Exchange" not in physical_plan(reports.global_ntile(spark, sample))


def test_dashboard_rerun_overwrites_previous_output(spark, sample, tmp_path):
    reports.retention_dashboard(spark, sample, str(tmp_path))
    reports.retention_dashboard(spark, sample, str(tmp_path))
    written_keys = [
        (row["panel"], row["segment"])
        for row in read_csv_rows(tmp_path / "reports/dashboard")
    ]
    assert len(written_keys) == len(set(written_keys)) == 16
