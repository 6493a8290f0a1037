"""End-to-end tests for the CLI and warehouse jobs."""

import json

import pandas as pd
import pytest

from cohortwatch.cli import main
from cohortwatch.plans import catalog
from cohortwatch.schema import FEATURES
from tests.brute_force import (
    read_csv_rows,
)


def read_summary(output_dir):
    (summary_path,) = (output_dir / "summary").glob("*.json")
    return json.loads(summary_path.read_text())


def test_warehouse_jobs_run_by_name(spark, sample, tmp_path):
    for name in "cohort_overview", "at_risk_list":
        main(["job", name, "--warehouse", sample, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "results" / "cohort_overview")) == 1
    assert read_csv_rows(tmp_path / "at_risk_list" / "at_risk_students")
    assert all(catalog.get_job_description(name).endswith(".") for name in catalog.JOBS)


def test_cli_reports_missing_columns_without_traceback(spark, tmp_path):
    (tmp_path / "cohort.csv").write_text("student_id\n1\n")
    with pytest.raises(SystemExit, match="missing: entry_cohort, major"):
        main(
            [
                "train",
                "--cohort",
                str(tmp_path / "cohort.csv"),
                "--output",
                str(tmp_path),
            ]
        )
