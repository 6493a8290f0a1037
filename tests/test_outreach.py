"""Tests for outreach budgets, risk thresholds, fairness metrics and advisor exports."""

import json

import pandas as pd
import pytest

from cohortwatch.operators import budgets
from cohortwatch.operators.score_log import MODEL_KEYS
from cohortwatch.plans import evaluation, outreach, scoring
from tests.brute_force import read_csv_rows
from tests.builders import (
    BASE_TIMESTAMP,
    build_warehouse,
    frame,
    student,
    collect_tuples,
)

SCORED_SCHEMA = (
    "model_name STRING, student_id BIGINT, risk DOUBLE, dropout INT, first_gen INT"
)


@pytest.fixture
def tied(spark, many_slices):
    risk = [0.9, 0.8, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
    dropout = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
    first_gen = [1, 0, 1, 1, 0, 0, 0, 1, 9, None]
    rows = zip(["model"] * 10, range(1, 11), risk, dropout, first_gen, strict=True)
    return frame(spark, rows, SCORED_SCHEMA)


def test_budget_breaks_ties_but_threshold_includes_them(tied):
    ranked_df = budgets.rank_by_risk(tied)
    within_budget_df = ranked_df.where(budgets.is_within_budget(0.2))
    flagged_df = budgets.flag_from_quantile(ranked_df, MODEL_KEYS, 0.8).where("flagged")
    assert sorted(row.student_id for row in within_budget_df.collect()) == [1, 2]
    assert sorted(row.student_id for row in flagged_df.collect()) == [1, 2, 3, 4]


def test_every_budget_selects_at_least_one_student(tied):
    assert collect_tuples(
        budgets.budget_curve(budgets.rank_by_risk(tied)), "k_frac"
    ) == [
        (0.05, 1, 1, 1.0, 0.25),
        (0.10, 1, 1, 1.0, 0.25),
        (0.15, 1, 1, 1.0, 0.25),
        (0.20, 2, 2, 1.0, 0.5),
        (0.30, 3, 2, 0.667, 0.5),
    ]


@pytest.mark.parametrize("share", [0, -0.1, 1.5])
def test_rejects_out_of_range_budget(share):
    with pytest.raises(ValueError, match="budget"):
        budgets.is_within_budget(share)


def test_recall_parity_covers_non_null_groups_with_zero_recall_if_no_dropouts(tied):
    flagged_df = budgets.flag_from_quantile(budgets.rank_by_risk(tied), MODEL_KEYS)
    parity_df = budgets.recall_parity(flagged_df, "first_gen", MODEL_KEYS).select(
        "first_gen", "recall"
    )
    assert collect_tuples(parity_df, "first_gen") == [(0, 0.5), (1, 1.0), (9, 0.0)]


def test_summary_json_matches_worked_example(spark, tmp_path):
    # Segments of a synthetic ranking of 1,400 students in descending risk order, as
    # (students, first-generation dropouts, other dropouts).
    segments = [
        (70, 46, 0),
        (70, 22, 12),
        (70, 0, 36),
        (70, 0, 28),
        (140, 45, 0),
        (980, 9, 118),
    ]
    students = []
    for size, first_gen_dropouts, other_dropouts in segments:
        for i in range(size):
            first_gen = int(i < first_gen_dropouts)
            retained = int(i >= first_gen_dropouts + other_dropouts)
            students.append(
                student(len(students), first_gen=first_gen, retained_to_year2=retained)
            )
    score_log = [
        {
            "student_id": i,
            "model_name": name,
            "risk": 1 - i / 1400,
            "scored_at": BASE_TIMESTAMP,
        }
        for name, n_scored in (("b", 1400), ("c", 1400), ("a", 3))
        for i in range(n_scored)
    ]
    warehouse = build_warehouse(
        tmp_path / "warehouse", students=students, model_scores=score_log
    )
    for _ in range(2):
        evaluation.summary_json_sink(spark, warehouse, str(tmp_path))

    (summary_path,) = (tmp_path / "summary").glob("*.json")
    summary = json.loads(summary_path.read_text())
    assert summary["best_model"] == "b"
    assert summary["models"]["a"] == {"roc_auc": None, "pr_auc_dropout": 1.0}
    assert [tuple(budget.values()) for budget in summary["intervention_budget"]] == [
        (0.05, 70, 0.657, 0.146),
        (0.10, 140, 0.571, 0.253),
        (0.15, 210, 0.552, 0.367),
        (0.20, 280, 0.514, 0.456),
        (0.30, 420, 0.45, 0.598),
    ]
    assert summary["fairness_dropout_recall"] == {
        "continuing_gen": 0.392,
        "first_gen": 0.557,
    }


def test_approx_thresholds_have_bounded_rank_error_and_exact_counts(spark, warehouse):
    score_log = (
        pd.read_parquet(f"{warehouse}/model_scores.parquet").dropna().drop_duplicates()
    )
    actual = outreach.approx_risk_threshold(spark, warehouse).collect()
    assert len(actual) == 5 * score_log.model_name.nunique()
    for name, fraction, n, threshold, n_flagged in actual:
        risks = score_log.risk[score_log.model_name == name]
        assert (n, n_flagged) == (len(risks), (risks >= threshold).sum())
        assert threshold in set(risks)
        assert (risks > threshold).sum() <= (fraction + 0.001) * n + 1
        assert n_flagged >= (fraction - 0.001) * n - 1


@pytest.mark.parametrize(
    ("job", "folder", "order"),
    [
        (outreach.at_risk_list, "at_risk_students", ["model_name", "list_rank"]),
        (scoring.current_cohort_outreach, "outreach", ["list_rank"]),
    ],
)
def test_lists_are_written_in_rank_order_and_overwrite_previous_output(
    spark, sample, tmp_path, many_slices, job, folder, order
):
    job(spark, sample, str(tmp_path))
    result_df = job(spark, sample, str(tmp_path))
    written_rows = read_csv_rows(tmp_path / folder)
    assert list(written_rows[0]) == result_df.columns
    expected = [row.student_id for row in result_df.orderBy(*order).collect()]
    assert [int(row["student_id"]) for row in written_rows] == expected
