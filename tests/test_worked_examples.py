"""Check reports and outreach metrics against hand-computed results for eight synthetic students."""

import math

import pytest

from cohortwatch.plans import evaluation, features, intake, outreach, reports, scoring
from tests.builders import BASE_TIMESTAMP, build_warehouse, student, collect_tuples

RECORD_COLUMNS = "entry_cohort major first_gen weekly_lms_logins first_term_gpa retained_to_year2".split()
RECORDS = {
    1: (2023, "Art", 1, -1, 2.0, 0),
    2: (2023, "Art", 0, 3, 2.5, 1),
    3: (2023, "Law", 1, 3, 0.0, 0),
    4: (2023, "Law", None, 6, 4.5, 0),
    5: (2023, None, 0, 9, 4.0, 1),
    6: (2023, "Art", 9, 12, None, None),
    7: (2022, "Art", 0, 10, 2.0, 1),
    8: (None, "Zoo", 0, None, 3.1, None),
}
# Model a ranks the holdout students (1 to 5) as 1, 2, 3, 5, 4; student_id breaks the tie at 0.7.
RISKS = {
    "a": {1: 0.9, 2: 0.7, 3: 0.7, 4: 0.1, 5: 0.4, 6: 1.0, 7: 0.5},
    "b": {1: None, 2: 0.6, 3: 0.6},
    "c": {1: 0.3},
}


def make_score_log(risks_by_model):
    return [
        {
            "student_id": student_id,
            "model_name": model_name,
            "risk": risk,
            "scored_at": BASE_TIMESTAMP,
        }
        for model_name, risks_by_student in risks_by_model.items()
        for student_id, risk in risks_by_student.items()
    ]


@pytest.fixture(scope="module")
def college(tmp_path_factory):
    students = [
        student(student_id, **dict(zip(RECORD_COLUMNS, values)))
        for student_id, values in RECORDS.items()
    ]
    warehouse_dir = tmp_path_factory.mktemp("college")
    return build_warehouse(
        warehouse_dir, students=students, model_scores=make_score_log(RISKS) * 2
    )


def collect_model_a_rows(df, *sort_columns):
    return collect_tuples(
        df.filter("model_name = 'a'").drop("model_name"), *sort_columns
    )


def test_engagement_contrast(spark, college):
    assert collect_tuples(reports.engagement_contrast(spark, college)) == [
        (3, 3, 1 / 3, 1.0, True)
    ]


def test_minimum_budget_per_recall_target(spark, college):
    assert collect_model_a_rows(
        outreach.budget_for_recall_target(spark, college), "target_pct"
    ) == [
        (25, 1, 1, 0.2, 1.0, 0.9),
        (50, 3, 2, 0.6, 2 / 3, 0.7),
        (75, 5, 3, 1.0, 0.6, 0.1),
        (90, 5, 3, 1.0, 0.6, 0.1),
    ]


def test_gains_with_fewer_students_than_deciles(spark, college):
    assert collect_model_a_rows(
        outreach.risk_decile_gains(spark, college), "decile"
    ) == [
        (1, 1, 1, 0.9, 1.0, 1 / 3),
        (2, 1, 0, 0.7, 0.0, 1 / 3),
        (3, 1, 1, 0.7, 1.0, 2 / 3),
        (4, 1, 0, 0.4, 0.0, 2 / 3),
        (5, 1, 1, 0.1, 1.0, 1.0),
    ]


def test_outreach_overlap_with_single_student_lists(spark, college):
    assert collect_tuples(
        outreach.outreach_list_overlap(spark, college), "model_a", "model_b"
    ) == [
        ("a", "b", 0, 1, 1, 0, 1, 0),
        ("a", "c", 1, 0, 0, 1, 0, 0),
        ("b", "c", 0, 1, 1, 0, 0, 1),
    ]


def test_outreach_overlap_with_201_models(spark, tmp_path):
    score_log = make_score_log({f"{i:03}": {i % 2: 0.5} for i in range(201)})
    warehouse = build_warehouse(
        tmp_path, students=[student(0), student(1)], model_scores=score_log
    )
    pairs = outreach.outreach_list_overlap(spark, warehouse).collect()
    assert len(pairs) == 201 * 200 // 2
    assert all(
        row.n_both == (int(row.model_a) % 2 == int(row.model_b) % 2) for row in pairs
    )


def test_fairness_with_single_student_budget(spark, college):
    fairness_df = (
        outreach.fairness_by_budget(spark, college)
        .filter("k_frac = 0.3")
        .drop("k_frac")
    )
    assert collect_model_a_rows(fairness_df, "first_gen") == [
        (None, 1, 0, 1, 0, 0.0, 0.0, 0.0),
        (0, 2, 0, 0, 0, 0.0, 0.0, 0.0),
        (1, 2, 1, 2, 1, 0.5, 1.0, 0.5),
    ]


def test_outreach_list_by_major(spark, college):
    outreach_df = outreach.outreach_list_by_major(spark, college)
    assert collect_model_a_rows(outreach_df, "student_id") == [
        (3, 2023, "Law", 2, 1, 0.7),
        (5, 2023, None, 1, 1, 0.4),
        (6, 2023, "Art", 3, 1, 1.0),
        (7, 2022, "Art", 1, 1, 0.5),
    ]


def test_score_coverage(spark, college):
    assert collect_tuples(
        evaluation.score_coverage(spark, college), "model_name", "entry_cohort"
    ) == [
        ("a", 2022, 1, 0, 0, 1.0),
        ("a", 2023, 6, 0, 0, 1.0),
        ("b", 2023, 2, 1, 3, 2 / 6),
        ("c", 2023, 1, 0, 5, 1 / 6),
    ]


def test_cube_distinguishes_subtotals_from_nulls(spark, college):
    cube_df = reports.retention_segment_cube(spark, college).filter(
        "rolled_up IN (3, 7)"
    )
    assert collect_tuples(cube_df, "rolled_up", "entry_cohort") == [
        (3, None, None, None, 1, None, 5000.0, 3.1),
        (3, 2022, None, None, 1, 100.0, 5000.0, 2.0),
        (3, 2023, None, None, 6, 40.0, 5000.0, 2.6),
        (7, None, None, None, 8, 50.0, 5000.0, pytest.approx(18.1 / 7)),
    ]


def test_ranked_segments_sorts_null_rates_last(spark, college):
    assert collect_tuples(reports.ranked_segments(spark, college)) == [
        (1, None, 1, 100.0),
        (2, "Art", 4, 66.7),
        (3, "Law", 2, 0.0),
        (4, "Zoo", 1, None),
    ]
    tied_df = reports.ranked_segments(spark, college, "first_gen", best_first=False)
    assert [row[1] for row in collect_tuples(tied_df)] == [1, None, 0, 9]


@pytest.mark.parametrize(
    ("panel", "series"),
    [
        (
            reports.panel_gpa_band,
            {
                "(0.0, 2.0]": (2, 50),
                "(2.0, 2.5]": (1, 100),
                "(3.0, 3.5]": (1, None),
                "(3.5, 4.0]": (1, 100),
            },
        ),
        (reports.panel_first_gen, {"First-gen": (2, 0), "Continuing-gen": (5, 100)}),
        # The login counts -1, 3, 3, 6, 9, 10 and 12 have quartiles 3, 6 and 9.5.
        (
            reports.panel_engagement_quartile,
            {
                "Q1": (3, pytest.approx(100 / 3)),
                "Q2": (1, 0),
                "Q3": (1, 100),
                "Q4": (2, 100),
            },
        ),
        (reports.panel_entry_cohort, {"2022": (1, 100), "2023": (6, 40)}),
    ],
    ids=["grades", "first-gen", "engagement", "year"],
)
def test_dashboard_series(spark, college, panel, series):
    assert {row.segment: row[2:] for row in panel(spark, college).collect()} == series


def test_feature_drift_with_single_training_student(spark, college):
    drift = {
        row.feature: row[1:] for row in features.feature_drift(spark, college).collect()
    }
    assert drift["age"] == (0, 0)
    assert drift["weekly_lms_logins"] == (1, 3)
    assert drift["first_term_gpa"] == pytest.approx((1 / 3, 2))
    assert drift["major"] == pytest.approx((1 / 3, 1))
    assert drift["first_gen"] == pytest.approx((2 / 3, 2))


def test_propensity_score_formula(spark, college):
    scores = dict(scoring.propensity_score(spark, college).collect())
    # Logit for student 1: 1.9 - 0.85 - 0.09 - 0.56 - 0.45 - 0.3; the baseline 15 credits add 0.
    assert scores[1] == pytest.approx(1 / (1 + math.exp(0.35)))
    assert [
        student_id for student_id, score in sorted(scores.items()) if score is None
    ] == [4, 6, 8]


def test_bounded_values_clamps_to_range_and_preserves_nulls(spark, college):
    clamped_df = intake.bounded_values(spark, college).filter(
        "student_id IN (1, 3, 4, 6, 8)"
    )
    result = clamped_df.orderBy("student_id").select(
        "weekly_lms_logins", "first_term_gpa", "n_changed"
    )
    assert collect_tuples(result) == [
        (0, 2.0, 1),
        (3, 0.0, 0),
        (6, 4.0, 1),
        (12, None, 0),
        (None, 3.1, 0),
    ]
