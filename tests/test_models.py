"""Tests for model training, tuning, persistence and scoring."""

import numpy as np
import pandas as pd
import pytest
from cohortwatch.models.features import Term
from cohortwatch.models.forest import (
    DEFAULT_LIMITS,
    ForestData,
    ForestLimits,
    ForestSettings,
    fit_forest,
)
from cohortwatch.models.linear import LinearModel, fit_logistic
from cohortwatch.models.store import load_model, save_model
from cohortwatch.operators.cohorts import get_training_set
from cohortwatch.plans import scoring
from cohortwatch.sources.tables import read_table
from tests.builders import (
    build_warehouse,
    frame,
    student,
    create_students_df,
    collect_tuples,
)

SMALL_FOREST = ForestSettings(n_trees=10, max_depth=4)


@pytest.fixture(scope="module")
def students(spark, sample):
    return read_table(spark, sample, "students")


def predict_risks(model, students_df):
    return [
        row.risk for row in model.score(students_df).orderBy("student_id").collect()
    ]


@pytest.mark.parametrize("fit", [fit_logistic, fit_forest])
def test_training_requires_both_classes(spark, fit):
    with pytest.raises(ValueError, match="both outcomes"):
        fit(create_students_df(spark, [student(1), student(2)]))


def test_forest_limits_control_depth_partitions_and_subforest_sizes(students):
    limits = ForestLimits(depth=2, task_rows=500, task_cells=2000)
    data = ForestData.prepare(get_training_set(students), limits)
    subforests = data.grow(ForestSettings(n_trees=7)).groves.stages
    assert data.examples.rdd.getNumPartitions() == 3
    assert [[tree.depth for tree in subforest.trees] for subforest in subforests] == [
        [2] * 4,
        [2] * 3,
    ]
    assert DEFAULT_LIMITS.tasks(10**10) == 40_000 and DEFAULT_LIMITS.grove_sizes(
        100, 10**10
    ) == [50, 50]


def test_model_with_50k_terms_scores_after_save_and_load(spark, tmp_path):
    model = LinearModel({Term("major", str(i)): i / 50_000 for i in range(50_000)})
    loaded_model = load_model(spark, save_model(spark, model, str(tmp_path)))
    students_df = create_students_df(
        spark, [student(1, major="25000"), student(2, major="new")]
    )
    assert predict_risks(loaded_model, students_df) == pytest.approx(
        [1 / (1 + np.exp(0.5)), 0.5]
    )


def test_missing_feature_columns_use_defaults(spark, tmp_path):
    model_path = f"{build_warehouse(tmp_path)}/model_terms.parquet"
    baseline_row = scoring.score_students(
        create_students_df(spark, [student(1)]), model_path
    ).first()
    input_df = frame(
        spark, [(1, None), (2, 1.8)], "student_id BIGINT, first_term_gpa DOUBLE"
    )
    all_defaults_row, low_gpa_row = (
        scoring.score_students(input_df, model_path).orderBy("student_id").collect()
    )
    assert (all_defaults_row.n_defaulted, low_gpa_row.n_defaulted) == (9, 8)
    assert low_gpa_row.risk > all_defaults_row.risk == baseline_row.risk


def test_reasons_exclude_features_that_do_not_increase_risk(spark, tmp_path):
    model = load_model(spark, f"{build_warehouse(tmp_path)}/model_terms.parquet")
    students = [
        student(1, major="Law", age=60),
        student(2, first_gen=1, first_term_gpa=2.6),
    ]
    reasons_df = model.reasons(create_students_df(spark, students), "student_id", 3)
    assert [row[:3] for row in collect_tuples(reasons_df)] == [
        (2, 1, "first_gen"),
        (2, 2, "major"),
        (2, 3, "first_term_gpa"),
    ]
