"""Tests for exact and approximate ROC AUC and PR AUC, confidence intervals and calibration."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cohortwatch.operators import bootstrap, metrics
from cohortwatch.operators.bootstrap import auc_interval
from cohortwatch.operators.calibration import fit_sigmoids
from cohortwatch.operators.comparison import compare_roc_auc
from cohortwatch.operators.metrics import (
    compute_auc_metrics,
    estimate_auc_metrics,
    compute_roc_curve,
)
from cohortwatch.operators.score_log import MODEL_KEYS
from cohortwatch.plans import evaluation
from cohortwatch.plans.inputs import read_holdout_scores
from tests.brute_force import (
    reference_average_precision,
    fit_newton_logistic,
    reference_roc_auc,
)
from tests.builders import collect_tuples
from tests.execution import physical_plan

TIED_SCORES = (
    [0.9, 0.8, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    [1, 1, 0, 1, 0, 1, 0, 0, 0, 0],
)


def create_scores_df(spark, **models):
    """Create a scores DataFrame from one (risk scores, dropout labels) pair per model."""
    model_pdfs = [
        pd.DataFrame(
            {"model_name": name, "risk": np.array(risk, float), "dropout": dropout}
        )
        for name, (risk, dropout) in models.items()
    ]
    scores_pdf = pd.concat(model_pdfs).rename_axis("student_id").reset_index()
    return spark.createDataFrame(pa.Table.from_pandas(scores_pdf))


def make_noisy_scores(n, seed=0):
    rng = np.random.default_rng(seed)
    risk = rng.random(n)
    return risk, (rng.random(n) < 0.6 * risk**2).astype(int)


def test_tied_scores_get_half_credit_and_share_a_threshold(spark, many_slices):
    assert collect_tuples(
        compute_auc_metrics(create_scores_df(spark, tied=TIED_SCORES), decimals=4)
    ) == [(10, 4, 0.875, 0.7917)]


def test_auc_metrics_match_reference_under_monotonic_transform(spark, many_slices):
    risk, dropout = make_noisy_scores(400)
    risk = risk.round(2)
    scores_df = create_scores_df(
        spark, plain=(risk, dropout), stretched=(np.exp(9 * risk) - 50, dropout)
    )
    for row in compute_auc_metrics(scores_df, MODEL_KEYS).collect():
        assert row.roc_auc == pytest.approx(reference_roc_auc(risk, dropout))
        assert row.pr_auc_dropout == pytest.approx(
            reference_average_precision(risk, dropout)
        )


def test_undefined_auc_metrics_are_null_for_single_class_input(spark):
    scores_df = create_scores_df(
        spark, leavers=([0.1, 0.2], [1, 1]), stayers=([0.1], [0])
    )
    assert collect_tuples(
        compute_auc_metrics(scores_df, MODEL_KEYS, 4), "model_name"
    ) == [
        ("leavers", 2, 2, None, 1.0),
        ("stayers", 1, 0, None, None),
    ]


def test_auc_metrics_handle_pair_counts_beyond_int64(spark, monkeypatch):
    counts_df = metrics.outcomes_by_risk(create_scores_df(spark, tied=TIED_SCORES))
    large_counts_df = counts_df.withColumns(
        {name: col(name) * 10**11 for name in ("dropouts", "retained")}
    )
    monkeypatch.setattr(metrics, "outcomes_by_risk", lambda scored, by: large_counts_df)
    assert collect_tuples(compute_auc_metrics(large_counts_df, decimals=4)) == [
        (10**12, 4 * 10**11, 0.875, 0.7917)
    ]


def test_auc_estimates_are_within_tolerance_across_score_distributions(spark):
    risk, dropout = make_noisy_scores(3000)
    distributions = {
        "even": risk,
        "narrow": 0.5 + risk * 1e-9,
        "beyond": 900 * risk,
        "few": risk.round(1),
    }
    scores_df = create_scores_df(
        spark, **{name: (scores, dropout) for name, scores in distributions.items()}
    )
    actual = estimate_auc_metrics(
        scores_df, MODEL_KEYS, evaluation.MONITORING_TOLERANCES
    ).collect()
    assert sorted(row.model_name for row in actual) == sorted(distributions)
    for row in actual:
        scores = distributions[row.model_name]
        assert (row.n, row.n_dropouts) == (3000, dropout.sum())
        assert row.roc_auc == pytest.approx(
            reference_roc_auc(scores, dropout), abs=0.002
        )
        assert row.pr_auc_dropout == pytest.approx(
            reference_average_precision(scores, dropout), abs=0.01
        )


def test_approx_metrics_match_reference_for_every_logged_model(spark, warehouse):
    by_model = read_holdout_scores(spark, warehouse).toPandas().groupby("model_name")
    actual = evaluation.approx_model_metrics(spark, warehouse).collect()
    assert len(actual) == len(by_model)
    for row in actual:
        group = by_model.get_group(row.model_name)
        assert row.n == len(group)
        assert row.roc_auc == pytest.approx(
            reference_roc_auc(group.risk, group.dropout), abs=0.002
        )
        assert row.pr_auc_dropout == pytest.approx(
            reference_average_precision(group.risk, group.dropout), abs=0.01
        )


def test_roc_curve_starts_at_origin_and_drops_intermediate_points(spark, many_slices):
    scores_df = create_scores_df(spark, model=(range(1, 7), [0, 0, 0, 0, 1, 1]))
    assert collect_tuples(compute_roc_curve(scores_df), "point_no") == [
        (0, None, 0.0, 0.0),
        (1, 1.0, 0.0, 0.25),
        (2, 4.0, 0.0, 1.0),
        (3, 6.0, 1.0, 1.0),
    ]


def test_auc_interval_matches_row_level_bootstrap(spark, many_slices, monkeypatch):
    monkeypatch.setattr(bootstrap, "BLOCK_RISKS", 16)
    risk, dropout = make_noisy_scores(300)
    risk = risk.round(2)
    resample_indices = np.random.default_rng(1).integers(300, size=(3000, 300))
    bootstrap_aucs = [
        reference_roc_auc(risk[indices], dropout[indices])
        for indices in resample_indices
    ]
    std_error = np.std(bootstrap_aucs)

    scores_df = create_scores_df(spark, model=(risk, dropout), stayers=([0.5], [0]))
    (row,) = auc_interval(scores_df, MODEL_KEYS).collect()
    assert (row.n, row.roc_auc) == (
        300,
        pytest.approx(reference_roc_auc(risk, dropout)),
    )
    assert row.std_error == pytest.approx(std_error, rel=0.15)
    bounds = np.quantile(bootstrap_aucs, [0.025, 0.975])
    assert [row.ci_low, row.ci_high] == pytest.approx(bounds, abs=std_error / 2)
    assert auc_interval(scores_df.repartition(3), MODEL_KEYS).collect() == [row]


def test_bootstrap_intervals_contain_every_non_null_auc(spark, warehouse):
    exact_aucs = dict(
        collect_tuples(
            evaluation.roc_auc(spark, warehouse).dropna().drop("n", "n_dropouts")
        )
    )
    actual = evaluation.bootstrap_auc_interval(spark, warehouse).collect()
    assert {row.model_name: round(row.roc_auc, 4) for row in actual} == exact_aucs
    for row in actual:
        if row.model_name == "flat":
            assert (row.std_error, row.ci_low, row.ci_high) == (0, 0.5, 0.5)
        else:
            assert 0 <= row.ci_low < row.roc_auc < row.ci_high <= 1


def assert_auc_difference_matches_reference(row, scores_pdf):
    risks = scores_pdf.pivot(
        index=["student_id", "dropout"], columns="model_name", values="risk"
    )
    paired_risks = risks[[row.model_name, row.leader]].dropna()
    positives, negatives = (
        paired_risks.xs(label, level="dropout").to_numpy() for label in (1, 0)
    )
    concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
    diff = concordance[..., 1] - concordance[..., 0]
    std_error = (
        sum(diff.mean(axis).var(ddof=1) / diff.shape[1 - axis] for axis in (0, 1))
        ** 0.5
    )
    bounds = diff.mean() - 1.959964 * std_error, diff.mean() + 1.959964 * std_error
    expected = (
        len(paired_risks),
        *concordance.mean(axis=(0, 1)),
        diff.mean(),
        std_error,
        *bounds,
    )
    assert row[2:] == pytest.approx(expected, abs=1e-8)


def test_paired_comparison_against_best_model_matches_reference(spark, sample):
    scores_pdf = read_holdout_scores(spark, sample).toPandas()
    actual = evaluation.paired_model_comparison(spark, sample).collect()
    assert len(actual) == scores_pdf.model_name.nunique() - 1
    assert {row.leader for row in actual} == {
        evaluation.best_model(spark, sample).first()[0]
    }
    for row in actual:
        assert_auc_difference_matches_reference(row, scores_pdf)


def test_paired_comparison_handles_tied_scores_and_minimal_overlap(
    spark, many_slices, nothing_is_small
):
    risk, dropout = make_noisy_scores(300)
    tied_scores = risk[:200].round(), dropout[:200]
    scores_df = create_scores_df(
        spark, best=(risk, dropout), tied=tied_scores, lone=(risk[:1], dropout[:1])
    )
    single_student_row, tied_row = (
        compare_roc_auc(scores_df, "best").orderBy("model_name").collect()
    )
    assert single_student_row[2:] == (1, *[None] * 6)
    assert_auc_difference_matches_reference(tied_row, scores_df.toPandas())


def assert_maximum_likelihood_fit(row, risk, dropout):
    risk = np.asarray(risk)
    dropout = np.asarray(dropout)
    intercept, slope = fit_newton_logistic(
        risk, dropout, np.ones(len(risk)), penalty=0.0
    )
    probability = 1 / (1 + np.exp(-(intercept + slope * risk)))
    brier_scores = np.mean((risk - dropout) ** 2), np.mean((probability - dropout) ** 2)
    assert row[1:] == pytest.approx(
        (len(risk), intercept, slope, *brier_scores), rel=1e-8
    )


def test_calibration_matches_maximum_likelihood_fit_on_sample(spark, sample):
    by_model = read_holdout_scores(spark, sample).toPandas().groupby("model_name")
    actual = evaluation.risk_calibration(spark, sample).collect()
    assert len(actual) == len(by_model)
    for row in actual:
        group = by_model.get_group(row.model_name)
        assert_maximum_likelihood_fit(row, group.risk, group.dropout)


def test_calibration_handles_ill_conditioned_and_degenerate_inputs(spark):
    risk, dropout = make_noisy_scores(200)
    ill_conditioned = {
        "nearly_separated": (np.arange(200) / 200, [0] * 99 + [1, 0] + [1] * 99),
        "inverted_points": (5000 - 900 * risk, dropout),
        "lone_outlier": ([*risk / 1000, 1.0], [*dropout, 0]),
    }
    degenerate = {
        "one_class": ([0.1, 0.9], [1, 1]),
        "constant": ([0.5, 0.5], [0, 1]),
        "separated": ([0.1, 0.9], [1, 0]),
        "touching": ([0.1, 0.5, 0.5, 0.9], [0, 0, 1, 1]),
    }
    fits_df = fit_sigmoids(create_scores_df(spark, **ill_conditioned, **degenerate))
    actual = {row.model_name: row for row in fits_df.collect()}
    for name, data in ill_conditioned.items():
        assert_maximum_likelihood_fit(actual[name], *data)
    for name in degenerate:
        assert (
            actual[name].intercept,
            actual[name].slope,
            actual[name].brier_after,
        ) == (None,) * 3
    assert actual["constant"].brier_before == 0.25


def test_calibration_converges_with_extreme_outliers(spark):
    risk, dropout = make_noisy_scores(200)
    models = {
        "plain": (risk, dropout),
        "extreme_dropout": ([*risk, 1e12], [*dropout, 1]),
        "extreme_stayer": ([*risk, 1e12], [*dropout, 0]),
        "both_ends": ([*risk, 1e12, -1e9], [*dropout, 1, 1]),
    }
    actual = {
        row.model_name: row
        for row in fit_sigmoids(create_scores_df(spark, **models)).collect()
    }
    for name, (risk, dropout) in models.items():
        z = actual[name].intercept + actual[name].slope * np.array(risk)
        residuals = np.where(
            dropout, -np.exp(-np.logaddexp(0, z)), np.exp(-np.logaddexp(0, -z))
        )
        for gradient_terms in residuals, residuals * risk:
            assert abs(gradient_terms.sum()) < 1e-11 * np.abs(gradient_terms).sum()
    assert actual["extreme_dropout"].slope == pytest.approx(actual["plain"].slope)


def test_roc_auc_matches_reference_across_partitions_and_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    models = {
        "tied": TIED_SCORES,
        "noisy": make_noisy_scores(300),
        "one_class": ([0.1, 0.9], [1, 1]),
    }
    actual = metrics.compute_roc_auc(
        create_scores_df(session, **models), MODEL_KEYS
    ).collect()
    expected = {
        name: [len(data[0]), sum(data[1]), reference_roc_auc(*data)]
        for name, data in models.items()
    }
    assert {
        name: pytest.approx(values, abs=1e-14) for name, *values in actual
    } == expected


def test_roc_auc_rounds_half_to_even(spark, many_slices):
    # One dropout ranks above 1 or 3 of 160 retained students, giving AUCs of 0.00625 and 0.01875.
    models = {f"above_{n}": ([*range(160), n - 0.5], [0] * 160 + [1]) for n in (1, 3)}
    actual_df = metrics.compute_roc_auc(
        create_scores_df(spark, **models), MODEL_KEYS, decimals=4
    )
    assert collect_tuples(actual_df, "model_name") == [
        ("above_1", 161, 1, 0.0062),
        ("above_3", 161, 1, 0.0188),
    ]


def test_pair_counts_within_sorted_run_are_exact_beyond_int64():
    large_count = 10**10 + 1
    counts = pa.record_batch(
        {"risk": [0.1, 0.2], "dropouts": [1, large_count], "retained": [large_count, 1]}
    )
    (run_totals,) = metrics._sum_runs([counts])
    assert run_totals["within"].to_pylist() == [
        large_count + large_count * (2 * large_count + 1)
    ]


def test_roc_curve_shuffles_sorted_rows_only_once(spark, many_slices):
    plan = physical_plan(
        compute_roc_curve(
            create_scores_df(spark, noisy=make_noisy_scores(300)), MODEL_KEYS
        )
    )
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize("cuts", [[], [0.9, 0.0, 0.5, 0.5, 7.0]])
def test_packed_roc_auc_matches_sort_based_auc_for_any_range_boundaries(
    spark, monkeypatch, cuts
):
    monkeypatch.setattr(metrics, "PACK_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    edge_case_risks = [None, -0.0, 0.0, 0.5, 0.5, float("inf"), float("nan")]
    rows = [
        ("odd", edge_case_risks[n % 7], [0, 1, 1, 0, None][n % 5]) for n in range(101)
    ]
    rows += [("spread", n * 37 % 101 / 100, int(n % 3 == 0)) for n in range(300)]
    rows += [("one_class", 0.1, 1), ("one_class", 0.9, 1)]
    scores_df = session.createDataFrame(
        rows, "model_name STRING, risk DOUBLE, dropout INT"
    )
    packed_auc_df = metrics.compute_roc_auc(scores_df, MODEL_KEYS, cuts=cuts)
    assert sorted(packed_auc_df.collect()) == sorted(
        metrics.compute_roc_auc(scores_df, MODEL_KEYS).collect()
    )


def test_range_boundaries_split_tightly_clustered_scores_evenly(spark, monkeypatch):
    monkeypatch.setattr(metrics, "RANGE_ROWS", 1000)
    df = spark.range(4000)
    boundaries = metrics.compute_range_boundaries(
        df, 4000, lambda sample_df: sample_df.selectExpr("id * 1e-15 AS risk")
    )
    assert [boundary * 1e15 for boundary in boundaries] == pytest.approx(
        [1000, 2000, 3000], abs=350
    )
