"""Tests for permutation importance against an in-memory reference implementation."""

import numpy as np
import pandas as pd
import pytest
from cohortwatch.operators import metrics
from cohortwatch.plans import scoring
from cohortwatch.schema import CATEGORICAL_FEATURES, FEATURES
from cohortwatch.sources.tables import read_table
from tests.brute_force import read_complete_students, reference_roc_auc


def test_permutation_importance_matches_in_memory_reference(spark, warehouse):
    holdout = read_complete_students(warehouse).query("entry_cohort == 2023")
    contributions = {name: np.zeros(len(holdout)) for name in FEATURES}
    for term in pd.read_parquet(f"{warehouse}/model_terms.parquet").itertuples():
        if term.feature in contributions:
            x = holdout[term.feature]
            x = (
                x.astype(str) == term.category
                if term.feature in CATEGORICAL_FEATURES
                else x
            )
            contributions[term.feature] += (
                term.weight * (x - term.center) / term.spread
            ).to_numpy()

    def compute_auc(logits):
        with np.errstate(over="ignore"):
            return reference_roc_auc(
                1 / (1 + np.exp(logits)), 1 - holdout.retained_to_year2
            )

    retention_logits = sum(contributions.values())
    baseline = compute_auc(retention_logits)
    rng = np.random.default_rng(0)

    actual = {
        row.feature: row
        for row in scoring.permutation_importance(spark, warehouse).collect()
    }
    for feature, contribution in contributions.items():
        aucs = [
            compute_auc(retention_logits - contribution + rng.permutation(contribution))
            for _ in range(200)
        ]
        row = actual[feature]
        assert (row.n, row.baseline_auc) == (len(holdout), pytest.approx(baseline))
        assert row.importance == pytest.approx(
            baseline - np.mean(aucs), abs=0.4 / row.n**0.5
        )
    assert actual["distance_from_home_mi"].importance == 0
