"""Tests for the binned random forest used on large training sets, run on small synthetic data."""

from unittest.mock import Mock

import numpy as np
import pytest

from cohortwatch.models import binned_forest, splits
from cohortwatch.models.binned_forest import BinnedForest, score_together
from cohortwatch.models.forest import (
    ForestLimits,
    ForestSettings,
    fit_binned_forests,
    fit_forest,
)
from cohortwatch.models.splits import Bins, Block, Frontier, level_slice
from cohortwatch.models.store import load_model, save_model
from cohortwatch.operators.cohorts import filter_complete_students
from tests.builders import student, create_students_df, collect_tuples
from tests.execution import physical_plan

SHARDED_LIMITS = ForestLimits(cached_rows=0, shard_rows=250)
SETTINGS = ForestSettings(n_trees=12, max_depth=2)


@pytest.fixture(scope="module")
def train(spark):
    students = [
        student(
            n,
            age=n % 3,
            hs_gpa=n / 150,
            major="AB"[n % 2],
            retained_to_year2=int(n > 99),
        )
        for n in range(600)
    ]
    return filter_complete_students(create_students_df(spark, students))


@pytest.fixture(scope="module")
def forest(train):
    return fit_forest(train, SETTINGS, limits=SHARDED_LIMITS)


def predict_risks(model, students):
    return np.array(
        collect_tuples(model.score(students).select("student_id", "risk"), "student_id")
    )[:, 1]


@pytest.mark.parametrize(("min_leaf", "few_nodes"), [(1, 64), (9, 2)])
def test_every_split_minimizes_weighted_gini_impurity(monkeypatch, min_leaf, few_nodes):
    monkeypatch.setattr(splits, "_FEW_NODES", few_nodes)
    rng = np.random.default_rng(1)
    class_weights = np.array([2.0, 0.7])
    bins = Bins([[0.2, 0.5, 0.8], [0.5]], [5])
    columns = [rng.random(701), rng.random(701), rng.integers(5, size=701)]
    codes = bins.codes([*columns, rng.random(701) < columns[0]])
    blocks = [Block(bins, chunk) for chunk in np.array_split(codes, 2, axis=1)]
    bit_generator = np.random.SFC64(3)
    bootstrap_counts = np.concatenate([block.sample(bit_generator) for block in blocks])
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.2
    )
    split_masks = [np.zeros(701, bool), *(codes[0] <= code for code in range(4))]
    split_masks += [
        codes[1] <= 0,
        codes[1] <= 1,
        *(codes[2] == code for code in range(5)),
    ]
    split_features = [-1, 0, 0, 0, 0, 1, 1, 2, 3, 4, 5, 6]

    def weighted_class_counts(row_mask):
        return (
            np.bincount(codes[-1][row_mask], bootstrap_counts[row_mask], 2)
            * class_weights
        )

    def impurity(row_mask, split_id):
        child_masks = (
            row_mask & split_masks[split_id],
            row_mask & ~split_masks[split_id],
        )
        if (
            split_id
            and min(bootstrap_counts[mask].sum() for mask in child_masks) < min_leaf
        ):
            return np.inf
        return sum(
            totals.prod() / totals.sum()
            for totals in map(weighted_class_counts, child_masks)
            if totals.any()
        )

    tree, row_nodes = np.zeros(63, bins.dtype), np.zeros(701, int)
    for level in range(6):
        frontier = Frontier(bins, tree, level, [level])
        counts = frontier.count(blocks, np.random.SFC64(3))
        best_splits, retention_probs = frontier.choose(counts, class_weights, min_leaf)
        draws = np.random.default_rng([level]).random((len(frontier.open), 7))
        for node_id, feature_subset in zip(
            frontier.open, draws.argsort()[:, :3], strict=True
        ):
            candidate_splits = [
                0,
                *np.flatnonzero(np.isin(split_features, feature_subset)),
            ]
            min_impurity = min(
                impurity(row_nodes == node_id, split_id)
                for split_id in candidate_splits
            )
            assert impurity(
                row_nodes == node_id, best_splits[node_id]
            ) == pytest.approx(min_impurity)
        tree[level_slice(level)] = best_splits
        row_nodes += (
            2**level * np.array(split_masks)[best_splits[row_nodes], np.arange(701)]
        )
        assert Block(bins, codes).nodes(tree, level + 1).tolist() == row_nodes.tolist()
        for node_id in np.flatnonzero(~np.isnan(retention_probs)):
            totals = weighted_class_counts(row_nodes == node_id)
            assert retention_probs[node_id] == pytest.approx(totals[1] / totals.sum())
    assert len(set(row_nodes)) > 10


def test_large_training_set_is_binned_and_class_weighted(train, forest):
    assert isinstance(forest, BinnedForest) and forest.n_trees == 12
    assert [len(bin_edges) for bin_edges in forest.edges] == [2, 31, 0, 0, 0, 0, 0]
    dropout_risks, retained_risks = np.split(predict_risks(forest, train), [100])
    assert dropout_risks[:90].min() > retained_risks[20:].max()
    assert dropout_risks.mean() + retained_risks.mean() == pytest.approx(1, abs=0.05)


def test_binned_forest_is_independent_of_partitioning_and_row_order(train, forest):
    refitted = fit_forest(
        train.repartition(3).sortWithinPartitions("age"),
        SETTINGS,
        limits=SHARDED_LIMITS,
    )
    assert np.array_equal(refitted.questions, forest.questions)
    assert np.array_equal(refitted.staying, forest.staying)


def test_binned_forest_scores_match_after_save_and_load(spark, train, forest, tmp_path):
    loaded = load_model(spark, save_model(spark, forest, str(tmp_path)))
    assert (
        predict_risks(loaded, train).tolist() == predict_risks(forest, train).tolist()
    )
    unseen = [student(1, major="C"), student(2, major="a"), student(3, hs_gpa=-1.7e308)]
    first_risk, second_risk, outlier_risk = predict_risks(
        loaded, create_students_df(spark, unseen)
    )
    assert 0 <= first_risk == second_risk < outlier_risk <= 1


@pytest.mark.parametrize("crossed_cells", [0, 2**30])
def test_deep_level_counts_match_row_by_row_reference(monkeypatch, crossed_cells):
    monkeypatch.setattr(splits, "_CROSSED_CELLS", crossed_cells)
    rng = np.random.default_rng(2)
    bins = Bins([np.arange(1, 9) / 9] * 5, [6, 3])
    codes = bins.codes(
        [*rng.random((5, 999)), *(rng.integers(n, size=999) for n in (6, 3, 2))]
    )
    candidate_splits = [
        (col, code) for col, size in enumerate(bins.sizes) for code in range(size)
    ]
    candidate_masks = [
        codes[col] <= code if col < 5 else codes[col] == code
        for col, code in candidate_splits
    ]
    split_masks = np.array([np.zeros(999, bool), *candidate_masks])
    split_features = [*np.arange(45) // 9, *range(5, 14)]
    block = Block(bins, codes)
    tree = np.zeros(4095, bins.dtype)
    row_nodes = np.zeros(999, int)
    row_class_counts = (
        np.eye(2, dtype=int)[codes[-1]] * block.sample(np.random.SFC64(3))[:, None]
    )
    for level in range(12):
        frontier = Frontier(bins, tree, level, [level])
        feature_subsets = (
            np.random.default_rng([level])
            .random((len(frontier.open), 14))
            .argsort()[:, :4]
        )
        node_masks = frontier.open[:, None] == row_nodes
        child_masks = [
            node_masks[(feature_subsets == feature).any(axis=1)] & mask
            for feature, mask in zip(split_features, candidate_masks)
        ]
        counts = frontier.count([block], np.random.SFC64(3))
        assert np.array_equal(
            counts, np.concatenate([node_masks, *child_masks]) @ row_class_counts
        )
        tree[level_slice(level)] = best_splits = frontier.choose(counts, np.ones(2), 1)[
            0
        ]
        row_nodes += 2**level * split_masks[best_splits[row_nodes], np.arange(999)]
    assert (
        row_nodes.max() >= 2**11
        and block.nodes(tree, 12).tolist() == row_nodes.tolist()
    )


def test_scoring_forests_together_matches_scoring_individually(train):
    forests = fit_binned_forests(
        train, [ForestSettings(3, 1), SETTINGS], limits=SHARDED_LIMITS, cores=1
    )
    scored_df = score_together(forests, train)
    assert physical_plan(scored_df).count("ArrowEvalPython") == 1
    actual = np.array(
        collect_tuples(
            scored_df.select("forest", "student_id", "risk"), "forest", "student_id"
        )
    )
    assert actual[:, 2].tolist() == [
        risk for model in forests for risk in predict_risks(model, train)
    ]


def test_binned_forest_is_independent_of_core_count(train, forest):
    (single_core_forest,) = fit_binned_forests(
        train, [SETTINGS], limits=SHARDED_LIMITS, cores=1
    )
    assert np.array_equal(single_core_forest.questions, forest.questions)
    assert np.array_equal(single_core_forest.staying, forest.staying)


def make_random_block(rng, size, categories=(6, 3)):
    bins = Bins([np.arange(1, 9) / 9] * 3, categories)
    discrete_columns = [rng.integers(n, size=size) for n in (*categories, 2)]
    return Block(bins, bins.codes([*rng.random((3, size)), *discrete_columns]))


@pytest.mark.parametrize("size", [1, 64, 777])
def test_node_assignments_match_row_by_row_traversal(size):
    rng = np.random.default_rng(4)
    block = make_random_block(rng, size)
    candidate_splits = [
        (col, code)
        for col, n_bins in enumerate(block.bins.sizes)
        for code in range(n_bins)
    ]
    candidate_masks = [
        block.codes[col] <= code if col < 3 else block.codes[col] == code
        for col, code in candidate_splits
    ]
    split_masks = np.array([np.zeros(size, bool), *candidate_masks])
    tree = rng.integers(1, len(split_masks), size=2**14 - 1)
    row_nodes = np.zeros(size, int)
    for level in range(14):
        row_nodes += (
            2**level * split_masks[tree[level_slice(level)][row_nodes], np.arange(size)]
        )
        assert block.nodes(tree, level + 1).tolist() == row_nodes.tolist()


@pytest.mark.parametrize("categories", [(1, 1), (6, 3), (64, 2), (300, 3)])
def test_counts_are_independent_of_batch_size_and_aggregation_strategy(
    monkeypatch, categories
):
    block = make_random_block(np.random.default_rng(5), 999, categories)
    tree = np.zeros(31, block.bins.dtype)
    for level in range(5):
        frontier, results = Frontier(block.bins, tree, level, [level]), []
        for batch_size, node_threshold in (999, 0), (999, 32), (2, 32), (100, 0):
            monkeypatch.setattr(splits, "_TALLY_ROWS", batch_size)
            monkeypatch.setattr(splits, "_FEW_NODES", node_threshold)
            results.append(frontier.count([block], np.random.SFC64(3)))
        assert all(np.array_equal(counts, results[0]) for counts in results)
        tree[level_slice(level)] = frontier.choose(results[0], np.ones(2), 1)[0]


def test_tree_shared_by_forests_is_traversed_once():
    rng = np.random.default_rng(6)
    block = make_random_block(rng, 300)
    shared_trees, other_trees = rng.integers(1, 37, size=(2, 4, 2**9 - 1))
    forests = [
        BinnedForest(
            None, [], trees, rng.random((len(trees), trees.shape[1] + 1), np.float32)
        )
        for trees in (
            shared_trees[:, :7],
            shared_trees[:3],
            other_trees[:2, :7],
            shared_trees[:2, :255],
        )
    ]
    expected = []
    for forest in forests:
        leaves = np.array(
            [block.nodes(tree, forest.depth) for tree in forest.questions]
        )
        expected.append(
            1 - np.take_along_axis(forest.staying, leaves, 1).mean(0, dtype=float)
        )
    block.nodes = Mock(wraps=block.nodes)
    assert np.array_equal(binned_forest._score_block(block, forests).T, expected)
    assert block.nodes.call_count == 6
