"""Tests for source mixing: hand-computed water-filling targets and sampling invariants."""

from collections import Counter
from dataclasses import replace

import pytest

from cohortwatch.llm import queries
from cohortwatch.llm.mixing import Mix, weights_by_name, round_robin_weights
from tests.llm.corpus import split_words, prose, table, canonicalize_rows

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *((n, prose(n, 1 + n % 19), "hot") for n in range(1900)),
    *((2000 + n, prose(n, 100), "mid") for n in range(30)),
    (3000, prose(1, 10), "Tiny"),
    (3000, prose(1, 10), "Tiny"),
    (3001, None, "Tiny"),
    (3002, " \n", "void"),
    (None, prose(2, 980), None),
]


def test_clamping_one_source_can_push_the_next_over_its_cap(spark):
    rows = [(1, prose(1, 10), "a"), (2, prose(2, 120), "b"), (3, prose(3, 870), "c")]
    plan = Mix(round_robin_weights([1])).plan(table(spark, rows, SCHEMA))
    # An equal split is 333 each. Capping a at 30 raises b to 485, above its cap of 360.
    actual = [(row.target, row.copies) for row in sorted(plan.collect())]
    assert actual == [(30, 3), (360, 3), (610, 1)]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark, many_slices):
    names = ["", "Z", "a", "a10", "a2", "é", "￿", "😀", None]
    sources = table(spark, [(name,) for name in names], "source string").select(
        "source"
    )
    weights = dict(round_robin_weights([1, 2, 3])(sources).collect())
    assert [weights[name] for name in names] == [1, 2, 3] * 3


def test_each_source_is_within_half_a_document_of_its_target(spark):
    plan = queries.MIX.plan(table(spark, ROWS, SCHEMA)).collect()
    # Of 23,000 words, Tiny, void and null are capped at 60, 0 and 2,940, then mid at 9,000.
    targets = {"Tiny": 60, "hot": 11_000, "mid": 9000, "void": 0, None: 2940}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, _ in ROWS]
    assert canonicalize_rows(
        (row.doc_id, row.size) for row in plan
    ) == canonicalize_rows(sizes)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - target) <= max(row.size for row in source_rows) / 2
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_small_documents_fill_budget_when_large_ones_would_exceed_it(spark):
    rows = [(n, prose(n, size), "a") for n, size in enumerate([2000] * 20 + [70, 30])]
    plan = Mix(round_robin_weights([1]), budget=101 / 40_100).plan(
        table(spark, rows, SCHEMA)
    )
    assert sum(row.size * row.copies for row in plan.collect()) == 100


def test_sample_matches_plan_regardless_of_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs = table(spark, ROWS, SCHEMA)
    planned_copies = Counter()
    for row in queries.MIX.plan(table(spark, ROWS[::-1], SCHEMA, parts=7)).collect():
        planned_copies[row.doc_id] += row.copies
    monkeypatch.setattr("cohortwatch.llm.mixing._BROADCAST_BYTES", 0)
    sampled_rows = queries.MIX.sample(docs).collect()
    assert Counter(row.doc_id for row in sampled_rows) == planned_copies
    assert set(sampled_rows) <= set(docs.collect())
    assert set(replace(queries.MIX, seed=1).sample(docs).collect()) != set(sampled_rows)


def test_oversized_budget_respects_caps_and_excludes_unweighted_sources(spark):
    rows = [(1, prose(1, 50_000), "a"), (2, "x y", None), (3, "z", "other")]
    mix = Mix(weights_by_name({"a": 0.7, None: 0.3}), budget=10, max_epochs=2)
    plan = sorted(mix.plan(table(spark, rows, SCHEMA)).collect())
    assert [row.copies for row in plan] == [2, 2, 0]


def test_empty_input_returns_empty_mix(spark):
    assert queries.MIX.sample(table(spark, [], SCHEMA)).collect() == []


def test_targets_sum_to_total_word_count_on_sample_data(spark, sample):
    rows = queries.source_mix(spark, sample).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(
        row.taken <= 3 * row.size and row.target <= 3 * row.source_size for row in rows
    )
