"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortwatch.llm.components import EDGE_SCHEMA, to_star_edges, with_components
from cohortwatch.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.execution import physical_plan
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_words,
    prose,
    table,
    canonicalize_rows,
)

BASE_TEXT = prose(1, 900)
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(2, 40_000),
    *(f"{BASE_TEXT} {prose(seed, seed % 9)}" for seed in range(30)),
    *(prose(seed, 80) for seed in range(100, 120)),
    *["A hot COPY of one text"] * 20,
    "a  hot copy\nof one text",
]
ROWS = [
    *enumerate(TEXTS),
    (3, "one"),
    (None, BASE_TEXT),
    (None, prose(7, 50)),
    (None, prose(8, 50)),
]


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(63) if bits[bit]) - (bits[63] << 63)


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def expected():
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    groups = partition(fingerprints, find_pairs_within_radius(fingerprints))
    return [[row for row in hashed_rows if row[1] in group] for group in groups]


def smallest_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_groups_match_brute_force(spark, expected):
    expected_rows = [(*row, smallest_id(group)) for group in expected for row in group]
    assert any(len({fingerprint for _, fingerprint in group}) > 2 for group in expected)
    assert canonicalize_rows(
        near_duplicate_groups(create_documents_df(spark, ROWS)).collect()
    ) == canonicalize_rows(expected_rows)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs = create_documents_df(spark, ROWS)
    deduplicated = drop_near_duplicates(docs).collect()
    assert canonicalize_rows(row[:1] for row in deduplicated) == canonicalize_rows(
        [smallest_id(g)] for g in expected
    )
    assert set(deduplicated) <= set(docs.collect())


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_small_pool_and_tile_sizes_preserve_connected_components(
    spark, many_slices, radius
):
    rng, fingerprints = random.Random(radius), {0, -1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {1 << bit for bit in range(40)}
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius, pool_size=100, tile_size=4
    ).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_labels_components_of_chains_hubs_and_isolated_nodes(spark, many_slices):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((100, n) for n in range(101, 300)),
        (400, 400),
    ]
    nodes = spark.range(0, 402).toDF("node")
    labelled = with_components(
        nodes, "node", table(spark, edges + edges[:5], EDGE_SCHEMA)
    ).collect()
    components = {
        frozenset(r.node for r in labelled if r[1] == label) for _, label in labelled
    }
    assert (len(labelled), components) == (402, partition(range(402), edges))


def test_star_edges_preserve_connected_components():
    src, dst = np.random.default_rng(1).integers(-200, 200, (2, 250))
    nodes = range(-200, 200)
    assert partition(nodes, zip(*to_star_edges(src, dst))) == partition(
        nodes, zip(src, dst)
    )


def test_deduplication_shuffles_texts_once(spark, nothing_is_small):
    docs = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assert physical_plan(drop_near_duplicates(docs)).count("Exchange") == 2


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
