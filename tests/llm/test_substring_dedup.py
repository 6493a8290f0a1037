"""Tests for substring deduplication against a brute-force count of all sliding windows."""

from collections import Counter

import numpy as np
import pytest

from cohortwatch.llm import substring_dedup
from cohortwatch.llm.count_min import KEY_DTYPE, CountMinSketch
from cohortwatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    split_words,
    prose,
    canonicalize_rows,
)

PASSAGE = prose(1, 35)
ALMOST = prose(2, 34)
COMMON = prose(3, 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"before {PASSAGE} after",
    PASSAGE.replace(" ", " \n\t"),
    PASSAGE.upper(),
    f"x {ALMOST} y",
    f"z {ALMOST} w",
    f"{prose(4, 50)} between {prose(4, 50)}",
    "echo " * 36,
    "once " * 35,
    f"{prose(5, 30_000)} {COMMON}",
    *(f"{prose(seed, 40)} {COMMON} {prose(-seed, 3)}" for seed in range(10, 40)),
]
ROWS = [
    *enumerate(TEXTS),
    (90, prose(6, 40)),
    (90, prose(6, 40)),
    (None, COMMON),
    (None, "a"),
]


def reference_dedup(rows, width):
    tokenized = [split_words(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        starts = [i for i, window in enumerate(doc_windows) if counts[window] > 1]
        removed_positions = {i + offset for i in starts for offset in range(width)}
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 9000},
        {"block_bytes": 50_000, "counters_per_window": 0.001},
        {"width": 2},
    ],
    ids=["one block", "many blocks", "saturated sketch", "short windows"],
)
def test_deduplication_matches_brute_force(spark, options):
    actual = remove_repeated_passages(
        create_documents_df(spark, ROWS), **options
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        reference_dedup(ROWS, options.get("width", 35))
    )


@pytest.mark.parametrize("joins", ["many_slices", "nothing_is_small"])
def test_heavily_duplicated_rows_are_capped_at_two_copies_per_block(
    spark, monkeypatch, request, joins
):
    request.getfixturevalue(joins)
    row_counts = []
    original_in_blocks = substring_dedup._in_blocks

    def spy_in_blocks(*args):
        row_counts.append(args[-1].count())
        return original_in_blocks(*args)

    monkeypatch.setattr(substring_dedup, "_in_blocks", spy_in_blocks)
    duplicated_rows = [(1, PASSAGE), (None, ALMOST), (2, None)]
    unique_rows = [
        (1, prose(7, 50)),
        (3, f"before {PASSAGE} after"),
        (None, f"x {ALMOST} y"),
    ]
    rows = duplicated_rows * 200 + unique_rows
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), block_bytes=2000
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(reference_dedup(rows, 35))
    assert row_counts == [2 * len(duplicated_rows) + len(unique_rows)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, prose(1, 100))]])
def test_removes_nothing_without_repeated_passages(spark, rows):
    actual = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(reference_dedup(rows, 35))


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    keys = (
        np.random.default_rng(1).choice(2**32, 100_000, replace=False).astype(KEY_DTYPE)
    )
    sketch = CountMinSketch(bits=19)
    for batch in (keys[:60_000], keys[50_000:], keys[[0, 0, 0]]):
        sketch.merge(batch)
    estimates = sketch.estimate(keys)
    assert estimates.min() == 1 and estimates[0] == 2
    assert (estimates[50_000:60_000] == 2).all()
    assert (estimates[60_000:] == 2).mean() < 0.005
