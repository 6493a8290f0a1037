"""Tests for benchmark decontamination against a brute-force reference implementation."""

import re

import numpy as np
import pyarrow as pa
import pytest

from cohortwatch.llm import decontamination, words
from cohortwatch.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
    canonicalize_rows,
)

LONG_ITEM, OTHER_ITEM = prose(1, 25), prose(2, 12)
BENCHMARK_ITEMS = [
    (2, LONG_ITEM),
    (10, LONG_ITEM),
    (10, LONG_ITEM),
    (3, OTHER_ITEM),
    (4, "Two, words!"),
    (5, "école"),
    (6, "?!"),
    (7, None),
    (None, "an item without a name"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{prose(3, 40)} {LONG_ITEM} {prose(4, 40)}",
    ", ".join(LONG_ITEM.split()[3:13]).replace("a", "A"),
    " ".join(LONG_ITEM.split()[3:12]),
    f"{OTHER_ITEM} two-words {prose(5, 50_000)} {OTHER_ITEM}",
    "ends in two",
    "words begin this one; an item without a name",
]
ROWS = [*enumerate(TEXTS), (4, "Two WORDS"), (None, OTHER_ITEM)]


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def reference_contamination(text):
    doc_words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item, n = split(item), min(len(split(item)), 10)
        ngrams = [item[start : start + n] for start in range(len(item) - n + 1) if n]
        for start in range(len(doc_words)):
            if doc_words[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.fixture
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_index_bytes", [decontamination.MAX_INDEX_BYTES, 3000])
def test_matches_reference_with_single_or_sharded_index(
    spark, benchmark, max_index_bytes
):
    result_df = find_contamination(
        create_documents_df(spark, ROWS), benchmark, max_index_bytes=max_index_bytes
    )
    expected = [(doc_id, *reference_contamination(text)) for doc_id, text in ROWS]
    assert canonicalize_rows(
        row[:4] for row in result_df.collect()
    ) == canonicalize_rows(expected)


def test_removes_only_contaminated_documents(spark, benchmark):
    docs = create_documents_df(spark, ROWS)
    expected = [
        row for row in docs.collect() if not reference_contamination(row.text)[1]
    ]
    assert canonicalize_rows(
        decontaminate(docs, benchmark).collect()
    ) == canonicalize_rows(expected)


def test_span_removal_preserves_surrounding_text(spark, benchmark):
    texts = [
        None,
        "",
        "Clean, é.",
        f"Ça va: {OTHER_ITEM.replace(' ', ' -- ')}! Über two\nwords",
    ]
    cleaned_df = decontaminate(
        create_documents_df(spark, list(enumerate(texts))), benchmark, remove="spans"
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        *texts[:3],
        "Ça va: ! Über ",
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(words, "scramble", np.zeros_like)
    index = decontamination._NgramIndex(pa.table({"item_id": ["1"], "window": ["b c"]}))
    matches = index.occurrences(
        words.Words(pa.array(["a b c d"]), words.NO_PUNCTUATION)
    )
    assert matches == [(1, 2, ["1"])]


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert decontaminate(
        create_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)
