"""End-to-end pipeline tests on a synthetic corpus with injected bad records."""

from collections import Counter

import corpus_pipeline
from cohortwatch.llm import queries
from cohortwatch.runtime import materialize
from tests.llm.corpus import prose, table
from tests.llm.test_token_files import expected_index
from tests.llm.test_toxicity import LABEL_SCHEMA, insulting, make_labelled_rows

SCHEMA = "doc_id long, text string, source string"
ITEM = prose(5000, 20)
ORIGINAL = prose(5001, 30_000)


def warehouse(spark, folder, docs, labels):
    tables = {
        "documents": table(spark, docs, SCHEMA),
        "labels": table(spark, labels, LABEL_SCHEMA),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    labelled = make_labelled_rows(range(300))
    injected = [
        (1000, insulting(1000, 200), "b"),
        (1001, ORIGINAL, "a"),
        (1001, ORIGINAL, "a"),
        (1002, ORIGINAL, "b"),
        (1003, f"{ORIGINAL} and a bit", None),
        (1004, f"{prose(5002, 90)} {ITEM.title()} {prose(5003, 9)} {ITEM}", "a"),
        (1005, None, None),
        (1006, "", "a"),
    ]
    rows = [
        (doc_id, text, "abc"[doc_id % 3]) for doc_id, text, _ in labelled
    ] + injected
    folder = warehouse(
        spark, tmp_path, rows, [(doc_id, toxic) for doc_id, _, toxic in labelled]
    )
    docs = queries.read(spark, folder, "documents")
    results = [docs.collect()]
    for _, stage_fn in corpus_pipeline.STAGES:
        docs = materialize(stage_fn(spark, docs, folder))
        results.append(docs.collect())

    *snapshots, index = results
    assert all(
        set(after) <= set(before) for before, after in zip(snapshots, snapshots[1:])
    )
    raw, non_toxic, deduped, decontaminated, mixed = (
        Counter(row.doc_id for row in snapshot) for snapshot in snapshots
    )
    assert sorted(raw - non_toxic) == [*range(0, 300, 4), 1000]
    assert sorted((non_toxic - deduped).elements()) == [1001, 1002, 1003, 1006]
    assert sorted(deduped - decontaminated) == [1004]
    assert 1 < max(mixed.values()) <= 3
    expected = expected_index(
        sorted((row[:2] for row in snapshots[-1]), key=lambda row: row[0])
    )
    assert sorted(map(tuple, index)) == [row[:4] for row in expected]


def test_empty_corpus_returns_empty_index(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, warehouse(spark, tmp_path, [], [])).collect() == []
    )
