"""Tests for GRU gradients and toxicity scoring on held-out texts. All insults are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from cohortwatch.llm import gru, queries, toxicity
from cohortwatch.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
    canonicalize_rows,
)

INSULTS = ["grubwit", "grubface", "grubling", "grubber", "vexmud", "dwerch"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed, n_words):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(2 + n_words // 60):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_rows(seeds):
    return [
        (n, (prose if n % 4 else insulting)(n, 10 + n % 170), int(n % 4 == 0))
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_rows(range(400))
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    labels += [(0, 0), (400, 0), (401, None), (402, 7), (None, 1), (9999, 1)]
    docs = create_documents_df(
        spark, [*rows, rows[1], (400, None), (401, "a"), (402, "b"), (None, "c")]
    )
    return fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))


def predict_toxic(model, *texts):
    return (model.score(pa.array(texts, pa.string())).to_numpy() >= THRESHOLD).tolist()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = gru.init_weights(np.zeros(5), rng, embedding=2, hidden=3)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    word_features = gru.WordFeatures(*(rng.integers(0, 4, size) for size in (4, 9, 9)))
    batch = word_features, rng.integers(0, 4, (6, 3)), np.array([1.0, 0.0, 1.0])
    loss, gradients = gru.loss_and_gradients(weights, *batch)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                gru.loss_and_gradients(weights, *batch)[0] - loss
            ) / 1e-6
            values[index] -= 1e-6
            assert gradients[name][index] == pytest.approx(
                numerical_gradient, abs=1e-5
            ), (name, index)


def test_classifies_unseen_texts_accurately(model):
    _, texts, labels = zip(*make_labelled_rows(range(1000, 1400)))
    assert np.mean(np.array(predict_toxic(model, *texts)) == labels) >= 0.99


def test_detects_out_of_vocabulary_insults_from_character_features(model):
    assert predict_toxic(model, "ka GRUBNOSE lo grubbish!", "ka lo") == [True, False]


@pytest.mark.parametrize("place", [0, 39, 46, 9001, 20_000])
def test_detects_toxic_passage_at_any_position_in_long_text(model, place):
    words = prose(1, 20_000).split()
    with_insults = [*words[:place], "vexmud grubwit dwerch", *words[place:]]
    assert predict_toxic(model, " ".join(with_insults), " ".join(words)) == [
        True,
        False,
    ]


def test_scores_edge_case_and_duplicate_rows_independently(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 100_000]),
        (3, "one"),
        (None, insulting(1, 30)),
    ]
    docs = create_documents_df(spark, rows)
    scores = score_toxicity(docs, model).collect()
    expected = {
        doc_id: model.score(pa.array([text], pa.string()))[0].as_py()
        for doc_id, text in rows
    }
    assert len(scores) == len(rows)
    assert all(
        0 <= s == pytest.approx(expected[doc_id], abs=1e-5) and s <= 1
        for doc_id, s in scores
    )
    non_toxic_rows = drop_toxic(docs, model).collect()
    assert canonicalize_rows(non_toxic_rows) == canonicalize_rows(
        docs.where("doc_id IS NOT NULL").collect()
    )


def test_model_trained_without_toxic_examples_scores_zero(spark):
    empty_model = fit_toxicity(
        create_documents_df(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(
        create_documents_df(spark, [(1, "grubwit")]), empty_model
    ).collect() == [(1, 0.0)]
    assert score_toxicity(create_documents_df(spark, []), empty_model).collect() == []


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda clean, toxic, _: (clean, toxic))
    docs = create_documents_df(
        spark, [(n, f"{n:03}" * (30 if n % 2 else 1)) for n in range(200)]
    )
    labels = table(spark, [(n, n % 2) for n in range(5000)], LABEL_SCHEMA)
    clean, toxic = fit_toxicity(
        docs, labels, TrainingConfig(max_documents=20, max_bytes=500)
    )
    assert (len(clean), len(toxic)) == (20, 5)


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    scores = sorted(queries.toxicity_scores(spark, sample).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)

    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = queries.read(spark, sample, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, sample, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == scores


def test_held_out_precision_and_recall_on_largest_sample(spark, samples):
    sample_path = f"{samples}/sf0.1"
    scores = queries.toxicity_scores(spark, sample_path).where("held_out")
    eval_pdf = scores.join(
        queries.read(spark, sample_path, "labels"), "doc_id"
    ).toPandas()
    true_positives = (eval_pdf.predicted & eval_pdf.toxic).sum()
    assert (
        min(
            true_positives / eval_pdf.predicted.sum(),
            true_positives / eval_pdf.toxic.sum(),
        )
        > 0.88
    )
