"""Tests for chunked and cached tokenization against the reference libraries' full-text encoding."""

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import queries
from cohortwatch.llm.token_counts import ChunkingConfig, count_tokens, encode_in_chunks
from cohortwatch.llm.tokenizer import load_tokenizer
from cohortwatch.llm.word_memo import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    canonicalize_rows,
)

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"a The é × ß 😀 漢 7 's 're ' . , ! <|endoftext|> <| |> <s>".split(),
    *(" ", "  ", "\n", "\r\n", "\t", "\x0b", " ", " ", "\x85", "́", "\x00"),
    *("ab" * 40, " " * 90, "=" * 70, "0" * 80),
]
mixed_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)

get_cached_tokenizer = cache(load_tokenizer)


@cache
def library(vocabulary):
    path = str(Path(os.environ["TOKENIZER_DIR"], vocabulary))
    if vocabulary.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=60, deadline=None, database=None)
@given(mixed_texts, st.integers(20, 200), st.integers(1, 200))
def test_chunked_encoding_matches_reference(vocabulary, text, size, overlap):
    result = encode_in_chunks(
        get_cached_tokenizer(vocabulary), text * 3, ChunkingConfig(size, overlap)
    )
    assert result.ids.tolist() == library(vocabulary)(text * 3)


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(mixed_texts | st.text() | st.none(), max_size=5))
def test_batch_encoding_matches_reference(vocabulary, texts):
    actual = get_cached_tokenizer(vocabulary).encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [library(vocabulary)(text or "") for text in texts]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_overlap_widens_for_long_character_run_but_not_for_prose(vocabulary):
    tokenizer = get_cached_tokenizer(vocabulary)
    chunking = ChunkingConfig(1000, 257)
    prose_result = encode_in_chunks(tokenizer, prose(1, 3000), chunking)
    assert (prose_result.n_chunks > 10, prose_result.n_widened) == (True, 0)

    text = f"{prose(2, 100)} {'a' * 9000} {prose(3, 100)}"
    long_run_result = encode_in_chunks(tokenizer, text, chunking)
    assert long_run_result.n_widened > 0
    assert long_run_result.ids.tolist() == library(vocabulary)(text)


def test_chunks_of_single_long_word_merge_without_widening_overlap():
    text = prose(4, 5000).replace(" ", "")
    result = encode_in_chunks(
        get_cached_tokenizer(VOCABULARIES[0]), text, ChunkingConfig(1000, 256)
    )
    assert result.n_widened == 0
    assert result.ids.tolist() == library(VOCABULARIES[0])(text)


def test_word_cache_returns_correct_ids_when_over_capacity():
    def encode_code_points(words):
        return np.array([*map(ord, "".join(words))], np.uint32), np.array(
            [*map(len, words)], int
        )

    word_cache = WordCache(encode_code_points, slot_bits=3, max_ids=500)
    for seed in range(20):
        texts = [prose(seed % 4, 30), "x" * 23 + str(seed), "a\0 a a\0\0"]
        assert word_cache.encode(pa.array(texts)).to_pylist() == [
            [*map(ord, text)] for text in texts
        ]


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(5, 60_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows), get_cached_tokenizer(VOCABULARIES[0])
    )
    encode = library(VOCABULARIES[0])
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert canonicalize_rows(
        row[:3] for row in counts_df.collect()
    ) == canonicalize_rows(expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), get_cached_tokenizer(VOCABULARIES[0])
        ).collect()
        == []
    )


def test_token_counts_match_reference_on_sample_data(spark, sample):
    encode = library(queries.COUNTING_VOCABULARY)
    docs = queries.read(spark, sample, "documents").collect()
    expected = {doc.doc_id: len(encode(doc.text)) for doc in docs}
    actual = queries.token_counts(spark, sample).collect()
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    assert all(row.over_limit == (row.n_tokens > 1024) for row in actual)
    assert any(row.n_chunks > 1 for row in actual)


def test_widening_overlap_does_not_reencode_full_chunk_on_each_retry(monkeypatch):
    vocabulary = "word_bpe_49k.json"
    text = f"{prose(1, 1500)} {'x' * 9000} {prose(2, 2500)}"
    tokenizer = get_cached_tokenizer(vocabulary)
    encoded_lengths = []
    original_encode = tokenizer.encode_with_offsets

    def spy_encode(segment):
        encoded_lengths.append(len(segment))
        return original_encode(segment)

    monkeypatch.setattr(tokenizer, "encode_with_offsets", spy_encode)
    result = encode_in_chunks(tokenizer, text, ChunkingConfig(size=16_384, overlap=8))
    assert result.ids.tolist() == library(vocabulary)(text)
    assert result.n_widened >= 9 and sum(encoded_lengths) < 4 * len(text)
