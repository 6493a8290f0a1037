"""Lossless round-trip tests for the range coder and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from cohortwatch.llm import queries
from cohortwatch.llm.range_coder import CorruptBlockError, decode_block, encode_block
from cohortwatch.llm.token_counts import ChunkingConfig
from cohortwatch.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.llm.test_token_counts import library, get_cached_tokenizer

VOCABULARY = queries.TRAINING_VOCABULARY


def bits_per_id(ids):
    return 8 * len(encode_block(ids)) / len(ids)


def expected_index(rows):
    offset = 0
    for doc_id, text in rows:
        ids = [*library(VOCABULARY)(text or ""), 1]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        offset += len(ids)


@pytest.mark.parametrize("size", [0, 1, 2, 249, 250, 251, 499, 500, 501, 70_001])
@pytest.mark.parametrize("limit", [1, 3, 50_000, 2**32])
def test_random_ids_round_trip(size, limit):
    ids = np.random.default_rng(size).integers(0, limit, size, dtype=np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_rare_ids_in_long_constant_run_round_trip():
    ids = np.full(400_000, 7, np.uint32)
    ids[[499, 123_456, -1]] = [0, 2**32 - 1, 9]
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_model_compresses_sequences_of_its_order():
    rng, size = np.random.default_rng(1), 200_000
    assert bits_per_id(rng.integers(0, 64, size)) < 6.4
    assert bits_per_id(np.minimum(rng.geometric(0.5, size), 64)) < 2.4
    assert bits_per_id(np.arange(size) % 61) < 0.7
    ids = [0, 1]
    while len(ids) < size:
        ids.append((ids[-1] + 3 * ids[-2]) % 31)
    assert bits_per_id(np.array(ids)) < 1


def test_context_models_learn_from_every_lane_position():
    # All 250-id lanes are identical, so each id can only be learned at one step in every eight.
    lane = np.concatenate([np.zeros(16, int), 1 + np.arange(234) % 8])
    assert bits_per_id(np.tile(lane, 400)) < 2


def test_decodes_block_stored_in_v1_format():
    block = bytes.fromhex(
        "544b5231e4049bae64000000000000000482ea3c0300000000000000010000000200000003201b23"
        "74ea4adcc01750bd33"
    )
    assert np.array_equal(decode_block(block), np.arange(100) % 3)


def test_detects_corruption_at_every_byte():
    block = encode_block(np.arange(40) % 7)
    # These synthetic blocks are deliberately corrupted.
    corrupt_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*corrupt_blocks, block[:-1], block + b"\0", b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_documents_round_trip_in_order_across_shards_and_blocks(
    spark, tmp_path, many_slices
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        *(prose(seed, 150) for seed in range(1, 30)),
    ]
    rows = [
        (-5, "first"),
        *enumerate(texts),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    docs = create_documents_df(spark, rows[::-1])
    tokenizer = get_cached_tokenizer(VOCABULARY)
    write_token_files(
        docs, str(tmp_path), tokenizer, 1, block_ids=700, chunking=ChunkingConfig(5000)
    )

    actual = read_token_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == list(
        expected_index(rows)
    )
    shards = pq.read_table(tmp_path / "blocks")["shard"].to_pylist()
    assert 1 < len(set(shards)) < len(shards)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), tokenizer, 1)


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, "text")]),
        str(tmp_path),
        get_cached_tokenizer(VOCABULARY),
        1,
    )
    blocks = pq.read_table(tmp_path / "blocks")
    # Deliberately truncate a block to simulate corruption.
    truncated = pa.array([blocks["block"][0].as_py()[:-1]])
    corrupt_table = blocks.drop_columns("block").append_column("block", truncated)
    pq.write_table(corrupt_table, tmp_path / "blocks" / "damaged.parquet")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_readable_files(spark):
    assert queries.export_tokens(create_documents_df(spark, [])).collect() == []


def test_sample_data_round_trips_through_token_files(spark, sample):
    docs = sorted(
        queries.read(spark, sample, "documents").select("doc_id", "text").collect()
    )
    actual = sorted(map(tuple, queries.token_file_index(spark, sample).collect()))
    assert actual == [row[:4] for row in expected_index(docs)]
