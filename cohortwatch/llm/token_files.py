"""Read and write a corpus as compressed token ids, ordered by document id.

Token ids are stored in self-contained ``range_coder`` blocks. The blocks are written as Parquet
rows, so any storage that Spark can write to is supported and a failed task leaves no partial file::

    PATH/blocks  shard, start (token offset within the shard), doc_ids, lengths, block
    PATH/shards  shard, shard_start (global token offset of the shard), n_ids; written last
"""

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, xxhash64

from cohortwatch.llm.arrays import lengths_to_offsets, lists
from cohortwatch.llm.range_coder import CorruptBlockError, decode_block, encode_block
from cohortwatch.llm.tasks import slices
from cohortwatch.llm.token_counts import ChunkingConfig, encode_texts
from cohortwatch.llm.tokenizer import Tokenizer
from cohortwatch.operators.lookup import join_lookup
from cohortwatch.runtime import ship_package

_BLOCK_SCHEMA = (
    "shard int, start long, doc_ids array<long>, lengths array<long>, block binary"
)
_SHARD_SCHEMA = "shard int, shard_start long, n_ids long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Blocks are large and already compressed. Small row groups keep reader and writer memory low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    eos_id: int,
    block_ids: int = 2_000_000,
    chunking: ChunkingConfig = ChunkingConfig(size=250_000),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each full text, append ``eos_id`` and write the ids to a new directory at ``path``.

    A block holds whole documents and is flushed once it reaches ``block_ids`` tokens. A null text
    is treated as empty and produces only ``eos_id``. Rows with duplicate ids are all written,
    ordered by a hash of their text; null ids sort last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = _encode_documents(batches, tokenizer_bc.value, chunking)
        return _blocks(encoded_docs, TaskContext.get().partitionId(), eos_id, block_ids)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    input_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).save(f"{path}/blocks", format="parquet")

    block_size = aggregate("lengths", lit(0).cast("long"), lambda total, n: total + n)
    shard_sizes_df = (
        _read_blocks(spark, path).groupBy("shard").agg(F.sum(block_size).alias("n_ids"))
    )
    # This unpartitioned window processes only one row per write task.
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes_df.select(
        "shard", shard_start.alias("shard_start"), "n_ids"
    ).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate every block, returning one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32``
    (checksum of the token ids as little-endian u32) and, if ``with_ids`` is true, ``ids``.
    """
    ship_package(spark)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield _decode_documents(block, with_ids)

    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").drop("n_ids")
    blocks_df = join_lookup(_read_blocks(spark, path), shards_df, ["shard"])
    return blocks_df.mapInArrow(
        decode_partition, _DOCUMENT_SCHEMA + (", ids array<long>" if with_ids else "")
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, chunking: ChunkingConfig
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield ``(doc_id, token_ids)`` for each document."""
    for batch in batches:
        for row_slice in slices(batch["text"]):
            short_ids, long_encodings = encode_texts(
                tokenizer, batch["text"][row_slice], chunking
            )
            ids_per_doc = np.split(
                short_ids.values.to_numpy(), short_ids.offsets.to_numpy()[1:-1]
            )
            for row_idx, encoding in long_encodings:
                ids_per_doc[row_idx] = encoding.ids
            yield from zip(batch["doc_id"][row_slice].to_pylist(), ids_per_doc)


def _blocks(
    documents: Iterator[tuple[int | None, np.ndarray]],
    shard: int,
    eos_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    """Pack one shard's documents into compressed blocks, yielding one row per block."""
    start = 0
    eos_token = np.array([eos_id], np.uint32)
    while True:
        doc_ids = []
        lengths = []
        token_arrays = []
        n_tokens = 0
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            lengths.append(len(ids) + 1)
            token_arrays += [ids, eos_token]
            n_tokens += len(ids) + 1
            if n_tokens >= block_ids:
                break
        if not n_tokens:
            return
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "start": [start],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [lengths],
                "block": [encode_block(np.concatenate(token_arrays))],
            }
        )
        start += n_tokens


def _decode_documents(row: pa.StructScalar, with_ids: bool) -> pa.RecordBatch:
    """Decode one row of the block table into a batch of documents."""
    ids = decode_block(row["block"].as_py())
    lengths = row["lengths"].values
    offsets = lengths_to_offsets(lengths.to_numpy())
    if offsets[-1] != len(ids):
        raise CorruptBlockError("the documents' lengths do not add up to the block's")
    columns = {
        "doc_id": row["doc_ids"].values,
        "start": row["shard_start"].as_py() + row["start"].as_py() + offsets[:-1],
        "n_tokens": lengths,
        "ids_crc32": [crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])],
    }
    if with_ids:
        columns["ids"] = lists(ids.astype(np.int64), offsets)
    return pa.record_batch(columns)
