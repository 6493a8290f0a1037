"""Exact substring deduplication across a corpus, with a count-min sketch prefilter.

A window is ``width`` consecutive whitespace-separated words of one document. If a window's word
sequence also occurs at any other position, all its words are removed, so no copy of a repeated
passage is kept.

Documents are partitioned once into *blocks* of a few megabytes, and windows are hash-partitioned
into *shards*. Blocks and shards exchange packed arrays in two passes:

1. Each block sketches its windows. Each shard merges its part of all blocks' sketches and replies
   with one bit per window, marking the candidate duplicates. The sketch stays distributed, so it
   scales with the corpus and has a constant false positive rate. This costs four bytes per window.
2. Only the candidates are grouped, by 128 bits of the SHA-256 digest of their words, and each
   shard replies with the confirmed duplicates.

A block sends a window at most twice, so even a passage in a third of all documents does not cause
a hot shard. A row with enough duplicates to overflow its block is represented there by two
placeholder rows (``stand_in``), while the duplicates themselves are rewritten without being
shuffled into blocks.
"""

from collections.abc import Callable
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from cohortwatch.llm.arrays import (
    lengths_to_offsets,
    range_mask,
    pack,
    to_struct_array,
    segment_sums,
    unpack_strings,
)
from cohortwatch.llm.count_min import KEY_DTYPE, CountMinSketch
from cohortwatch.llm.tasks import make_text_udf
from cohortwatch.llm.words import AS_WRITTEN, Words
from cohortwatch.operators.lookup import join_lookup
from cohortwatch.operators.ordering import top_k_per_group
from cohortwatch.runtime import ship_package, materialize

_DIGEST_DTYPE = np.dtype("V16")
_MESSAGE_SCHEMA = "block long, shard long, content binary"
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"
_DOC_KEY_COLUMNS = ["id", "text_hash"]
_BYTES_PER_ROW = 64


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 35,
    block_bytes: int = 4 * 1024 * 1024,
    counters_per_window: float = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the original input.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text`` (the
    remaining words joined by single spaces). A null text has no words, and a text with fewer than
    ``width`` words keeps them all. Passages in duplicate rows count as repeats. Ids may be null.

    A task needs about twenty times ``block_bytes`` of memory. Increase it for terabyte-scale
    corpora: doubling it packs four times as many windows into each shuffled row.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    ship_package(docs.sparkSession)
    rows = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    keyed = rows.withColumn("text_hash", xxhash64("text"))
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _BYTES_PER_ROW
    is_skewed = F.sum(row_bytes) - 2 * F.max(row_bytes) > block_bytes
    shuffle_bytes = when(is_skewed, 2 * F.max(row_bytes)).otherwise(F.sum(row_bytes))
    sizes = keyed.groupBy(_DOC_KEY_COLUMNS).agg(
        is_skewed.alias("overfills"), shuffle_bytes.alias("dealt")
    )
    total_bytes, has_skew = sizes.agg(F.sum("dealt"), bool_or("overfills")).first()
    # Use as many shards as blocks, so a shard handles about as many windows as a block.
    dedup_blocks = partial(
        _in_blocks, (total_bytes or 0) // block_bytes + 1, width, counters_per_window
    )
    if not has_skew:
        return dedup_blocks(rows.withColumn("stand_in", lit(False))).withColumnRenamed(
            "id", id_col
        )

    flagged = join_lookup(
        keyed,
        materialize(sizes.filter("overfills").drop("dealt")),
        _DOC_KEY_COLUMNS,
        "left",
    )
    skewed = flagged.filter("overfills")
    regular = flagged.filter("overfills IS NULL")
    placeholders = top_k_per_group(skewed, 2, ["text_hash"], by=_DOC_KEY_COLUMNS).drop(
        "rank"
    )
    is_placeholder = col("overfills").isNotNull().alias("stand_in")
    regular_results = dedup_blocks(
        regular.unionByName(placeholders).select("id", "text", is_placeholder)
    )
    rewrite_udf = make_text_udf(
        docs.sparkSession, partial(_duplicate_text_results, width), _RESULT_SCHEMA
    )
    skewed_results = skewed.select("id", rewrite_udf("text").alias("outcome")).select(
        "id", "outcome.*"
    )
    return regular_results.unionByName(skewed_results).withColumnRenamed("id", id_col)


def _duplicate_text_results(width: int, texts: pa.Array) -> pa.StructArray:
    """Build results for known duplicates: only texts under ``width`` words keep their words."""
    words = Words(texts, AS_WRITTEN)
    return to_struct_array(
        **_build_result(words, np.repeat(words.counts >= width, words.counts))
    )


def _build_result(
    words: Words, is_removed: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    return {
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.first),
        "kept_text": words.joined(~is_removed),
    }


def _in_blocks(
    parts: int, width: int, counters_per_window: float, rows: DataFrame
) -> DataFrame:
    """Run both passes over ``parts`` blocks. ``stand_in`` rows are counted but not returned."""
    blocks = rows.withColumn("block", pmod(xxhash64("id", "text"), lit(parts)))

    def query_shards(
        messages: DataFrame, find_repeats: Callable, key_dtype: np.dtype
    ) -> DataFrame:
        def reply(requests: pa.Table) -> pa.Table:
            return _build_replies(requests, find_repeats, key_dtype)

        return messages.groupBy("shard").applyInArrow(reply, _MESSAGE_SCHEMA)

    def build_sketch(block: pa.Table) -> pa.Table:
        return _Block(block, width, parts).sketch.messages(block["block"][0])

    def emit_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        parsed = _Block(block, width, parts)
        is_candidate = parsed.sketch.answers(estimates)
        return parsed.digests(is_candidate).messages(
            block["block"][0], note=np.packbits(is_candidate)
        )

    def remove_repeats(block: pa.Table, exact_replies: pa.Table) -> pa.Table:
        return _Block(block, width, parts).without_repeats(exact_replies)

    # Spark shuffles the documents once and reuses that exchange for all three steps.
    sketches = blocks.groupBy("block").applyInArrow(build_sketch, _MESSAGE_SCHEMA)
    estimates = query_shards(
        sketches, partial(_estimate_repeats, counters_per_window), KEY_DTYPE
    )
    candidates = _cogroup_replies(blocks, estimates).applyInArrow(
        emit_candidates, _MESSAGE_SCHEMA
    )
    exact_replies = query_shards(candidates, _find_exact_repeats, _DIGEST_DTYPE)
    id_type = rows.schema["id"].dataType.simpleString()
    return _cogroup_replies(blocks, exact_replies).applyInArrow(
        remove_repeats, f"id {id_type}, {_RESULT_SCHEMA}"
    )


def _cogroup_replies(blocks: DataFrame, replies: DataFrame):
    return blocks.groupBy("block").cogroup(replies.groupBy("block"))


class _ShardRequest:
    """The window keys a block sends to the shards: unique keys once, repeated keys twice."""

    def __init__(
        self, keys: np.ndarray, shards: np.ndarray, key_indices: np.ndarray
    ) -> None:
        order = np.argsort(shards, kind="stable")
        capped_counts = np.minimum(np.bincount(key_indices, minlength=len(keys)), 2)
        self._sent = np.repeat(order, capped_counts[order])
        self._keys = keys
        self._key_of_window = key_indices
        self._shards, self._sizes = np.unique(shards[self._sent], return_counts=True)

    def messages(self, block: pa.Scalar, note: np.ndarray | None = None) -> pa.Table:
        """Build one row per shard. ``note`` is echoed back unchanged through a dedicated shard."""
        data = self._keys[self._sent].view(np.uint8)
        shards = self._shards
        sizes = self._sizes * self._keys.itemsize
        if note is not None:
            data = np.concatenate([note, data])
            sizes = np.insert(sizes, 0, len(note))
            shards = np.insert(shards, 0, -1 - block.as_py())
        content = pack(data, lengths_to_offsets(sizes)).cast(pa.binary())
        blocks = pa.repeat(block, len(shards))
        return pa.table({"block": blocks, "shard": shards, "content": content})

    def answers(self, replies: pa.Table) -> np.ndarray:
        """Decode the shards' replies into one duplicate flag per window."""
        data, _ = unpack_strings(replies.sort_by("shard")["content"].combine_chunks())
        key_flags = np.zeros(len(self._keys), bool)
        key_flags[self._sent] = np.unpackbits(data)[_bit_positions(self._sizes)]
        return key_flags[self._key_of_window]


def _build_replies(
    requests: pa.Table, find_repeats: Callable, key_dtype: np.dtype
) -> pa.Table:
    """Build a shard's reply to each requesting block, as a bitmap with one bit per key."""
    if requests["shard"][0].as_py() < 0:
        return requests
    data, offsets = unpack_strings(requests["content"].combine_chunks())
    sizes = np.diff(offsets) // key_dtype.itemsize
    reply_offsets = lengths_to_offsets((sizes + 7) // 8)
    bits = np.zeros(8 * reply_offsets[-1], bool)
    bits[_bit_positions(sizes)] = find_repeats(data.view(key_dtype))
    content = pack(np.packbits(bits), reply_offsets).cast(pa.binary())
    return requests.drop_columns("content").append_column("content", content)


def _bit_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the positions of the data bits in byte-aligned messages of the given bit lengths."""
    padding = lengths_to_offsets(-sizes % 8)[:-1]
    return np.repeat(padding, sizes) + np.arange(sizes.sum())


def _estimate_repeats(counters_per_window: float, keys: np.ndarray) -> np.ndarray:
    sketch = CountMinSketch(
        bits=max(int(len(keys) * counters_per_window).bit_length(), 1)
    )
    sketch.merge(keys)
    return sketch.estimate(keys) > 1


def _find_exact_repeats(digests: np.ndarray) -> np.ndarray:
    _, inverse = _distinct(digests)
    return np.bincount(inverse)[inverse] > 1


def _distinct(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct digests in first-seen order, and each input's index into them."""
    offsets = np.arange(len(digests) + 1) * _DIGEST_DTYPE.itemsize
    encoded = pack(digests.view(np.uint8), offsets).dictionary_encode()
    return (
        unpack_strings(encoded.dictionary)[0].view(_DIGEST_DTYPE),
        encoded.indices.to_numpy(),
    )


class _Block:
    """The documents of one block, sorted so that every read sees the same order."""

    def __init__(self, rows: pa.Table, width: int, n_shards: int) -> None:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self._ids = rows["id"]
        self._stand_ins = rows["stand_in"].to_numpy()
        self._words = Words(rows["text"].combine_chunks(), AS_WRITTEN)
        self._width = width
        self._shards = np.uint64(n_shards)

    @property
    def sketch(self) -> _ShardRequest:
        """Sparse sketch of all windows, sharded by the high 32 hash bits, keyed by the low 32."""
        hashes, key_indices = np.unique(
            self._words.windows(self._width)[1], return_inverse=True
        )
        shards = (hashes >> 32) * self._shards >> 32
        return _ShardRequest(
            hashes.astype(KEY_DTYPE), shards.view(np.int64), key_indices
        )

    def digests(self, is_candidate: np.ndarray) -> _ShardRequest:
        """Build a request from the candidate windows' truncated SHA-256 digests."""
        starts = self._words.window_starts(self._width)[is_candidate]
        buffer = bytearray()
        for phrase in self._words.phrases(starts, self._width):
            buffer += sha256(phrase).digest()
        digests, key_indices = _distinct(
            np.frombuffer(buffer, _DIGEST_DTYPE)[::2].copy()
        )
        shards = digests.view("<u8")[::2] % self._shards
        return _ShardRequest(digests, shards.view(np.int64), key_indices)

    def without_repeats(self, replies: pa.Table) -> pa.Table:
        """Return the documents with the windows the shards confirmed as duplicates removed."""
        words = self._words
        starts = self._words.window_starts(self._width)
        replies = replies.sort_by("shard")
        candidate_bitmap = np.frombuffer(replies["content"][0].as_py(), np.uint8)
        is_candidate = np.unpackbits(candidate_bitmap, count=len(starts)).view(bool)
        repeat_starts = starts[is_candidate][
            self.digests(is_candidate).answers(replies[1:])
        ]
        is_removed = range_mask(len(words), repeat_starts, repeat_starts + self._width)
        return pa.table({"id": self._ids, **_build_result(words, is_removed)}).filter(
            ~self._stand_ins
        )
