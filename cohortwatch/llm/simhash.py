"""Near-duplicate detection with SimHash and a tiled exact comparison of the fingerprints.

A document's shingles are all its n-grams of ``shingle`` words, including repeats, with A-Z
lowercased; a shorter text is a single shingle. A fingerprint bit is set if it is set in more than
half of the shingles' XXH64 hashes. Two documents share an edge if the Hamming distance between
their fingerprints is at most ``radius``, and each connected component is a group.

Distinct fingerprints are packed into *tiles* of equal popcount. Two tiles are compared pairwise
with XOR and popcount, unless their popcounts differ by more than the radius. To keep that work
linear, tiles are built within hash buckets (*pools*): matching fingerprints agree on at least one
of ``radius + 1`` bands, so bucketing by each band puts every matching pair in a common pool. No
edge is missed, identical fingerprints are compared once, and a skewed pool just has more tiles.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cohortwatch.llm.arrays import lists, spread
from cohortwatch.llm.components import EDGE_SCHEMA, to_star_edges, with_components
from cohortwatch.llm.tasks import unique_column_name, make_text_udf
from cohortwatch.llm.words import LOWER_CASE, Words
from cohortwatch.operators.lookup import hash_salt, salted_join
from cohortwatch.runtime import ship_package, materialize

SHINGLE_SIZE = 3
HAMMING_RADIUS = 3
SEED = 42

_TILE_SCHEMA = "band int, pool long, ones int, first long, fingerprints array<long>"
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ROWS_PER_BATCH = 64


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    radius: int = HAMMING_RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group.

    Returns one row per input row: the id, ``fingerprint`` (64 bits as a long) and
    ``component_id``. Null texts and texts without words have fingerprint zero and are matched like
    any other. Repeated rows count as duplicates. A row with a null id can connect other rows but
    never supplies the group's id.
    """
    fingerprint = _fingerprint(docs, text_col, shingle)
    fingerprinted = materialize(docs.select(col(id_col).alias("id"), fingerprint))
    clusters = materialize(_cluster_fingerprints(fingerprinted, radius))
    component_ids = clusters.groupBy("component").agg(F.min("id").alias("component_id"))
    labelled = salted_join(
        clusters, component_ids, ["component"], hash_salt("fingerprint")
    )
    lookup = labelled.select("fingerprint", "component_id")
    grouped = salted_join(fingerprinted, lookup, ["fingerprint"], hash_salt("id"))
    return grouped.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_SIZE,
    radius: int = HAMMING_RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last."""
    key_col = unique_column_name(docs, "key")
    row_key = concat_ws(":", xxhash64(text_col), id_col)
    sort_key = struct(
        col(id_col).isNull(), col(id_col).alias("id"), row_key.alias("row")
    )
    fingerprinted = docs.select(
        sort_key.alias("id"), _fingerprint(docs, text_col, shingle)
    )
    canonical = (
        _cluster_fingerprints(fingerprinted, radius)
        .groupBy("component")
        .agg(F.min("id")["row"].alias(key_col))
    )
    # The join co-locates rows with the same key, so deduplicating does not shuffle the texts again.
    matched = docs.withColumn(key_col, row_key).join(
        materialize(canonical.select(key_col)), key_col, "left_semi"
    )
    return matched.dropDuplicates([key_col]).drop(key_col)


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_SIZE) -> pa.Array:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = Words(texts, LOWER_CASE)
    widths = np.minimum(words.counts, shingle)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx, positions = spread(n_shingles)
    shingles = words.phrases(words.first[text_idx] + positions, widths[text_idx])
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_idx)
    )

    bit_counts, bin_offsets = [], 256 * text_idx
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(
            bin_offsets + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts.append(byte_counts @ _BITS_OF_BYTE)
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def find_near_duplicate_edges(
    distinct: DataFrame,
    radius: int = HAMMING_RADIUS,
    pool_size: int = 16_384,
    tile_size: int = 2048,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``radius`` bits.

    ``distinct`` must have one row per ``fingerprint``. The matches between two tiles are reduced
    within their task to at most one edge per fingerprint.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    ship_package(distinct.sparkSession)
    tiles = materialize(
        _build_tiles(distinct, radius + 1, distinct.count() // pool_size + 1, tile_size)
    )

    # Pair each tile only with tiles in the same pool that have up to ``radius`` more bits set.
    join_keys = ["band", "pool", "ones"]
    tile_id = struct("band", "ones", "first")
    probe_popcount = explode(sequence("ones", col("ones") + radius)).alias("ones")
    probes = tiles.select("band", "pool", tile_id.alias("left"), probe_popcount)
    pairs = probes.join(tiles.select(*join_keys, tile_id.alias("right")), join_keys)
    pairs = pairs.filter(col("left") <= col("right"))
    for side in ("left", "right"):
        tile_values = tiles.select(
            tile_id.alias(side), col("fingerprints").alias(f"{side}_values")
        )
        pairs = pairs.join(tile_values, side)

    def compare_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_values"], batch["right_values"]):
                a, b = compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(a):
                    yield pa.record_batch({"a": a, "b": b})

    return pairs.select("left_values", "right_values").mapInArrow(
        compare_pairs, EDGE_SCHEMA
    )


def compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Compare two tiles' fingerprints pairwise and reduce the matches to a forest of star edges."""
    matches = []
    right_unsigned = right.view(np.uint64)
    for start in range(0, len(left), _ROWS_PER_BATCH):
        left_batch = left[start : start + _ROWS_PER_BATCH].view(np.uint64)
        within_radius = np.bitwise_count(left_batch[:, None] ^ right_unsigned) <= radius
        matches.append(np.flatnonzero(within_radius) + start * len(right))
    left_idx, right_idx = np.divmod(np.concatenate(matches), len(right))
    return to_star_edges(left[left_idx], right[right_idx])


def _fingerprint(docs: DataFrame, text_col: str, shingle: int) -> Column:
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle=shingle), "long"
    )
    return simhash_udf(text_col).alias("fingerprint")


def _cluster_fingerprints(fingerprinted: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``id`` and its ``component``."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    return with_components(
        distinct, "fingerprint", find_near_duplicate_edges(distinct, radius)
    )


def _build_tiles(
    distinct: DataFrame, n_bands: int, n_pools: int, tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles by pool and popcount, once per band."""

    def assign_pool(band: int) -> Column:
        start = 64 * band // n_bands
        end = 64 * (band + 1) // n_bands
        band_bits = shiftrightunsigned(
            shiftleft("fingerprint", start), 64 - (end - start)
        )
        pool = pmod(xxhash64(band_bits), lit(n_pools))
        return struct(lit(band).alias("band"), pool.alias("pool"))

    def split_into_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = np.stack(
                [batch[name].to_numpy() for name in ("band", "pool", "ones")]
            )
            group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
            _, group_positions = spread(np.diff(group_starts, append=len(batch)))
            tile_starts = np.flatnonzero(group_positions % tile_size == 0)
            tile_values = lists(batch["first"], np.append(tile_starts, len(batch)))
            yield batch.take(tile_starts).append_column("fingerprints", tile_values)

    bucketed = distinct.select(
        inline(array(*map(assign_pool, range(n_bands)))),
        bit_count("fingerprint").alias("ones"),
        col("fingerprint").alias("first"),
    )
    ordered = bucketed.repartitionByRange(*bucketed.columns).sortWithinPartitions(
        *bucketed.columns
    )
    return ordered.mapInArrow(split_into_tiles, _TILE_SCHEMA)
