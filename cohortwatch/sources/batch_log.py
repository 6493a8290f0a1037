"""Append-only tables with batch writes and key lookups.

Each table assumes a single writer and sequential batch IDs starting at 0. A batch depends only on
earlier batches, so an interrupted write can be retried safely.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortwatch.schema import conform_to_schema
from cohortwatch.sources.folders import Folder

# Number of equal-length runs merged in one compaction.
FAN_IN = 8

# Maximum number of key ranges per batch, used for data skipping with Parquet statistics.
KEY_RANGES = 32

# Batch row count above which a Bloom filter prefilters the table, and its maximum size in words.
SIEVE_ROWS, SIEVE_WORDS = 100_000, 2**20


class BatchLog:
    """An append-only log stored as *runs* of consecutive batches, sorted by an integer ``key``.

    Tiered compaction merges every ``FAN_IN`` equal-length runs, so a million batches span about
    thirty folders whose paths can be computed without a listing. Superseded runs are retained for
    in-flight readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch, compact runs as needed, and return the stored batch."""
        self._write(batch_id, 1, conform_to_schema(rows, self.schema))
        end, length = batch_id + 1, FAN_IN
        while end % length == 0:
            child_length = length // FAN_IN
            merged = self._read(
                [
                    (start, child_length)
                    for start in range(end - length, end, child_length)
                ]
            )
            self._write(end - length, length, merged.repartitionByRange(self.key))
            length *= FAN_IN
        return self._read([(batch_id, 1)])

    def next_batch_id(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        n_started = len(Folder(self.spark, f"{self.path}/runs-of-1").names())
        is_committed = not n_started or Folder(
            self.spark, self._run_path(*_compute_runs(n_started)[0])
        ).has("_SUCCESS")
        return n_started if is_committed else n_started - 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        return self._read(
            _compute_runs(self.next_batch_id() if before is None else before)
        )

    def matching(self, batch: DataFrame, before: int) -> DataFrame:
        """Return rows whose key is in ``batch``, from batches with an ID below ``before``."""
        return (
            filter_by_batch_keys(self.read(before), batch, self.key)
            if before
            else self.read(0)
        )

    def _run_path(self, start: int, length: int) -> str:
        return f"{self.path}/runs-of-{length}/{start:010d}"

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(self._run_path(*run) for run in runs)
        )

    def _write(self, start: int, length: int, rows: DataFrame) -> None:
        writer = rows.sortWithinPartitions(self.key).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._run_path(start, length), mode="overwrite")


class DeduplicatedLog(BatchLog):
    """A log that deduplicates by key, however late a duplicate arrives.

    Previously seen keys are looked up in the table itself. Streaming state would duplicate them,
    grow without bound on the executors and need rebuilding after every executor loss.
    """

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append rows whose keys are not in an earlier batch, and return the stored rows."""
        incoming = conform_to_schema(rows, self.schema).dropDuplicates([self.key])
        if not batch_id:
            return super().append(batch_id, incoming)
        try:
            # Find duplicates first: Spark can broadcast a small batch here, but not in an anti join.
            duplicate_keys = self.matching(incoming.persist(), batch_id).select(
                self.key
            )
            new_rows = incoming.join(duplicate_keys, self.key, "left_anti")
            return super().append(batch_id, new_rows.hint("rebalance"))
        finally:
            incoming.unpersist()


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join ``table`` to ``batch`` on ``key``, scanning only the batch's key ranges."""
    low, high, n_keys = batch.agg(F.min(key), F.max(key), count(key)).first()
    candidates = table.filter(_build_key_range_predicate(batch, key, low, high))
    if n_keys > SIEVE_ROWS:
        candidates = _apply_bloom_filter(
            candidates, batch, key, min(n_keys // 4 + 1, SIEVE_WORDS)
        )
    return candidates.join(batch.select(key), key, "left_semi")


def _apply_bloom_filter(
    table: DataFrame, batch: DataFrame, key: str, words: int
) -> DataFrame:
    """Prefilter ``table`` with a Bloom filter of the keys in ``batch``, allowing false positives.

    Joining a batch that is too large to broadcast would otherwise shuffle the whole table.
    """
    key_hash = xxhash64(col(key).cast("long"))
    word_index = shiftrightunsigned(key_hash, 18) % words
    offsets = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(bloom_filter), might_contain, "left_semi")


def _build_key_range_predicate(
    batch: DataFrame, name: str, low: int | None, high: int | None
) -> Column:
    """Build a range predicate that covers all batch keys and skips the widest gaps between them."""
    key = col(name)
    if low is None:
        return lit(False)
    bucket = shiftright(key, max((high - low).bit_length() - 12, 0))
    ranges = sorted(
        row[1:] for row in batch.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = [(left[1], right[0]) for left, right in zip(ranges, ranges[1:])]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: KEY_RANGES - 1]
    bounds = [
        low,
        *(bound for gap in sorted(widest_gaps) if gap[1] > gap[0] + 1 for bound in gap),
        high,
    ]
    return reduce(or_, map(key.between, bounds[::2], bounds[1::2]))


def _compute_runs(n_batches: int) -> list[tuple[int, int]]:
    """Return the first batch ID and length of each run covering ``n_batches``, newest first."""
    runs, length = [], 1
    while n_batches:
        while n_batches % (length * FAN_IN):
            n_batches -= length
            runs.append((n_batches, length))
        length *= FAN_IN
    return runs
