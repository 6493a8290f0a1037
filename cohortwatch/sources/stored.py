"""Mutable tables stored as plain Parquet directories.

Each table assumes a single writer, and any interrupted write can be retried. Superseded versions
are retained for readers that are still using them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwatch.operators.ordering import latest_per_key
from cohortwatch.schema import conform_to_schema
from cohortwatch.sources.folders import Folder

# Pending changes are compacted into a new version once they reach this fraction of the table size
# in bytes, or this many files. The fraction keeps total rewrite cost proportional to change volume.
REWRITE_SHARE = 0.25
COMPACTION_FILE_THRESHOLD = 10_000


class VersionedTable:
    """A table stored as a series of numbered full snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def version_path(self, version: int) -> str:
        """Return the directory path for ``version``."""
        return f"{self.path}/{version:010d}"

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, restricted to those below ``before`` if given."""
        if before is not None and self._is_complete(before - 1):
            return before - 1
        versions = [
            int(name)
            for name in Folder(self.spark, self.path).names()
            if name.isdigit()
        ]
        candidates = [
            version for version in versions if before is None or version < before
        ]
        return next(filter(self._is_complete, sorted(candidates, reverse=True)), None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version below ``before``, or return an empty DataFrame if none exists."""
        version = self.latest(before)
        paths = [] if version is None else [self.version_path(version)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, version: int, rows: DataFrame) -> None:
        """Write a version. Spark writes the ``_SUCCESS`` marker last, which commits it."""
        writer = conform_to_schema(rows, self.schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self.version_path(version), mode="overwrite")

    def _is_complete(self, version: int) -> bool:
        return Folder(self.spark, self.version_path(version)).has("_SUCCESS")


class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest ``order`` for each ``key``.

    A merge appends the batch to a change log, so its cost scales with the batch rather than the
    table; changed keys are resolved on read. The latest row is selected wherever it is stored, so
    out-of-order batches and repeated or partial merges do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        order: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.order = order
        self._base = VersionedTable(spark, f"{path}/base", schema)

    def start_from(self, rows: DataFrame) -> None:
        """Store ``rows``, one per key, as the starting table, unless the table already exists."""
        if self._base.latest() is None:
            self._base.write(
                0, conform_to_schema(rows, self.schema, optional=self.order)
            )

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch``, replacing an existing row only if the incoming row is newer."""
        latest_df = latest_per_key(
            conform_to_schema(batch, self.schema), self.key, self.order
        )
        version = self._base.latest()
        if version is None:
            self._base.write(0, latest_df)
            return
        latest_df.write.parquet(self._changes_path(version), mode="append")
        pending = Folder(self.spark, self._changes_path(version)).usage()
        base = Folder(self.spark, self._base.version_path(version)).usage()
        if (
            pending.size >= REWRITE_SHARE * base.size
            or pending.files >= COMPACTION_FILE_THRESHOLD
        ):
            self._base.write(version + 1, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key. Only keys with pending changes are aggregated."""
        version = self._base.latest()
        if version is None:
            return self._base.read()
        base_df = self._base.read(before=version + 1)
        if not Folder(self.spark, self._changes_path(version)).exists():
            return base_df
        changes_df = self.spark.read.schema(self.schema).parquet(
            self._changes_path(version)
        )
        changed_keys_df = changes_df.select(self.key)
        changed_df = base_df.join(changed_keys_df, self.key, "left_semi").unionByName(
            changes_df
        )
        unchanged_df = base_df.join(changed_keys_df, self.key, "left_anti")
        return latest_per_key(changed_df, self.key, self.order).unionByName(
            unchanged_df
        )

    def _changes_path(self, version: int) -> str:
        return f"{self.path}/changes/{version:010d}"
