"""SCD Type 2 history of student records, with a validity period for each version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from cohortwatch.operators.ordering import latest_per_key, sort_rows
from cohortwatch.runtime import materialize
from cohortwatch.schema import STUDENT_UPDATES, STUDENTS, conform_to_schema
from cohortwatch.sources.batch_log import BatchLog

# Skew threshold: a student's records are sorted across multiple tasks above this count.
RECORDS_PER_TASK = 100_000

_VALUE_COLUMNS = STUDENTS.names[1:]
_VERSION_KEYS = ["student_id", "updated_at"]
_VERSION_COLUMNS = ["version_no", "valid_to"]
_STORED_SCHEMA = (
    StructType(list(STUDENT_UPDATES))
    .add("version_no", IntegerType())
    .add("valid_to", TimestampType())
    .add("batch", LongType())
)


class RecordHistory:
    """The history table in ``folder``. Merges are idempotent and order-independent.

    A record identical to its predecessor creates no new version, but is still stored because a
    late-arriving update may fall between them. A merge reads only the affected students and
    appends only new or changed rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = BatchLog(spark, f"{folder}/history", _STORED_SCHEMA, "student_id")

    def start_from(self, students: DataFrame) -> None:
        """Store ``students`` as everyone's first version, unless the table already exists."""
        if not self._log.next_batch_id():
            initial = students.withColumns({"version_no": lit(1), "batch": lit(0)})
            self._log.append(
                0,
                conform_to_schema(
                    initial, _STORED_SCHEMA, ["update_id", "updated_at", "valid_to"]
                ),
            )

    def merge(self, updates: DataFrame) -> None:
        """Merge updates by event time, keeping the highest ``update_id`` on timestamp ties."""
        batch_id = self._log.next_batch_id()
        stored = self._log.matching(updates, batch_id)
        combined = stored.unionByName(
            conform_to_schema(updates, STUDENT_UPDATES), allowMissingColumns=True
        )
        is_changed = col("batch").isNull() | (
            struct(*_VERSION_COLUMNS) != col("as_stored")
        )
        changes = _place(combined).filter(is_changed)
        self._log.append(batch_id, changes.withColumn("batch", lit(batch_id)))

    def read(self) -> DataFrame:
        """Return one row per student and ``version_no``, with ``valid_from`` and ``valid_to``."""
        # Few rows are superseded, so sorting whole files before the shuffle would only spill.
        records = latest_per_key(
            self._log.read().repartition(*_VERSION_KEYS), _VERSION_KEYS, ["batch"]
        )
        valid_from = col("updated_at").alias("valid_from")
        return records.filter(col("version_no").isNotNull()).select(
            "student_id",
            "version_no",
            *_VALUE_COLUMNS,
            "update_id",
            valid_from,
            "valid_to",
        )


def _place(records: DataFrame) -> DataFrame:
    """Keep the latest record per student and timestamp, and recompute versions.

    The previous ``version_no`` and ``valid_to`` are kept in ``as_stored`` for change detection.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = latest_per_key(df, _VERSION_KEYS, ["update_id", "batch"])
        return latest.withColumn("as_stored", struct(*_VERSION_COLUMNS))

    student_id = col("student_id")
    counts = records.groupBy(student_id).count()
    skewed_keys = counts.filter(
        (col("count") > RECORDS_PER_TASK) | student_id.isNull()
    ).collect()
    skewed_ids = [row.student_id for row in skewed_keys if row.student_id is not None]
    is_skewed = student_id.isNull() | student_id.isin(skewed_ids)
    versioned = _with_versions(
        deduplicate(records.filter(~is_skewed).repartition(student_id))
    )
    if not skewed_keys:
        return versioned
    return versioned.unionByName(
        _with_versions_in_slices(deduplicate(records.filter(is_skewed)))
    )


def _with_versions(records: DataFrame) -> DataFrame:
    """Set ``version_no`` and ``valid_to`` on records that start a version; use null otherwise."""
    record = struct(*_VALUE_COLUMNS)
    is_start = col("starts")
    newest_first = Window.partitionBy("student_id").orderBy(
        desc_nulls_last("updated_at")
    )
    newer_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_no = count_if(is_start).over(full_window) - count_if(is_start).over(
        newer_window
    )
    valid_to = F.min(when(is_start, col("updated_at"))).over(newer_window)
    version_columns = {
        "version_no": when(is_start, version_no).cast("int"),
        "valid_to": when(is_start, valid_to),
    }
    flagged = records.withColumn(
        "starts", ~record.eqNullSafe(lead(record).over(newest_first))
    )
    return flagged.withColumns(version_columns).drop("starts")


def _with_versions_in_slices(records: DataFrame) -> DataFrame:
    """Assign versions like :func:`_with_versions`, using extra shuffles to handle skewed keys."""
    with_record = records.drop("version_no", "valid_to").withColumn(
        "record", struct(*_VALUE_COLUMNS)
    )
    newest_first = sort_rows(
        with_record, [desc_nulls_last("updated_at")], by=["student_id"]
    )
    is_start = ~col("record").eqNullSafe(col("next_record"))
    with_totals = newest_first.with_next("record").with_running_totals(
        starts=is_start.cast("int")
    )
    version_no = when(is_start, col("total_starts") - col("cum_starts") + 1).cast("int")
    output_columns = [name for name in with_record.columns if name != "record"]
    numbered = materialize(
        with_totals.frame().select(*output_columns, version_no.alias("version_no"))
    )

    end_times = numbered.filter(col("version_no") > 1).select(
        "student_id",
        (col("version_no") - 1).alias("version_no"),
        col("updated_at").alias("valid_to"),
    )
    is_version = col("version_no").isNotNull()
    versions = numbered.filter(is_version).join(
        end_times, ["student_id", "version_no"], "left"
    )
    return versions.unionByName(numbered.filter(~is_version), allowMissingColumns=True)
