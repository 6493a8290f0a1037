"""The persisted cohort table, maintained by upserts from the registrar's change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortwatch.schema import STUDENT_UPDATES, STUDENTS, UPDATE_ORDER
from cohortwatch.sources.record_history import RecordHistory
from cohortwatch.sources.stored import KeyedTable


def open_cohort_table(
    spark: SparkSession, folder: str, columns: Sequence[str] = tuple(STUDENTS.names)
) -> KeyedTable:
    """Open the table in ``folder`` that stores ``columns`` of each student's current record.

    The latest update by event time is kept, regardless of arrival order. ``update_id`` and
    ``updated_at`` identify that update and are null for students with no updates.
    """
    schema = StructType(
        [STUDENT_UPDATES[name] for name in (*columns, "update_id", "updated_at")]
    )
    return KeyedTable(spark, f"{folder}/cohort", schema, "student_id", UPDATE_ORDER)


def merge_backlog(
    table: KeyedTable | RecordHistory, updates: DataFrame, n_batches: int = 3
) -> None:
    """Merge a backlog in arrival order, in up to ``n_batches`` separately committed batches."""
    update_id = col("update_id")
    min_id, max_id = updates.agg(F.min(update_id), F.max(update_id)).first()
    if min_id is None:
        return
    ids_per_batch = (max_id - min_id) // n_batches + 1
    for start in range(min_id, max_id + 1, ids_per_batch):
        table.merge(
            updates.filter(
                update_id.between(start, min(start + ids_per_batch - 1, max_id))
            )
        )
