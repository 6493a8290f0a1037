"""Retention report, incrementally updated from the registrar's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortwatch.functions.numeric import exact_ratio, round_half_away
from cohortwatch.operators.ordering import latest_per_key
from cohortwatch.schema import LABEL, STUDENT_UPDATES, UPDATE_ORDER, conform_to_schema
from cohortwatch.sources.batch_log import BatchLog
from cohortwatch.sources.stored import VersionedTable
from cohortwatch.streaming.job import StreamJob

_TRACKED_COLUMNS = ("entry_cohort", LABEL)
_RECORD_SCHEMA = StructType(
    [STUDENT_UPDATES[name] for name in ("student_id", *_TRACKED_COLUMNS, *UPDATE_ORDER)]
)
_TOTALS_SCHEMA = (
    "entry_cohort INT, cohort_size BIGINT, n_labelled BIGINT, label_sum BIGINT"
)


class LiveRetentionReport(StreamJob):
    """Maintains size and retention rate per entry cohort, initialised from ``students``.

    An update may change a student's cohort or label, so each batch looks up the affected students,
    retracts their old records from the cohort totals and adds their new ones. The initial
    ``students`` snapshot is step 0, and batch n is step n + 1.
    """

    def __init__(self, spark: SparkSession, folder: str, students: DataFrame) -> None:
        super().__init__(spark, folder)
        self._students = conform_to_schema(
            students, _RECORD_SCHEMA, optional=UPDATE_ORDER
        )
        self._records = BatchLog(
            spark, f"{folder}/records", _RECORD_SCHEMA, "student_id"
        )
        self._sums = VersionedTable(
            spark, f"{folder}/sums", StructType.fromDDL(_TOTALS_SCHEMA)
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if self._sums.latest() is None:
            initial_df = self._records.append(
                0, self._students.repartitionByRange("student_id")
            )
            self._add(0, initial_df.withColumn("sign", lit(1)))
        return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(_RECORD_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        changes_df = self._records.append(
            step, latest_per_key(batch, "student_id", UPDATE_ORDER)
        )
        previous_df = self._records.matching(changes_df, step).withColumn(
            "was", struct(*UPDATE_ORDER)
        )
        retraction, addition = (
            max_by(struct(*_TRACKED_COLUMNS, lit(sign).alias("sign")), order)
            for sign, order in ((-1, col("was")), (1, struct(*UPDATE_ORDER)))
        )
        history_df = previous_df.unionByName(changes_df, allowMissingColumns=True)
        deltas_df = history_df.groupBy("student_id").agg(
            array_compact(array(retraction, addition)).alias("moves")
        )
        self._add(step, deltas_df.select(inline("moves")))

    def result(self) -> DataFrame:
        rate = round_half_away(
            100 * exact_ratio(col("label_sum"), col("n_labelled")), 1
        )
        totals_df = self._sums.read().orderBy(asc_nulls_last("entry_cohort"))
        return totals_df.select(
            "entry_cohort", "cohort_size", rate.alias("retention_pct")
        )

    def _add(self, step: int, records: DataFrame) -> None:
        sign, label = col("sign"), col(LABEL)
        labelled_delta = when(label.isNotNull(), sign)
        deltas_df = records.select("entry_cohort", sign, labelled_delta, sign * label)
        previous_df = self._sums.read(before=step)
        sum_exprs = [F.sum(name).alias(name) for name in previous_df.columns[1:]]
        totals_df = previous_df.union(deltas_df).groupBy("entry_cohort").agg(*sum_exprs)
        self._sums.write(step, totals_df.filter(col("cohort_size") > 0))
