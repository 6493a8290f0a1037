"""Alerts for registrar updates that raise a student's risk to the outreach threshold or above."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortwatch.defaults import FLAG_QUANTILE, HOLDOUT_YEAR
from cohortwatch.models.base import RiskModel
from cohortwatch.operators.cohorts import filter_labelled_students
from cohortwatch.operators.ordering import latest_per_key, sort_rows
from cohortwatch.operators.quality import fill_missing_features
from cohortwatch.operators.quantiles import quantiles
from cohortwatch.schema import LABEL, UPDATE_ORDER, conform_to_schema
from cohortwatch.sources.batch_log import BatchLog
from cohortwatch.sources.stored import VersionedTable
from cohortwatch.streaming.job import StreamJob

_RECORD_SCHEMA = """
    update_id BIGINT, student_id BIGINT, updated_at TIMESTAMP, major STRING,
    previous_risk DOUBLE, risk DOUBLE, is_open BOOLEAN, step BIGINT
"""
_RECORD_KEYS = ["student_id", "update_id"]


class RiskAlerts(StreamJob):
    """Tracks updates that move an unlabelled student from below the threshold to at or above it.

    The threshold is a risk quantile of the labelled ``students`` in the holdout year. It is
    persisted on the first run and never recomputed. Each record stores the previous record's risk,
    so a late update adds, revises or retracts an alert by updating its successor's
    ``previous_risk``. The initial ``students`` snapshot is step 0, and batch n is step n + 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        students: DataFrame,
        model: RiskModel,
        level: float = FLAG_QUANTILE,
        holdout_year: int = HOLDOUT_YEAR,
    ) -> None:
        super().__init__(spark, folder)
        self._students = students
        self._model = model
        self._level = level
        self._year = holdout_year
        record_schema, threshold_schema = map(
            StructType.fromDDL, (_RECORD_SCHEMA, "value DOUBLE")
        )
        self._records = BatchLog(
            spark, f"{folder}/records", record_schema, "student_id"
        )
        self._threshold = VersionedTable(spark, f"{folder}/threshold", threshold_schema)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if self._threshold.latest() is None:
            initial_df = self.prepare(self._students).withColumn("step", lit(0))
            self._records.append(0, initial_df.repartitionByRange("student_id"))
            holdout_df = filter_labelled_students(
                self._students.filter(col("entry_cohort") == self._year)
            )
            scored_df = self._model.score(fill_missing_features(holdout_df))
            self._threshold.write(0, quantiles(scored_df, "risk", [self._level]))
        return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        scored_df = self._model.score(
            fill_missing_features(stream.withColumn("on_record", col("major")))
        )
        records_df = scored_df.withColumns(
            {"major": col("on_record"), "is_open": col(LABEL).isNull()}
        )
        return conform_to_schema(
            records_df, self._records.schema, [*UPDATE_ORDER, "previous_risk", "step"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        history_df = self._records.matching(batch, step).unionByName(batch)
        newest_first = [desc_nulls_last(name) for name in UPDATE_ORDER]
        ordered = sort_rows(
            latest_per_key(history_df, _RECORD_KEYS, ["step"]),
            newest_first,
            ["student_id"],
        )
        preceding_risk = col("next_risk")
        is_revised = col("step").isNull() | ~preceding_risk.eqNullSafe(
            col("previous_risk")
        )
        revised_df = ordered.with_next("risk").frame().filter(is_revised)
        revised_df = revised_df.withColumns(
            {"previous_risk": preceding_risk, "step": lit(step)}
        )
        self._records.append(step, revised_df)

    def result(self) -> DataFrame:
        threshold_row = self._threshold.read().first()
        threshold = lit(threshold_row and threshold_row.value).cast("double")
        updates_df = self._records.read().filter(col("update_id").isNotNull())
        at_risk_df = updates_df.filter(col("is_open") & (col("risk") >= threshold))
        was_below = col("previous_risk").isNull() | (col("previous_risk") < threshold)
        alerts_df = latest_per_key(at_risk_df, "update_id", ["step"]).filter(was_below)
        return alerts_df.drop("is_open", "step").withColumn("threshold", threshold)
