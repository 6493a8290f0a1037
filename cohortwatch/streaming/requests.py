"""Streaming jobs that process scoring requests."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortwatch.functions.dates import to_utc_date
from cohortwatch.models.base import RiskModel
from cohortwatch.operators.quality import fill_missing_features
from cohortwatch.sources.batch_log import DeduplicatedLog
from cohortwatch.sources.stored import KeyedTable, VersionedTable
from cohortwatch.streaming.job import StreamJob

_SCORE_SCHEMA = (
    "request_id BIGINT, student_id BIGINT, requested_at TIMESTAMP, risk DOUBLE"
)
_LATEST_RISK_SCHEMA = (
    "student_id BIGINT, request_id BIGINT, requested_at TIMESTAMP, risk DOUBLE"
)
_COUNTED_REQUEST_SCHEMA = (
    "request_id BIGINT, request_day DATE, first_gen INT, n_defaulted INT, risk DOUBLE"
)
_DAILY_TOTALS_SCHEMA = "request_day DATE, first_gen INT, n_requests BIGINT, n_incomplete BIGINT, risk_sum DOUBLE"


class _RequestJob(StreamJob):
    """Base class for jobs that score requests with a saved model."""

    def __init__(self, spark: SparkSession, folder: str, model: RiskModel) -> None:
        super().__init__(spark, folder)
        self.model = model

    def _scored(self, requests: DataFrame) -> DataFrame:
        return self.model.score(fill_missing_features(requests))


class RequestScorer(_RequestJob):
    """Appends the score of each request to a table, exactly once."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._scored(stream).select(self._scores.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._scores.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self._scores.read()

    @cached_property
    def _scores(self) -> DeduplicatedLog:
        path = f"{self.folder}/scores"
        schema = StructType.fromDDL(_SCORE_SCHEMA)
        return DeduplicatedLog(self.spark, path, schema, "request_id")


class LatestRiskTable(_RequestJob):
    """Maintains the risk score of each student's latest request by event time."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.dropna(subset=["student_id", "requested_at"])
        return self._scored(valid_df).select(self._latest.schema.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._latest.merge(batch)

    def result(self) -> DataFrame:
        return self._latest.read()

    @cached_property
    def _latest(self) -> KeyedTable:
        path = f"{self.folder}/latest_risk"
        schema = StructType.fromDDL(_LATEST_RISK_SCHEMA)
        return KeyedTable(
            self.spark, path, schema, "student_id", ["requested_at", "request_id"]
        )


class DailyRiskMonitor(_RequestJob):
    """Tracks request volume, incomplete requests and mean risk per UTC day and first-gen code.

    Sums are stored rather than means, so a late request can simply be added to its day's totals.
    Each batch builds on the preceding table version, which makes replays idempotent.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            self._scored(stream.dropna(subset=["requested_at"]))
            .withColumn("request_day", to_utc_date(col("requested_at")))
            .select(self._counted.schema.names)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        metrics = {
            "n_requests": lit(1),
            "n_incomplete": (col("n_defaulted") > 0).cast("int"),
            "risk_sum": col("risk"),
        }
        previous_df = self._days.read(before=batch_id)
        new_requests_df = self._counted.append(batch_id, batch).withColumns(metrics)
        totals_df = (
            previous_df.union(new_requests_df.select(previous_df.columns))
            .groupBy("request_day", "first_gen")
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )
        self._days.write(batch_id, totals_df)

    def result(self) -> DataFrame:
        mean_risk = col("risk_sum") / col("n_requests")
        return self._days.read().withColumn("mean_risk", mean_risk).drop("risk_sum")

    @cached_property
    def _counted(self) -> DeduplicatedLog:
        path = f"{self.folder}/counted"
        schema = StructType.fromDDL(_COUNTED_REQUEST_SCHEMA)
        return DeduplicatedLog(self.spark, path, schema, "request_id")

    @cached_property
    def _days(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/days", StructType.fromDDL(_DAILY_TOTALS_SCHEMA)
        )
