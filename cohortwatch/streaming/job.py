"""Base class for starting and resuming streaming jobs and processing their backlog."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Incrementally updates a result stored in ``folder`` from a stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. The same batch may be replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job or resume it from its checkpoint.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running.
        Otherwise it processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.folder}/position")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
