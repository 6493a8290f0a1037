"""Spark session setup and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Random forest training shuffles many small objects, which is slow with Java serialisation.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Recording the Python call site of every expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value given to spark-submit."""
    builder = SparkSession.builder.appName("cohortwatch")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SPARK_DEFAULTS, **(settings or {})}).getOrCreate()
