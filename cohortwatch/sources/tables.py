"""Readers for the warehouse, which stores each table as a ``TABLE.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch import schema

SCHEMAS = {
    "students": schema.STUDENTS,
    "student_updates": schema.STUDENT_UPDATES,
    "scoring_requests": schema.SCORING_REQUESTS,
    "model_scores": schema.MODEL_SCORES,
    "roster_lines": schema.ROSTER_LINES,
}

# Callers may send partial student data, so only the request ID is required.
_OPTIONAL_COLUMNS = {
    "scoring_requests": ("student_id", "requested_at", *schema.FEATURES)
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the warehouse."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. A missing required column raises an error naming it."""
    raw_df = spark.read.parquet(table_path(data_dir, table))
    return schema.conform_to_schema(
        raw_df, SCHEMAS[table], _OPTIONAL_COLUMNS.get(table, ())
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that ingests each file once, including files added later."""
    # Spark treats a plain stream path as a directory. A glob pattern can also match a single file.
    pattern = table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
