"""Helpers for inspecting a DataFrame's query plan and partitioning."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()
