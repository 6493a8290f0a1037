"""Helpers for materializing results, creating small DataFrames and running concurrent jobs.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwatch.sources.folders import write_file

T = TypeVar("T")

_SETUP_LOCK = threading.RLock()
_SHIPPED_APP_IDS: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it uses Spark's warehouse folder.
    """
    context = spark.sparkContext
    with _SETUP_LOCK:
        if context.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
            context.setCheckpointDir(checkpoint_dir or f"{warehouse_dir}/_checkpoints")
    return context.getCheckpointDir()


def ship_package(spark: SparkSession) -> None:
    """Distribute cohortwatch to the executors so Python tasks can import it without installation."""
    with _SETUP_LOCK:
        if spark.sparkContext.applicationId in _SHIPPED_APP_IDS:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        path = f"{make_temp_path(spark, package_dir.name)}.zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _SHIPPED_APP_IDS.add(spark.sparkContext.applicationId)


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so later steps benefit from column pruning."""
    spark = df.sparkSession
    path = make_temp_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan that already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        return list(pool.map(lambda target: target(), targets))
