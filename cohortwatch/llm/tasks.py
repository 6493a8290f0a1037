"""Helpers for sending code, text batches and broadcast data to Python tasks in bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from cohortwatch.llm.arrays import lengths_to_offsets
from cohortwatch.operators.ordering import sort_rows
from cohortwatch.runtime import make_temp_path, ship_package, materialize

SLICE_BYTES = 2 * 1024 * 1024


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, exceeding ``target_bytes`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` slice by slice, returning one value per text."""
    ship_package(spark)

    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices(texts)])

    return apply_in_slices


def iter_broadcast_chunks(
    df: DataFrame, row_bytes: Column, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield all rows of ``df`` in chunks small enough to broadcast, as measured by ``row_bytes``.

    A chunk exceeds ``max_bytes`` by at most one row. An empty input yields one empty chunk.
    """
    spark = df.sparkSession
    sized_df = materialize(
        df.select(struct("*").alias("row"), row_bytes.cast("long").alias("bytes"))
    )
    total_bytes = sized_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= max_bytes:
        yield sized_df.select("row.*").toArrow()
        return

    indexed_df = sized_df.withColumn("number", monotonically_increasing_id())
    cumulative_df = (
        sort_rows(indexed_df, ["number"]).with_running_totals(bytes="bytes").frame()
    )
    chunked_df = cumulative_df.select(
        "row", expr(f"(cum_bytes - bytes) div {max_bytes}").alias("part")
    )
    staging_path = make_temp_path(spark, "parts")
    chunked_df.write.partitionBy("part").parquet(staging_path)
    staged_df = spark.read.schema(chunked_df.schema).parquet(staging_path)
    for chunk_idx in range(-(-total_bytes // max_bytes)):
        chunk = staged_df.filter(col("part") == chunk_idx).select("row.*").toArrow()
        if chunk.num_rows:
            yield chunk


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
