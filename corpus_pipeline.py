"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the previous stage's output and the warehouse directory containing the labels and
benchmark. All stages except the last return input rows unmodified. Handling of nulls, empty texts,
duplicate rows and empty tables follows the underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.llm import queries
from cohortwatch.llm.decontamination import decontaminate
from cohortwatch.llm.simhash import drop_near_duplicates
from cohortwatch.llm.toxicity import drop_toxic
from cohortwatch.runtime import repartition_small_scan, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the warehouse's labels."""
    return drop_toxic(
        repartition_small_scan(docs), queries.toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of SimHash near-duplicates, choosing the smallest ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the warehouse's benchmark."""
    return decontaminate(
        docs, queries.read(spark, sf_dir, "benchmark"), remove="documents"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the configured source mix."""
    return queries.MIX.sample(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files, then read back and return each row's location and checksum."""
    return queries.export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the warehouse's documents, materializing each result as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
