"""Queries that run each corpus operator on a full warehouse table with default parameters.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text). Long values are returned as digests, which makes two
runs cheap to compare.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cohortwatch.llm import chat
from cohortwatch.llm.decontamination import find_contamination
from cohortwatch.llm.html_extraction import extract_main_text
from cohortwatch.llm.mixing import Mix, round_robin_weights
from cohortwatch.llm.simhash import near_duplicate_groups
from cohortwatch.llm.substring_dedup import remove_repeated_passages
from cohortwatch.llm.token_counts import count_tokens
from cohortwatch.llm.token_files import read_token_files, write_token_files
from cohortwatch.llm.tokenizer import load_tokenizer
from cohortwatch.llm.top_k import top_k_search
from cohortwatch.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.runtime import (
    make_temp_path,
    ship_package,
    repartition_small_scan,
    materialize,
)
from cohortwatch.sources.tables import table_path

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
QUERY_INTERVAL = 100
MIX = Mix(round_robin_weights([1, 2, 3]), budget=1.0, max_epochs=3)
REJOIN_BYTES = 8 * 1024 * 1024

# Estimated memory overhead per turn, even an empty one.
_TURN_BYTES = 64


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and flag those that exceed the context length."""
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    counts = count_tokens(docs, load_tokenizer(COUNTING_VOCABULARY))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widened"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    return find_contamination(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and report each document's word counts and remaining-text digest."""
    deduped = remove_repeated_passages(read(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document."""
    plan = MIX.plan(read(spark, data_dir, "documents"))
    n_sampled = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches among all embeddings, using every 100th embedding as a query."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k_search(vectors.filter(col("vec_id") % QUERY_INTERVAL == 0), vectors)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(repartition_small_scan(read(spark, data_dir, "pages")))
    return texts.withColumn("n_chars", length("text").cast("long"))


def chat_digests(
    conversations: DataFrame, rejoin_bytes: int = REJOIN_BYTES
) -> DataFrame:
    """Format plain-text conversations, parse them back and hash the parsed content.

    Spark's SHA-256 needs the whole text as one value, so it is only used for conversations whose
    estimated size is at most ``rejoin_bytes``. Larger ones are hashed incrementally in Python, one
    segment at a time, which gives the same digest.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    size = F.sum(octet_length(concat_ws("", "role", "text")) + _TURN_BYTES).alias(
        "size"
    )
    oversized = materialize(
        turns.groupBy("conv_id").agg(size).filter(col("size") > rejoin_bytes)
    )
    if oversized.isEmpty():
        return _rejoined_digests(_parse_segments(turns))

    flagged = join_lookup(turns, oversized, ["conv_id"], "left", hash_salt("turn"))
    rejoined = _rejoined_digests(_parse_segments(flagged.filter("size IS NULL")))
    streamed = _streamed_digests(
        _parse_segments(flagged.filter("size IS NOT NULL")), rejoined.schema
    )
    return rejoined.unionByName(streamed)


def _parse_segments(conversations: DataFrame) -> DataFrame:
    turns = conversations.select(
        "conv_id", "turn", "role", chat.text_parts("text").alias("parts")
    )
    formatted = col("formatted")
    lines = transform(
        "read", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return (
        chat.format_conversations(turns)
        .withColumn("read", chat.parse_turns(formatted))
        .withColumn("turns", array_join(lines, ""))
        .withColumn(
            "loss", array_join(chat.extract_spans(formatted, col("loss_spans")), "")
        )
    )


def _rejoined_digests(segments: DataFrame) -> DataFrame:
    def hash_column(text_col: str) -> Column:
        sort_keys = col("segment").isNull(), "segment"
        ordered = sort_array(
            collect_list(when(~col("is_whole"), struct(*sort_keys, text_col)))
        )
        unsplit_digest = F.max(when(col("is_whole"), _sha256(text_col)))
        return coalesce(
            unsplit_digest, _sha256(array_join(ordered[text_col], ""))
        ).alias(f"{text_col}_sha256")

    return segments.groupBy("conv_id").agg(
        F.sum(F.size("read")).alias("n_turns"),
        hash_column("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_column("loss"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def _streamed_digests(segments: DataFrame, schema: StructType) -> DataFrame:
    ship_package(segments.sparkSession)

    def hash_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for conv_id, conv_rows in groupby(rows, key=lambda row: row[0]):
            turns_hash, loss_hash, totals = sha256(), sha256(), [0, 0, 0]
            for _, turn_text, loss_text, *counts in conv_rows:
                turns_hash.update(turn_text.as_buffer())
                loss_hash.update(loss_text.as_buffer())
                totals = [total + count.as_py() for total, count in zip(totals, counts)]
            n_turns, loss_chars, formatted_chars = totals
            values = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch(
                [pa.repeat(conv_id, 1), *([v] for v in values)], schema.names
            )

    counts = F.size("read"), length("loss"), length("formatted")
    texts = segments.select("conv_id", "segment", "turns", "loss", *counts).repartition(
        "conv_id"
    )
    ordered = texts.sortWithinPartitions("conv_id", col("segment").asc_nulls_last())
    return ordered.drop("segment").mapInArrow(hash_conversations, schema)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = near_duplicate_groups(
        repartition_small_scan(read(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = repartition_small_scan(read(spark, data_dir, "documents"))
    scores = score_toxicity(docs, toxicity_model(spark, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the 25% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read(spark, data_dir, "documents"), labels)


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files and return the index of documents in those files."""
    return export_tokens(read(spark, data_dir, "documents"), output_dir)


def export_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to a new directory and read back their document index."""
    path = output_dir or make_temp_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, load_tokenizer(TRAINING_VOCABULARY), END_ID)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)
