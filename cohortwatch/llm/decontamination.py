"""Detect benchmark contamination in training data and remove the matching spans or documents.

Texts are split into words on ASCII punctuation, whitespace and control characters, with A-Z
lowercased. Each benchmark item yields all its n-grams of ``width`` words; a shorter, non-empty item
is used whole. The n-gram hashes are broadcast as a set, every document n-gram is probed against
it, and each candidate match is verified by comparing the words themselves.

The corpus is never shuffled. If the benchmark n-grams exceed ``max_index_bytes``, they are
broadcast in chunks, with one corpus scan per chunk.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from cohortwatch.llm.arrays import (
    lengths_to_offsets,
    range_mask,
    lists,
    to_struct_array,
    segment_sums,
    spread,
)
from cohortwatch.llm.tasks import (
    iter_broadcast_chunks,
    unique_column_name,
    slices,
    make_text_udf,
)
from cohortwatch.llm.words import NO_PUNCTUATION, Words
from cohortwatch.runtime import materialize

NGRAM_SIZE = 10
MAX_INDEX_BYTES = 256 * 1024 * 1024

_BYTES_PER_ENTRY = 200
_MATCHES_SCHEMA = (
    "struct<n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word long, n_words long, start long, end long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    max_index_bytes: int = MAX_INDEX_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row, including duplicates and null ids, with the id, ``n_words``,
    ``n_hit`` (words covered by a matching n-gram), ``item_ids`` (distinct, as sorted strings) and
    ``spans`` (consecutive matched words, also given as half-open UTF-8 byte ranges). Null text in
    either table is treated as empty. Items with a null id still match but are not listed.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    scanned = _scan(texts, "text", "found", benchmark, width, max_index_bytes)
    return scanned.select(col("id").alias(id_col), "found.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    width: int = NGRAM_SIZE,
    max_index_bytes: int = MAX_INDEX_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Remove contaminated ``"documents"``, or only their matching ``"spans"``, from ``docs``.

    Clean rows, including those with null or empty text, are unchanged. Spans are matched against
    the original text, and only the text column is modified.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', got {remove!r}")
    matches_col = unique_column_name(docs, "found")
    scanned = _scan(docs, text_col, matches_col, benchmark, width, max_index_bytes)
    if remove == "documents":
        return scanned.filter(col(matches_col)["n_hit"] == 0).drop(matches_col)
    cleaned_text = _remove_spans(col(text_col), col(matches_col)["spans"])
    return scanned.withColumn(text_col, cleaned_text).drop(matches_col)


def _scan(
    docs: DataFrame,
    text_col: str,
    matches_col: str,
    benchmark: DataFrame,
    width: int,
    max_bytes: int,
) -> DataFrame:
    """Scan ``docs`` against every benchmark chunk and accumulate the results in ``matches_col``."""
    ngrams = _benchmark_ngrams(benchmark, width)
    entry_bytes = octet_length(concat_ws("", "window", "item_id")) + _BYTES_PER_ENTRY
    scanned = docs.withColumn(matches_col, lit(None).cast(_MATCHES_SCHEMA))
    for chunk_index, chunk in enumerate(
        iter_broadcast_chunks(ngrams, entry_bytes, max_bytes)
    ):
        if chunk_index:
            # Materialise the previous scan so that no task holds two chunks in memory.
            scanned = materialize(scanned)
        index = docs.sparkSession.sparkContext.broadcast(_NgramIndex(chunk))
        scanned = scanned.withColumn(
            matches_col, _make_scan_udf(index)(text_col, matches_col)
        )
    return scanned


def _benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("a window needs at least one word")
    ngrams_udf = make_text_udf(
        benchmark.sparkSession, partial(_extract_ngrams, width), "array<string>"
    )
    item_id = col("item_id").cast("string")
    return benchmark.select(
        item_id, explode(ngrams_udf("text")).alias("window")
    ).distinct()


def _extract_ngrams(width: int, items: pa.Array) -> pa.Array:
    words = Words(items, NO_PUNCTUATION)
    widths = np.minimum(words.counts, width)
    ngram_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    item_indices, positions = spread(ngram_counts)
    ngrams = words.phrases(words.first[item_indices] + positions, widths[item_indices])
    return lists(pa.array(ngrams, pa.string()), lengths_to_offsets(ngram_counts))


class _NgramIndex:
    """Benchmark n-gram index with a hash bitset prefilter and an exact lookup to verify matches."""

    def __init__(self, ngrams: pa.Table) -> None:
        self._items: dict[bytes, list[str]] = {}
        for ngram, item_id in zip(
            ngrams["window"].to_pylist(), ngrams["item_id"].to_pylist()
        ):
            item_ids = self._items.setdefault(ngram.encode(), [])
            if item_id is not None:
                item_ids.append(item_id)

        words = Words(pa.array(list(self._items), pa.binary()), NO_PUNCTUATION)
        self._widths = np.unique(words.counts).tolist()
        # At least 256 bits per n-gram keeps the prefilter's false positive rate under 0.4%.
        self._shift = 64 - len(self._items).bit_length() - 8
        self._bits = np.zeros(1 << (61 - self._shift), np.uint8)
        for width in self._widths:
            starts, hashes = words.windows(width)
            is_full_ngram = words.counts[words.text_of(starts)] == width
            np.bitwise_or.at(self._bits, *self._place(hashes[is_full_ngram]))

    def occurrences(self, words: Words) -> list[tuple[int, int, list[str]]]:
        """Return the start word index, width and item ids of every verified n-gram match."""
        matches = []
        for width in self._widths:
            starts, hashes = words.windows(width)
            byte_indices, bit_masks = self._place(hashes)
            candidates = starts[self._bits.take(byte_indices) & bit_masks != 0]
            for start, ngram in zip(
                candidates.tolist(), words.phrases(candidates, width)
            ):
                if ngram in self._items:
                    matches.append((start, width, self._items[ngram]))
        return matches

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes >> self._shift).view(np.int64)
        return bit_indices >> 3, np.uint8(1) << (bit_indices & 7).astype(np.uint8)


def _make_scan_udf(index: Broadcast) -> Callable[[str, str], Column]:
    @arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        results = [
            _find_matches(index.value, texts[rows], prior_matches[rows])
            for rows in slices(texts)
        ]
        return pa.concat_arrays(results)

    return scan


def _find_matches(
    index: _NgramIndex, texts: pa.Array, prior_matches: pa.StructArray
) -> pa.StructArray:
    """Find each text's matches in ``index`` and merge in those from earlier benchmark chunks."""
    words = Words(texts, NO_PUNCTUATION)
    matches = index.occurrences(words)
    *_, prior_item_ids, prior_spans = prior_matches.flatten()
    for row in np.flatnonzero(prior_spans.value_lengths().fill_null(0)):
        word_offset = words.first[row]
        item_ids = prior_item_ids[row].as_py()
        for span in prior_spans[row].as_py():
            matches.append(
                (word_offset + span["first_word"], span["n_words"], item_ids)
            )

    starts, widths = (
        np.array([match[field] for match in matches], np.int64) for field in (0, 1)
    )
    item_ids_by_row = defaultdict(set)
    for row, (_, _, item_ids) in zip(words.text_of(starts).tolist(), matches):
        item_ids_by_row[row].update(item_ids)
    match_mask = range_mask(len(words), starts, starts + widths)
    word_offset, last_word_offset = words.runs(match_mask)
    start, end = words.source_range(word_offset, last_word_offset)
    first_word = word_offset - words.first[words.text_of(word_offset)]
    spans = to_struct_array(
        first_word=first_word,
        n_words=last_word_offset - word_offset + 1,
        start=start,
        end=end,
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=segment_sums(match_mask, words.first),
        item_ids=pa.array(
            [sorted(item_ids_by_row[row]) for row in range(len(texts))],
            pa.list_(pa.string()),
        ),
        spans=lists(spans, np.searchsorted(word_offset, words.first)),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``text``."""
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(octet_length(text).cast("long")))

    def extract_unmatched(data: Column) -> Column:
        return zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    # Use a single-element array so the binary cast is evaluated once rather than per span.
    unmatched_parts = transform(array(text.cast("binary")), extract_unmatched)[0]
    return when(size(spans) > 0, array_join(unmatched_parts, "")).otherwise(text)
