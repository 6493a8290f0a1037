"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs on the order of a hundred bytes of memory per character, so very long texts are
encoded in chunks. Each chunk overlaps the encoded prefix, and the two are spliced at a window in
which all tokens and offsets match, at least ``Tokenizer.reach`` characters from both chunk
boundaries. Such a splice is exact:

* If a word starts in the window, both sides split the text identically from there on, and words
  are encoded independently of each other.
* Within a word, a token sequence is the byte-pair encoding (BPE) of its text if and only if every
  adjacent pair is the BPE of its own text. Every adjacent pair in the spliced sequence comes from
  a single side. This argument is used only for tokenizers that do nothing but BPE merges.

If no such window exists, the overlap is doubled, back to the start of the text if necessary.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortwatch.llm.arrays import to_struct_array
from cohortwatch.llm.tasks import make_text_udf
from cohortwatch.llm.tokenizer import Tokenizer


@dataclass(frozen=True)
class ChunkingConfig:
    """Number of new characters per chunk, and the initial overlap with the preceding text."""

    size: int = 16_384
    overlap: int = 256

    def __post_init__(self) -> None:
        if self.size < 1 or self.overlap < 1:
            raise ValueError("chunk size and overlap must be positive")


class SplicedEncoding(NamedTuple):
    """A text's token ids, with the number of chunks spliced and of times an overlap was widened."""

    ids: np.ndarray
    n_chunks: int
    n_widened: int


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in the full text of each document, without a shuffle.

    Returns one row per input row, including duplicates and null ids, with the id, ``n_bytes``,
    ``n_tokens``, ``n_chunks`` and ``n_widened``. A null text is treated as empty: one chunk with
    zero tokens.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        short_ids, long_encodings = encode_texts(tokenizer_bc.value, texts, chunking)
        n_tokens = short_ids.value_lengths().to_numpy().astype(np.int64)
        n_chunks = np.ones_like(n_tokens)
        n_widened = np.zeros_like(n_tokens)
        for row_idx, encoding in long_encodings:
            n_tokens[row_idx] = len(encoding.ids)
            n_chunks[row_idx], n_widened[row_idx] = (
                encoding.n_chunks,
                encoding.n_widened,
            )
        n_bytes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
        return to_struct_array(
            n_bytes=n_bytes, n_tokens=n_tokens, n_chunks=n_chunks, n_widened=n_widened
        )

    counts_schema = "n_bytes long, n_tokens long, n_chunks long, n_widened long"
    counts = make_text_udf(docs.sparkSession, count_batch_tokens, counts_schema)(
        text_col
    )
    return docs.select(id_col, counts.alias("counts")).select(id_col, "counts.*")


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array, chunking: ChunkingConfig
) -> tuple[pa.ListArray, Iterator[tuple[int, SplicedEncoding]]]:
    """Encode a batch of texts, chunking those longer than ``chunking.size``.

    Returns the token ids for each row (empty for long texts) and a lazy iterator of
    ``(row index, encoding)`` pairs for the long texts.
    """
    is_long = pc.greater(pc.utf8_length(texts), chunking.size).fill_null(False)
    long_indices = pc.indices_nonzero(is_long).to_pylist()
    long_encodings = (
        (i, encode_in_chunks(tokenizer, texts[i].as_py(), chunking))
        for i in long_indices
    )
    return tokenizer.encode(pc.if_else(is_long, "", texts)), long_encodings


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunking: ChunkingConfig
) -> SplicedEncoding:
    """Encode ``text`` in overlapping chunks, producing the same ids as a single pass."""
    end = min(chunking.size, len(text))
    prefix = _Chunk(tokenizer, text, 0, end)
    n_chunks = 1
    n_widened = 0
    overlap = chunking.overlap
    while end < len(text):
        # Advance by at least the overlap, so that wide overlaps do not cause quadratic run time.
        start = max(end - overlap, 0)
        next_end = min(end + max(chunking.size, overlap), len(text))
        chunk = _Chunk(tokenizer, text, start, next_end)
        splice_point = (
            _find_splice_point(tokenizer, prefix, chunk, start, end)
            if start
            else (0, 0)
        )
        if splice_point is None:
            n_widened, overlap = n_widened + 1, 2 * overlap
            while overlap < end and not _is_overlap_sufficient(
                tokenizer, text, prefix, end - overlap, end
            ):
                n_widened, overlap = n_widened + 1, 2 * overlap
        else:
            prefix.splice(chunk, *splice_point)
            n_chunks = n_chunks + 1
            end = next_end
            overlap = chunking.overlap
    return SplicedEncoding(
        (np.asarray(prefix.tokens) >> 1).astype(np.uint32), n_chunks, n_widened
    )


class _Chunk:
    """The tokens of a text span, each packed as ``2 * id``, plus 1 if it starts a word."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        ids, offsets, is_word_start = tokenizer.encode_with_offsets(text[start:end])
        self.tokens = array("q", (2 * ids + is_word_start).tobytes())
        self.starts = array("q", (offsets + start).tobytes())

    def splice(self, other: "_Chunk", self_idx: int, other_idx: int) -> None:
        self.tokens[self_idx:] = other.tokens[other_idx:]
        self.starts[self_idx:] = other.starts[other_idx:]


def _is_overlap_sufficient(
    tokenizer: Tokenizer, text: str, prefix: _Chunk, start: int, end: int
) -> bool:
    """Check for a splice point by encoding only the overlap, which is far cheaper than a chunk."""
    overlap = _Chunk(tokenizer, text, start, end)
    return _find_splice_point(tokenizer, prefix, overlap, start, end) is not None


def _find_splice_point(
    tokenizer: Tokenizer, left: _Chunk, right: _Chunk, start: int, end: int
) -> tuple[int, int] | None:
    """Find a matching window in the overlap and return its token index in each chunk, or None."""
    margin = tokenizer.reach
    safe_stop = bisect_left(left.starts, end - margin)
    for left_idx in range(bisect_left(left.starts, start + margin), safe_stop):
        left_stop = bisect_left(left.starts, left.starts[left_idx] + margin)
        if left_stop >= safe_stop:
            break
        right_idx = bisect_left(right.starts, left.starts[left_idx])
        left_window, right_window = slice(left_idx, left_stop), slice(
            right_idx, right_idx + left_stop - left_idx
        )
        if (
            left.starts[left_window] == right.starts[right_window]
            and left.tokens[left_window] == right.tokens[right_window]
            and (
                tokenizer.only_merges
                or any(token & 1 for token in left.tokens[left_window])
            )
        ):
            return left_idx, right_idx
    return None
