"""Vectorised word splitting and hashing for text batches, without a Python object per word."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from cohortwatch.llm.arrays import (
    lengths_to_offsets,
    iter_byte_slices,
    make_prefix_reader,
    pack,
    segment_sums,
    scramble,
    spread,
    unpack_strings,
)

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15


def make_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256)).lower() if lower else bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITE_SPACE = b" \t\n\v\f\r"
AS_WRITTEN = make_translation_table(WHITE_SPACE, lower=False)
LOWER_CASE = make_translation_table(WHITE_SPACE, lower=True)
NO_PUNCTUATION = make_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), lower=True
)


class Words:
    """The words of a batch of texts, indexed across the batch. Null texts have no words.

    Attributes:
        stream: The words after byte translation, each followed by one space.
        bounds: The start offset of each word in ``stream``, followed by the stream length.
        first: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        raw, text_offsets = unpack_strings(texts)
        delimited = np.insert(raw, text_offsets[1:], _SPACE)
        data = np.frombuffer(delimited.tobytes().translate(translation_table), np.uint8)
        keep_mask = data != _SPACE
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[ends] = True

        self._source_starts = starts
        self._text_starts = text_offsets + np.arange(len(text_offsets))
        self.stream = data[keep_mask].tobytes()
        self.bounds = lengths_to_offsets(ends - starts + 1)
        self.first = np.searchsorted(starts, self._text_starts)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Map word indices to the indices of the texts that contain them."""
        return np.searchsorted(self.first, words, side="right") - 1

    def phrases(self, starts: np.ndarray, width: int | np.ndarray) -> Iterator[bytes]:
        """Iterate over the space-joined n-grams of ``width`` words that begin at ``starts``."""
        return iter_byte_slices(
            self.stream, self.bounds[starts], self.bounds[starts + width] - 1
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        text_idx, position = spread(np.maximum(self.counts - width + 1, 0))
        return self.first[text_idx] + position

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and a 64-bit hash that depends only on its words."""
        starts = self.window_starts(width)
        prefix_sums, inverse_powers = self._rolling_hash
        return starts, scramble(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run of true ``mask`` values in a text."""
        is_boundary = np.zeros(len(self) + 1, bool)
        is_boundary[self.first] = True
        is_boundary[1:-1] |= mask[1:] != mask[:-1]
        return np.flatnonzero(mask & is_boundary[:-1]), np.flatnonzero(
            mask & is_boundary[1:]
        )

    def source_range(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open byte range of each run of words, relative to its source text."""
        text_start = self._text_starts[self.text_of(first)]
        last_length = self.bounds[last + 1] - self.bounds[last] - 1
        return (
            self._source_starts[first] - text_start,
            self._source_starts[last] + last_length - text_start,
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words with single spaces, keeping only those in ``keep_mask``."""
        sizes = np.diff(self.bounds)
        data = np.frombuffer(self.stream, np.uint8)[np.repeat(keep_mask, sizes)]
        lengths = segment_sums(sizes * keep_mask, self.first)
        trailing_spaces = np.cumsum(lengths)[lengths > 0] - 1
        offsets = lengths_to_offsets(np.maximum(lengths - 1, 0))
        return pack(np.delete(data, trailing_spaces), offsets).cast(pa.string())

    @cached_property
    def _rolling_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The prefix sums and inverse base powers of a polynomial rolling hash over word hashes."""
        hashes = hash_ranges(self.stream, self.bounds[:-1], np.diff(self.bounds) - 1)
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(self), _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return (
            prefix_sums,
            np.full(len(self), pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod(),
        )


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
    block_counts = (lengths + 7) >> 3
    range_idx, block_idx = spread(block_counts)
    remaining = lengths[range_idx] - 8 * block_idx
    blocks = make_prefix_reader(data)(starts[range_idx] + 8 * block_idx, remaining)
    block_hashes = scramble(blocks + remaining.view(np.uint64) * np.uint64(_HASH_BASE))
    return segment_sums(block_hashes, lengths_to_offsets(block_counts), np.uint64)
