"""Word-level tokenization cache that calls the tokenizer only on cache misses."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cohortwatch.llm.arrays import (
    lengths_to_offsets,
    make_prefix_reader,
    lists,
    pack,
    scramble,
    unpack_strings,
)
from cohortwatch.llm.words import WHITE_SPACE

_PUNCTUATION = b".,;:!?"
BOUNDARY_CHARS = frozenset((WHITE_SPACE + _PUNCTUATION).decode())

_KEY_BYTES = 23
_MAX_PROBES = 6


def word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Words are split at text boundaries, at whitespace after a visible character, and at punctuation
    after a letter.
    """
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_visible = data - ord("!") <= ord("~") - ord("!")
    # Match U+00C0 to U+07FF by their UTF-8 lead bytes. None of these characters is whitespace.
    is_visible[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = np.logical_or.reduce([data == code for code in _PUNCTUATION])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """A fixed-size cache (115 MB by default) that maps a word's exact bytes to its token ids.

    ``encode_words`` returns the concatenated token ids of the given words and the count per word.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        slot_bits: int = 21,
        max_ids: int = 12_000_000,
    ) -> None:
        self._encode_words = encode_words
        self._shift = 64 - slot_bits
        # Each slot holds a word's key, followed by the pool offset and count of its token ids.
        self._slots = np.zeros(((1 << slot_bits) + _MAX_PROBES, 4), np.uint64)
        self._pool = np.zeros(max_ids, np.uint32)
        self._max_ids = max_ids
        self._used = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, in word order."""
        if self._used >= self._max_ids:
            self._slots[:], self._used = 0, 0
        data, text_offsets = unpack_strings(texts)
        word_offsets = word_bounds(data, text_offsets)
        pool_offsets, counts = self._find(data, word_offsets)
        id_offsets = lengths_to_offsets(counts)
        ids = self._pool.take(
            np.repeat(pool_offsets - id_offsets[:-1], counts)
            + np.arange(id_offsets[-1])
        )
        return lists(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _find(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pool offset and token count, adding words that are not cached."""
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        read_prefix = make_prefix_reader(data.tobytes() + bytes(_KEY_BYTES))
        key = [read_prefix(starts + offset, lengths - offset) for offset in (0, 8, 16)]
        key[2] = key[2] << 8 | np.minimum(lengths, 255).view(np.uint64)
        slots = (scramble(key[0] + scramble(key[1] + key[2])) >> self._shift).view(
            np.int64
        )
        entries, is_miss = self._probe(key, slots, _MAX_PROBES)

        new_words = pack(data, word_offsets).filter(is_miss).dictionary_encode()
        entries[is_miss] = self._add(new_words.dictionary)[new_words.indices.to_numpy()]
        cacheable = np.flatnonzero(is_miss & (lengths <= _KEY_BYTES))
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[to_insert]] = np.column_stack(
            [part[to_insert] for part in (*key, entries)]
        )
        return (entries >> 32).view(np.int64), (entries & 0xFFFFFFFF).view(np.int64)

    def _probe(
        self, key: list[np.ndarray], slots: np.ndarray, probes_left: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries and a miss mask using linear probing. Advances ``slots`` in place."""
        *stored_key, entries = self._slots.take(slots, axis=0).T
        is_miss = (
            (stored_key[0] != key[0])
            | (stored_key[1] != key[1])
            | (stored_key[2] != key[2])
        )
        if probes_left > 1:
            collisions = np.flatnonzero(is_miss & (stored_key[2] != 0))
            next_slots = slots[collisions] + 1
            retry_key = [part[collisions] for part in key]
            entries[collisions], is_miss[collisions] = self._probe(
                retry_key, next_slots, probes_left - 1
            )
            slots[collisions] = next_slots
        return entries, is_miss

    def _add(self, words: pa.Array) -> np.ndarray:
        ids, counts = self._encode_words(
            words.cast(pa.string()).to_numpy(False).tolist()
        )
        offsets = self._used + lengths_to_offsets(counts)
        self._used = offsets[-1]
        if self._used > len(self._pool):
            self._pool = np.pad(self._pool, (0, self._used - len(self._pool)))
        self._pool[offsets[0] : self._used] = ids
        return offsets[:-1] << 32 | counts
