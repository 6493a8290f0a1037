"""Lossless compression of token ids by an adaptive, context-mixing range coder.

Three models predict each id: overall id frequencies (order 0), and the most frequent successor of
the previous id (order 1) and of the previous two ids (order 2). Their predictions are averaged
with weights that are learned separately for each combination of the two contexts' confidence.
All state is reset for every block and uses only integer arithmetic, so each block decodes
independently and identically on every machine.

A block's ids are split into *lanes* of consecutive ids. Each lane has its own range coder and all
share the models, so one NumPy operation advances thousands of lanes by one id.

Block layout (little-endian)::

    4 bytes  "TKR2"
    u32      CRC-32 of the remaining bytes
    u64      number of ids
    u32      CRC-32 of the ids, as u32
    u32      number of distinct ids
    u32[]    the distinct ids; the coded symbols are indices into this list
    u8[]     the number of code words in each lane
    u32[]    the code words, lane by lane
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortwatch.llm.arrays import lengths_to_offsets

_MAGIC = b"TKR2"
# Legacy "TKR1" blocks updated their models on only some steps, so decoding must do the same.
_STRIDED_MAGIC = b"TKR1"
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<QII")

_IDS_PER_LANE = 250
# Together these keep every probability mass within a 32-bit integer.
_WEIGHT_BITS = 8
_MAX_SHARE_BITS = 22
_LEVELS = 16
_REFRESH_INTERVAL = 64
_WORD = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids, of which up to two million may be distinct, into one block."""
    ids = np.ascontiguousarray(ids, "<u4")
    dict_encoded = pa.array(ids).dictionary_encode()
    alphabet = dict_encoded.dictionary.to_numpy()
    body = [
        _HEADER.pack(len(ids), zlib.crc32(ids), len(alphabet)),
        alphabet.astype("<u4"),
    ]
    if len(ids):
        lanes, steps = _lane_layout(len(ids))
        symbols = np.pad(dict_encoded.indices.to_numpy(), (0, lanes * steps - len(ids)))
        model = _EntropyModel(len(alphabet), lanes)
        encoder = _Encoder(lanes, steps)
        for column in np.ascontiguousarray(symbols.reshape(lanes, steps).T):
            step_symbols = column.astype(np.int64)
            mixture = model.predict()
            encoder.put(*mixture.interval(step_symbols), model.bits)
            model.advance(mixture, step_symbols)
        sizes, words = encoder.finish()
        body += [sizes.astype("u1"), words.astype("<u4")]
    payload = b"".join(body)
    return _FRAME.pack(_MAGIC, zlib.crc32(payload)) + payload


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into ids. Raises :class:`CorruptBlockError` if either checksum fails."""
    payload = memoryview(block)[_FRAME.size :]
    magic = _STRIDED_MAGIC if block[:4] == _STRIDED_MAGIC else _MAGIC
    if len(payload) < _HEADER.size or _FRAME.unpack_from(block) != (
        magic,
        zlib.crc32(payload),
    ):
        raise CorruptBlockError("the block's bytes do not match its checksum")
    n_ids, checksum, n_distinct = _HEADER.unpack_from(payload)
    if not n_ids:
        return np.zeros(0, "<u4")

    lanes, steps = _lane_layout(n_ids)
    alphabet = np.frombuffer(payload, "<u4", n_distinct, _HEADER.size)
    sizes = np.frombuffer(payload, "u1", lanes, _HEADER.size + alphabet.nbytes)
    words = np.frombuffer(
        payload, "<u4", offset=_HEADER.size + alphabet.nbytes + sizes.nbytes
    )
    model = _EntropyModel(n_distinct, lanes, magic == _STRIDED_MAGIC)
    decoder = _Decoder(sizes, words)
    symbols = np.empty((steps, lanes), np.int32)
    for row in symbols:
        mixture = model.predict()
        row[:] = step_symbols = mixture.symbol_at(
            decoder.peek(model.bits), model.owners()
        )
        decoder.take(*mixture.interval(step_symbols), model.bits)
        model.advance(mixture, step_symbols)
    ids = alphabet.take(symbols.T.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _lane_layout(n_ids: int) -> tuple[int, int]:
    lanes = -(-n_ids // _IDS_PER_LANE)
    return lanes, -(-n_ids // lanes)


class _SuccessorTable:
    """Tracks each hashed context's most frequent successor, independent of lane order."""

    def __init__(self, bits: int) -> None:
        self.mask = (1 << bits) - 1
        self._seen = np.full(1 << bits, 2, np.int32)
        self._best = np.zeros(1 << bits, np.int64)
        self._pairs = np.zeros(4 << bits, np.int32)
        self._published = np.zeros(1 << bits, np.int32)

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely symbol and a confidence level based on its relative frequency."""
        packed = self._published.take(contexts)
        return packed >> 4, packed & 15

    def refresh(self) -> None:
        """Rebuild the prediction table from the current counts."""
        level = np.minimum((self._best >> 32) * _LEVELS // self._seen, _LEVELS - 1)
        self._published = (self._best << 4 | level).astype(np.int32)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        pair_slots = _hash_pair(contexts, symbols) & (len(self._pairs) - 1)
        np.add.at(self._seen, contexts, np.int32(1))
        np.add.at(self._pairs, pair_slots, np.int32(1))
        counts = self._pairs.take(pair_slots).astype(np.int64)
        np.maximum.at(self._best, contexts, counts << 32 | symbols)


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << 24 | second) * 0x2545F4914F6CDD1D >> 40


class _Mixture(NamedTuple):
    """Per-lane distribution: order-0 frequencies times ``weight``, plus mass on two predictions."""

    below: np.ndarray
    share: np.ndarray
    weight: np.ndarray
    guess1: np.ndarray
    mass1: np.ndarray
    guess2: np.ndarray
    mass2: np.ndarray
    situation: np.ndarray

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's interval start (cumulative mass of smaller symbols) and size."""
        start = self.weight * self.below.take(symbols)
        size = self.weight * self.share.take(symbols)
        symbols_i32 = symbols.astype(np.int32)
        for predicted, mass in ((self.guess1, self.mass1), (self.guess2, self.mass2)):
            start += mass * (predicted < symbols_i32)
            size += mass * (predicted == symbols_i32)
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbol_at(self, points: np.ndarray, slot_to_symbol: np.ndarray) -> np.ndarray:
        """Find each point's symbol: subtract the predictions' mass, then use the order-0 table."""
        pred2_is_lower = self.guess2 < self.guess1
        start1 = (
            self.weight * self.below.take(self.guess1) + self.mass2 * pred2_is_lower
        )
        start2 = (
            self.weight * self.below.take(self.guess2) + self.mass1 * ~pred2_is_lower
        )
        pred_mass = np.minimum(np.maximum(points - start1, 0), self.mass1)
        pred_mass += np.minimum(np.maximum(points - start2, 0), self.mass2)
        return slot_to_symbol.take((points - pred_mass) // self.weight).astype(np.int64)


class _EntropyModel:
    """Adaptive model kept in sync by the encoder and decoder. Masses sum to ``2 ** bits``."""

    def __init__(self, n_symbols: int, lanes: int, strided: bool = False) -> None:
        if n_symbols > 1 << (_MAX_SHARE_BITS - 1):
            raise ValueError(f"a block cannot hold {n_symbols:,} distinct ids")
        self._share_bits = min(max(n_symbols.bit_length() + 4, 12), _MAX_SHARE_BITS)
        self.bits = self._share_bits + _WEIGHT_BITS
        self._order1 = _SuccessorTable(max(n_symbols.bit_length(), 15))
        self._order2 = _SuccessorTable(16)
        self._context1 = self._context2 = np.zeros(lanes, np.int64)
        self._counts = np.ones(n_symbols, np.int64)
        # Per mixer context, counts of which predictions were correct: neither, first, second, both.
        self._outcomes = np.tile(np.array([4, 1, 1, 0], np.int64), 2 * _LEVELS**2)
        self._steps, self._strided = 0, strided
        self._refresh()

    def predict(self) -> _Mixture:
        pred1, level1 = self._order1.predict(self._context1)
        pred2, level2 = self._order2.predict(self._context2)
        mixer_context = ((level1 * _LEVELS + level2) * 2 + (pred1 == pred2)).astype(
            np.int64
        )
        weight, mass1, mass2 = (table.take(mixer_context) for table in self._weights)
        return _Mixture(
            self._below, self._share, weight, pred1, mass1, pred2, mass2, mixer_context
        )

    def owners(self) -> np.ndarray:
        """Return the lookup table from order-0 cumulative frequency slot to symbol."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._share), dtype=np.int32), self._share
            )
        return self._owners

    def advance(self, mixture: _Mixture, symbols: np.ndarray) -> None:
        """Update the model and each lane's contexts with the symbols just coded."""
        self._steps += 1
        if not self._strided or self._steps <= 16 or self._steps % 8 == 0:
            self._learn(mixture, symbols)
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_INTERVAL == 0:
            self._refresh()
        self._context2 = _hash_pair(self._context1, symbols) & self._order2.mask
        self._context1 = symbols

    def _learn(self, mixture: _Mixture, symbols: np.ndarray) -> None:
        outcome = (mixture.guess1 == symbols) + (mixture.guess2 == symbols) * np.uint8(
            2
        )
        np.add.at(self._outcomes, 4 * mixture.situation + outcome, 1)
        np.add.at(self._counts, symbols, 1)
        self._order1.learn(self._context1, symbols)
        self._order2.learn(self._context2, symbols)

    def _refresh(self) -> None:
        """Normalize counts into frequencies and mixing weights. Every symbol gets nonzero mass."""
        total = 1 << self._share_bits
        freqs = self._counts * (total - len(self._counts)) // self._counts.sum() + 1
        freqs[freqs.argmax()] += total - freqs.sum()
        self._share, self._below = freqs.astype(np.int32), lengths_to_offsets(
            freqs
        ).astype(np.int32)
        self._owners = None
        self._order1.refresh()
        self._order2.refresh()

        neither, first, second, both = self._outcomes.reshape(-1, 4).T
        trials = neither + first + second + both
        scale = 1 << _WEIGHT_BITS
        weight1 = first * (scale - 1) // trials
        weight2 = (second + both) * (scale - 1) // trials
        self._weights = np.int32(
            [scale - weight1 - weight2, weight1 * total, weight2 * total]
        )


class _Encoder:
    """One 64-bit range encoder per lane. Emits a 32-bit word when the range drops below 2**32."""

    def __init__(self, lanes: int, steps: int) -> None:
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, 2**64 - 1, np.uint64)
        self._room = steps + 2
        self._words = np.zeros(lanes * self._room, np.uint32)
        self._next = np.arange(lanes) * self._room

    def put(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        unit = self._range >> bits
        self._raise(unit * start)
        self._range = unit * size
        self._emit(np.flatnonzero(self._range < _WORD))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the per-lane word counts and the concatenated code words."""
        # With a range this wide, one word keeps the code in the interval whatever word follows it.
        lanes = np.arange(len(self._low))
        is_wide = self._range >= 2 * _WORD
        self._raise(is_wide * np.uint64(_WORD - 1))
        self._emit(lanes)
        self._emit(lanes[~is_wide])
        sizes = self._next - lanes * self._room
        return (
            sizes,
            self._words.reshape(-1, self._room)[np.arange(self._room) < sizes[:, None]],
        )

    def _raise(self, increment: np.ndarray) -> None:
        self._low += increment
        carry_positions = self._next[self._low < increment] - 1
        while len(carry_positions):
            self._words[carry_positions] += 1
            carry_positions = carry_positions[self._words[carry_positions] == 0] - 1

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._next[lanes]
        self._words[positions] = low >> 32
        self._next[lanes] = positions + 1
        self._low[lanes] = low << 32
        self._range[lanes] <<= 32


class _Decoder:
    """Range decoder. Tracks each lane's code as an offset from its interval's lower bound."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self._words = np.pad(words, (0, 1)).astype(np.uint64)
        starts = lengths_to_offsets(sizes.astype(np.int64))[:-1]
        self._code = self._words[starts] << 32 | self._words[starts + 1]
        self._range = np.full(len(sizes), 2**64 - 1, np.uint64)
        self._next = starts + 2

    def peek(self, bits: int) -> np.ndarray:
        return (self._code // (self._range >> bits)).astype(np.int32)

    def take(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        unit = self._range >> bits
        self._code -= unit * start
        self._range = unit * size
        lanes = np.flatnonzero(self._range < _WORD)
        positions = self._next[lanes]
        self._code[lanes] = self._code[lanes] << 32 | self._words[positions]
        self._next[lanes] = positions + 1
        self._range[lanes] <<= 32
