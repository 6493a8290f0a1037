"""A count-min sketch that distinguishes unique keys from possible duplicates."""

from collections.abc import Iterator

import numpy as np

from cohortwatch.llm.arrays import scramble

KEY_DTYPE = np.dtype("<u4")


class CountMinSketch:
    """A sketch with ``depth`` rows of ``2 ** bits`` counters that saturate at 2.

    Each key hashes to one counter per row, and counts up to 2 are never underestimated. A sketch of
    a small subset of the data is mostly empty, so it is transferred in *sparse form*: each key is
    listed once, or twice if it occurred more than once.
    """

    def __init__(self, bits: int, depth: int = 4) -> None:
        self._shift = 64 - bits
        self._rows = np.zeros((depth, 1 << bits), np.uint8)

    def merge(self, sparse_keys: np.ndarray) -> None:
        """Merge any number of concatenated sparse-form sketches into this sketch."""
        for row, buckets in self._cells(sparse_keys):
            buckets.sort()
            row[buckets] = np.minimum(row[buckets] + 1, 2)
            row[buckets[1:][buckets[1:] == buckets[:-1]]] = 2

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's minimum counter: 0, 1, or 2 for a possible duplicate."""
        return np.minimum.reduce(
            [row.take(buckets) for row, buckets in self._cells(keys)]
        )

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys_uint64 = keys.astype(np.uint64)
        for seed, row in enumerate(self._rows, 1):
            yield row, (scramble(keys_uint64 | seed << 32) >> self._shift).astype(
                np.uint32
            )
