"""Task-level tree training on binned rows: node assignment, class histograms and split selection.

A tree is an array of split IDs, one per node, in level order. Nodes are numbered from 0 within a
level. Rows that fail a split condition keep their node index, and rows that satisfy it add the
level's width to the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Split ID of a leaf node. Its condition is false for every row.
NO_SPLIT = 0

# Max open nodes for using a joint histogram of a node's first numeric feature and the categoricals.
_FEW_NODES = 32

# Rows sampled and counted per batch, sized to fit in the CPU's fastest caches.
_TALLY_ROWS = 32_768

# Max histogram cells for counting all categorical features at once as a feature cross.
_CROSSED_CELLS = 2**20

# (shift, mask) for each of the three swaps that transpose an 8x8 bit matrix.
_BIT_SWAP_MASKS = (
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)

# A row's Poisson(1) bootstrap weight is the number of thresholds that its 16-bit draw reaches.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
_POISSON_THRESHOLDS = np.round(_POISSON_CDF * 2**16).astype(np.uint16)
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange(2**16), "right"
).astype(np.uint8)


def level_slice(level: int) -> slice:
    """Return the slice of a tree array that holds the given level's nodes."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


@dataclass(frozen=True)
class Bins:
    """Bin ``edges`` per numeric feature and the number of ``categories`` per categorical feature.

    Each bin defines one split, with IDs starting at 1. A numeric split tests whether the value
    falls in that bin or a lower one, and a categorical split tests for equality.
    """

    edges: Sequence[Sequence[float]]
    categories: Sequence[int]

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [*(len(edges) + 1 for edges in self.edges), *self.categories]

    @cached_property
    def inputs(self) -> np.ndarray:
        """The input index of each bin. Each numeric feature and each category is one input."""
        widths = [*self.sizes[: len(self.edges)], *[1] * sum(self.categories)]
        return np.repeat(np.arange(len(widths)), widths)

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that holds any bin index or split ID."""
        return np.min_scalar_type(sum(self.sizes))

    def codes(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return bin indices for the numeric columns, followed by the other columns unchanged."""
        binned = [
            np.searchsorted(edges, values) for edges, values in zip(self.edges, columns)
        ]
        return np.stack(
            [col.astype(self.dtype) for col in (*binned, *columns[len(binned) :])]
        )


class Block:
    """Binned rows, with a bitmap per split marking the rows that satisfy its condition.

    The k-th eighth of the rows uses bit k of every byte, as :func:`_transpose_bits` expects.
    """

    def __init__(self, bins: Bins, codes: np.ndarray) -> None:
        self.bins = bins
        self.codes = np.ascontiguousarray(codes)
        self.size = codes.shape[1]
        padded = np.pad(self.codes, [(0, 0), (0, -self.size % 64)], "edge")
        self._words = padded.shape[1] // 64
        # None marks a split condition that no row satisfies.
        self._answers: list[np.ndarray | None] = [None]
        for feature, size in enumerate(bins.sizes):
            compare = np.less_equal if feature < len(bins.edges) else np.equal
            interleaved = padded[feature].reshape(8, -1).T.reshape(-1)
            for code in range(size):
                bits = np.packbits(compare(interleaved, code), bitorder="little").view(
                    np.uint64
                )
                self._answers.append(bits if bits.any() else None)

    @cached_property
    def cells(self) -> np.ndarray:
        """The histogram cell index, ``2 * bin + label``, per feature and training row."""
        dtype = np.min_scalar_type(2 * max(self.bins.sizes))
        return self.codes[:-1].astype(dtype) * 2 + self.codes[-1].astype(dtype)

    @cached_property
    def crossed_cells(self) -> np.ndarray:
        """Like :attr:`cells`, for the cross of all categorical features."""
        codes = np.ravel_multi_index(
            self.codes[len(self.bins.edges) : -1], self.bins.categories
        )
        dtype = np.min_scalar_type(2 * math.prod(self.bins.categories))
        return codes[None].astype(dtype) * 2 + self.codes[-1].astype(dtype)

    @cached_property
    def joint_cells(self) -> np.ndarray:
        """Like :attr:`cells`, for each numeric feature crossed with all categorical features."""
        n_numeric = len(self.bins.edges)
        stride = 2 * math.prod(self.bins.categories)
        dtype = np.min_scalar_type(stride * max(self.bins.sizes[:n_numeric]))
        return self.codes[:n_numeric].astype(dtype) * stride + self.crossed_cells

    def nodes(self, tree: np.ndarray, depth: int) -> np.ndarray:
        """Return each row's node index at ``depth``.

        Traversal is depth-first with 64 rows per word, so only one path's bitmaps are in memory.
        """
        path_bits = np.zeros((16 if depth > 8 else 8, self._words), np.uint64)
        level_bits = list(path_bits)
        masks = list(np.empty((depth + 1, self._words), np.uint64))
        masks[0].fill(2**64 - 1)
        splits = tree[: 2**depth - 1].tolist() + [NO_SPLIT] * 2**depth
        bitmaps = self._answers
        stack = [(masks[0], 0, 0)] if splits[0] else []
        while stack:
            row_mask, node, level = stack.pop()
            bitmap = bitmaps[splits[node]]
            false_child = node + (1 << level)
            true_child = node + (2 << level)
            if splits[false_child]:
                stack.append((row_mask, false_child, level + 1))
            if bitmap is not None:
                true_mask = np.bitwise_and(row_mask, bitmap, masks[level + 1])
                level_bits[level] |= true_mask
                if splits[false_child]:
                    row_mask ^= true_mask
                if splits[true_child]:
                    stack.append((true_mask, true_child, level + 1))
        low, *high = _transpose_bits(path_bits)[:, : self.size]
        return high[0].astype(np.uint16) << 8 | low if high else low

    def sample(self, rng: np.random.BitGenerator) -> np.ndarray:
        """Return the number of times each row is drawn in a bootstrap sample."""
        sample_weights = np.zeros(self.size, np.uint8)
        for rows, weights in self.sampled_rows(rng):
            sample_weights[rows] = weights
        return sample_weights

    def sampled_rows(
        self, rng: np.random.BitGenerator
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices and weights of a bootstrap sample in batches."""
        draws = rng.random_raw(self.size // 4 + 1).view(np.uint16)[: self.size]
        batch_size = math.ceil(self.size / math.ceil(self.size / _TALLY_ROWS))
        for start in range(0, self.size, batch_size):
            (rows,) = (
                draws[start : start + batch_size] >= _POISSON_THRESHOLDS[0]
            ).nonzero()
            rows += start
            yield rows, _take_unchecked(_POISSON_LOOKUP, _take_unchecked(draws, rows))


class Frontier:
    """The open (splittable) nodes on one tree level. Each considers sqrt(n_inputs) random inputs.

    Each numeric feature and each category is one input. Sampling is determined by ``seed``, so all
    tasks select the same inputs.
    """

    def __init__(
        self, bins: Bins, tree: np.ndarray, level: int, seed: Sequence[int]
    ) -> None:
        self.bins = bins
        self.tree = tree
        self.level = level
        self.open = np.flatnonzero(
            np.tile(tree[level_slice(level - 1)], 2) if level else [True]
        )
        n_numeric = len(bins.edges)
        n_inputs = n_numeric + sum(bins.categories)
        draws = np.random.default_rng(seed).random((len(self.open), n_inputs))
        kth = math.ceil(math.sqrt(n_inputs)) - 1
        selected = draws <= np.partition(draws, kth)[:, [kth]]
        self._numbers = selected[:, :n_numeric]
        # Global bin index and open node index of each candidate split, ordered by split ID.
        self._bin, self._node = np.divmod(
            np.flatnonzero(selected.T[bins.inputs]), len(self.open)
        )

    def count(self, blocks: Sequence[Block], rng: np.random.BitGenerator) -> np.ndarray:
        """Return (dropout, retained) counts per open node, then per candidate split's true branch.

        Counts come from a bootstrap sample of the blocks, whose last row of codes holds the labels.
        """
        # Each open node gets a slot, and closed nodes share the last one. Nodes with more numeric
        # candidates come first, so those with a k-th feature to count in pass k are contiguous.
        bins, n_open = self.bins, len(self.open)
        n_numeric = len(bins.edges)
        passes = self._numbers.cumsum(axis=1) - 1
        open_slots = np.argsort(np.argsort(-passes[:, -1]))
        slots = np.full(2**self.level, n_open)
        slots[self.open] = open_slots
        node_idx, feature = self._numbers.nonzero()
        pass_sizes = np.bincount(passes[node_idx, feature])
        pass_features = np.zeros((len(pass_sizes), n_open + 1), np.intp)
        pass_features[passes[node_idx, feature], open_slots[node_idx]] = feature

        starts = np.cumsum(pass_sizes) - pass_sizes
        max_bins = max(bins.sizes[:n_numeric])
        numeric_hist = np.zeros((len(node_idx), max_bins, 2), np.uint32)
        n_cells = math.prod(bins.categories) * (2 * n_open + 2)
        crossed = n_cells <= _CROSSED_CELLS
        shapes = [bins.categories] if crossed else [[size] for size in bins.categories]
        joint = (
            len(node_idx) > 0
            and n_open <= _FEW_NODES
            and n_cells * max_bins <= _CROSSED_CELLS
        )
        hists = [
            np.zeros((n_open + 1, *[max_bins] * joint, *s, 2), np.uint32)
            for s in shapes
        ]
        for block in blocks:
            nodes = block.nodes(self.tree, self.level)
            offsets = pass_features * block.size
            category_cells = block.crossed_cells if crossed else block.cells[n_numeric:]
            for rows, weights in block.sampled_rows(rng):
                slot = _take_unchecked(slots, _take_unchecked(nodes, rows))
                if joint:
                    cells = _gather_feature_cells(
                        block.joint_cells, offsets[0], slot, rows
                    )
                    _update_histogram(hists[0], slot, cells, weights)
                else:
                    for hist, cells in zip(hists, category_cells, strict=True):
                        _update_histogram(
                            hist, slot, _take_unchecked(cells, rows), weights
                        )
                for pass_idx in range(joint, len(pass_sizes)):
                    (active,) = (slot < pass_sizes[pass_idx]).nonzero()
                    rows = _take_unchecked(rows, active)
                    slot = _take_unchecked(slot, active)
                    weights = _take_unchecked(weights, active)
                    cells = _gather_feature_cells(
                        block.cells, offsets[pass_idx], slot, rows
                    )
                    _update_histogram(
                        numeric_hist[starts[pass_idx] :], slot, cells, weights
                    )
        if joint:
            by_bin = hists[0].reshape(n_open + 1, max_bins, -1, 2)[: pass_sizes[0]]
            numeric_hist[: pass_sizes[0]], hists = _sum_histogram(by_bin, 2), [
                _sum_histogram(hists[0], 1)
            ]
        if crossed:
            axes = range(1, len(bins.categories) + 1)
            hists = [_sum_histogram(hists[0], *set(axes) - {axis}) for axis in axes]

        numeric_end = np.searchsorted(
            self._bin, first_category := sum(bins.sizes[:n_numeric])
        )
        node = self._node[:numeric_end]
        feature = bins.inputs[self._bin[:numeric_end]]
        code = self._bin[:numeric_end] - np.cumsum([0, *bins.sizes])[feature]
        numeric_idx = (
            starts[passes[node, feature]] + open_slots[node]
        ) * max_bins + code
        category_idx = (
            open_slots[self._node[numeric_end:]] * sum(bins.categories)
            + self._bin[numeric_end:]
        )
        return np.concatenate(
            [
                _sum_histogram(hists[-1], 1)[open_slots],
                numeric_hist.cumsum(axis=1).reshape(-1, 2).take(numeric_idx, axis=0),
                np.hstack(hists)
                .reshape(-1, 2)
                .take(category_idx - first_category, axis=0),
            ]
        )

    def choose(
        self, counts: np.ndarray, class_weights: np.ndarray, min_leaf: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split with the highest Gini gain, given :meth:`count` over all rows.

        Also returns the weighted retention rate of each node on the next level, or NaN for a node
        that receives no rows from an open node.
        """
        node, split_id = self._node, self._bin + 1
        totals, left = np.split(counts.astype(float), [len(self.open)])
        right = totals[node] - left
        # Within a node, the gain is proportional to this divided by the product of the weights of
        # the left (condition true) and right branches.
        contrast = (left[:, 0] * right[:, 1] - left[:, 1] * right[:, 0]) ** 2
        min_child_size = np.minimum(left[:, 0] + left[:, 1], right[:, 0] + right[:, 1])
        valid = np.flatnonzero((contrast > 0) & (min_child_size >= min_leaf))
        w_left, w_right = (
            sum(side[valid].T * class_weights[:, None]) for side in (left, right)
        )
        gain = contrast[valid] / (w_left * w_right)
        max_gain = np.zeros(len(self.open))
        np.maximum.at(max_gain, node[valid], gain)
        tied = valid[gain == max_gain[node[valid]]]
        best = tied[np.unique(node[tied], return_index=True)[1]]

        split_nodes = self.open[node[best]]
        splits = np.full(2**self.level, NO_SPLIT, self.bins.dtype)
        splits[split_nodes] = split_id[best]
        children = np.zeros((2, 2**self.level, 2))
        children[0, self.open] = totals
        children[:, split_nodes] = right[best], left[best]
        dropouts, retained = (children.reshape(-1, 2) * class_weights).T
        with np.errstate(invalid="ignore"):
            return splits, (retained / (dropouts + retained)).astype(np.float32)


def _transpose_bits(bits: np.ndarray) -> np.ndarray:
    """Transpose each group of eight bitmaps into one array with a byte per row, in place."""
    for shift, mask in _BIT_SWAP_MASKS:
        low, high = bits.reshape(-1, 2, shift * bits.shape[1]).swapaxes(0, 1)
        delta = low >> shift
        delta ^= high
        delta &= mask
        high ^= delta
        delta <<= shift
        low ^= delta
    return bits.view(np.uint8).reshape(len(bits) // 8, -1)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices`` without bounds checking. The indices must be valid."""
    return values.take(indices.astype(np.intp, copy=False), mode="wrap")


def _gather_feature_cells(
    cells: np.ndarray, starts: np.ndarray, slot: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's histogram cell for the feature at offset ``starts[slot]`` in ``cells``."""
    flat_idx = _take_unchecked(starts, slot)
    flat_idx += rows
    return _take_unchecked(cells, flat_idx)


def _update_histogram(
    hist: np.ndarray, slot: np.ndarray, cells: np.ndarray, weights: np.ndarray
) -> None:
    """Add row ``weights`` in place to a histogram indexed by slot and cell."""
    flat_idx = slot * hist[0].size
    flat_idx += cells.astype(np.intp)
    np.add.at(hist.reshape(-1), flat_idx, weights.astype(hist.dtype))


def _sum_histogram(hist: np.ndarray, *axes: int) -> np.ndarray:
    """Sum over ``axes``, adding the two class counts on the last axis as one 64-bit word."""
    packed = hist.view(np.uint64)[..., 0]
    all_axes = range(hist.ndim - 1)
    sums = np.einsum(
        packed, all_axes, [axis for axis in all_axes if axis not in axes], order="C"
    )
    return sums[..., None].view(np.uint32)
