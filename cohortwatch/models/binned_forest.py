"""Random forest for training sets too large to cache per-row, per-tree state.

Rows are binned once, to about ten bytes each, and hash-partitioned into shards. One Spark job per
level then grows all trees: tasks compute their shard's class counts per node and candidate split,
a shuffle by tree aggregates the counts, and only the best splits are collected. Every tree trains
on all shards. Its bootstrap sample is regenerated from its seed at each level rather than cached.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    floor,
    isnan,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
)

from cohortwatch.models.base import INPUT_COLUMNS, RiskModel
from cohortwatch.models.features import FeatureSpace, TrainingProfile
from cohortwatch.models.splits import Bins, Block, Frontier, level_slice
from cohortwatch.operators.lookup import hash_salt
from cohortwatch.operators.ordering import sort_rows
from cohortwatch.runtime import checkpoint, ship_package
from cohortwatch.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

# Number of rows a task processes at a time, sized to fit in the CPU cache.
BLOCK_ROWS = 131_072

# Bytes of counts or splits a task buffers before emitting a record batch.
_BATCH_BYTES = 2**18

_COLUMNS = [INPUT_COLUMNS[name] for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)]


class TreePlan(NamedTuple):
    """Parameters of one tree. ``number`` seeds its bootstrap sample and feature subsets."""

    number: int
    min_leaf: int
    depth: int


@dataclass(frozen=True, eq=False)
class BinnedForest(RiskModel):
    """Per-tree node splits (``questions``) and leaf retention probabilities (``staying``)."""

    space: FeatureSpace
    edges: Sequence[Sequence[float]]
    questions: np.ndarray
    staying: np.ndarray

    @property
    def n_trees(self) -> int:
        """Number of trees in the forest."""
        return len(self.questions)

    @property
    def depth(self) -> int:
        """Maximum number of split levels per tree."""
        return self.questions.shape[1].bit_length()

    def encode(self, df: DataFrame) -> DataFrame:
        return self.space.encode(df)

    def with_risk(self, encoded_df: DataFrame) -> DataFrame:
        ship_package(encoded_df.sparkSession)
        return encoded_df.withColumn("risk", _risk_array([self])[0])


def score_together(forests: Sequence[BinnedForest], df: DataFrame) -> DataFrame:
    """Score ``df`` in a single pass with forests that were trained together.

    Returns one row per input row and forest, with a zero-based ``forest`` index and its ``risk``.
    """
    ship_package(df.sparkSession)
    risks = posexplode_outer(_risk_array(forests)).alias("forest", "risk")
    return forests[0].encode(df).select("*", risks).drop(*_COLUMNS)


def _risk_array(forests: Sequence[BinnedForest]) -> Column:
    """Build an array column with one risk score per forest. The forests must share their bins."""
    bins = _build_bins(forests[0].space, forests[0].edges)

    def score_chunks(chunks: list[np.ndarray]) -> pa.Array:
        scores = _score_block(Block(bins, np.concatenate(chunks, axis=1)), forests)
        offsets = np.arange(0, scores.size + 1, len(forests), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, scores.reshape(-1))

    @arrow_udf("array<double>")
    def predict_risks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        chunks, n_rows = [], 0
        for columns in batches:
            chunks.append(bins.codes([column.to_numpy() for column in columns]))
            n_rows += len(columns[0])
            if n_rows >= BLOCK_ROWS:
                yield score_chunks(chunks)
                chunks, n_rows = [], 0
        if n_rows:
            yield score_chunks(chunks)

    return predict_risks(*_COLUMNS)


def _score_block(block: Block, forests: Sequence[BinnedForest]) -> np.ndarray:
    """Return the risk score for each binned row and forest.

    A tree that is a prefix of the same-numbered tree in another forest reuses that traversal:
    its leaf indices are the low bits of the deeper tree's leaf indices.
    """
    votes = np.zeros((len(forests), block.size))
    deepest_first = sorted(
        zip(forests, votes, strict=True), key=lambda pair: -pair[0].depth
    )
    for tree_idx in range(max(forest.n_trees for forest in forests)):
        leaf_cache = {}
        for forest, forest_votes in deepest_first:
            if tree_idx >= forest.n_trees:
                continue
            tree_bytes = forest.questions[tree_idx].tobytes()
            cache_key = next(
                (key for key in leaf_cache if key.startswith(tree_bytes)), tree_bytes
            )
            if cache_key not in leaf_cache:
                leaf_cache[cache_key] = block.nodes(
                    forest.questions[tree_idx], forest.depth
                )
            leaves = (leaf_cache[cache_key] & 2**forest.depth - 1).astype(np.intp)
            forest_votes += forest.staying[tree_idx].astype(float).take(leaves)
    return 1 - votes.T / [forest.n_trees for forest in forests]


@dataclass(frozen=True)
class BinnedData:
    """Binned training shards, each with ``crews`` replicas that handle disjoint subsets of trees.

    Replication keeps ``cores`` busy when there are few shards; it does not affect the trees.
    """

    profile: TrainingProfile
    bins: Bins
    shards: DataFrame
    crews: int
    cores: int

    @classmethod
    def prepare(
        cls,
        train: DataFrame,
        profile: TrainingProfile,
        n_bins: int,
        shard_rows: int,
        cores: int,
    ) -> BinnedData:
        """Bin and shard complete student records, independently of partitioning and cluster."""
        ship_package(train.sparkSession)
        n_shards = math.ceil(profile.classes.require_both().total / shard_rows)
        n_replicas = max(2 * cores // n_shards, 1)
        encoded_df = profile.space.encode(train)
        bins = _build_bins(profile.space, _fit_bin_edges(encoded_df, n_bins))

        def sort_shard(chunks: pa.Table) -> pa.Table:
            rows = _unpack_rows(bins, b"".join(chunks["rows"].to_pylist()))
            sorted_rows = rows[np.lexsort(np.roll(rows, 1, axis=1).T)]
            return pa.table(
                {"shard": chunks["shard"][:1], "rows": [sorted_rows.tobytes()]}
            )

        shards_df = (
            encoded_df.select(hash_salt("student_id", n_shards), *_COLUMNS, LABEL)
            .mapInArrow(partial(_bin_and_shard, bins), "shard BIGINT, rows BINARY")
            .groupBy("shard")
            .applyInArrow(sort_shard, "shard BIGINT, rows BINARY")
            .withColumn("crew", explode(sequence(lit(0), lit(n_replicas - 1))))
            .repartitionById(
                n_shards * n_replicas,
                (col("shard") * n_replicas + col("crew")).cast("int"),
            )
        )
        return cls(profile, bins, checkpoint(shards_df), n_replicas, cores)

    def grow(
        self, forest_plans: Sequence[Sequence[TreePlan]], seed: int
    ) -> list[BinnedForest]:
        """Train forests of uniform tree depth together, with the same results as separate fits.

        A shallow tree is a prefix of any deeper tree with the same number and minimum leaf size,
        so only the deepest one needs to be trained.
        """
        sorted_plans = sorted({plan for plans in forest_plans for plan in plans})
        deepest_plans = {(plan.number, plan.min_leaf): plan for plan in sorted_plans}
        index_by_key = {key: index for index, key in enumerate(deepest_plans)}
        splits, retention_probs = self._grow_trees(
            list(deepest_plans.values()), seed % 2**64
        )

        def extract_forest(plans: Sequence[TreePlan]) -> BinnedForest:
            indices = [index_by_key[plan.number, plan.min_leaf] for plan in plans]
            leaves = level_slice(plans[0].depth)
            tree_arrays = (
                splits[indices, : leaves.start],
                retention_probs[indices, leaves],
            )
            return BinnedForest(self.profile.space, self.bins.edges, *tree_arrays)

        return [extract_forest(plans) for plans in forest_plans]

    def _grow_trees(
        self, plans: list[TreePlan], seed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow the trees level by level and return each node's split and retention probability."""
        classes = self.profile.classes
        depth = max(plan.depth for plan in plans)
        weights = classes.total / 2 / np.array([classes.dropouts, classes.retained])
        splits = np.zeros((len(plans), level_slice(depth).start), self.bins.dtype)
        retention_probs = np.full(
            (len(plans), level_slice(depth).stop), 0.5, np.float32
        )
        for level in range(depth):
            nodes = level_slice(level)
            children = level_slice(level + 1)
            retention_probs[:, children] = np.tile(retention_probs[:, nodes], 2)
            prior_splits = splits[:, : nodes.start]
            tree_groups = {}
            for tree, plan in enumerate(plans):
                if level < plan.depth and (
                    not level or prior_splits[tree, level_slice(level - 1)].any()
                ):
                    tree_groups.setdefault(
                        (plan.number, prior_splits[tree].tobytes()), []
                    ).append(tree)
            step = _LevelStep(
                self.bins, plans, list(tree_groups.values()), prior_splits, level, seed
            )
            best_splits_df = (
                self.shards.mapInArrow(
                    partial(step.count, self.crews), "group BIGINT, n BINARY"
                )
                .repartition(self.cores, "group")
                .mapInArrow(
                    partial(step.choose, weights),
                    "tree BIGINT, ask BINARY, stay BINARY",
                )
            )
            for tree, split_bytes, prob_bytes in best_splits_df.collect():
                splits[tree, nodes] = np.frombuffer(split_bytes, self.bins.dtype)
                probs = np.frombuffer(prob_bytes, np.float32)
                np.copyto(
                    retention_probs[tree, children], probs, where=~np.isnan(probs)
                )
        return splits, retention_probs


@dataclass(frozen=True)
class _LevelStep:
    """The map and reduce stages that add one level to every tree that is still growing.

    Trees that differ only in minimum leaf size are grouped in ``alike`` until their splits
    diverge, and class counts are computed once per group.
    """

    bins: Bins
    plans: list[TreePlan]
    alike: list[list[int]]
    questions: np.ndarray
    level: int
    seed: int

    def count(
        self, n_replicas: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, packed_rows, replica in _rows(batches):
            rows = _unpack_rows(self.bins, packed_rows)
            chunks = np.array_split(rows, math.ceil(len(rows) / BLOCK_ROWS))
            blocks = [Block(self.bins, chunk.T) for chunk in chunks]
            groups = range(replica, len(self.alike), n_replicas)
            counts = ((group, self._count(group, shard, blocks)) for group in groups)
            yield from _to_record_batches(counts, ["group", "n"])

    def choose(
        self, class_weights: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for group, counts in _rows(batches):
            totals[group] = totals.get(group, 0) + np.frombuffer(
                counts, np.uint32
            ).astype(np.int64)
        yield from _to_record_batches(
            self._splits(totals, class_weights), ["tree", "ask", "stay"]
        )

    def _count(self, group: int, shard: int, blocks: Sequence[Block]) -> bytes:
        rng = np.random.SFC64([*self._seed(group), 1, shard])
        return self._frontier(group).count(blocks, rng).astype(np.uint32).tobytes()

    def _splits(
        self, totals: dict[int, np.ndarray], class_weights: np.ndarray
    ) -> Iterator[tuple]:
        for group, counts in totals.items():
            frontier = self._frontier(group)
            for tree in self.alike[group]:
                min_leaf = self.plans[tree].min_leaf
                splits, probs = frontier.choose(
                    counts.reshape(-1, 2), class_weights, min_leaf
                )
                yield tree, splits.tobytes(), probs.tobytes()

    def _seed(self, group: int) -> list[int]:
        return [self.seed, self.plans[self.alike[group][0]].number]

    def _frontier(self, group: int) -> Frontier:
        splits = self.questions[self.alike[group][0]]
        return Frontier(
            self.bins, splits, self.level, [*self._seed(group), 0, self.level]
        )


def _build_bins(space: FeatureSpace, edges: Sequence[Sequence[float]]) -> Bins:
    return Bins(edges, [len(space.categories[name]) for name in CATEGORICAL_FEATURES])


def _fit_bin_edges(encoded_df: DataFrame, n_bins: int) -> list[list[float]]:
    """Compute numeric bin edges at exact quantiles, or between all values if cardinality is low."""
    numeric_array = array(*(INPUT_COLUMNS[name] for name in NUMERIC_FEATURES))
    values_df = encoded_df.select(posexplode(numeric_array).alias("feature", "value"))
    sorted_counts = sort_rows(
        values_df.groupBy("feature", "value").count(), ["value"], by=["feature"]
    )
    if not sorted_counts.frame().filter(isnan("value")).isEmpty():
        raise ValueError("a forest cannot learn from numbers that are NaN or infinite")
    cumulative_df = (
        sorted_counts.with_next("value")
        .with_running_totals(rows="count", values=lit(1))
        .frame()
    )
    start_bin, end_bin = (
        floor(row_count * n_bins / col("total_rows"))
        for row_count in (col("cum_rows") - col("count"), col("cum_rows"))
    )
    edges_df = cumulative_df.filter(
        (col("total_values") <= n_bins) | (start_bin < end_bin)
    )
    # The maximum has no next value, so a quantile edge that falls on it is placed below it.
    penultimate_df = cumulative_df.filter(col("cum_values") == col("total_values") - 1)
    edges_df = edges_df.union(penultimate_df.filter(end_bin < n_bins - 1)).dropna(
        subset="next_value"
    )
    edge_rows = edges_df.select(
        "feature", col("value") / 2 + col("next_value") / 2
    ).collect()
    return [
        sorted({edge for feature, edge in edge_rows if feature == feature_idx})
        for feature_idx in range(len(NUMERIC_FEATURES))
    ]


def _bin_and_shard(
    bins: Bins, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and pack it into one row per shard."""
    for batch in filter(len, batches):
        shard_ids, *columns = (column.to_numpy() for column in batch.columns)
        order = np.argsort(shard_ids)
        shards, offsets = np.unique(shard_ids[order], return_index=True)
        chunks = np.split(bins.codes(columns).T[order], offsets[1:])
        yield pa.record_batch(
            {"shard": shards, "rows": [chunk.tobytes() for chunk in chunks]}
        )


def _unpack_rows(bins: Bins, packed_rows: bytes) -> np.ndarray:
    return np.frombuffer(packed_rows, bins.dtype).reshape(-1, len(_COLUMNS) + 1)


def _to_record_batches(
    rows: Iterable[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Buffer ``(id, bytes, ...)`` rows into record batches, flushing at ``_BATCH_BYTES``."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(map(len, row[1:]))
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), column_names)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), column_names)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)
