"""Class-weighted random forest. Every tree is trained on the full training set.

Spark ML caches a few values per row and tree during training, which for 500 trees would be a
hundred times the size of the data. Trees are independent, so when memory is limited they are
trained as several *subforests*, each a separate Spark ML fit. On large training sets that cache
exceeds cluster capacity, so :mod:`.binned_forest` trains the trees without it.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, least, lit

from cohortwatch.defaults import SEED
from cohortwatch.functions.numeric import clamp
from cohortwatch.models.base import INPUT_COLUMNS, RiskModel
from cohortwatch.models.binned_forest import BinnedData, BinnedForest, TreePlan
from cohortwatch.models.features import FeatureSpace, TrainingProfile
from cohortwatch.runtime import checkpoint, run_concurrently
from cohortwatch.schema import LABEL, NUMERIC_FEATURES

# The driver holds the trees of every running fit, which limits concurrency.
MAX_CONCURRENT_SUBFORESTS = 16

# A binned tree preallocates every possible node, so its size doubles with each level.
MAX_BINNED_DEPTH = 14


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. A ``max_depth`` of None falls back to ``ForestLimits.depth``."""

    n_trees: int = 100
    max_depth: int | None = None
    min_leaf: int = 1


@dataclass(frozen=True)
class ForestLimits:
    """Resource limits for training. The fitted forest depends on these, but not on the cluster.

    Attributes:
        depth: Default maximum tree depth. Unbounded trees would grow with the training set, and
            every scoring task has to hold the whole forest in memory.
        bins: Maximum number of bins per numeric feature, which define the candidate splits.
        task_rows: Rows per training task for up to eight tasks. Each task sends statistics for
            every active node, so beyond that, task size and task count grow at the same rate.
        max_task_rows: Upper bound on rows per training task.
        task_cells: Maximum (row, tree) pairs cached per task, at about 16 bytes each.
        grove_trees: Maximum number of trees per subforest.
        cached_rows: Maximum training rows for Spark ML. Larger sets are binned and sharded.
        shard_rows: Binned rows aggregated per task, at about 60 bytes each.
    """

    depth: int = 12
    bins: int = 32
    task_rows: int = 16_000
    max_task_rows: int = 250_000
    task_cells: int = 12_500_000
    grove_trees: int = 200
    cached_rows: int = 50_000
    shard_rows: int = 500_000

    def depth_of(self, settings: ForestSettings) -> int:
        """Return the effective maximum tree depth for ``settings``."""
        return self.depth if settings.max_depth is None else settings.max_depth

    def calls_for_binning(self, settings: ForestSettings, n_rows: int) -> bool:
        """Return whether to train on binned shards rather than with Spark ML."""
        return (
            n_rows > self.cached_rows
            and 0 < self.depth_of(settings) <= MAX_BINNED_DEPTH
        )

    def tasks(self, n_rows: int) -> int:
        """Return the number of training tasks for ``n_rows`` rows."""
        base_tasks = n_rows / self.task_rows
        return math.ceil(
            max(min(base_tasks, math.sqrt(8 * base_tasks)), n_rows / self.max_task_rows)
        )

    def grove_sizes(self, n_trees: int, n_rows: int) -> list[int]:
        """Split ``n_trees`` evenly across as few subforests as memory allows."""
        max_trees = min(
            max(self.task_cells * self.tasks(n_rows) // n_rows, 1), self.grove_trees
        )
        n_subforests = math.ceil(n_trees / max_trees)
        return [
            len(range(index, n_trees, n_subforests)) for index in range(n_subforests)
        ]


DEFAULT_SETTINGS = ForestSettings()
DEFAULT_LIMITS = ForestLimits()


class _Subforest(RandomForestClassificationModel):
    """A fitted subforest that creates the Python wrappers for its trees lazily.

    The base class creates them eagerly, which takes a third of the tuning time on small datasets.
    """

    @property
    def trees(self) -> list:
        return super().trees


class _SubforestClassifier(RandomForestClassifier):
    """A ``RandomForestClassifier`` that returns a :class:`_Subforest`."""

    def _create_model(self, java_model: object) -> _Subforest:
        return _Subforest(java_model)


@dataclass(frozen=True)
class ForestModel(RiskModel):
    """Fitted subforests and the feature space they were trained on."""

    space: FeatureSpace
    groves: PipelineModel

    @property
    def n_trees(self) -> int:
        """Total number of trees across all subforests."""
        return sum(subforest.getNumTrees for subforest in self.groves.stages)

    def encode(self, df: DataFrame) -> DataFrame:
        return self.space.encode(df)

    def with_risk(self, encoded_df: DataFrame) -> DataFrame:
        vote_cols = [
            subforest.getRawPredictionCol() for subforest in self.groves.stages
        ]
        retention_votes = sum(vector_to_array(col(name))[1] for name in vote_cols)
        scored_df = self.groves.transform(
            _with_dense_vector(self.space.with_vector(encoded_df))
        )
        # Leaf values are differences of summed weights, so rounding can push them outside [0, 1].
        risk = greatest(least(1 - retention_votes / self.n_trees, lit(1.0)), lit(0.0))
        return scored_df.withColumn("risk", risk).drop("features", *vote_cols)


def _with_dense_vector(df: DataFrame) -> DataFrame:
    """Convert ``features`` to a dense vector to avoid a sparse index search at every tree node."""
    return df.withColumn("features", array_to_vector(vector_to_array(col("features"))))


def _locality_sort_keys() -> list[Column]:
    """Return sort keys that bucket the numeric features on progressively finer grids.

    Consecutive rows then mostly reach the same nodes, which cuts training time by about a third.
    """
    z_scores = [
        clamp(col(INPUT_COLUMNS[name]), -1.49, 1.49) for name in NUMERIC_FEATURES
    ]
    return [
        floor(z_score / width) for width in (1.5, 0.75, 0.375) for z_score in z_scores
    ]


@dataclass(frozen=True)
class ForestData:
    """Preprocessed training data that can be reused to fit several forests."""

    space: FeatureSpace
    examples: DataFrame
    rows: int
    limits: ForestLimits

    @classmethod
    def prepare(
        cls,
        train: DataFrame,
        limits: ForestLimits = DEFAULT_LIMITS,
        profile: TrainingProfile | None = None,
    ) -> ForestData:
        """Encode complete student records and add class weights.

        Spark ML draws bootstrap samples by partition and row position. Partitioning and sorting by
        value, then checkpointing, makes the forest deterministic across clusters and retries.
        """
        profile = profile or TrainingProfile.of(train)
        n_rows = profile.classes.require_both().total
        partitioned_df = profile.space.encode(train).repartition(
            limits.tasks(n_rows), "student_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            *_locality_sort_keys(), "student_id"
        )
        return cls(
            profile.space, checkpoint(profile.examples_from(sorted_df)), n_rows, limits
        )

    @property
    def room_for_groves(self) -> int:
        """Number of concurrent subforest fits needed to use all cores; 1 for a large dataset."""
        cores = self.examples.sparkSession.sparkContext.defaultParallelism
        return min(
            math.ceil(2 * cores / self.limits.tasks(self.rows)),
            cores,
            MAX_CONCURRENT_SUBFORESTS,
        )

    def grow(
        self,
        settings: ForestSettings = DEFAULT_SETTINGS,
        seed: int = SEED,
        parallelism: int | None = None,
    ) -> ForestModel:
        """Train a forest using Gini impurity and sqrt(n_features) candidate features per split."""
        rng = random.Random(seed)
        estimators = [
            _SubforestClassifier(
                labelCol=LABEL,
                weightCol="weight",
                rawPredictionCol=f"_votes_{index}",
                probabilityCol=f"_probability_{index}",
                predictionCol=f"_prediction_{index}",
                numTrees=n_trees,
                maxDepth=self.limits.depth_of(settings),
                maxBins=self.limits.bins,
                minInstancesPerNode=settings.min_leaf,
                impurity="gini",
                featureSubsetStrategy="sqrt",
                seed=rng.getrandbits(31),
                # Cache each row's node ID to avoid traversing every tree at every level.
                cacheNodeIds=True,
                checkpointInterval=25,
            )
            for index, n_trees in enumerate(
                self.limits.grove_sizes(settings.n_trees, self.rows)
            )
        ]
        fit_jobs = [partial(estimator.fit, self.examples) for estimator in estimators]
        subforests = run_concurrently(
            self.examples.sparkSession, fit_jobs, parallelism or self.room_for_groves
        )
        stages = [
            subforest.setProbabilityCol("").setPredictionCol("")
            for subforest in subforests
        ]
        return ForestModel(self.space, PipelineModel(stages))


def fit_binned_forests(
    train: DataFrame,
    candidates: Sequence[ForestSettings],
    seed: int = SEED,
    limits: ForestLimits = DEFAULT_LIMITS,
    profile: TrainingProfile | None = None,
    cores: int | None = None,
) -> list[BinnedForest]:
    """Fit one forest per candidate on complete student records, sharing passes over the data.

    When running concurrently with other fits, lower ``cores`` to get fewer, larger tasks.
    """
    cores = cores or train.sparkSession.sparkContext.defaultParallelism
    binned_data = BinnedData.prepare(
        train,
        profile or TrainingProfile.of(train),
        limits.bins,
        limits.shard_rows,
        cores,
    )
    forest_plans = [
        [
            TreePlan(i, settings.min_leaf, limits.depth_of(settings))
            for i in range(settings.n_trees)
        ]
        for settings in candidates
    ]
    return binned_data.grow(forest_plans, seed)


def fit_forest(
    train: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    seed: int = SEED,
    limits: ForestLimits = DEFAULT_LIMITS,
    profile: TrainingProfile | None = None,
) -> ForestModel | BinnedForest:
    """Fit preprocessing, class weights and a random forest on complete student records."""
    profile = profile or TrainingProfile.of(train)
    if limits.calls_for_binning(settings, profile.classes.total):
        return fit_binned_forests(train, [settings], seed, limits, profile)[0]
    return ForestData.prepare(train, limits, profile).grow(settings, seed)
