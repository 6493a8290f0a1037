"""Poisson bootstrap confidence intervals for ROC AUC.

In each resample every student is drawn a Poisson(1) number of times, which needs no coordination
between tasks. Resampling never changes the order of risk scores, so the rows are sorted once for
all resamples and are never duplicated.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    percentile,
    shiftrightunsigned,
    stddev,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortwatch.defaults import SEED
from cohortwatch.functions.numeric import integer_divide
from cohortwatch.operators.metrics import outcomes_by_risk
from cohortwatch.operators.ordering import sort_rows
from cohortwatch.runtime import checkpoint

# Distinct risk scores per block. A task holds this many counts times the number of resamples.
BLOCK_RISKS = 8192


def auc_interval(
    scored: DataFrame,
    by: Sequence[str],
    resamples: int = 400,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n``, ``roc_auc``, ``std_error``, ``ci_low`` and ``ci_high`` per group.

    The bounds are percentiles of the resampled AUCs. Groups and resamples that lack a class are
    excluded. The result depends on the rows and the seed, not on partitioning.
    """
    blocks = checkpoint(
        _resample_blocks(outcomes_by_risk(scored, by), by, resamples, seed)
    )
    resample_keys = [*by, "resample"]
    dropouts = col("dropouts").cast("double")
    retained = col("retained")
    concordant_pairs = col("pairs_won") + retained * (col("cum_dropouts") - dropouts)
    resampled = (
        sort_rows(blocks, ["block"], resample_keys)
        .with_running_totals(dropouts="dropouts")
        .frame()
        .groupBy(*resample_keys)
        .agg(
            F.sum(col("dropouts") + retained).alias("n"),
            try_divide(
                F.sum(concordant_pairs), F.sum(dropouts) * F.sum(retained)
            ).alias("area"),
        )
        .where(col("area").isNotNull())
    )
    is_original = col("resample") == 0
    resampled_auc = when(~is_original, col("area"))
    tail = (1 - confidence) / 2
    return (
        resampled.repartition(*by)
        .sortWithinPartitions(*resample_keys)
        .groupBy(*by)
        .agg(
            F.max(when(is_original, col("n"))).alias("n"),
            F.max(when(is_original, col("area"))).alias("roc_auc"),
            stddev(resampled_auc).alias("std_error"),
            percentile(resampled_auc, tail).alias("ci_low"),
            percentile(resampled_auc, 1 - tail).alias("ci_high"),
        )
    )


def _resample_blocks(
    counts: DataFrame, by: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Per block of neighbouring risks and resample: both outcomes and the pairs won inside it.

    Resample 0 is the sample itself.
    """
    keys = [*by, "block"]
    blocks = (
        sort_rows(counts, [desc("risk")], by)
        .with_rank()
        .frame()
        .withColumn("block", integer_divide(col("rank") - 1, BLOCK_RISKS))
        .withColumn("stream", shiftrightunsigned(xxhash64(lit(seed), *keys), 1))
        .select(*keys, "stream", "rank", "dropouts", "retained")
    )

    def resample(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("rank")
        rng = np.random.default_rng(block["stream"].iloc[0])
        outcomes = block[["dropouts", "retained"]].to_numpy()
        # Adjacent scores with the same outcome rank identically against the other class, and a sum
        # of Poisson counts is also Poisson, so each such run needs only one draw.
        outcome_sign = np.sign(outcomes[:, 0]) - np.sign(outcomes[:, 1])
        is_run_start = (outcome_sign == 0) | (np.diff(outcome_sign, prepend=0) != 0)
        runs = np.add.reduceat(outcomes, np.flatnonzero(is_run_start))
        dropouts, retained = (
            np.vstack([count, rng.poisson(count, (resamples, len(runs)))])
            for count in runs.T
        )
        return pd.DataFrame(
            {
                **{key: block[key].iloc[0] for key in keys},
                "resample": np.arange(resamples + 1),
                "dropouts": dropouts.sum(axis=1),
                "retained": retained.sum(axis=1),
                "pairs_won": (retained * (dropouts.cumsum(axis=1) - dropouts / 2)).sum(
                    axis=1
                ),
            }
        )

    agg_schema = StructType.fromDDL(
        "resample int, dropouts long, retained long, pairs_won double"
    )
    schema = StructType([*(blocks.schema[key] for key in keys), *agg_schema])
    # This stage is CPU-bound, so base the partition count on cores rather than data size.
    n_partitions = 2 * counts.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(resample, schema)
    )
