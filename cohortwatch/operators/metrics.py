"""ROC and precision-recall metrics for dropout risk scores.

Spark ML's evaluator handles one model per run and interpolates linearly between precision-recall
points, which overestimates PR AUC. These operators evaluate any number of groups at once and use
step-wise PR AUC, also known as average precision.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cohortwatch.defaults import SEED
from cohortwatch.functions.numeric import clamp, exact_ratio, round_half_even
from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.operators.ordering import OrderedRows, sort_rows
from cohortwatch.runtime import checkpoint, ship_package

# Pair counts grow quadratically with the row count and overflow 64 bits at a few billion students.
_PAIR_COUNT_PRECISION = 26
_PAIR_COUNT_TYPE = f"decimal({_PAIR_COUNT_PRECISION},0)"

# Decimal places of a floating-point sum that do not depend on summation order.
_STABLE_DECIMALS = 12

# Target rows per group and risk range, and rows sampled per range to estimate the boundaries.
RANGE_ROWS, _DRAWN_PER_RANGE = 500_000, 200

# Number of risk scores a task buffers before sorting and packing them.
PACK_ROWS = 1_000_000


def outcomes_by_risk(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``dropouts`` and ``retained`` students at each distinct risk score."""
    return scored_df.groupBy(*by, "risk").agg(*_outcome_counts())


def _outcome_counts() -> list[Column]:
    dropout = col("dropout")
    return [
        count_if(dropout == 1).alias("dropouts"),
        count_if(dropout == 0).alias("retained"),
    ]


def compute_cumulative_outcomes(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`outcomes_by_risk` with group totals and running totals by descending risk."""
    return _with_totals(sort_rows(outcomes_by_risk(scored_df, by), [desc("risk")], by))


def _with_totals(counts: OrderedRows) -> DataFrame:
    return counts.with_running_totals(dropouts="dropouts", retained="retained").frame()


def _auc_aggregates(decimals: int | None = None) -> list[Column]:
    """Build ROC AUC and PR AUC aggregates for the output of :func:`compute_cumulative_outcomes`."""
    dropouts = col("dropouts")
    retained = col("retained")
    true_positives = col("cum_dropouts")
    # Twice the Mann-Whitney U: per retained student, higher-risk dropouts count 2 and ties count 1.
    twice_u = F.sum(retained.cast(_PAIR_COUNT_TYPE) * (2 * true_positives - dropouts))
    precision = true_positives / (true_positives + col("cum_retained"))
    pr_auc = try_divide(F.sum(dropouts * precision), F.sum(dropouts))
    if decimals is not None:
        pr_auc = round_half_even(F.round(pr_auc, _STABLE_DECIMALS), decimals)
    return [*_roc_aggregates(twice_u, decimals), pr_auc.alias("pr_auc_dropout")]


def _roc_aggregates(twice_u: Column, decimals: int | None) -> list[Column]:
    """Build ``n``, ``n_dropouts`` and ``roc_auc`` from ``dropouts`` and ``retained`` counts."""
    dropouts = col("dropouts")
    retained = col("retained")
    twice_pairs = 2 * F.sum(dropouts).cast(_PAIR_COUNT_TYPE) * F.sum(retained)
    if decimals is None:
        roc_auc = try_divide(twice_u.cast("double"), twice_pairs.cast("double"))
    else:
        roc_auc = round_half_even(
            exact_ratio(twice_u, twice_pairs, _PAIR_COUNT_PRECISION), decimals
        )
    return [
        F.sum(dropouts + retained).alias("n"),
        F.sum(dropouts).alias("n_dropouts"),
        roc_auc.alias("roc_auc"),
    ]


def compute_auc_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), decimals: int | None = None
) -> DataFrame:
    """Compute exact ``roc_auc`` and ``pr_auc_dropout`` per group, with ``n`` and ``n_dropouts``.

    ``roc_auc`` is the fraction of (dropout, retained) pairs in which the dropout has the higher
    risk, with ties counting half; it is null unless both classes are present. ``pr_auc_dropout`` is
    the mean precision using each dropout's risk as the threshold; it is null without dropouts.
    If ``decimals`` is given, both are rounded half to even.
    """
    return (
        compute_cumulative_outcomes(scored_df, by)
        .groupBy(*by)
        .agg(*_auc_aggregates(decimals))
    )


def compute_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    decimals: int | None = None,
    cuts: Sequence[float] | None = None,
    variants: Sequence[str] = (),
) -> DataFrame:
    """Compute exact ROC AUC more cheaply than :func:`compute_auc_metrics`, omitting PR AUC.

    Pairs within a sorted run of scores are counted locally, and pairs across runs are derived from
    run totals, so the sorted rows are neither materialised nor reshuffled. The ``by`` columns must
    not contain nulls.

    If ``cuts`` is given (see :func:`compute_range_boundaries`), the runs are the risk ranges
    between those boundaries. Scores are then shuffled once as packed arrays instead of twice as
    rows. The boundaries affect only load balancing, not the result.

    With ``cuts``, the input can be in wide format, with one score column per group listed in
    ``variants`` instead of ``risk``. The last name in ``by`` is then not a column of ``scored_df``
    but an output column holding the zero-based index into ``variants``.
    """
    ship_package(scored_df.sparkSession)
    if cuts is not None:
        runs_df = _aggregate_packed_runs(scored_df, by, sorted(cuts), variants)
    elif variants:
        raise ValueError("risks in several columns need cuts")
    else:
        runs_df = _aggregate_sorted_runs(scored_df, by)
    retained_below = F.sum("retained").over(
        Window.partitionBy(*by).orderBy("risk")
    ) - col("retained")
    pair_counts_df = runs_df.withColumn(
        "won",
        col("within") + col("dropouts").cast(_PAIR_COUNT_TYPE) * (2 * retained_below),
    )
    return pair_counts_df.groupBy(*by).agg(*_roc_aggregates(F.sum("won"), decimals))


def compute_range_boundaries(
    rows: DataFrame, n: int, score_fn: Callable[[DataFrame], DataFrame]
) -> list[float]:
    """Estimate range boundaries for :func:`compute_roc_auc` from a sample of ``rows``.

    Given ``n`` input rows, ``score_fn`` must produce ``n`` risk scores per group.
    """
    num_ranges = math.ceil(n / RANGE_ROWS)
    if num_ranges <= 1:
        return []
    sample_df = score_fn(rows.sample(min(_DRAWN_PER_RANGE * num_ranges / n, 1.0), SEED))
    return sample_df.approxQuantile(
        "risk", [i / num_ranges for i in range(1, num_ranges)], 0.1 / num_ranges
    )


def _aggregate_sorted_runs(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    counts_df = outcomes_by_risk(scored_df, by)
    sorted_df = counts_df.repartitionByRange(*by, "risk").sortWithinPartitions(
        *by, "risk"
    )
    return sorted_df.mapInArrow(
        _sum_runs, f"{counts_df.schema.toDDL()}, within {_PAIR_COUNT_TYPE}"
    )


def _sum_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each group in each sorted batch to its lowest risk, class totals and ``within``.

    ``within`` is twice the Mann-Whitney U statistic of the run.
    """
    for batch in batches:
        *keys, _, dropouts, retained = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        is_run_start = np.arange(len(batch)) == 0
        for key in keys:
            is_run_start[1:] |= key[1:] != key[:-1]
        starts = np.flatnonzero(is_run_start)
        retained_below = np.cumsum(retained) - retained
        pair_weights = (
            2 * (retained_below - retained_below[starts][np.cumsum(is_run_start) - 1])
            + retained
        )
        fits_int64 = int(dropouts.sum()) * int(retained.sum()) < 2**62
        twice_u = np.add.reduceat(
            dropouts.astype(np.int64 if fits_int64 else object) * pair_weights, starts
        )
        totals = [np.add.reduceat(column, starts) for column in (dropouts, retained)]
        totals.append(pa.array(twice_u.tolist(), pa.decimal128(_PAIR_COUNT_PRECISION)))
        run_keys = batch.take(starts).columns[:-2]
        yield pa.record_batch(
            [*run_keys, *totals], names=[*batch.schema.names, "within"]
        )


def _aggregate_packed_runs(
    scored_df: DataFrame,
    by: Sequence[str],
    cuts: Sequence[float],
    variants: Sequence[str],
) -> DataFrame:
    *keys, variant_col = by if variants else [*by, "_variant"]
    risk_cols = list(variants or ["risk"])
    # Null scores sort first, matching Spark's default ordering.
    risk_exprs = [
        coalesce(col(name).cast("double"), lit(-math.inf)).alias(name)
        for name in risk_cols
    ]
    input_df = scored_df.select(*keys, col("dropout").cast("int"), *risk_exprs)
    groups_df = input_df.drop(*risk_cols).withColumn(variant_col, lit(0).cast("long"))
    packed_schema = (
        f"{groups_df.schema.toDDL()}, _range BIGINT, _risks BINARY, _counts BINARY"
    )
    counts_df = outcomes_by_risk(groups_df.withColumn("risk", lit(0.0)), by)
    run_schema = f"{counts_df.schema.toDDL()}, within {_PAIR_COUNT_TYPE}"
    packed_df = input_df.mapInArrow(
        partial(
            _pack_risk_counts, risk_cols, cuts, math.ceil(PACK_ROWS / len(risk_cols))
        ),
        packed_schema,
    )
    return (
        packed_df.drop("_variant")
        .groupBy(*by, "_range")
        .applyInArrow(_sum_range, run_schema)
    )


def _pack_risk_counts(
    variants: list[str],
    cuts: Sequence[float],
    at_once: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack distinct scores and their counts into one row per group, class, variant and range."""
    for table in _buffer_batches(batches, at_once):
        keys = table.column_names[: -len(variants)]
        aggregations = [(name, "list") for name in variants]
        groups = table.group_by(keys, use_threads=False).aggregate(aggregations)
        packs = []
        for variant_idx, name in enumerate(variants):
            for group_idx, group_risks in enumerate(groups[f"{name}_list"]):
                risks, counts = np.unique(
                    group_risks.values.to_numpy(), return_counts=True
                )
                offsets = [0, *np.searchsorted(risks, cuts), len(risks)]
                for range_idx in np.flatnonzero(np.diff(offsets)):
                    range_slice = slice(offsets[range_idx], offsets[range_idx + 1])
                    range_counts = counts[range_slice].astype(np.uint32)
                    packs.append(
                        (
                            group_idx,
                            variant_idx,
                            range_idx,
                            risks[range_slice].tobytes(),
                            range_counts.tobytes(),
                        )
                    )
        group_indices, *columns = map(pa.array, zip(*packs, strict=True))
        names = [*keys, "_variant", "_range", "_risks", "_counts"]
        yield from pa.table(
            [*groups.select(keys).take(group_indices), *columns], names
        ).to_batches()


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], at_once: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= at_once:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _sum_range(packs: pa.Table) -> pa.Table:
    """Merge the packed rows of one group and range, then reduce them with :func:`_sum_runs`."""
    risk_arrays = [np.frombuffer(buffer) for buffer in packs["_risks"].to_pylist()]
    counts = np.frombuffer(b"".join(packs["_counts"].to_pylist()), np.uint32)
    dropout = np.repeat(
        packs["dropout"].to_numpy(), [len(array) for array in risk_arrays]
    )
    risks, inverse_indices = np.unique(np.concatenate(risk_arrays), return_inverse=True)
    outcomes = {
        name: np.bincount(inverse_indices, counts * (dropout == label)).astype(np.int64)
        for name, label in (("dropouts", 1), ("retained", 0))
    }
    (run,) = _sum_runs([pa.record_batch({"risk": risks, **outcomes})])
    keys = packs.drop_columns(["dropout", "_range", "_risks", "_counts"]).slice(0, 1)
    return pa.table(
        [*keys.columns, *run.columns], [*keys.column_names, *run.column_names]
    )


def estimate_auc_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    tolerances: Mapping[str, float],
    num_bins: int = 4096,
) -> DataFrame:
    """Approximate :func:`compute_auc_metrics` from a score histogram, with bounded error.

    Each task pre-aggregates to ``num_bins`` counts per group, so very little is shuffled. Only the
    order within each bin is lost, so the histogram also provides an error bound. Groups whose bound
    exceeds ``tolerances``, keyed by metric column name, fall back to the exact computation.
    This happens when scores are concentrated in a few bins or lie outside [0, 1].
    """
    risk = col("risk")
    histogram_df = scored_df.groupBy(
        *by, floor(clamp(risk, 0.0, 1.0) * num_bins).alias("bin")
    ).agg(*_outcome_counts(), (F.min(risk) < F.max(risk)).alias("blurred"))
    bounds = _error_bounds()
    exceeds_tolerance = F.array(
        [bounds[metric] > tolerance for metric, tolerance in tolerances.items()]
    )
    estimates_df = checkpoint(
        _with_totals(OrderedRows(histogram_df, [desc("bin")], by))
        .groupBy(*by)
        .agg(
            *_auc_aggregates(),
            array_max(exceeds_tolerance).eqNullSafe(True).alias("too_rough"),
        )
    )
    accepted_df = estimates_df.filter(~col("too_rough")).drop("too_rough")
    fallback_keys_df = estimates_df.filter("too_rough").select(*by)
    if fallback_keys_df.isEmpty():
        return accepted_df
    fallback_df = join_lookup(
        scored_df, fallback_keys_df, by, salt=hash_salt("student_id")
    )
    return accepted_df.unionByName(compute_auc_metrics(fallback_df, by))


def _error_bounds() -> dict[str, Column]:
    """Return each AUC metric's worst-case error from the unknown row order within bins."""
    dropouts = col("dropouts").cast("double")
    retained = col("retained")
    true_positives = col("cum_dropouts")
    false_positives = col("cum_retained")
    ambiguous_dropouts = when(col("blurred") & (dropouts > 0), dropouts)
    best_precision = try_divide(
        true_positives, true_positives + false_positives - retained
    )
    worst_precision = (true_positives - dropouts + 1) / (
        true_positives - dropouts + 1 + false_positives
    )
    return {
        "roc_auc": try_divide(
            F.sum(ambiguous_dropouts * retained), 2 * F.sum(dropouts) * F.sum(retained)
        ),
        "pr_auc_dropout": try_divide(
            F.sum(ambiguous_dropouts * (best_precision - worst_precision)),
            F.sum(dropouts),
        ),
    }


def compute_roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve of each group, with retention as the positive class.

    Point ``point_no`` predicts retention for scores up to ``risk_cutoff``; ``tpr`` and ``fpr`` are
    the fractions of retained students and dropouts predicted positive. Point 0 is the origin.
    Intermediate points with equal incoming and outgoing steps are collinear and are dropped.
    """
    points = (
        sort_rows(outcomes_by_risk(scored_df, by), ["risk"], by)
        .with_rank("candidate")
        .with_next("dropouts", "retained")
    )
    same_step = F.array("dropouts", "retained") == F.array(
        "next_dropouts", "next_retained"
    )
    keep_point = (col("candidate") == 1) | (col("candidate") == col("n")) | ~same_step
    totals = points.with_running_totals(
        points=keep_point.cast("int"), dropouts="dropouts", retained="retained"
    )

    def make_point(
        point_no: Column, cutoff: Column, dropouts: Column, retained: Column
    ) -> Column:
        return struct(
            point_no.alias("point_no"),
            cutoff.alias("risk_cutoff"),
            try_divide(dropouts, col("total_dropouts")).alias("fpr"),
            try_divide(retained, col("total_retained")).alias("tpr"),
        )

    point = make_point(
        col("cum_points"), col("risk"), col("cum_dropouts"), col("cum_retained")
    )
    origin = make_point(lit(0), lit(None), lit(0), lit(0))
    with_origin = when(col("candidate") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return totals.frame().filter(keep_point).select(*by, inline(with_origin))
