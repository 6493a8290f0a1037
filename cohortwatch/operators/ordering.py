"""Ranks, running totals and lead values over groups of any size.

A window function processes each group in a single task, or the whole table if it is unpartitioned.
This module instead range-partitions the rows into roughly equal partitions (*slices*), so a large
group spans many of them. Each partition is processed independently, and a summary table with one
row per partition and group supplies the values it needs from the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from cohortwatch.operators.lookup import join_lookup
from cohortwatch.runtime import checkpoint

_SLICE_COL = "_slice"
_POSITION_COL = "_position"


def sort_rows(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> OrderedRows:
    """Sort each ``by`` group of ``df``. ``order`` must leave no ties within a group.

    Spark resamples the partition boundaries whenever it plans a range partitioning. The sorted
    rows are checkpointed so that downstream steps and retries all see the same partitions.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                _SLICE_COL: spark_partition_id(),
                _POSITION_COL: monotonically_increasing_id(),
            }
        )
    )
    num_partitions = sorted_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        # Spark found that the data fits in one partition, so plain windows are sufficient.
        return OrderedRows(sorted_df, [_POSITION_COL], [_SLICE_COL, *by])
    return _SlicedRows(sorted_df, [_POSITION_COL], by, num_partitions)


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame and its ordering, with methods that add window columns.

    This class uses plain windows, so instantiate it directly only for groups of bounded size.
    Otherwise use :func:`sort_rows`.
    """

    rows: DataFrame
    order: Sequence[Column | str]
    by: Sequence[str]

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far, without the internal columns."""
        return self.rows.drop(_SLICE_COL, _POSITION_COL)

    def with_rank(self, rank: str = "rank", size_col: str = "n") -> OrderedRows:
        """Add a 1-based row number within each group, and the group size."""
        window = self._window
        new_cols = {
            rank: row_number().over(window).cast("long"),
            size_col: _group_total(lit(1), window),
        }
        return replace(self, rows=self.rows.withColumns(new_cols))

    def with_running_totals(self, **columns: Column | str) -> OrderedRows:
        """Add each column's running total as ``cum_NAME`` and group total as ``total_NAME``."""
        new_cols = {}
        for name, column in columns.items():
            new_cols[f"cum_{name}"] = _running_total(column, self._window)
            new_cols[f"total_{name}"] = _group_total(column, self._window)
        return replace(self, rows=self.rows.withColumns(new_cols))

    def with_next(self, *names: str) -> OrderedRows:
        """Add the next row's value of non-null columns as ``next_NAME``; null on the last row."""
        new_cols = {f"next_{name}": lead(name).over(self._window) for name in names}
        return replace(self, rows=self.rows.withColumns(new_cols))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(*self.order)


@dataclass(frozen=True)
class _SlicedRows(OrderedRows):
    """Sorted rows whose groups may span several range partitions."""

    slices: int
    in_place: bool = False

    def with_rank(self, rank: str = "rank", size_col: str = "n") -> OrderedRows:
        # Positions are consecutive within a partition, so ranking needs no window or shuffle.
        count = F.count("*")
        partition_aggs = {
            rank: self._before_slice(count) - F.min(_POSITION_COL) + 1,
            size_col: _group_total(count, self._across_slices),
        }
        return self._add(self, partition_aggs, {rank: col(rank) + col(_POSITION_COL)})

    def with_running_totals(self, **columns: Column | str) -> OrderedRows:
        partition_aggs, output_cols = {}, {}
        for name, column in columns.items():
            partition_aggs[f"cum_{name}"] = self._before_slice(F.sum(column))
            partition_aggs[f"total_{name}"] = _group_total(
                F.sum(column), self._across_slices
            )
            output_cols[f"cum_{name}"] = col(f"cum_{name}") + _running_total(
                column, self._window
            )
        return self._add(self._one_slice_per_task(), partition_aggs, output_cols)

    def with_next(self, *names: str) -> OrderedRows:
        partition_aggs, output_cols = {}, {}
        for name in names:
            next_col = f"next_{name}"
            partition_aggs[next_col] = lead(min_by(name, _POSITION_COL)).over(
                self._across_slices
            )
            output_cols[next_col] = coalesce(lead(name).over(self._window), next_col)
        return self._add(self._one_slice_per_task(), partition_aggs, output_cols)

    def _add(
        self,
        target: _SlicedRows,
        partition_aggs: dict[str, Column],
        output_cols: dict[str, Column],
    ) -> OrderedRows:
        """Join the per-partition aggregates onto ``target`` and derive ``output_cols``."""
        keys = [_SLICE_COL, *self.by]
        summary_df = self.rows.groupBy(keys).agg(
            *(c.alias(name) for name, c in partition_aggs.items())
        )
        return replace(
            target,
            rows=join_lookup(target.rows, summary_df, keys).withColumns(output_cols),
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COL, *self.by).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        """A window over the summary table, where a group has only one row per partition."""
        return Window.partitionBy(*self.by).orderBy(_SLICE_COL)

    def _one_slice_per_task(self) -> _SlicedRows:
        """Repartition by ID so that each task processes exactly one range partition.

        A window would hash the partition IDs, giving some tasks several and others none. This is
        the only shuffle of the sorted rows: all later windows reuse the partitioning.
        """
        if self.in_place:
            return self
        return replace(
            self, rows=self.rows.repartitionById(self.slices, _SLICE_COL), in_place=True
        )

    def _before_slice(self, subtotal: Column) -> Column:
        return _running_total(subtotal, self._across_slices) - subtotal


def _running_total(column: Column | str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _group_total(column: Column | str, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(column).over(unbounded_window)


def top_k_per_group(
    df: DataFrame,
    k: int,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default, each task
    keeps only its local top ``k`` rows per group before the shuffle, which limits skew.
    """
    ranked_df = df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(col(rank) <= k)


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the greatest ``version_cols``.

    Null versions sort as oldest. Partial aggregation means each task shuffles only one row per
    key, however many it reads.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)
