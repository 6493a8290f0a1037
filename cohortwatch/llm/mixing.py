"""Mix sources to target weights by capped water-filling, using only built-in Spark functions.

Document size is measured in words. The word budget is allocated to sources by weight, with each
source capped at ``max_epochs`` repetitions. Any excess is redistributed to the other sources by
weight until none exceeds its cap. Every document in a source is sampled once per full epoch. For
the remaining fractional epoch, documents are sampled in a seeded order while they fit, followed by
the one or two documents that come closest to filling the remainder.

There is no limit on the number or size of sources, and only scalars are collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    regexp_count,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortwatch.operators.lookup import null_safe_join, salted_join
from cohortwatch.runtime import materialize

WeightFn = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CROSSES_TARGET = "0 <= missing AND missing < size"
_STRATUM_BITS = 10
_TOP_UP_ROUNDS = 2
_BROADCAST_BYTES = 16 * 1024 * 1024
_BYTES_PER_SOURCE = 128


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFn:
    """Return a function that assigns weights by source name, falling back to ``default``."""
    _check_weights([*weights.values(), default])

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
        return sources.withColumn(
            "weight", coalesce(*cases, lit(default)).cast("double")
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns weights round-robin to sources by code point, nulls last."""
    _check_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned = materialize(
            sources.repartitionByRange(order).withColumn("slice", spark_partition_id())
        )
        # This global window processes only one row per range partition.
        offset = F.sum("count").over(Window.orderBy("slice")) - col("count")
        offsets = (
            partitioned.groupBy("slice").count().select("slice", offset.alias("before"))
        )
        rank = col("before") + row_number().over(
            Window.partitionBy("slice").orderBy(order)
        )
        weight = lit([float(w) for w in weights])[
            ((rank - 1) % len(weights)).cast("int")
        ]
        return partitioned.join(offsets, "slice").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A data mixture configuration. ``budget`` is the output size as a multiple of the corpus size.

    Null is treated as a separate source. Null and empty texts have size 0; they are repeated like
    the rest of their source, or dropped if the whole source is empty. Rows with the same id
    (including null) and text are sampled together. If every source is capped, the mix falls short
    of its budget.
    """

    weights: WeightFn
    budget: float = 1.0
    max_epochs: float = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Compute the number of copies of each row, independent of row order and partitioning.

        Returns the id, ``source``, ``size``, ``source_size``, ``target`` (per source) and
        ``copies``. Each source's sampled word count is within half a document of its target.
        """
        sizes = self._sizes(docs)
        planned = _with_copy_counts(sizes, self._quotas(sizes))
        columns = ["source", "size", "source_size", "target", "copies"]
        return planned.select(col("id").alias(self.id_col), *columns)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` repeated the number of times given by :meth:`plan`."""
        keyed = docs.select(struct("*").alias("row"), *self._keys())
        planned = _with_copy_counts(keyed, self._quotas(self._sizes(docs)))
        repetitions = explode(array_repeat(lit(0), col("copies").cast("int")))
        return planned.select("row", repetitions).select("row.*")

    def _keys(self) -> list[Column]:
        sample_hash = xxhash64(lit(self.seed), self.id_col, self.text_col)
        return [col(self.source_col).alias("source"), sample_hash.alias("draw")]

    def _sizes(self, docs: DataFrame) -> DataFrame:
        size = coalesce(regexp_count(self.text_col, lit(_WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        return materialize(
            docs.select(col(self.id_col).alias("id"), *self._keys(), size.alias("size"))
        )

    def _quotas(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's size, target, full ``epochs`` and fractional-epoch draws."""
        draws = materialize(
            sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
        )
        by_stratum = draws.groupBy("source", _stratum().alias("stratum"))
        strata = by_stratum.agg(F.sum("size").alias("size"))
        sources = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = allocate_targets(
            materialize(self.weights(sources)), self.budget, self.max_epochs
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        quotas = targets.withColumns(
            {"epochs": epochs, "top_ups": array().cast("array<long>")}
        )
        remainder = col("target") - col("epochs") * col("source_size")
        cutoffs = _find_cutoffs(
            draws, strata, quotas.select("source", remainder.alias("wanted"))
        )
        quotas = materialize(null_safe_join(quotas, cutoffs, ["source"], "left"))
        for _ in range(_TOP_UP_ROUNDS):
            quotas = materialize(_top_up_quotas(quotas, draws))
        return quotas


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count for each source, based on its ``source_size`` and ``weight``."""
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= cap)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            # Decimal sums are order-independent, which keeps reruns deterministic.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            break
        next_level = (budget * total_size - max_epochs * capped_size) / float(
            uncapped_weight
        )
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", least(cap, col("weight") * level))


def _stratum() -> Column:
    """Return the leading bits of the ``draw`` hash, which split any source into ordered buckets."""
    return shiftright("draw", 64 - _STRATUM_BITS)


def _find_cutoffs(
    draws: DataFrame, strata: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find each source's first draw whose running total exceeds ``wanted``.

    ``missing`` is the shortfall before that draw. Per-stratum totals identify the stratum that
    contains the cutoff, so only that stratum is sorted.
    """
    offset = F.sum("size").over(Window.partitionBy("source").orderBy("stratum")) - col(
        "size"
    )
    deficit = col("wanted") - offset
    boundary = null_safe_join(strata, remainders.filter("wanted > 0"), ["source"])
    boundary = (
        boundary.withColumn("missing", deficit)
        .filter(_CROSSES_TARGET)
        .drop("size", "wanted")
    )

    keys = ["source", "stratum"]
    candidates = null_safe_join(draws.withColumn("stratum", _stratum()), boundary, keys)
    offset = F.sum("size").over(Window.partitionBy(*keys).orderBy("draw")) - col("size")
    cutoffs = candidates.withColumn("missing", col("missing") - offset).filter(
        _CROSSES_TARGET
    )
    return cutoffs.select("source", col("draw").alias("cutoff"), "missing")


def _top_up_quotas(quotas: DataFrame, draws: DataFrame) -> DataFrame:
    """Add the document closest in size to each source's shortfall, if it reduces the error."""
    candidates = _with_copy_counts(draws, quotas).filter(
        "copies = epochs AND 0 < size AND size < 2 * missing"
    )
    closest = F.min(struct(F.abs(col("size") - col("missing")), "draw", "size"))
    selected = candidates.groupBy("source").agg(closest.alias("pick"))
    updates = {
        "top_ups": array_compact(array_append("top_ups", col("pick.draw"))),
        "missing": col("missing") - coalesce("pick.size", lit(0)),
    }
    return (
        null_safe_join(quotas, selected, ["source"], "left")
        .withColumns(updates)
        .drop("pick")
    )


def _with_copy_counts(df: DataFrame, quotas: DataFrame) -> DataFrame:
    estimated_bytes = F.sum(
        coalesce(octet_length("source"), lit(0)) + _BYTES_PER_SOURCE
    )
    if (quotas.agg(estimated_bytes).first()[0] or 0) <= _BROADCAST_BYTES:
        joined = null_safe_join(df, broadcast(quotas), ["source"])
    else:
        joined = salted_join(df, quotas, ["source"], _stratum())
    has_extra_copy = (col("draw") < col("cutoff")) | array_contains(
        "top_ups", col("draw")
    )
    return joined.withColumn(
        "copies", col("epochs") + when(has_extra_copy, 1).otherwise(0)
    )


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < 1e12 for weight in weights):
        raise ValueError("expected weights from 0 to 1e12")
