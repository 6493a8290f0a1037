"""Outreach metrics for when advisors can contact only the highest-risk students.

A budget is applied in two ways. A top-k *list* holds exactly the budgeted fraction of students,
even if that splits tied scores. A *threshold* flags everyone at or above a risk quantile, so ties
are treated equally and the budget may be exceeded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from cohortwatch.defaults import BUDGETS, FLAG_QUANTILE, OUTREACH_SHARE, RATE_DECIMALS
from cohortwatch.functions.numeric import (
    at_least_one,
    exact_ratio,
    interpolate,
    round_half_even,
)
from cohortwatch.functions.segments import tile_of_rank
from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.operators.ordering import sort_rows
from cohortwatch.runtime import checkpoint

# An approximate threshold has a relative rank error of at most 1 / THRESHOLD_ACCURACY.
THRESHOLD_ACCURACY = 10_000


def risk_sort_keys() -> list[Column]:
    """Return the sort keys for outreach lists. Student ID breaks ties deterministically."""
    return [desc("risk"), asc("student_id")]


def rank_by_risk(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1 for the highest risk in a group) and the group size ``n``."""
    return sort_rows(scored, risk_sort_keys(), by).with_rank().frame()


def is_within_budget(budget: float = OUTREACH_SHARE) -> Column:
    """Test whether a row ranks in its group's top ``budget`` fraction. Rank 1 always qualifies."""
    if not 0 < budget <= 1:
        raise ValueError(f"a budget must be above 0 and at most 1, got {budget}")
    return col("rank") <= at_least_one(floor(col("n") * float(budget)))


def reach(
    ranked: DataFrame, by: Sequence[str], budgets: Sequence[float] = BUDGETS
) -> DataFrame:
    """Return ``n``, ``n_dropouts``, ``n_contacted`` and ``n_hits`` per group and budget ``k_frac``.

    ``by`` may be finer-grained than the ranking groups, to break down a shared list by segment.
    All budgets are aggregated in a single pass.
    """
    is_dropout = col("dropout") == 1
    per_budget = [
        struct(
            lit(float(budget)).alias("k_frac"),
            F.count("*").alias("n"),
            count_if(is_within_budget(budget)).alias("n_contacted"),
            count_if(is_dropout).alias("n_dropouts"),
            count_if(is_within_budget(budget) & is_dropout).alias("n_hits"),
        )
        for budget in budgets
    ]
    counts = ranked.groupBy(*by).agg(array(*per_budget).alias("budgets"))
    return counts.select(*by, inline("budgets"))


def budget_curve(
    ranked: DataFrame, by: Sequence[str] = (), budgets: Sequence[float] = BUDGETS
) -> DataFrame:
    """Return the outreach list's rounded ``precision`` and ``recall`` at each budget ``k_frac``."""
    return reach(ranked, by, budgets).select(
        *by,
        "k_frac",
        "n_contacted",
        "n_hits",
        _rounded_rate("n_hits", "n_contacted").alias("precision"),
        _rounded_rate("n_hits", "n_dropouts").alias("recall"),
    )


def _rounded_rate(count: str, total: str) -> Column:
    return round_half_even(
        exact_ratio(col(count), at_least_one(col(total))), RATE_DECIMALS
    )


def gains_table(
    ranked: DataFrame, by: Sequence[str] = (), tiles: int = 10
) -> DataFrame:
    """Return predicted and observed dropout rates and cumulative recall per equal-sized ``tile``.

    Tiles are numbered from highest to lowest risk.
    """
    tile = tile_of_rank(col("rank"), col("n"), tiles).alias("tile")
    window = Window.partitionBy(*by)
    dropouts = F.sum("n_dropouts")
    return (
        ranked.groupBy(*by, tile)
        .agg(
            F.count("*").alias("n"),
            F.sum("dropout").alias("n_dropouts"),
            avg("risk").alias("mean_risk"),
            avg("dropout").alias("dropout_rate"),
        )
        .withColumn(
            "cumulative_recall",
            dropouts.over(window.orderBy("tile")) / at_least_one(dropouts.over(window)),
        )
    )


def shortest_lists(
    scored: DataFrame, targets_pct: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Find the shortest list that meets each recall target, for every group that has dropouts."""
    cumulative = (
        sort_rows(scored, risk_sort_keys(), by)
        .with_running_totals(rows=lit(1), hits="dropout")
        .frame()
    )
    cum_rows = col("cum_rows")
    cum_hits = col("cum_hits")
    scaled_target = col("target_pct") * col("total_hits")
    return (
        cumulative.filter(col("dropout") == 1)
        .withColumn("target_pct", explode(lit(list(targets_pct))))
        .filter(
            (100 * (cum_hits - 1) < scaled_target) & (scaled_target <= 100 * cum_hits)
        )
        .select(
            *by,
            "target_pct",
            cum_rows.alias("n_contacted"),
            cum_hits.alias("n_hits"),
            (cum_rows / col("total_rows")).alias("k_frac"),
            (cum_hits / cum_rows).alias("precision"),
            col("risk").alias("risk_cutoff"),
        )
    )


def list_overlap(ranked: DataFrame, budget: float = OUTREACH_SHARE) -> DataFrame:
    """Count the students and dropouts on both lists or on only one, for each pair of models.

    Students are pre-aggregated by the set of lists they appear on, and each set is then exploded
    into model pairs. Exclusive counts are the list totals minus the intersection.
    """
    sums = [F.sum(measure).alias(measure) for measure in ("n", "dropouts")]
    memberships = checkpoint(
        ranked.filter(is_within_budget(budget))
        .groupBy("student_id", "dropout")
        .agg(sort_array(collect_set("model_name")).alias("members"))
        .groupBy("members")
        .agg(F.count("*").alias("n"), F.sum("dropout").alias("dropouts"))
    )
    overlap = _pairs(memberships).groupBy(
        col("a").alias("model_a"), col("b").alias("model_b")
    )
    totals = (
        memberships.withColumn("name", explode("members")).groupBy("name").agg(*sums)
    )
    pairs = _pairs(totals.agg(sort_array(collect_list(struct("*"))).alias("members")))
    pairs = pairs.withColumns({"model_a": col("a.name"), "model_b": col("b.name")})

    counts = []
    for measure in ("n", "dropouts"):
        both = coalesce(measure, lit(0))
        counts.append(both.alias(f"{measure}_both"))
        counts += [
            (col(side)[measure] - both).alias(f"{measure}_only_{side}") for side in "ab"
        ]
    join_keys = ["model_a", "model_b"]
    return pairs.join(overlap.agg(*sums), join_keys, "left").select(*join_keys, *counts)


def _pairs(df: DataFrame) -> DataFrame:
    """Explode the sorted ``members`` array into one row per pair, with ``a`` preceding ``b``."""
    exploded = df.select("*", posexplode("members").alias("_index", "a"))
    later_members = F.slice("members", col("_index") + 2, size("members"))
    return exploded.withColumn("b", explode(later_members)).drop("members", "_index")


def flag_from_quantile(
    ranked: DataFrame, by: Sequence[str], level: float = FLAG_QUANTILE
) -> DataFrame:
    """Add the group's exact risk quantile as ``threshold``, and ``flagged`` (risk >= threshold)."""

    def risk_at(index: Column) -> Column:
        return F.max(when(col("n") - col("rank") == index, col("risk")))

    quantile = interpolate(risk_at, float(level) * (col("n") - 1)).alias("threshold")
    thresholds = ranked.groupBy(*by, "n").agg(quantile).drop("n")
    with_threshold = join_lookup(ranked, thresholds, by, salt=hash_salt("student_id"))
    return with_threshold.withColumn("flagged", col("risk") >= col("threshold"))


def recall_parity(flagged: DataFrame, group_col: str, by: Sequence[str]) -> DataFrame:
    """Return the rounded recall for each value of ``group_col`` under a shared threshold.

    Students with a null group contribute to the threshold but are excluded from the output.
    """
    is_dropout = col("dropout") == 1
    return (
        flagged.filter(col(group_col).isNotNull())
        .groupBy(*by, group_col, "threshold")
        .agg(
            count_if(is_dropout).alias("n_dropouts"),
            count_if(is_dropout & col("flagged")).alias("n_caught"),
        )
        .withColumn("recall", _rounded_rate("n_caught", "n_dropouts"))
    )


def approx_thresholds(
    scored: DataFrame, by: Sequence[str], budgets: Sequence[float] = BUDGETS
) -> DataFrame:
    """Return an approximate ``threshold`` per budget and the exact ``n_flagged`` at or above it.

    Avoids a sort by using two passes: one to build a quantile sketch and one to count.
    """
    scored = checkpoint(scored)
    levels = [1.0 - budget for budget in budgets]
    cutoffs = scored.groupBy(*by).agg(
        percentile_approx("risk", levels, THRESHOLD_ACCURACY).alias("cutoffs")
    )
    per_budget = [
        struct(
            lit(float(budget)).alias("k_frac"),
            F.count("*").alias("n"),
            F.max(col("cutoffs")[index]).alias("threshold"),
            count_if(col("risk") >= col("cutoffs")[index]).alias("n_flagged"),
        )
        for index, budget in enumerate(budgets)
    ]
    return (
        join_lookup(scored, cutoffs, by, salt=hash_salt("student_id"))
        .groupBy(*by)
        .agg(array(*per_budget).alias("budgets"))
        .select(*by, inline("budgets"))
    )
