"""Paired comparison of ROC AUCs using the DeLong test (DeLong et al., 1988).

Models in the score log cover different students, so their AUCs are not directly comparable, and
separate confidence intervals ignore the correlation between their errors. This test uses only the
students scored by both models. Its variance is computed from ranks, which avoids a pairwise join.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    get,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.operators.metrics import compute_cumulative_outcomes
from cohortwatch.operators.score_log import MODEL_KEYS
from cohortwatch.runtime import checkpoint, materialize


def compare_roc_auc(
    scored: DataFrame, leader: str | None, confidence: float = 0.95
) -> DataFrame:
    """Return ``lead``, the ROC AUC of ``leader`` minus each other model's, on shared students.

    ``std_error``, ``ci_low`` and ``ci_high`` describe that difference. They are null unless the
    models share at least two students of each class.
    """
    is_leader = F.col("model_name") == leader
    leader_scores = scored.filter(is_leader).select(
        "student_id", F.col("risk").alias("leader_risk")
    )
    paired = checkpoint(scored.filter(~is_leader).join(leader_scores, "student_id"))
    joined = paired
    for risk_col, placement_col in ("risk", "own"), ("leader_risk", "leaders"):
        lookup = materialize(_compute_placement_values(paired, risk_col, placement_col))
        joined = join_lookup(
            joined, lookup, [*MODEL_KEYS, risk_col], salt=hash_salt("student_id")
        )

    model_placement, leader_placement = (
        get(col, "dropout") for col in ("own", "leaders")
    )

    def when_outcome(outcome: int, value: Column) -> Column:
        return when(F.col("dropout") == outcome, value)

    diffs = [
        when_outcome(outcome, leader_placement - model_placement) for outcome in (0, 1)
    ]
    std_error = sqrt(sum(try_divide(var_samp(diff), count(diff)) for diff in diffs))
    auc_diff = avg(diffs[1])
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * std_error
    return joined.groupBy(*MODEL_KEYS).agg(
        lit(leader).cast("string").alias("leader"),
        count("*").alias("n"),
        avg(when_outcome(1, model_placement)).alias("roc_auc"),
        avg(when_outcome(1, leader_placement)).alias("leader_roc_auc"),
        auc_diff.alias("lead"),
        std_error.alias("std_error"),
        (auc_diff - margin).alias("ci_low"),
        (auc_diff + margin).alias("ci_high"),
    )


def _compute_placement_values(
    paired: DataFrame, risk_col: str, output_col: str
) -> DataFrame:
    """Compute placement values per score: the fraction of a student's pairs ranked correctly.

    ``output_col`` is an array of the value for a retained student followed by that for a dropout.
    """
    counts = compute_cumulative_outcomes(
        paired.withColumn("risk", F.col(risk_col)), MODEL_KEYS
    )

    def fraction_above(outcome: str) -> Column:
        return try_divide(
            F.col(f"cum_{outcome}") - F.col(outcome) / 2, F.col(f"total_{outcome}")
        )

    placements = array(fraction_above("dropouts"), 1 - fraction_above("retained"))
    return counts.select(
        *MODEL_KEYS, F.col("risk").alias(risk_col), placements.alias(output_col)
    )
