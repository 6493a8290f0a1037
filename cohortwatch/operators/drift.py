"""Feature drift between new students and a model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from cohortwatch.operators.ordering import sort_rows
from cohortwatch.schema import CATEGORICAL_FEATURES, FEATURES


def compute_drift(students: DataFrame, is_new: Column) -> DataFrame:
    """Compute per-feature drift between students matching ``is_new`` and the rest (the baseline).

    ``distance`` is the Kolmogorov-Smirnov distance for numeric features and the total variation
    distance for categorical ones; both lie in [0, 1]. ``n_unseen`` counts new students outside the
    baseline range or in an unseen category. Returns no rows if either population is empty.
    """
    counts = (
        students.select(
            is_new.alias("is_new"), inline(array(*map(_feature_value, FEATURES)))
        )
        .groupBy("feature", "number", "category")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    totals = (
        sort_rows(counts, ["number", "category"], by=["feature"])
        .with_running_totals(old="old", new="new")
        .frame()
        .filter((col("total_old") > 0) & (col("total_new") > 0))
    )

    def abs_diff(old_col: str, new_col: str) -> Column:
        return F.abs(col(old_col) / col("total_old") - col(new_col) / col("total_new"))

    is_categorical = col("feature").isin(*CATEGORICAL_FEATURES)
    tv_distance = least(F.sum(abs_diff("old", "new")) / 2, lit(1.0))
    distance = when(is_categorical, tv_distance).otherwise(
        F.max(abs_diff("cum_old", "cum_new"))
    )
    is_out_of_range = (col("cum_old") == 0) | (col("cum_old") == col("total_old"))
    is_unseen = (col("old") == 0) & (is_categorical | is_out_of_range)
    return totals.groupBy("feature").agg(
        distance.alias("distance"),
        F.sum(when(is_unseen, col("new")).otherwise(0)).alias("n_unseen"),
    )


def _feature_value(name: str) -> Column:
    """Wrap a feature in a struct with a common schema, so all features are counted in one pass."""
    value, null = col(name), lit(None)
    number, category = (null, value) if name in CATEGORICAL_FEATURES else (value, null)
    return struct(
        lit(name).alias("feature"),
        number.cast("double").alias("number"),
        category.cast("string").alias("category"),
    )
