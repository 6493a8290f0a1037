"""Jobs that profile the features and expose the output of each preprocessing step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortwatch.models.features import Vocabulary, fit_scaling
from cohortwatch.operators.cohorts import (
    ClassSizes,
    get_training_set,
    with_fold,
    with_split,
)
from cohortwatch.operators.drift import compute_drift
from cohortwatch.operators.quantiles import quantiles, sketched_quantiles
from cohortwatch.runtime import create_small_df
from cohortwatch.schema import FEATURES, LABEL, NUMERIC_FEATURES
from cohortwatch.sources.tables import read_table

QUARTILES = (0.25, 0.5, 0.75)

# Minimum, quartiles, 80th percentile and maximum.
PROFILE_LEVELS = (0, *QUARTILES, 0.8, 1)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact interpolated quantiles of each numeric feature for bin edges and thresholds."""
    students_df = read_table(spark, data_dir, "students")
    unpivoted_df = students_df.unpivot([], list(NUMERIC_FEATURES), "feature", "number")
    quantiles_df = quantiles(unpivoted_df, "number", PROFILE_LEVELS, by=["feature"])
    # Include every feature and quantile level, even when the input table is empty.
    profile_keys = [
        {"feature": name, "q": q} for name in NUMERIC_FEATURES for q in PROFILE_LEVELS
    ]
    profile_df = create_small_df(spark, profile_keys, "feature STRING, q DOUBLE")
    return profile_df.join(quantiles_df, ["feature", "q"], "left").fillna({"n": 0})


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric feature per entry cohort, in a single pass."""
    students_df = read_table(spark, data_dir, "students")
    return sketched_quantiles(
        students_df, NUMERIC_FEATURES, QUARTILES, by=["entry_cohort"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and holdout cohorts."""
    students_df = with_split(read_table(spark, data_dir, "students"))
    return compute_drift(students_df, is_new=col("split") == "holdout")


def cohort_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete student records into training and holdout sets by entry cohort."""
    students_df = with_split(read_table(spark, data_dir, "students"))
    return students_df.select("student_id", "split", *FEATURES, LABEL, "dropout")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric features of both splits using training set statistics."""
    students_df = read_table(spark, data_dir, "students")
    scalers = fit_scaling(get_training_set(students_df))
    scaled_cols = [
        scaler.standardised().alias(f"z_{scaler.name}") for scaler in scalers
    ]
    return with_split(students_df).select("student_id", "split", *scaled_cols)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hot indices for major and first-gen; categories unseen in training get none."""
    students_df = read_table(spark, data_dir, "students")
    vocabulary = Vocabulary.of(get_training_set(students_df))
    encoded_cols = []
    for name, width in vocabulary.widths.items():
        encoded_cols += [f"{name}_slot", lit(width).alias(f"{name}_width")]
    indexed_df = vocabulary.with_slots(with_split(students_df), "student_id")
    return indexed_df.select("student_id", "split", *encoded_cols)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse feature matrix, with one row per student and populated feature index."""
    students_df = read_table(spark, data_dir, "students")
    train_df = get_training_set(students_df)
    vocabulary = Vocabulary.of(train_df)
    scalers = fit_scaling(train_df)
    return vocabulary.matrix_entries(with_split(students_df), "student_id", scalers)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that the dropout and retained classes have equal total weight."""
    train_df = get_training_set(read_table(spark, data_dir, "students"))
    weight = ClassSizes.count(train_df).balanced_weight()
    return train_df.select("student_id", LABEL, weight.alias("weight"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to four shuffled folds, stratified by label."""
    train_df = get_training_set(read_table(spark, data_dir, "students"))
    return with_fold(train_df.select("student_id", LABEL))
