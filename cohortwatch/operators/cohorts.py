"""Train/holdout splits, class weights and cross-validation folds for student records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from cohortwatch.defaults import HOLDOUT_YEAR, SEED
from cohortwatch.functions.draws import random_bits
from cohortwatch.operators.ordering import latest_per_key, sort_rows
from cohortwatch.schema import LABEL, STUDENTS, UPDATE_ORDER, require_columns


def get_current_records(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``students`` with each student's latest update upserted."""
    latest_updates = latest_per_key(updates, "student_id", UPDATE_ORDER).select(
        students.columns
    )
    updated_ids = updates.select("student_id").distinct()
    return students.join(updated_ids, "student_id", "left_anti").unionByName(
        latest_updates
    )


def filter_labelled_students(students: DataFrame) -> DataFrame:
    """Keep students whose label is 0 or 1 and add ``dropout``, the label's complement."""
    return students.filter(col(LABEL).isin(0, 1)).withColumn("dropout", 1 - col(LABEL))


def filter_complete_students(students: DataFrame) -> DataFrame:
    """Keep students usable for training: a valid label and no nulls in any schema column."""
    require_columns(students, STUDENTS.names)
    return filter_labelled_students(students).dropna(subset=STUDENTS.names)


def with_split(students: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Return complete records through the holdout year, with ``split`` set to train or holdout.

    Splitting by year rather than at random matches production use, where a model scores a cohort
    that entered after all of its training cohorts.
    """
    year = col("entry_cohort")
    split = when(year < holdout_year, "train").otherwise("holdout")
    return (
        filter_complete_students(students)
        .filter(year <= holdout_year)
        .withColumn("split", split)
    )


def get_training_set(
    students: DataFrame, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return complete records of students who entered before the holdout year."""
    return filter_complete_students(students).filter(col("entry_cohort") < holdout_year)


def get_holdout_set(students: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Return complete records of students who entered in the holdout year."""
    return filter_complete_students(students).filter(
        col("entry_cohort") == holdout_year
    )


@dataclass(frozen=True)
class ClassSizes:
    """Counts of dropouts and retained students in a dataset."""

    dropouts: int
    retained: int

    @classmethod
    def count(cls, students: DataFrame) -> "ClassSizes":
        """Count both classes in one pass."""
        label = col(LABEL)
        return cls(*students.agg(count_if(label == 0), count_if(label == 1)).first())

    @property
    def total(self) -> int:
        """The number of students across both classes."""
        return self.dropouts + self.retained

    def require_both(self, dataset_name: str = "the training set") -> "ClassSizes":
        """Return these sizes, or raise ``ValueError`` if a class is absent."""
        if not (self.dropouts and self.retained):
            raise ValueError(
                f"{dataset_name} needs both outcomes, but has "
                f"{self.dropouts} dropouts and {self.retained} retained students"
            )
        return self

    def balanced_weight(self) -> Column:
        """Return a row weight such that each class's weights sum to half the total count."""
        class_size = when(col(LABEL) == 1, self.retained).otherwise(self.dropouts)
        return try_divide(lit(self.total / 2), class_size)


def with_fold(students: DataFrame, folds: int = 4, seed: int = SEED) -> DataFrame:
    """Add a zero-based stratified ``fold``, assigned round-robin in random order within each class.

    Within a class, fold sizes differ by at most one student. The order depends only on student IDs
    and the seed, so it is independent of input ordering and partitioning.
    """
    with_sort_key = students.withColumn(
        "_draw", random_bits("student_id", seed, "fold")
    )
    ranked = sort_rows(with_sort_key, ["_draw", "student_id"], by=[LABEL]).with_rank(
        "_turn", "_n"
    )
    fold = ((col("_turn") - 1) % folds).cast("int")
    return ranked.frame().select(*students.columns, fold.alias("fold"))
