"""Highest-risk students per model and entry cohort, incrementally updated from the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwatch.defaults import SHORT_LIST_LENGTH
from cohortwatch.operators.budgets import risk_sort_keys
from cohortwatch.operators.ordering import top_k_per_group
from cohortwatch.operators.score_log import get_student_scores
from cohortwatch.sources.stored import VersionedTable
from cohortwatch.streaming.job import StreamJob

_SHORTLIST_SCHEMA = """
    model_name STRING, student_id BIGINT, entry_cohort INT, list_rank INT, major STRING, risk DOUBLE
"""


class LiveShortLists(StreamJob):
    """Maintains the top ``length`` of ``students`` by risk for each model and entry cohort.

    Logged scores are immutable, so a student evicted from a shortlist cannot re-enter it. The
    shortlists are therefore the only state the job needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        students: DataFrame,
        length: int = SHORT_LIST_LENGTH,
    ) -> None:
        super().__init__(spark, folder)
        self._students, self._length = students, length
        self._lists = VersionedTable(
            spark, f"{folder}/lists", StructType.fromDDL(_SHORTLIST_SCHEMA)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_df = self._lists.read(before=batch_id)
        batch_top_df = self._riskiest(
            get_student_scores(batch, self._students, "entry_cohort", "major")
        )
        candidates_df = (
            batch_top_df.unionByName(previous_df).drop("list_rank").distinct()
        )
        self._lists.write(batch_id, self._riskiest(candidates_df))

    def result(self) -> DataFrame:
        return self._lists.read()

    def _riskiest(self, scores: DataFrame) -> DataFrame:
        group_cols = ["model_name", "entry_cohort"]
        return top_k_per_group(
            scores, self._length, risk_sort_keys(), group_cols, rank="list_rank"
        )
