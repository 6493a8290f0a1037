"""Base interface for risk models."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from cohortwatch.schema import FEATURES

# Maps each raw feature to the column that holds its encoding as a single numeric model input.
INPUT_COLUMNS = {name: f"_input_{name}" for name in FEATURES}


class RiskModel(ABC):
    """A fitted model with its own preprocessing.

    Scoring needs no labels, so it works on both batch and streaming DataFrames. Encoding and
    prediction are separate steps, so many variants of a row can be scored after encoding it once.
    """

    # Whether the risk is a plain column expression, so many variants can be computed in one row.
    is_formula = False

    @abstractmethod
    def encode(self, df: DataFrame) -> DataFrame:
        """Add the encoded feature columns named in ``INPUT_COLUMNS``."""

    @abstractmethod
    def with_risk(self, encoded: DataFrame) -> DataFrame:
        """Add ``risk``, one minus the retention probability, computed from the encoded inputs."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk`` to each row. All nine raw features must be present and non-null."""
        return self.with_risk(self.encode(df)).drop(*INPUT_COLUMNS.values())
