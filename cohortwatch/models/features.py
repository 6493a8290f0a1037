"""Feature encoding: standardised numeric features followed by one-hot encoded categories.

Scaling parameters and categories are fitted separately. The vocabulary is a table of unbounded
size; it is only collected to the driver by models, which need a parameter per category anyway.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, concat, inline, lit, stddev_pop, struct

from cohortwatch.models.base import INPUT_COLUMNS
from cohortwatch.operators.cohorts import ClassSizes
from cohortwatch.operators.lookup import join_lookup, hash_salt, with_mapped_column
from cohortwatch.operators.ordering import sort_rows
from cohortwatch.runtime import run_concurrently, materialize
from cohortwatch.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

# Moments are also computed on values scaled by this factor, in case their squares overflow.
_DOWNSCALE_FACTOR = 2.0**-600


@dataclass(frozen=True)
class Term:
    """One model input: ``(value - center) / spread``, or a one-hot indicator for ``category``."""

    feature: str
    category: str = ""
    center: float | None = 0.0
    spread: float = 1.0

    @property
    def name(self) -> str:
        """Term name, e.g. ``age`` for a numeric term or ``major=Biology`` for an indicator."""
        is_categorical = self.feature in CATEGORICAL_FEATURES
        return f"{self.feature}={self.category}" if is_categorical else self.feature

    def standardised(self) -> Column:
        """Return the z-score expression for a numeric term."""
        return (F.col(self.feature).cast("double") - self.center) / self.spread


def fit_scaling(train: DataFrame) -> list[Term]:
    """Compute each numeric feature's mean and population standard deviation (1 if constant)."""
    moments = train.agg(*map(_moments, NUMERIC_FEATURES)).first()
    return [_numeric_term(name, moments[name]) for name in NUMERIC_FEATURES]


def _moments(name: str) -> Column:
    value = F.col(name).cast("double")
    raw, downscaled = (
        array(avg(col), stddev_pop(col)) for col in (value, value * _DOWNSCALE_FACTOR)
    )
    fields = {
        "low": F.min(value),
        "high": F.max(value),
        "plain": raw,
        "shrunk": downscaled,
    }
    return struct([column.alias(field) for field, column in fields.items()]).alias(name)


def _numeric_term(name: str, moments: Row) -> Term:
    # Detect constant features by min and max, since rounding can leave a tiny nonzero variance.
    if moments.low == moments.high:
        return Term(name, center=moments.low)
    overflowed = not all(map(math.isfinite, moments.plain))
    mean, stddev = (
        (value / _DOWNSCALE_FACTOR for value in moments.shrunk)
        if overflowed
        else moments.plain
    )
    return Term(name, center=mean, spread=stddev or 1.0)


def _distinct_categories(train: DataFrame) -> DataFrame:
    """Return distinct ``category`` strings per ``feature``, with ``code`` as a numeric sort key."""

    def build_category_struct(name: str) -> Column:
        code = lit(0) if dict(train.dtypes)[name] == "string" else F.col(name)
        category = F.col(name).cast("string").alias("category")
        return struct(lit(name).alias("feature"), code.alias("code"), category)

    return train.select(
        inline(array(*map(build_category_struct, CATEGORICAL_FEATURES)))
    ).distinct()


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table from ``(feature, category)`` to ``slot``, with each feature's cardinality."""

    table: DataFrame
    widths: dict[str, int]

    @classmethod
    def of(cls, train: DataFrame) -> Vocabulary:
        """Index training categories from 0, sorting strings by code point and codes numerically."""
        ranked = sort_rows(
            _distinct_categories(train), ["code", "category"], by=["feature"]
        ).with_rank()
        slot = (F.col("rank") - 1).cast("int").alias("slot")
        vocab_df = materialize(ranked.frame().select("feature", "category", slot))
        cardinalities = dict(vocab_df.groupBy("feature").count().collect())
        return cls(
            vocab_df,
            {name: cardinalities.get(name, 0) for name in CATEGORICAL_FEATURES},
        )

    def with_slots(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``<feature>_slot`` column per categorical feature; null for unseen categories."""
        for name in self.widths:
            feature_vocab_df = self.table.filter(F.col("feature") == name)
            lookup_df = feature_vocab_df.select(
                "category", F.col("slot").alias(f"{name}_slot")
            )
            keyed_df = df.withColumn("category", F.col(name).cast("string"))
            df = join_lookup(
                keyed_df, lookup_df, ["category"], "left", hash_salt(key)
            ).drop("category")
        return df

    def matrix_entries(
        self, df: DataFrame, key: str, numeric_terms: Sequence[Term]
    ) -> DataFrame:
        """Return the feature matrix in long format: ``key``, ``slot``, ``term`` and ``value``.

        Zero-valued indicators are omitted.
        """

        def build_entry(slot: Column, term: Column, value: Column) -> Column:
            return struct(slot.alias("slot"), term.alias("term"), value.alias("value"))

        entries = [
            build_entry(lit(i), lit(t.name), t.standardised())
            for i, t in enumerate(numeric_terms)
        ]
        offset = len(numeric_terms)
        for name, cardinality in self.widths.items():
            term = concat(lit(f"{name}="), F.col(name).cast("string"))
            entries.append(build_entry(offset + F.col(f"{name}_slot"), term, lit(1.0)))
            offset += cardinality
        entries_df = self.with_slots(df, key).select(key, inline(array(*entries)))
        return entries_df.filter(F.col("slot").isNotNull())


class FeatureSpace:
    """The terms fitted on a training set, in feature vector order."""

    def __init__(self, terms: Iterable[Term]) -> None:
        self.terms = tuple(terms)
        self.numeric = [term for term in self.terms if term.feature in NUMERIC_FEATURES]
        self.categories = {
            name: [term.category for term in self.terms if term.feature == name]
            for name in CATEGORICAL_FEATURES
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each feature's z-score or category index. Unseen categories are indexed last."""
        for name, categories in self.categories.items():
            indices = {category: index for index, category in enumerate(categories)}
            df = with_mapped_column(
                df,
                INPUT_COLUMNS[name],
                F.col(name).cast("string"),
                indices,
                len(categories),
            )
        return df.withColumns(
            {INPUT_COLUMNS[term.feature]: term.standardised() for term in self.numeric}
        )

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Add the Spark ML ``features`` vector. Unseen categories are encoded as all zeros."""
        numeric_cols = [INPUT_COLUMNS[term.feature] for term in self.numeric]
        unseen_indices = {
            INPUT_COLUMNS[name]: lit(len(categories))
            for name, categories in self.categories.items()
        }
        one_hot_cols = [f"_indicators_{name}" for name in self.categories]
        encoder = OneHotEncoder(
            inputCols=list(unseen_indices), outputCols=one_hot_cols, dropLast=True
        )
        encoder_model = encoder.fit(
            encoded_df.sparkSession.range(1, numPartitions=1).withColumns(
                unseen_indices
            )
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
        )
        return assembler.transform(encoder_model.transform(encoded_df)).drop(
            *one_hot_cols
        )


@dataclass(frozen=True)
class TrainingProfile:
    """Preprocessing state fitted on a training set: the feature space and class counts."""

    space: FeatureSpace
    classes: ClassSizes

    @classmethod
    def of(cls, train: DataFrame) -> TrainingProfile:
        """Compute scaling, categories and class counts concurrently, each from its own columns."""
        numeric_terms, categories, class_sizes = run_concurrently(
            train.sparkSession,
            [
                lambda: fit_scaling(train),
                _distinct_categories(train).collect,
                lambda: ClassSizes.count(train),
            ],
        )
        categories.sort(key=lambda row: (CATEGORICAL_FEATURES.index(row.feature), row))
        one_hot_terms = [Term(row.feature, row.category) for row in categories]
        return cls(FeatureSpace([*numeric_terms, *one_hot_terms]), class_sizes)

    def examples(self, train: DataFrame) -> DataFrame:
        """Build Spark ML training rows: ``features``, the label and a class-balanced ``weight``."""
        return self.examples_from(self.space.encode(train))

    def examples_from(self, encoded_df: DataFrame) -> DataFrame:
        """Build :meth:`examples` from already encoded rows, preserving row order."""
        weight = self.classes.require_both().balanced_weight().alias("weight")
        return self.space.with_vector(encoded_df).select("features", LABEL, weight)
