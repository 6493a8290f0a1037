"""Logistic regression, trained with Spark ML and scored with native column expressions."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, sort_array, struct

from cohortwatch.functions.numeric import logistic
from cohortwatch.models.base import INPUT_COLUMNS, RiskModel
from cohortwatch.models.features import Term, TrainingProfile
from cohortwatch.operators.lookup import with_mapped_column
from cohortwatch.schema import CATEGORICAL_FEATURES, FEATURES, LABEL

log = logging.getLogger(__name__)

INTERCEPT = Term("intercept")

MAX_ITERATIONS = 2000
TOLERANCE = 1e-9

# Terms are scaled by this factor before summing, so that huge inputs of opposite sign do not
# overflow to inf - inf. Scaling by a power of two loses no precision.
_HEADROOM = 2.0**-64


@dataclass(frozen=True)
class LinearModel(RiskModel):
    """Linear model with one weight per term. The weighted sum is the log-odds of retention."""

    weights: Mapping[Term, float]

    is_formula = True

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each feature's contribution to the retention log-odds, scaled by ``_HEADROOM``."""
        contributions = {}
        for name in FEATURES:
            weights = self._weights_of(name)
            if name in CATEGORICAL_FEATURES:
                category_weights = {
                    term.category: weight for term, weight in weights.items()
                }
                df = with_mapped_column(
                    df,
                    INPUT_COLUMNS[name],
                    col(name).cast("string"),
                    category_weights,
                    0.0,
                )
            else:
                value = col(name).cast("double")
                weighted_terms = (
                    w * (value - term.center) / term.spread
                    for term, w in weights.items()
                )
                contributions[INPUT_COLUMNS[name]] = sum(weighted_terms, lit(0.0))
        return df.withColumns(contributions)

    def with_risk(self, encoded_df: DataFrame) -> DataFrame:
        intercept = lit(float(sum(self._weights_of(INTERCEPT.feature).values())))
        retention_log_odds = (
            sum(map(col, INPUT_COLUMNS.values()), intercept) / _HEADROOM
        )
        return encoded_df.withColumn("risk", logistic(-retention_log_odds))

    def reasons(self, df: DataFrame, key: str, top_n: int) -> DataFrame:
        """Return the ``top_n`` risk-increasing features per ``key``, ranked in ``reason_rank``.

        ``contribution`` is the amount ``feature`` adds to the dropout log-odds. Features with a
        zero or negative contribution are excluded, and ties are broken by feature name.
        """
        effects = [
            struct(
                (col(col_name) / _HEADROOM).alias("effect"), lit(name).alias("feature")
            )
            for name, col_name in INPUT_COLUMNS.items()
        ]
        top_risk_factors = F.slice(sort_array(array(*effects)), 1, top_n)
        return (
            self.encode(df)
            .select(key, posexplode(top_risk_factors).alias("index", "reason"))
            .filter(col("reason.effect") < 0)
            .select(
                key,
                (col("index") + 1).alias("reason_rank"),
                "reason.feature",
                (-col("reason.effect")).alias("contribution"),
            )
        )

    def _weights_of(self, feature: str) -> dict[Term, float]:
        return {
            term: _HEADROOM * w
            for term, w in self.weights.items()
            if term.feature == feature
        }


def fit_logistic(
    train: DataFrame, profile: TrainingProfile | None = None
) -> LinearModel:
    """Fit a class-weighted logistic regression for retention on complete student records.

    Minimises the total weighted log-loss plus an L2 penalty of half the sum of squared weights,
    excluding the intercept. Spark ML averages the loss instead, so ``regParam`` is 1 / row count.
    """
    profile = profile or TrainingProfile.of(train)
    examples_df = profile.examples(train)
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / profile.classes.total,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(examples_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "the logistic model had not converged after %d iterations", MAX_ITERATIONS
        )
    weights = dict(
        zip(profile.space.terms, model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(_centre_weights({INTERCEPT: model.intercept, **weights}))


def _centre_weights(weights: Mapping[Term, float]) -> dict[Term, float]:
    """Centre each categorical feature's one-hot weights and add their mean to the intercept.

    Each training row sets exactly one indicator per feature, so this preserves training scores and
    only lowers the L2 penalty. On large datasets that gain is too small for the solver to detect.
    """
    centred = dict(weights)
    for feature in CATEGORICAL_FEATURES:
        one_hot_terms = [term for term in weights if term.feature == feature]
        mean = fmean(weights[term] for term in one_hot_terms)
        centred.update({term: weights[term] - mean for term in one_hot_terms})
        centred[INTERCEPT] += mean
    return centred
