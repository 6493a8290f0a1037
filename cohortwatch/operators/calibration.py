"""Probability calibration of risk scores with a fitted sigmoid (Platt scaling).

Class-weighted models produce scores that rank well but overestimate probabilities. Spark ML would
fit one sigmoid per run. With just two parameters, a Newton step needs only a few sums, so this
module fits all models together with one aggregation per step.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exp,
    greatest,
    least,
    log,
    log1p,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from cohortwatch.functions.numeric import logistic
from cohortwatch.operators.lookup import join_lookup, hash_salt
from cohortwatch.operators.metrics import outcomes_by_risk
from cohortwatch.operators.score_log import MODEL_KEYS
from cohortwatch.runtime import checkpoint, create_small_df

# Convergence tolerance for the gradient, relative to the magnitude of the terms that it sums.
TOLERANCE = 1e-10

_RESULT_SCHEMA = """
    model_name STRING, n BIGINT, intercept DOUBLE, slope DOUBLE,
    brier_before DOUBLE, brier_after DOUBLE
"""
_TRIAL_SCHEMA = "model_name STRING, center DOUBLE, spread DOUBLE, trial ARRAY<DOUBLE>"


@dataclass
class _SigmoidOptimizer:
    """Newton optimizer for one model's (intercept, slope) on centered and scaled risk scores.

    The steps and stopping criteria are scale-invariant, so an outlier only slows convergence.
    """

    center: float
    spread: float
    accepted: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    brier: float | None = None

    @property
    def trial(self) -> np.ndarray:
        return self.accepted + self.step

    def advance(self, stats: Row) -> bool:
        """Update the state from the aggregates at the trial point and return whether to stop."""
        if not stats.loss <= self.loss * (1 + TOLERANCE):
            self.step = self.step / 4
            return self._is_stuck()
        self.accepted, self.loss, self.brier = self.trial, stats.loss, stats.brier
        # Scale the Hessian by its diagonal so only a truly flat direction is dropped as singular.
        hessian = np.array([stats.curvature[:2], stats.curvature[1:]])
        scale = np.sqrt(
            hessian.diagonal(), where=hessian.diagonal() > 0, out=np.ones(2)
        )
        scaled_hessian = hessian / scale / scale[:, None]
        self.step = (
            -np.linalg.lstsq(scaled_hessian, stats.gradient / scale, rcond=None)[0]
            / scale
        )
        converged = np.abs(stats.gradient) <= TOLERANCE * np.array(stats.magnitude)
        return bool(converged.all()) or self._is_stuck()

    def result(self) -> dict[str, float]:
        intercept, slope = self.trial / (1.0, self.spread)
        return {
            "intercept": intercept - slope * self.center,
            "slope": slope,
            "brier_after": self.brier,
        }

    def _is_stuck(self) -> bool:
        return not np.any(np.abs(self.step) > 1e-13 * np.abs(self.accepted))


def fit_sigmoids(scored: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood sigmoid per model and report the Brier score before and after.

    The dropout probability is ``logistic(intercept + slope * risk)``. ``intercept`` and ``slope``
    are null when no fit exists, which is whenever a single threshold separates the two classes.
    """
    counts = checkpoint(outcomes_by_risk(scored, MODEL_KEYS))
    models = _compute_fit_stats(counts).collect()
    optimizers = {
        model.model_name: _SigmoidOptimizer(
            model.center, model.spread, np.array([model.log_odds, 0.0])
        )
        for model in models
        if model.overlapping
    }
    pending = dict(optimizers)
    while pending:
        for stats in _compute_loss_and_derivatives(counts, pending).collect():
            if pending[stats.model_name].advance(stats):
                del pending[stats.model_name]
    fits = {name: optimizer.result() for name, optimizer in optimizers.items()}
    rows = [model.asDict() | fits.get(model.model_name, {}) for model in models]
    return create_small_df(scored.sparkSession, rows, _RESULT_SCHEMA)


def _brier_score(probability: Column) -> Column:
    dropouts = F.col("dropouts")
    retained = F.col("retained")
    errors = (
        dropouts * (1 - probability) * (1 - probability)
        + retained * probability * probability
    )
    return F.sum(errors) / F.sum(dropouts + retained)


def _compute_fit_stats(counts: DataFrame) -> DataFrame:
    """Compute per-model statistics to check that a fit exists and to initialize the optimizer."""
    risk = F.col("risk")
    dropouts = F.col("dropouts")
    retained = F.col("retained")
    class_risks = when(dropouts > 0, risk), when(retained > 0, risk)
    mins = [F.min(col) for col in class_risks]
    maxes = [F.max(col) for col in class_risks]
    # The median, clamped to the range where the classes overlap, is robust to outliers.
    center = least(greatest(percentile_approx(risk, 0.5, 100), *mins), *maxes)
    return counts.groupBy(*MODEL_KEYS).agg(
        F.sum(dropouts + retained).alias("n"),
        _brier_score(risk).alias("brier_before"),
        ((mins[0] < maxes[1]) & (mins[1] < maxes[0])).alias("overlapping"),
        center.alias("center"),
        # This scale avoids overflow and underflow when squaring both extreme and typical scores.
        sqrt(F.max(F.abs(risk))).alias("spread"),
        log(try_divide(F.sum(dropouts), F.sum(retained))).alias("log_odds"),
    )


def _compute_loss_and_derivatives(
    counts: DataFrame, optimizers: Mapping[str, _SigmoidOptimizer]
) -> DataFrame:
    """Compute the log loss, gradient and Hessian at each optimizer's trial point."""
    points = [
        {
            "model_name": name,
            "center": o.center,
            "spread": o.spread,
            "trial": o.trial.tolist(),
        }
        for name, o in optimizers.items()
    ]
    trials = create_small_df(counts.sparkSession, points, _TRIAL_SCHEMA)
    x, z, p, q, dropouts, retained = map(
        F.col, ("x", "z", "p", "q", "dropouts", "retained")
    )
    softplus_term = (dropouts + retained) * log1p(exp(-F.abs(z)))
    over_err = retained * p
    under_err = dropouts * q
    variance = (dropouts + retained) * p * q
    return (
        join_lookup(counts, trials, MODEL_KEYS, salt=hash_salt("risk"))
        .withColumn("x", (F.col("risk") - F.col("center")) / F.col("spread"))
        .withColumn("z", F.col("trial")[0] + F.col("trial")[1] * x)
        .withColumns({"p": logistic(z), "q": logistic(-z)})
        .groupBy(*MODEL_KEYS)
        .agg(
            F.sum(softplus_term + greatest(retained * z, -dropouts * z)).alias("loss"),
            array([F.sum((over_err - under_err) * f) for f in (1, x)]).alias(
                "gradient"
            ),
            array([F.sum((over_err + under_err) * f) for f in (1, F.abs(x))]).alias(
                "magnitude"
            ),
            array([F.sum(variance * f) for f in (1, x, x * x)]).alias("curvature"),
            _brier_score(p).alias("brier"),
        )
    )
