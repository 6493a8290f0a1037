"""Brute-force NumPy reference implementations of the library's Spark computations."""

import csv
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd

from cohortwatch.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES


def reference_roc_auc(risk: pd.Series, dropout: pd.Series) -> float | None:
    """Compute ROC AUC over all (dropout, retained) pairs, or return None if there are no pairs."""
    risk = np.asarray(risk)
    dropout = np.asarray(dropout)
    pairwise_diffs = risk[dropout == 1][:, None] - risk[dropout == 0]
    return (
        float((np.sign(pairwise_diffs).mean() + 1) / 2) if pairwise_diffs.size else None
    )


def reference_average_precision(risk: pd.Series, dropout: pd.Series) -> float | None:
    """Average the precision at each dropout's risk score, or return None if there are no dropouts."""
    risk, dropout = np.asarray(risk), np.asarray(dropout)
    precisions = [dropout[risk >= threshold].mean() for threshold in risk[dropout == 1]]
    return float(np.mean(precisions)) if precisions else None


def fit_newton_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and coefficients minimising weighted log-loss plus a ridge penalty."""
    x = np.column_stack([np.ones(len(y)), x])
    ridge = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * (weight * p * (1 - p))) @ x + ridge
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + ridge @ beta)
    return beta


def read_complete_students(warehouse: str) -> pd.DataFrame:
    """Read the student records that have no nulls and a 0/1 label."""
    students = pd.read_parquet(Path(warehouse) / "students.parquet").dropna()
    return students[students[LABEL].isin([0, 1])].astype({"first_gen": int, LABEL: int})


def fit_balanced_logistic(train: pd.DataFrame) -> tuple[dict[str, float], Callable]:
    """Fit a class-weighted logistic model and return its weights by term and a risk function."""
    numeric_df = train[list(NUMERIC_FEATURES)]

    def build_design_matrix(students: pd.DataFrame) -> pd.DataFrame:
        scaled_df = (students[numeric_df.columns] - numeric_df.mean()) / numeric_df.std(
            ddof=0
        ).replace(0, 1)
        indicators = {
            f"{name}={value}": (students[name] == value).astype(float)
            for name in CATEGORICAL_FEATURES
            for value in train[name].unique()
        }
        return pd.concat([scaled_df, pd.DataFrame(indicators)], axis=1)

    x = build_design_matrix(train)
    y = train[LABEL].to_numpy()
    beta = fit_newton_logistic(
        x.to_numpy(), y, len(y) / (2 * np.bincount(y)[y]), penalty=1.0
    )
    weights = dict(zip(["intercept", *x.columns], beta, strict=True))
    return weights, lambda students: 1 / (
        1 + np.exp(beta[0] + build_design_matrix(students) @ beta[1:])
    )


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read a directory of CSV files with headers, in filename order, using Python's CSV parser."""
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
