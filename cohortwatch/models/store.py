"""Saving and loading risk models.

A saved model is a Parquet table with one row per term, which any tool can read. A linear model is
just that table, with a ``weight`` column. A forest has a ``slot`` column instead, and its trees
are stored in Spark ML format in a subdirectory that Parquet readers ignore. A binned forest has
two such subdirectories, holding Parquet tables of its trees and its bin edges.
"""

from dataclasses import asdict, fields

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from cohortwatch.models.base import RiskModel
from cohortwatch.models.binned_forest import BinnedForest
from cohortwatch.models.features import FeatureSpace, Term
from cohortwatch.models.forest import ForestModel
from cohortwatch.models.linear import LinearModel
from cohortwatch.runtime import create_small_df
from cohortwatch.schema import require_columns
from cohortwatch.sources.folders import Folder, write_table

_TERM_SCHEMA = (
    "term STRING, feature STRING, category STRING, center DOUBLE, spread DOUBLE"
)
_TREES_DIR = "_trees"
_BINNED_TREES, _EDGES = "_binned_trees", "_edges"


def terms_table(spark: SparkSession, model: RiskModel) -> DataFrame:
    """Return one row per term, with its weight (linear model) or feature vector slot (forest)."""
    if isinstance(model, LinearModel):
        col_name, data_type, values = "weight", "DOUBLE", model.weights
    else:
        col_name, data_type = "slot", "INT"
        values = {term: slot for slot, term in enumerate(model.space.terms)}
    rows = [
        {"term": term.name, **asdict(term), col_name: value}
        for term, value in values.items()
    ]
    return create_small_df(spark, rows, f"{_TERM_SCHEMA}, {col_name} {data_type}")


def save_model(spark: SparkSession, model: RiskModel, folder: str) -> str:
    """Save a model and its preprocessing to ``folder``, overwriting any existing model.

    Returns the path to pass to :func:`load_model`.
    """
    path = write_table(terms_table(spark, model).coalesce(1), folder, "model")
    if isinstance(model, ForestModel):
        model.groves.save(f"{path}/{_TREES_DIR}")
    elif isinstance(model, BinnedForest):
        _save_binned(spark, model, path)
    return path


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load a model saved by :func:`save_model`, or any table of weighted terms."""
    terms_df = spark.read.parquet(path)
    is_linear = "slot" not in terms_df.columns
    term_columns = [field.name for field in fields(Term)]
    require_columns(terms_df, [*term_columns, "weight" if is_linear else "slot"])
    rows = terms_df.collect()
    if is_linear:
        return LinearModel({_term_from_row(row): row.weight for row in rows})
    space = FeatureSpace(
        _term_from_row(row) for row in sorted(rows, key=lambda row: row.slot)
    )
    if Folder(spark, path).has(_BINNED_TREES):
        return _load_binned(spark, space, path)
    return ForestModel(space, PipelineModel.load(f"{path}/{_TREES_DIR}"))


def _save_binned(spark: SparkSession, model: BinnedForest, path: str) -> None:
    edges = [
        {"slot": slot, "edges": bin_edges} for slot, bin_edges in enumerate(model.edges)
    ]
    create_small_df(spark, edges, "slot INT, edges ARRAY<DOUBLE>").write.parquet(
        f"{path}/{_EDGES}"
    )
    trees = [
        {"tree": tree_idx, "questions": splits, "staying": model.staying[tree_idx]}
        for tree_idx, splits in enumerate(model.questions.astype(np.int32))
    ]
    schema = "tree INT, questions ARRAY<INT>, staying ARRAY<FLOAT>"
    create_small_df(spark, trees, schema).write.parquet(f"{path}/{_BINNED_TREES}")


def _load_binned(spark: SparkSession, space: FeatureSpace, path: str) -> BinnedForest:
    edges = [
        row.edges for row in sorted(spark.read.parquet(f"{path}/{_EDGES}").collect())
    ]
    trees = spark.read.parquet(f"{path}/{_BINNED_TREES}").toArrow().sort_by("tree")
    splits, retention_rates = (
        np.stack(trees[col].to_numpy()) for col in ("questions", "staying")
    )
    return BinnedForest(space, edges, splits, retention_rates)


def _term_from_row(row: Row) -> Term:
    return Term(row.feature, row.category, row.center, row.spread)
