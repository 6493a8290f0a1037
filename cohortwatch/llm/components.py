"""Distributed connected components, computed without collecting the graph on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from cohortwatch.runtime import ship_package, materialize

EDGE_SCHEMA = "a long, b long"


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite the edges so each component is a star centred on its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[leaves], nodes[parent[leaves]]


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if ``edges`` connect their nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels the nodes
    with a bijective hash and merges each into the minimum of itself and its neighbours. The graph
    shrinks by a constant factor per iteration, even if it is one long chain. Every level is
    materialised, so losing an executor requires recomputing at most one level.
    """
    ship_package(edges.sparkSession)
    merges_by_level = []
    while True:
        hashed_edges = edges.select(xxhash64("a").alias("a"), xxhash64("b").alias("b"))
        edges = materialize(
            hashed_edges.hint("rebalance", "b").mapInArrow(_reduce_edges, EDGE_SCHEMA)
        )
        if edges.isEmpty():
            break
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "b")
        merges = materialize(endpoints.groupBy("node").agg(F.min("b").alias("into")))
        merges_by_level.append(merges)
        # Both join sides are plain shuffles, so Spark can split partitions skewed by hub nodes.
        for endpoint_col in ("a", "b"):
            joined = edges.join(
                merges.withColumnRenamed("node", endpoint_col), endpoint_col
            )
            edges = joined.drop(endpoint_col).withColumnRenamed("into", endpoint_col)
        edges = edges.filter(col("a") != col("b"))

    # A component's label is the level at which it contracted to a single node, plus that node's id.
    labels = None
    for level, merges in reversed(list(enumerate(merges_by_level, 1))):
        labels = _propagate_labels(merges, "into", level, labels).drop("into")
    return _propagate_labels(df, node_col, 0, labels)


def _propagate_labels(
    df: DataFrame, node_col: str, level: int, next_labels: DataFrame | None
) -> DataFrame:
    """Add each node's component label from the next level, defaulting to ``(level, node)``."""
    default_label = struct(lit(level).alias("level"), col(node_col).alias("node"))
    if next_labels is None:
        return df.withColumn("component", default_label)
    next_labels = next_labels.withColumnRenamed("node", "_next")
    joined = df.withColumn("_next", xxhash64(node_col)).join(
        next_labels, "_next", "left"
    )
    return joined.drop("_next").withColumn(
        "component", coalesce("component", default_label)
    )


def _reduce_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = to_star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pa.record_batch({"a": a, "b": b})
