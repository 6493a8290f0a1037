"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into ``n_lists`` groups. Each group produces a list of partial scores per
query, and a candidate's score is the sum of its partial scores in all lists (Cao and Wang, 2004).

1. Each task takes the top ``k`` candidates from each of its lists and computes their full scores.
   The ``k``-th highest across all tasks is the *threshold*, a lower bound on the true ``k``-th
   score.
2. The threshold is broadcast. A candidate that meets it has a partial score of at least
   ``threshold / n_lists``, so each task collects the partial scores at or above that uniform
   cutoff. It prunes candidates that would miss the threshold even if all their other partial
   scores were just below the cutoff.
3. The remaining candidates' missing partial scores are looked up, and the exact totals are ranked.

The vectors are never shuffled, and each task emits only ``k`` scores per query. Queries are
broadcast in blocks of bounded size. Each threshold carries its candidate's id as a tie-breaker, so
duplicate vectors that only tie with it are pruned early.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, size

from cohortwatch.llm.arrays import spread
from cohortwatch.llm.tasks import iter_broadcast_chunks
from cohortwatch.operators.ordering import top_k_per_group
from cohortwatch.runtime import make_temp_path, ship_package

_SCORE_SCHEMA = "query_id long, query int, vec_id long, score long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_TILE_QUERIES = 256
_TILE_VECTORS = 4096
_NO_THRESHOLD = -(2**62)
# Task-local cutoffs are raised once they admit this many times the required number of entries.
_SLACK = 2


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: float = 1024,
    n_lists: int = 2,
    max_query_bytes: int = 64 * 1024 * 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query, as query_id, rank, vec_id and score.

    Each component x is quantised to floor(scale * x), so scores are exact integers. Ties go to the
    smaller id, and rows with the query's own id are excluded. A row is ignored if its id or vector
    is null or any component is null or non-finite. Shorter vectors, including empty ones, are
    zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the lexicographically smallest vector. Components large enough that a score might not fit in 62
    bits raise an error.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and the number of lists must be positive")
    spark = vectors.sparkSession
    ship_package(spark)
    candidates_df = _filter_valid_vectors(vectors, id_col, vector_col)
    unique_queries_df = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )

    output_path = make_temp_path(spark, "top-k")
    # Per query, a task holds the components, id, threshold, local cutoffs and running top k.
    query_bytes = 8 * (size("vector") + 3 + n_lists + 3 * k)
    for block in iter_broadcast_chunks(unique_queries_df, query_bytes, max_query_bytes):
        ids = block["id"].to_numpy()
        matrix = _quantise(block["vector"].combine_chunks(), scale)
        search = _BlockSearch(
            spark.sparkContext.broadcast((ids, matrix)), k, scale, n_lists
        )
        search.append_to(output_path, candidates_df)
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors_df.filter(col("id").isNotNull() & is_finite)


def _quantise(vectors: pa.ListArray, scale: float) -> np.ndarray:
    """Quantise the vectors into a zero-padded matrix of integers stored as doubles."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    components = vectors.flatten().to_numpy().astype(np.float64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(components * scale)
    return matrix


class _Found(NamedTuple):
    """Exact scores of query-candidate pairs. ``query`` is the query's index within its tile."""

    query: np.ndarray = np.zeros(0, np.int64)
    vec_id: np.ndarray = np.zeros(0, np.int64)
    score: np.ndarray = np.zeros(0, np.int64)

    def best_with(self, other: "_Found", k: int) -> "_Found":
        """Merge with ``other`` and keep the top ``k`` candidates per query."""
        merged = _Found(*map(np.concatenate, zip(self, other)))
        order = np.lexsort((merged.vec_id, -merged.score, merged.query))
        _, rank = spread(np.bincount(merged.query))
        return _Found(*(column[order[rank < k]] for column in merged))


class _Tile:
    """Partial scores for a batch of queries and vectors: ``_entries[list, query, vector]``."""

    def __init__(
        self,
        queries: tuple[np.ndarray, np.ndarray],
        vectors: tuple[np.ndarray, ...],
        n_lists: int,
    ) -> None:
        (self._query_ids, left), (self._ids, right) = queries, vectors
        n_dims = min(left.shape[1], right.shape[1])
        left, right = left[:, :n_dims], right[:, :n_dims]
        dtype = _exact_type(
            np.abs(left).sum(axis=1).max(initial=1) * np.abs(right).max(initial=1)
        )
        self._entries = np.empty((n_lists, len(left), len(right)), dtype)
        dim_groups = (
            np.array_split(matrix.astype(dtype), n_lists, axis=1)
            for matrix in (left, right)
        )
        for partial_scores, a, b in zip(self._entries, *dim_groups):
            np.matmul(a, b.T, out=partial_scores)

    def leaders(self, k: int, local_cutoffs: np.ndarray) -> _Found:
        """Phase 1: score each list's possible top ``k``, plus one extra to allow for a self-match.

        ``local_cutoffs[list, query]`` is a partial score that enough of the task's earlier
        candidates meet. It is raised in place whenever it admits too many entries.
        """
        n_top = k + 1
        mask = self._entries > local_cutoffs[..., None].astype(self._entries.dtype)
        if np.count_nonzero(mask) > _SLACK * n_top * local_cutoffs.size:
            top_indices = self._entries.argpartition(-n_top)[..., -n_top:]
            min_top_scores = np.take_along_axis(self._entries, top_indices, axis=2).min(
                axis=2
            )
            np.maximum(
                local_cutoffs, min_top_scores.astype(np.int64), out=local_cutoffs
            )
            mask[:] = False
            np.put_along_axis(mask, top_indices, True, axis=2)
        return self._resolve(*self._pairs(mask))

    def reaching(self, thresholds: np.ndarray, threshold_ids: np.ndarray) -> _Found:
        """Phases 2 and 3: return candidates ranked at or above the one that set their threshold."""
        cutoffs = -(-thresholds // len(self._entries))
        query_idx, vector_idx = self._pairs(
            self._entries >= cutoffs[:, None].astype(self._entries.dtype)
        )
        # Uncollected partial scores are below the cutoff, and ties go to the smaller id.
        upper_bounds = np.maximum(
            self._entries_of(query_idx, vector_idx), cutoffs[query_idx] - 1
        ).sum(axis=0)
        required_scores = thresholds[query_idx] + (
            self._ids[vector_idx] > threshold_ids[query_idx]
        )
        can_qualify = upper_bounds >= required_scores
        results = self._resolve(query_idx[can_qualify], vector_idx[can_qualify])
        return _Found(
            *(
                column[results.score >= required_scores[can_qualify]]
                for column in results
            )
        )

    def _pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices selected in any list, excluding self-matches."""
        query_idx, vector_idx = np.divmod(
            np.flatnonzero(mask.any(axis=0)), len(self._ids)
        )
        eligible = self._query_ids[query_idx] != self._ids[vector_idx]
        return query_idx[eligible], vector_idx[eligible]

    def _entries_of(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> np.ndarray:
        scores_by_list = self._entries.reshape(len(self._entries), -1)
        return scores_by_list.take(
            query_idx * len(self._ids) + vector_idx, axis=1
        ).astype(np.int64)

    def _resolve(self, query_idx: np.ndarray, vector_idx: np.ndarray) -> _Found:
        return _Found(
            query_idx,
            self._ids[vector_idx],
            self._entries_of(query_idx, vector_idx).sum(axis=0),
        )


def _exact_type(max_abs_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_abs_sum`` exactly."""
    for dtype, limit in (
        (np.float32, 2**24),
        (np.float64, 2**52),
        (np.int64, -_NO_THRESHOLD),
    ):
        if max_abs_sum < limit:
            return dtype
    raise OverflowError("the components are too large for 64-bit scores")


# A phase takes a tile, the slice of its queries within the block, and their task-local cutoffs.
_Phase = Callable[[_Tile, slice, np.ndarray], _Found]


class _BlockSearch(NamedTuple):
    """Top-k search for one broadcast block of query ids and quantised query vectors."""

    block: Broadcast
    k: int
    scale: float
    lists: int

    def append_to(self, output_path: str, candidates_df: DataFrame) -> None:
        phase1_df = self._ranked(
            candidates_df,
            lambda tile, _, local_cutoffs: tile.leaders(self.k, local_cutoffs),
        )
        kth = (
            phase1_df.filter(col("rank") == self.k)
            .select("query", "score", "vec_id")
            .toArrow()
        )
        thresholds = np.full((2, len(self.block.value[0])), _NO_THRESHOLD)
        thresholds[:, kth["query"].to_numpy()] = (
            kth["score"].to_numpy(),
            kth["vec_id"].to_numpy(),
        )

        thresholds_bc = candidates_df.sparkSession.sparkContext.broadcast(thresholds)
        top_k_df = self._ranked(
            candidates_df,
            lambda tile, query_slice, _: tile.reaching(
                *thresholds_bc.value[:, query_slice]
            ),
        )
        top_k_df.select("query_id", "rank", "vec_id", "score").write.parquet(
            output_path, mode="append"
        )
        for broadcast_var in (thresholds_bc, self.block):
            broadcast_var.destroy()

    def _ranked(self, candidates_df: DataFrame, phase: _Phase) -> DataFrame:
        """Run ``phase`` on every partition and return the global top ``k`` per query."""
        scores_df = candidates_df.mapInArrow(
            lambda batches: self._scan(batches, phase), _SCORE_SCHEMA
        )
        return top_k_per_group(
            scores_df, self.k, [desc("score"), "vec_id"], by=["query"]
        )

    def _scan(
        self, batches: Iterable[pa.RecordBatch], phase: _Phase
    ) -> Iterator[pa.RecordBatch]:
        """Scan one partition, yielding at most ``k`` rows per query regardless of its size."""
        ids, matrix = self.block.value
        query_slices = [
            slice(i, i + _TILE_QUERIES) for i in range(0, len(ids), _TILE_QUERIES)
        ]
        top_k = [_Found()] * len(query_slices)
        local_cutoffs = np.full((self.lists, len(ids)), _NO_THRESHOLD)
        for vectors in self._vectors(batches):
            for idx, query_slice in enumerate(query_slices):
                tile = _Tile(
                    (ids[query_slice], matrix[query_slice]), vectors, self.lists
                )
                top_k[idx] = top_k[idx].best_with(
                    phase(tile, query_slice, local_cutoffs[:, query_slice]), self.k
                )
        for query_slice, results in zip(query_slices, top_k):
            query_idx = (results.query + query_slice.start).astype(np.int32)
            yield pa.record_batch(
                {"query_id": ids[query_idx], **results._asdict(), "query": query_idx}
            )

    def _vectors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for start in range(0, len(batch), _TILE_VECTORS):
                rows = batch.slice(start, _TILE_VECTORS)
                yield rows["id"].to_numpy(), _quantise(rows["vector"], self.scale)
