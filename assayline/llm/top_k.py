"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are indexed in one sorted list per dimension. The lists are scanned best-first, and
every candidate encountered is fully scored. The values at the current depth give an upper bound on
the score of any unseen candidate, so a query stops once that bound cannot beat its k-th result.

Queries and candidates are hash-partitioned into blocks of bounded size. Each task searches one
candidate block for one query block and emits at most k results per query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.workers import prepare_workers
from assayline.operators.skew import top_n_per_group, repartition_for_fanout
from assayline.runtime import truncate_lineage

_LONG = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 256


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates by integer inner product as (query_id, rank, vec_id, score).

    Candidates with the query's own key are excluded, and ties go to the smaller key. If there are fewer
    than ``k`` candidates, all are returned. Rows with a null key, vector or component are dropped, and
    identical rows are deduplicated. Shorter vectors are zero-padded. Scores are clamped to the
    bigint range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_workers(queries.sparkSession)
    query_df = _filter_valid_vectors(queries, key, vector_col)
    candidate_df = _filter_valid_vectors(candidates, key, vector_col)
    query_blocks, candidate_blocks = (
        max(ceil(df.count() / block_rows), 1) for df in (query_df, candidate_df)
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.hash("id", "vector"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(left, right, k)

    tile_keys = ("query_block", "candidate_block")
    left = query_df.select(
        "*", hash_to_block(query_blocks), explode_blocks(candidate_blocks)
    ).toDF("query_id", "query", *tile_keys)
    right = candidate_df.select(
        "*", explode_blocks(query_blocks), hash_to_block(candidate_blocks)
    ).toDF("vec_id", "vector", *tile_keys)
    tiles = (
        repartition_for_fanout(left, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(repartition_for_fanout(right, *tile_keys).groupBy(*tile_keys))
    )
    tile_results = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    top_results = top_n_per_group(
        tile_results, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_results.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


class SortedLists:
    """Index over a block of candidates, sorted once per dimension. ``scored`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.ascending = np.argsort(vectors, axis=0)
        self.scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` results for each query as (query id, candidate id, score) rows.

        All queries scan in lockstep, with the step size growing by about 50% per iteration. A candidate
        reached by any query is scored for all active queries, since that takes one matrix multiplication.
        """
        top_results = np.empty((0, 3), np.int64)
        kth_score = np.full(len(queries), _LONG.min)
        active = np.arange(len(queries))
        seen = np.zeros(len(self.ids), bool)
        depth = 0
        while len(active) and not seen.all():
            depths = np.arange(depth, min(depth + depth // 2 + 1, len(self.ids)))
            new_candidates = self._sorted_access(queries[active], depths, seen)
            scores = _inner_products(queries[active], self.vectors[new_candidates])
            self.scored += scores.size
            is_eligible = (scores >= kth_score[active, None]) & (
                query_ids[active, None] != self.ids[new_candidates]
            )
            rows, columns = np.nonzero(is_eligible)
            new_results = np.column_stack(
                [active[rows], self.ids[new_candidates[columns]], scores[rows, columns]]
            )
            top_results, ranks = _top_k_per_query(
                np.concatenate([top_results, new_results]), k
            )
            kth_score[top_results[ranks == k, 0]] = top_results[ranks == k, 2]
            # An unseen candidate that ties the k-th score could still win the tie-break on id.
            active = active[
                self._threshold(queries[active], depths[-1]) >= kth_score[active]
            ]
            depth += len(depths)
        return np.column_stack([query_ids[top_results[:, 0]], top_results[:, 1:]])

    def _sorted_access(
        self, queries: np.ndarray, depths: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Return unseen candidates at these depths and mark them seen. Negative weights scan in ascending order."""
        highest = self.ascending[-1 - depths][:, (queries >= 0).any(axis=0)]
        lowest = self.ascending[depths][:, (queries < 0).any(axis=0)]
        candidates = np.concatenate([highest.ravel(), lowest.ravel()])
        candidates = np.unique(candidates[~seen[candidates]])
        seen[candidates] = True
        return candidates

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        bounds = np.take_along_axis(
            self.vectors, self.ascending[[-1 - depth, depth]], axis=0
        )
        weights_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        return _inner_products(weights_by_sign, bounds.reshape(1, -1))[:, 0]


def _filter_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    return truncate_lineage(
        vectors.filter(
            F.col("id").isNotNull() & F.forall("vector", F.isnotnull)
        ).distinct()
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((0, 3), np.int64)]
    if queries.num_rows and candidates.num_rows:
        query_matrix, candidate_matrix = _to_matrices(
            queries["query"].combine_chunks(), candidates["vector"].combine_chunks()
        )
        index = SortedLists(candidates["vec_id"].to_numpy(), candidate_matrix)
        query_ids = queries["query_id"].to_numpy()
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(index.search(query_ids[batch], query_matrix[batch], k))
    return pa.table(list(np.concatenate(results).T), ["query_id", "vec_id", "score"])


def _to_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert each array of vectors to a matrix, zero-padding the rows to a common width."""
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
    return matrices


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using doubles when lossless and Python integers otherwise."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(_LONG.min, _LONG.max)
        .astype(np.int64)
    )


def _top_k_per_query(results: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` (query, candidate id, score) rows per query and their 1-based ranks."""
    ordered = results[np.lexsort((results[:, 1], ~results[:, 2], results[:, 0]))]
    ranks = np.arange(1, len(ordered) + 1) - np.searchsorted(
        ordered[:, 0], ordered[:, 0]
    )
    return ordered[ranks <= k], ranks[ranks <= k]
