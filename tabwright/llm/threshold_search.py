"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc

from tabwright.operators.ordering import top_k
from tabwright.runtime import get_parallelism

BLOCK_COMPONENTS = 1 << 20
MIN_BLOCK_QUERIES = 64
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class SortedLists:
    """A block of vectors with a sorted row index for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._ascending = np.argsort(vectors.T, axis=1, kind="stable")

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows that are not ``excluded``, their scores, and the number of rows scored.

        Each list is scanned from its highest-scoring end in batches that double in size, and every new
        row is fully scored. The last values read give an upper bound on the score of any unseen row.
        The search stops once that bound cannot beat the k-th result. Ties go to the lower row index.
        """
        if not query.any():
            rows = np.flatnonzero(~excluded)[:k]
            return rows, np.zeros_like(rows), len(rows)
        n_rows, seen = len(self.vectors), excluded.copy()
        negative_dims = np.flatnonzero(query < 0)
        positive_dims = np.flatnonzero(query > 0)
        nonzero_dims = np.concatenate([negative_dims, positive_dims])
        rows = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        depth = 0
        while not seen.all():
            window = slice(depth, depth := min(2 * depth + k, n_rows))
            scanned_rows = np.concatenate(
                [
                    self._ascending[negative_dims, window],
                    self._ascending[:, ::-1][positive_dims, window],
                ]
            )
            previously_seen = seen.copy()
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            rows = np.append(rows, new_rows)
            scores = np.append(scores, self.vectors[new_rows] @ query)
            top_with_ties = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(rows) > k
                else np.arange(len(rows))
            )
            top_indices = top_with_ties[
                np.lexsort((rows[top_with_ties], -scores[top_with_ties]))[:k]
            ]
            rows = rows[top_indices]
            scores = scores[top_indices]
            upper_bound = (
                self.vectors[scanned_rows[:, -1], nonzero_dims] @ query[nonzero_dims]
            )
            if len(rows) == k and (upper_bound, -seen.argmin()) < (
                scores[-1],
                -rows[-1],
            ):
                break
        return rows, scores, int(seen.sum() - excluded.sum())


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and an integer ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    all_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite}"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return valid_embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantize``, and are scanned twice.
    They are hash-partitioned into bounded blocks, and every query block is paired with every candidate block.

    Self-matches are excluded, and ties go to the smaller id. A query has fewer results if there are fewer
    candidates, and none if either input is empty. Shorter vectors are zero-padded. Rows with a null id or
    vector are dropped, and rows sharing an id are assumed identical and deduplicated. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    queries, candidates = (
        df.select("vec_id", "vector").dropna() for df in (queries, candidates)
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, candidates)
    )
    rows_per_block = max(BLOCK_COMPONENTS // max(candidate_dim, query_dim), 1)
    n_blocks = max(math.ceil(n_candidates / rows_per_block), 1)
    min_query_blocks = min(
        spark.sparkContext.defaultParallelism // n_blocks,
        n_queries // MIN_BLOCK_QUERIES,
    )
    block_counts = {
        "block": n_blocks,
        "query_block": max(math.ceil(n_queries / rows_per_block), min_query_blocks, 1),
    }
    n_partitions = min(
        math.prod(block_counts.values()) ** 2, 4 * get_parallelism(spark)
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block_expr = (
            f"pmod(xxhash64(vec_id), {block_counts[block_col]}L) AS {block_col}"
        )
        replicate_expr = f"explode(sequence(0L, {block_counts[other_block_col] - 1}L)) AS {other_block_col}"
        replicated = df.selectExpr(
            "bigint(vec_id) AS vec_id",
            "CAST(vector AS array<bigint>) AS vector",
            block_expr,
            replicate_expr,
        )
        return replicated.repartition(n_partitions, *block_counts).groupBy(
            *block_counts
        )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, candidate_dim)

    cogrouped = group_by_block_pair(queries, "query_block", "block").cogroup(
        group_by_block_pair(candidates, "block", "query_block")
    )
    matches = cogrouped.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    ranked = top_k(matches, k, [desc("score"), "vec_id"], ["query_id"], "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, dim: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return MATCH_SCHEMA.empty_table()
    (query_ids, query_vectors), (ids, vectors) = _to_ids_and_matrix(
        queries, dim
    ), _to_ids_and_matrix(candidates, dim)
    if (
        np.abs(query_vectors, dtype=float).sum(axis=1).max()
        * np.abs(vectors, dtype=float).max()
        >= 2.0**62
    ):
        # Use Python integers so that a score outside the int64 range raises instead of silently overflowing.
        query_vectors = query_vectors.astype(object)
        vectors = vectors.astype(object)
    index, matches = SortedLists(vectors), []
    for query_id, query in zip(query_ids, query_vectors):
        rows, scores, _ = index.search(query, k, ids == query_id)
        matches.append(
            (np.full(len(rows), query_id), ids[rows], scores.astype(np.int64))
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=MATCH_SCHEMA
    )


def _to_ids_and_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors, truncated or zero-padded to ``dim``."""
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    truncated = pc.list_slice(table["vector"].take(first_indices), 0, dim)
    vectors = np.zeros((len(ids), dim), np.int64)
    vectors[np.arange(dim) < pc.list_value_length(truncated).to_numpy()[:, None]] = (
        pc.list_flatten(truncated).to_numpy()
    )
    return ids, vectors
