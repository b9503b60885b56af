"""Exact top-k inner products on integer vectors by block-at-a-time pruning.

Vectors with similar leading components share a block.  Per block and component
the largest and smallest value give an upper bound on any inner product there.
Each query takes the blocks in the order of their bounds and scores their
vectors, until no bound reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.vector_blocks import Find, best_of, search, stored_vectors

BLOCK = 64


def block_order(vectors: np.ndarray) -> np.ndarray:
    """Positions ordered by the strongest component and its sign, then its size."""
    lead = np.abs(vectors).argmax(axis=1) if vectors.shape[1] else np.zeros(len(vectors), np.int64)
    value = vectors[np.arange(len(vectors)), lead] if vectors.shape[1] else np.zeros(len(vectors))
    return np.lexsort((value, lead))


def block_index(ids: np.ndarray, vectors: np.ndarray, k: int) -> Find:
    """Cut ``vectors`` into blocks; the result finds the positions and scores of each query's ``k`` best, itself left out."""
    order = block_order(vectors)
    forward = vectors[order]  # the blocks' vectors, one block after the other
    starts = np.arange(0, len(order), BLOCK)
    high, low = np.maximum.reduceat(forward, starts), np.minimum.reduceat(forward, starts)
    largest = float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])

    def find(query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        kind = np.float32 if largest * max(1.0, np.abs(queries).max(initial=0)) < 2 ** 24 else np.float64  # sums of whole numbers stay exact
        rows_of, asked = forward.astype(kind, copy=False), queries.astype(kind)
        bounds = np.maximum(asked, 0) @ high.astype(kind).T + np.minimum(asked, 0) @ low.astype(kind).T
        for query_id, query, bound in zip(query_ids, asked, bounds):
            ranked = np.argsort(-bound, kind="stable")
            positions, scores = np.zeros(0, np.int64), np.zeros(0, kind)
            at, step = 0, 4
            while at < len(ranked) and (len(scores) < k or bound[ranked[at]] >= scores[-1]):
                blocks = np.sort(ranked[at:at + step])
                rows = (starts[blocks][:, None] + np.arange(BLOCK)).ravel()
                rows = rows[rows < len(order)]
                found = order[rows]
                other = ids[found] != query_id
                positions = np.concatenate([positions, found[other]])
                scores = np.concatenate([scores, (rows_of[rows] @ query)[other]])
                best = best_of(ids, positions, scores, k)
                positions, scores = positions[best], scores[best]
                at, step = at + step, step * 4
            yield positions, scores

    return find


def search_exact(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): for every query the ``k`` rows with the highest inner
    product of vectors turned into whole numbers, floor(``scale`` * x).

    ``is_query`` is a condition on the column id.  Ties go to the smaller id;
    with fewer rows all are returned.  Null vectors, those with null or
    non-finite components and rows without an id take no part; rows that repeat an id count once; a
    shorter vector is filled up with zeros.  An empty table has an empty result.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = F.when(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), whole)
    vectors = stored_vectors(table, key, whole, F.lit(True))
    return search(vectors, is_query, k, lambda ids, group: block_index(ids, group, k), "long").withColumnRenamed("id", key)
