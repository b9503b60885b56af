"""Search a set of query vectors against all vectors, block by block.

Vectors travel in groups of a few thousand as one binary matrix.  A task indexes
one group of candidates, once, and searches it for a number of query groups; the
few candidates that it keeps per query are merged at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hortiflux.llm.storage import written

CANDIDATES, QUERIES = 16_384, 1_024  # vectors in a group
SPAN = 16  # query groups that share one index of a candidate group


def usable(vector: Column) -> Column:
    """Not null and without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))), F.lit(False))


def stored_vectors(table: DataFrame, key: str, vector: Column, keep: Column) -> DataFrame:
    """(id, vector) as doubles for the usable vectors that have an id and satisfy ``keep``; of rows that repeat an id, the least vector."""
    rows = table.select(F.col(key).alias("id"), vector.cast("array<double>").alias("vector"))
    return written(rows.where("id IS NOT NULL").where(usable(F.col("vector"))).where(keep).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")


def _grouped(vectors: DataFrame, groups: int, width: int) -> DataFrame:
    """One row (number, ids, matrix) per group; a shorter vector is filled up with zeros."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        rows = table.column("vector").to_pylist()
        matrix = np.zeros((len(rows), width))
        for k, row in enumerate(rows):
            matrix[k, :len(row)] = row
        return pa.table({"number": table.column("number")[:1], "ids": pa.array([table.column("id").to_pylist()], pa.list_(pa.int64())),
                         "matrix": pa.array([matrix.tobytes()], pa.binary())})

    return (vectors.withColumn("number", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
            .groupBy("number").applyInArrow(pack, "number int, ids array<bigint>, matrix binary"))


Find = Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def search(vectors: DataFrame, is_query: Column, k: int, index: Callable[[np.ndarray, np.ndarray], Find], score_type: str) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best other vectors of every query, ties to the smaller id.

    ``index(ids, candidates)`` prepares one group of candidates and returns a
    function of (query_ids, queries).  That yields for each query the positions
    and scores of its best candidates in the group, ``k`` at least if there are so
    many, and never the query itself.
    """
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups = max(1, -(-total // CANDIDATES))
    queries = vectors.where(is_query)
    query_groups = max(1, -(-queries.count() // QUERIES))
    spans = -(-query_groups // SPAN)
    candidates = _grouped(vectors, groups, width).select(
        "number", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))).alias("span"), F.lit(-1).alias("query_group"), "ids", "matrix")
    asked = _grouped(queries, query_groups, width).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("number"), F.floor(F.col("number") / SPAN).cast("int").alias("span"),
        F.col("number").alias("query_group"), "ids", "matrix")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed, find, candidate_ids = None, None, None
        for batch in batches:
            for row in range(batch.num_rows):
                number, span, query_group, ids = (batch.column(c)[row].as_py() for c in ("number", "span", "query_group", "ids"))
                ids = np.array(ids, np.int64)
                matrix = np.frombuffer(batch.column("matrix")[row].as_buffer(), np.float64).reshape(len(ids), -1)
                if query_group < 0:
                    indexed, find, candidate_ids = (number, span), index(ids, matrix), ids
                elif indexed == (number, span):  # else no candidate fell into this group
                    best = list(find(ids, matrix))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids, [len(b[0]) for b in best])), pa.array(np.concatenate([candidate_ids[b[0]] for b in best])),
                        pa.array(np.concatenate([b[1] for b in best])).cast(pa.int64() if score_type == "long" else pa.float64())],
                        names=["query_id", "id", "score"])

    met = (candidates.union(asked).repartition(groups * spans, "number", "span").sortWithinPartitions("number", "span", "query_group")
           .mapInArrow(meet, f"query_id long, id long, score {score_type}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def best_of(ids: np.ndarray, positions: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which of ``positions`` hold the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[positions[kept]], -scores[kept]))[:k]]
