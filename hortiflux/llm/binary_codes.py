"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation is learned that keeps vectors close to the corners of a cube; the
signs of the rotated components are a vector's code.  Codes are cut into
substrings, each with an index of its own.  If two codes differ in at most r
bits, some substring differs in at most its share of r, so probing all
substrings within their shares finds every code within radius r.  These
candidates are ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.vector_blocks import Find, best_of, search, stored_vectors

_ONES = np.array([bin(v).count("1") for v in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCodes:
    """projection: one column per code bit; longest: the largest norm; radius: bits within which neighbours lie."""

    projection: np.ndarray
    longest: float
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as rows of bytes.  One more component gives all indexed vectors the same
        norm and queries nothing, so angles order vectors as inner products do."""
        width = self.projection.shape[0] - 1
        vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.packbits(np.column_stack([vectors, rest]) @ self.projection > 0, axis=1)


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 20) -> np.ndarray:
    """Rotate so that vectors lie near the corners of a cube (alternating signs and Procrustes rotation)."""
    width = vectors.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
        rotation = u @ v
    return rotation


def fit_codes(vectors: DataFrame, k: int, rotations: int = 4, sample: int = 10_000, reach: float = 0.97) -> BinaryCodes | None:
    """Learn codes from about ``sample`` of the (id, vector) rows, chosen by a hash of the id.

    Several rotations give as many bits per component.  The radius is the one
    that holds a share ``reach`` of the sample's own nearest neighbours, which
    lie farther away than those in the whole table.
    """
    totals = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not totals[0]:
        return None
    share = min(1.0, sample / totals[0])
    rows = (vectors.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) <= F.lit(share * (1 << 20)))
            .orderBy("id").limit(2 * sample).toArrow().column("vector").to_pylist())
    width = max(map(len, rows), default=1)
    matrix = np.zeros((len(rows), width))
    for k_, row in enumerate(rows):
        matrix[k_, :len(row)] = row
    longest = float(np.sqrt(totals[1]))
    filled = np.column_stack([matrix, np.sqrt(np.maximum(longest ** 2 - (matrix ** 2).sum(axis=1), 0))])
    projection = np.hstack([learn_rotation(filled, seed) for seed in range(rotations)])
    projection = np.pad(projection, ((0, 0), (0, -projection.shape[1] % 8)))
    codes = BinaryCodes(projection, longest, projection.shape[1])
    if len(matrix) < 2:
        return codes
    asked = matrix[:200]
    scores = asked @ matrix.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, len(matrix) - 1)]
    indexed, wanted = codes.encode(matrix), codes.encode(asked, queries=True)
    apart = _ONES[indexed[near] ^ wanted[:, None]].sum(axis=2)
    return BinaryCodes(projection, longest, int(np.quantile(apart, reach)))


class SubstringIndex:
    """For every substring (one byte) of the codes, the codes' positions in order of its value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.sizes = [np.bincount(column, minlength=256) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        share, more = divmod(radius, len(code))
        found = np.zeros(len(self.codes), bool)
        for k, value in enumerate(code):
            allowed = share if k <= more else share - 1  # these shares sum to less than radius + 1 differences
            if allowed >= 0:
                near = _ONES[np.arange(256) ^ int(value)] <= allowed
                found[self.order[k][np.repeat(near, self.sizes[k])]] = True
        positions = np.flatnonzero(found)
        return positions[_ONES[self.codes[positions] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def code_index(codes: BinaryCodes, ids: np.ndarray, vectors: np.ndarray, k: int) -> Find:
    """Index ``vectors`` by their codes; the result finds the positions and inner products of each query's ``k``
    best candidates within the radius, which widens while it holds fewer than ``k``."""
    index = SubstringIndex(codes.encode(vectors))

    def find(query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for query_id, query, code in zip(query_ids, queries, codes.encode(queries, queries=True)):
            radius, bits = codes.radius, 8 * len(code)
            while True:
                positions = index.within(code, radius)
                positions = positions[ids[positions] != query_id]
                if len(positions) >= k or radius >= bits:
                    break
                radius = min(bits, radius + max(1, bits // 16))
            # Multiplied and added in a fixed order: a pair's score does not depend on its block.
            scores = (vectors[positions] * query).sum(axis=1)
            best = best_of(ids, positions, scores, k)
            yield positions[best], scores[best]

    return find


def search_near(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): for every query the ``k`` rows with the largest inner product among those found.

    ``is_query`` is a condition on the column id.  Ties go to the smaller id;
    with fewer rows all are returned.  Null and zero vectors, those with null
    or non-finite components and rows without an id take no part; rows that repeat an id count once; a
    shorter vector is filled up with zeros.  An empty table has an empty result.
    """
    vectors = stored_vectors(table, key, F.col(vector), F.exists("vector", lambda x: x != 0))
    codes = fit_codes(vectors, k)
    return search(vectors, is_query, k, lambda ids, group: code_index(codes, ids, group, k), "double").withColumnRenamed("id", key)
