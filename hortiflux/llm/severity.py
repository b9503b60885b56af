"""Severity grades of toxic text by cumulative-link ordinal regression.

The words of a text, without digits and punctuation, are sparse features.  One
weight per word is shared by all grades; ordered thresholds on the weighted sum
give the probability of exceeding each grade, and their sum is the expected
severity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.words import slices

#: White space for all ASCII characters other than letters.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class SeverityModel:
    """weights: word to weight (zero weights left out); thresholds: one per grade above 0, ascending."""

    weights: dict[bytes, float]
    thresholds: np.ndarray


def text_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_LETTERS).split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int,
                sparsity: float = 0.1, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades``
    (0, 1, ...) under an L1 penalty, by proximal gradient steps with momentum scaling.

    rows, columns, values: the non-zero features.  ``sparsity`` is relative to the
    noise that chance alone puts into a weight's gradient.
    """
    sparsity *= np.sqrt(np.log(n_columns + 1) / len(grades))
    top = int(grades.max())
    weights = np.zeros(n_columns)
    above = np.array([np.mean(grades > k) for k in range(top)]).clip(1e-3, 1 - 1e-3)
    thresholds = -np.log(above / (1 - above))
    first, second = np.zeros(n_columns + top), np.zeros(n_columns + top)
    n = len(grades)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns] * values, n)
        # P(grade > k) for k = -1 (always) to top (never); a grade's probability is a difference of neighbours.
        tail = np.vstack([np.ones(n), _sigmoid(score - thresholds[:, None]), np.zeros(n)])
        at = np.arange(n)
        likelihood = np.maximum(tail[grades, at] - tail[grades + 1, at], 1e-9)
        slope = tail * (1 - tail)
        by_score = (slope[grades, at] - slope[grades + 1, at]) / likelihood
        by_threshold = np.array([np.sum(((grades == k) * slope[k + 1] - (grades == k + 1) * slope[k + 1]) / likelihood)
                                 for k in range(top)])
        gradient = np.concatenate([np.bincount(columns, by_score[rows] * values, n_columns), by_threshold]) / n
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        scale = rate / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-4)
        move = scale * first / (1 - 0.9 ** step)
        weights += move[:n_columns]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale[:n_columns] * sparsity, 0)
        thresholds = np.maximum.accumulate(thresholds + move[n_columns:] + 1e-6 * np.arange(top))
    return weights, thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, grade: str = "toxic", key: str = "doc_id",
                 sample_per_grade: int = 3000, min_documents: int = 8) -> SeverityModel | None:
    """Learn from ``labels`` (``key``, ``grade`` from 0 upwards) of documents.

    Of each grade about ``sample_per_grade`` documents are used, chosen by a hash
    of ``key``, so the training data are bounded; words in fewer than
    ``min_documents`` of them are left out.  Null labels and texts and grades below 0 are ignored.
    None if fewer than two grades occur.
    """
    labels = labels.select(F.col(key).alias("labelled"), F.col(grade).cast("int").alias("grade")).dropna().where("grade >= 0").distinct()
    sizes = {r["grade"]: r["count"] for r in labels.groupBy("grade").count().collect()}  # one row per grade
    if len(sizes) < 2:
        return None
    share = F.create_map(*[F.lit(x) for g, n in sizes.items() for x in (g, min(1.0, sample_per_grade / n))])
    chosen = labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < F.element_at(share, F.col("grade")) * (1 << 20))
    # The chosen ids number about sample_per_grade times the grades, so they can be sent to every executor.
    rows = (docs.select(F.col(key).alias("id"), "text").dropna()
            .join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("id", "text", "grade").toArrow())
    rows = rows.sort_by("id")
    counts = [Counter(text_words(t.as_py())) for t in rows.column("text")]
    seen = Counter(w for c in counts for w in c)
    vocabulary = {w: k for k, w in enumerate(sorted(w for w, n in seen.items() if n >= min_documents))}
    grades = rows.column("grade").to_numpy()
    if not vocabulary or len(set(grades.tolist())) < 2:
        return None
    found = [(r, vocabulary[w], n) for r, c in enumerate(counts) for w, n in c.items() if w in vocabulary]
    row, column, count = (np.array(x) for x in zip(*found))
    weights, thresholds = fit_ordinal(row, column, np.log1p(count), grades, len(vocabulary))
    prior = np.array([sizes.get(g, 0) for g in range(int(max(sizes)) + 1)], float)
    sampled = np.bincount(grades, minlength=len(prior)).astype(float)
    # The sample is balanced, the corpus is not: shift each threshold by the difference in log-odds.
    for k in range(len(thresholds)):
        real, used = (x[k + 1:].sum() / max(x[:k + 1].sum(), 1) for x in (prior, sampled))
        thresholds[k] += np.log(max(used, 1e-9) / max(real, 1e-9))
    return SeverityModel({w: float(weights[k]) for w, k in vocabulary.items() if weights[k]}, np.maximum.accumulate(thresholds))


def grade_severity(docs: DataFrame, model: SeverityModel | None, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, severity (expected grade), grade (the highest that is
    exceeded with probability one half or more) and flagged (grade above 0).

    A null or empty text has no features and gets the grade that thresholds alone
    imply, usually 0; without a model everything is 0.  Equal texts get equal
    results.  Only ``key`` and text are read.
    """
    schema = docs.select(F.col(key), F.lit(0.0).alias("severity"), F.lit(0).alias("grade"), F.lit(False).alias("flagged")).schema
    weights = model.weights if model else {}
    thresholds = model.thresholds if model else np.array([np.inf])

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = np.zeros(batch.num_rows)
            for k, text in enumerate(batch.column("text").to_pylist()):
                hits = [w for w in text_words(text) if w in weights]
                if hits:
                    scores[k] = sum(weights[w] * np.log1p(n) for w, n in sorted(Counter(hits).items()))
            above = _sigmoid(scores[:, None] - thresholds)
            grades = (above >= 0.5).sum(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(np.where(above > 1e-15, above, 0).sum(axis=1)),
                                              pa.array(grades), pa.array(grades > 0)],
                                             names=[key, "severity", "grade", "flagged"])

    return docs.select(key, "text").mapInArrow(grade, schema)
