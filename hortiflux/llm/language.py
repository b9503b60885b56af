"""Language identification by multilingual mixture inference.

Every word of a text has a likelihood under each language, from smoothed counts
of its letter n-grams.  Expectation-maximisation estimates the proportions in
which the languages make up the text, and a penalised likelihood selects the
set of languages that the text really needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.words import slices

_BUCKETS = 1 << 16
_HAS_LETTER = r"\p{L}"
#: White space for all ASCII characters other than letters.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each hashed letter 3-gram (column) in each language (row)."""

    languages: list[str]
    log_probs: np.ndarray


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """3-gram buckets centred on each letter byte, first position of each word, first word of each text."""
    encoded = [b" " + (t or "").lower().encode().translate(_LETTERS) + b" " for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    code = data.astype(np.uint32)
    code[1:-1] = (code[:-2] << np.uint32(16)) | (code[1:-1] << np.uint32(8)) | code[2:]
    buckets = ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)
    letters = data != 32
    first = letters.copy()
    first[1:] &= ~letters[:-1]
    at = np.flatnonzero(letters)
    starts = np.searchsorted(at, np.flatnonzero(first))
    bounds = np.concatenate([[0], np.cumsum([len(e) for e in encoded])])
    return buckets[at], starts, np.searchsorted(at[starts], bounds)


def fit_languages(labelled: DataFrame, sample_per_language: int = 2000) -> LanguageModel:
    """Learn from (text, lang) rows: of each language about ``sample_per_language`` texts,
    chosen by a hash of the text, so that the model and its training cost stay bounded.
    Rows with a null in either column are left out."""
    labelled = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((0, _BUCKETS), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            languages = batch.column("lang").to_pylist()
            texts = batch.column("text").to_pylist()
            for language in set(languages):
                buckets, _, _ = _ngrams([t for t, x in zip(texts, languages) if x == language])
                counts = totals.setdefault(language, np.zeros(_BUCKETS, np.int64))
                counts += np.bincount(buckets, minlength=_BUCKETS)
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen)), pa.array(seen.astype(np.int32)),
                                              pa.array(counts[seen])], names=["lang", "bucket", "n"])

    counted = (chosen.mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # at most 65,536 rows a language
    languages = sorted(sizes)
    table = np.full((len(languages), _BUCKETS), 0.5)
    for k, language in enumerate(languages):
        own = counted[counted["lang"] == language]
        table[k, own["bucket"].to_numpy()] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _expectation_maximisation(like: np.ndarray, words: np.ndarray, allowed: np.ndarray,
                              steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions (language, text) and log-likelihood per text.

    like: (language, word) likelihoods relative to the word's best language;
    words: words of each text, at least one; allowed: (language, text).
    """
    starts = np.concatenate([[0], np.cumsum(words)[:-1]])
    shares = allowed / allowed.sum(axis=0)
    for _ in range(steps):
        joint = np.repeat(shares, words, axis=1) * like
        joint /= joint.sum(axis=0)
        shares = np.add.reduceat(joint, starts, axis=1) / words
    total = np.maximum((np.repeat(shares, words, axis=1) * like).sum(axis=0), 1e-30)
    return shares, np.add.reduceat(np.log(total), starts)


def infer_shares(model: LanguageModel, texts: list[str | None], steps: int = 8) -> np.ndarray:
    """Proportions (text, language) of the selected languages; zeros for a text without letters."""
    buckets, starts, words_of = _ngrams(texts)
    result = np.zeros((len(texts), len(model.languages)))
    words = np.diff(words_of)
    some = np.flatnonzero(words)
    if not len(some) or not model.languages:
        return result
    words = words[some]
    scores = np.stack([np.add.reduceat(row[buckets], starts) for row in model.log_probs])
    best = scores.max(axis=0)
    like = np.exp(np.maximum(scores - best, -60)).astype(np.float32)
    text_starts = np.concatenate([[0], np.cumsum(words)[:-1]])
    alone = np.add.reduceat(np.maximum(scores - best, -60), text_starts, axis=1)
    top = alone.argmax(axis=0)
    chosen = np.zeros((len(model.languages), len(some)))
    chosen[top, np.arange(len(some))] = 1
    penalty = 0.5 * np.log(np.maximum(words, 2)) + 2
    quality = alone.max(axis=0)
    open_ = np.arange(len(some))
    full, reached = _expectation_maximisation(like, words, np.ones_like(chosen), steps)
    order = np.argsort(-full, axis=0)
    open_ = open_[reached > quality + penalty]  # one more language could pay off only here
    for size in range(2, len(model.languages) + 1):
        if not len(open_):
            break
        own = np.concatenate([np.arange(text_starts[t], text_starts[t] + words[t]) for t in open_])
        allowed = np.zeros((len(model.languages), len(open_)))
        np.put_along_axis(allowed, order[:size, open_], 1, axis=0)
        shares, reached = _expectation_maximisation(like[:, own], words[open_], allowed, 2 * steps)
        value = reached - (size - 1) * penalty[open_]
        better = value > quality[open_]
        quality[open_[better]] = value[better]
        chosen[:, open_[better]] = shares[:, better]
        open_ = open_[better]
    result[some] = chosen.T
    return result


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, lang_pred (the largest share), score (that share)
    and languages (every selected language with its share).

    A null text or one without any letter gets ``und``, score 0 and no languages;
    a text whose letters carry no evidence gets the first learned language.
    Equal texts get equal results.  Only ``key`` and text are read.
    """
    schema = docs.select(F.col(key), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(None).cast("map<string,double>").alias("languages")).schema
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        has_letter = regex.compile(_HAS_LETTER)
        for batch in slices(batches, size=(4 << 20) // max(1, len(model.languages) // 4)):
            texts = batch.column("text").to_pylist()
            shares = infer_shares(model, texts)
            known = np.array([t is not None and has_letter.search(t) is not None for t in texts]) & (len(model.languages) > 0)
            best = np.where(known, shares.argmax(axis=1) if shares.shape[1] else 0, len(model.languages))
            score = np.where(known, shares.max(axis=1, initial=0), 0.0)
            rows, columns = np.nonzero(shares * known[:, None])
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            spoken = pa.MapArray.from_arrays(pa.array(offsets), pa.array(names[columns], pa.string()),
                                             pa.array(shares[rows, columns], pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0)), spoken],
                names=[key, "lang_pred", "score", "languages"])

    return docs.select(key, "text").mapInArrow(identify, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all columns; ``lang`` becomes the inferred language.

    Given labels only teach the model, so wrong ones are corrected; without any
    learned language they stay.
    """
    has_letter = F.regexp_like("text", F.lit(_HAS_LETTER))
    at, text_at = docs.columns.index(lang), docs.columns.index("text")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            best = infer_shares(model, batch.column(text_at).to_pylist()).argmax(axis=1)
            columns = list(batch.columns)
            columns[at] = pa.array([model.languages[k] for k in best], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    kept = docs.where(has_letter)
    return kept.mapInArrow(fill, docs.schema) if model.languages else kept
