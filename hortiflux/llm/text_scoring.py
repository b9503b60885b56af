"""Score texts with a word bigram model learned from the corpus.

The model is as large as the corpus demands, so no executor holds it whole.
Texts are turned into chunks of numbered words.  Each chunk sends its distinct
words and word pairs, with their counts, to shards; a shard adds up what all
chunks sent, stores its pairs in an Elias-Fano trie and answers every chunk
with what its own words and pairs are worth.  Chunks then score their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.ngram_trie import MISSING, BigramTrie, restore
from hortiflux.llm.storage import written
from hortiflux.llm.words import hashed_words, mix, slices

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for what precedes its first word
_CHUNK = 4 << 20  # bytes of text
_SHARD = 3_000_000  # tokens
_SPLITS = 8  # shards over which one context's successors are spread


def _chunks(docs: DataFrame, train: Column, key: str) -> DataFrame:
    """Per chunk: keys, train flags and token counts of its texts, its distinct words, and its tokens as their numbers."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in slices(batches, size=_CHUNK):
            words, offsets = hashed_words(batch.column("text"))
            words = np.insert(words, offsets[1:], END)
            distinct, tokens = np.unique(words, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk], pa.int64()), pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("key")),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("train")),
                pa.array([(np.diff(offsets) + 1).tolist()], pa.list_(pa.int32())),
                pa.array([distinct.tobytes()], pa.binary()), pa.array([tokens.astype(np.uint32).tobytes()], pa.binary())],
                names=["chunk", "keys", "train", "lengths", "words", "tokens"])
            chunk += 1

    rows = docs.select(F.col(key).alias("key"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    schema = rows.select(F.lit(0).cast("long").alias("chunk"), F.array("key").alias("keys"), F.array("train").alias("train"),
                         F.array(F.lit(0)).alias("lengths"), F.lit(b"").alias("words"), F.lit(b"").alias("tokens")).schema
    return rows.select("key", "text", "train").mapInArrow(number, schema)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of hashes go to one shard each."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


class _Chunk:
    """A chunk's distinct words and word pairs in the order in which they are sent and answered."""

    def __init__(self, words: bytes, tokens: bytes, lengths: np.ndarray, train: np.ndarray, shards: int) -> None:
        self.words, self.tokens = np.frombuffer(words, np.uint64), np.frombuffer(tokens, np.uint32).astype(np.int64)
        used = np.repeat(train.astype(np.int64), lengths)
        self.counts = np.bincount(self.tokens, used, len(self.words)).astype(np.uint64)
        end = np.searchsorted(self.words, END)
        before = np.concatenate([[end], self.tokens[:-1]])
        pairs, self.pair_of_token = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        context, word = np.divmod(pairs, max(1, len(self.words)))
        self.word_bounds = np.searchsorted(_shard_of(self.words, shards), np.arange(shards + 1))
        split = self.words[word] % np.uint64(_SPLITS)
        pair_shard = _shard_of(mix(self.words[context] + split), shards).astype(np.int64)
        self.order = np.argsort(pair_shard, kind="stable")
        self.pair_bounds = np.searchsorted(pair_shard[self.order], np.arange(shards + 1))
        self.contexts, self.successors = self.words[context[self.order]], (self.words[word[self.order]] >> np.uint64(32)).astype(np.uint32)
        self.pair_counts = np.bincount(self.pair_of_token, used, len(pairs)).astype(np.uint32)[self.order]


def _read_chunk(row: dict, shards: int) -> _Chunk:
    return _Chunk(row["words"], row["tokens"], np.array(row["lengths"]), np.array(row["train"], bool), shards)


def _questions(chunks: DataFrame, shards: int) -> DataFrame:
    """What every chunk sends to every shard; equal contexts in a row are written once."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                c = _read_chunk(row, shards)
                out = []
                for s in range(shards):
                    w, p = slice(*c.word_bounds[s:s + 2]), slice(*c.pair_bounds[s:s + 2])
                    contexts = c.contexts[p]
                    first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(contexts) else np.zeros(0, np.int64)
                    if w.start < w.stop or len(contexts):
                        out.append((s, row["chunk"], c.words[w].tobytes(), c.counts[w].tobytes(), contexts[first].tobytes(),
                                    np.diff(np.append(first, len(contexts))).astype(np.uint32).tobytes(),
                                    c.successors[p].tobytes(), c.pair_counts[p].tobytes()))
                names = ["shard", "chunk", "words", "counts", "contexts", "runs", "successors", "pair_counts"]
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names=names)

    return chunks.select("chunk", "train", "lengths", "words", "tokens").mapInArrow(
        ask, "shard int, chunk long, words binary, counts binary, contexts binary, runs binary, successors binary, pair_counts binary")


def _summed(order: np.ndarray, same: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row of each group of equal neighbours in ``order``, and the groups' total counts."""
    first = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else np.zeros(0, np.int64)
    return order[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _answer(table: pa.Table) -> pa.Table:
    """Add up one shard's counts and look up every chunk's words and pairs; totals stand in the row with chunk -1."""
    def joined(name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    words, word_ends = joined("words", np.uint64)
    distinct, which = np.unique(words, return_inverse=True)
    totals = np.bincount(which, joined("counts", np.uint64)[0], len(distinct)).astype(np.uint64)
    answers = totals[which]

    contexts = np.repeat(joined("contexts", np.uint64)[0], joined("runs", np.uint32)[0])
    successors, pair_ends = joined("successors", np.uint32)
    order = np.lexsort((successors, contexts))
    same = (contexts[order][1:] == contexts[order][:-1]) & (successors[order][1:] == successors[order][:-1])
    rows, counts = _summed(order, same, joined("pair_counts", np.uint32)[0].astype(np.uint64))
    rows, counts = rows[counts > 0], counts[counts > 0]
    trie = BigramTrie(BigramTrie.pack(contexts[rows], successors[rows], counts))
    codes = trie.codes_of(contexts, successors)

    def cut(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]

    shard = table.column("shard")[0].as_py()
    n = table.num_rows
    return pa.table({
        "chunk": pa.array([*table.column("chunk").to_pylist(), -1], pa.int64()), "shard": pa.array([shard] * (n + 1), pa.int32()),
        "counts": pa.array([*cut(answers, word_ends), b""], pa.binary()), "codes": pa.array([*cut(codes, pair_ends), b""], pa.binary()),
        "tokens": pa.array([0] * n + [int(totals.sum())], pa.int64()), "types": pa.array([0] * n + [int((totals > 0).sum())], pa.int64()),
        "once": pa.array([0] * n + [int((totals == 1).sum())], pa.int64())})


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", strength: float = 30.0) -> DataFrame:
    """Per row of ``docs``: ``key``, n_tokens, n_known, train_tokens, base_score and score.

    A text's tokens are its words (A-Z lower-cased) and one end.  Rows with
    ``train`` true teach the model; null counts as false.  base_score is the
    add-one unigram log10 probability.  score is that of the bigram model
    (c(u,w) + strength * P(w)) / (c(u) + strength); in P(w), all unknown words
    together have the share of words seen once.  n_known counts tokens seen in
    training.  A null or empty text holds the end alone; repeated rows are
    scored and counted each; an empty table gives an empty result.
    """
    chunks = written(_chunks(docs, train, key), "chunks")
    size = chunks.agg(F.sum(F.length("tokens") / 4)).first()[0] or 0
    shards = int(size // _SHARD) + 1
    answers = written(_questions(chunks, shards).groupBy("shard").applyInArrow(
        _answer, "chunk long, shard int, counts binary, codes binary, tokens long, types long, once long"), "answers")
    totals = answers.where("chunk = -1").agg(F.sum("tokens"), F.sum("types"), F.sum("once")).first()
    tokens, types, once = (int(x or 0) for x in totals)
    unknown = (once + 1) / (tokens + 2)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        chunk = _read_chunk(row, shards)
        right = right.sort_by("shard")
        counts = np.frombuffer(b"".join(right.column("counts").to_pylist()), np.uint64).astype(float)
        codes = np.full(len(chunk.order), MISSING, np.uint8)
        codes[chunk.order] = np.frombuffer(b"".join(right.column("codes").to_pylist()), np.uint8)
        words = np.where(counts > 0, counts / max(tokens, 1) * (1 - unknown), unknown)
        before = np.concatenate([[np.searchsorted(chunk.words, END)], chunk.tokens[:-1]])
        pair = np.minimum(restore(codes)[chunk.pair_of_token], counts[before])
        smoothed = np.log10((pair + strength * words[chunk.tokens]) / (counts[before] + strength))
        base = np.log10((counts + 1) / (tokens + 1 * (types + 1)))[chunk.tokens]
        starts = np.concatenate([[0], np.cumsum(row["lengths"])[:-1]]).astype(np.int64)
        known = np.add.reduceat((counts[chunk.tokens] > 0).astype(np.int64), starts)
        return pa.table({"key": left.column("keys").combine_chunks().flatten(), "n_tokens": pa.array(row["lengths"], pa.int64()),
                         "n_known": known, "train_tokens": np.full(len(starts), tokens),
                         "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(smoothed, starts)})

    schema = docs.select(F.col(key).alias("key"), *[F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known", "train_tokens")],
                         F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")).schema
    return (chunks.groupBy("chunk").cogroup(answers.where("chunk >= 0").select("chunk", "shard", "counts", "codes").groupBy("chunk"))
            .applyInArrow(score, schema).withColumnRenamed("key", key))
