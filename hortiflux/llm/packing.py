"""Pack token pieces into fixed-length training sequences by cutting-stock column generation.

Piece lengths are counted in classes of a few tokens.  A linear program over
patterns (how many pieces of each class share a sequence) is solved by column
generation: its duals price the classes, and a knapsack dynamic program finds
the next pattern.  All of that works on the length histogram, whose size does
not depend on the corpus.  The pattern counts are rounded down, the few pieces
left over are packed first-fit-decreasing, and ranked pieces take the places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflux.llm.storage import written
from hortiflux.llm.words import slices

UNITS = 256  # length classes per sequence
_RANKED_TOGETHER = 20_000  # pieces of one class that are ranked in one group
_CACHED_WORDS = 400_000  # words whose ids a task remembers
#: Closing marks after a letter, which tokenizers split off as one unit.
_MARKS = re.compile(r"[.,!?;:$%*&#](?<=[a-z\xdf-\xf6\xf8-\xff].)[.,!?;:$%*&#]*(?=[ \n]|\Z)")


class WordTokenizer:
    """Token ids of texts, as bytes, from a lower-casing tokenizer whose tokens never span white space.

    Texts in Latin-1, where lower case maps letter by letter, are encoded word
    by word and their words remembered.  All new words are encoded in one call:
    the tokenizer marks the last token of each.  Other texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.tokenizer.get_vocab_size())])
        self.lowers = self.encode_each(["Word"]) == self.encode_each(["word"])
        self.known: dict[str, bytes] = {}

    def encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            return self.encode_each(words)
        ends, data = (4 * ends).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _words(self, text: str) -> list[str] | None:
        """The words of a text that can be encoded one by one, else None."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return None
        if not self.lowers or "<|" in text:  # special tokens are spelt in lower case
            return None
        return _MARKS.sub(r" \g<0>", text.lower()).replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        known = self.known
        split = [self._words(t) for t in texts]
        new = list({w for words in split if words for w in words if w not in known})
        plain = [w for w in new if w.isalpha()]
        if plain:
            known.update(zip(plain, self._encode_plain(plain)))
        odd = [w for w in new if not w.isalpha()]
        known.update(zip(odd, self.encode_each(odd)))
        return [b"".join(map(known.__getitem__, words)) if words is not None else self.encode_each([text])[0]
                for text, words in zip(texts, split)]


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Token ids of every document, followed by ``end_id``, cut every ``capacity`` ids.

    ``tokenizer_path`` is a tokenizers JSON file, readable on every executor,
    whose tokens never span white space.  Returns ``key``, start (ids before the piece),
    length, doc_tokens and ids (unsigned little-endian 32-bit).  A null or empty
    text holds ``end_id`` alone; repeated rows repeat their pieces.
    """
    schema = docs.select(F.col(key), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"),
                         F.lit(0).cast("long").alias("doc_tokens"), F.lit(b"").alias("ids")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        end = np.uint32(end_id).tobytes()
        for batch in slices(batches):
            rows, starts, totals, pieces = [], [], [], []
            for row, ids in enumerate(tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    rows.append(row)
                    starts.append(start // 4)
                    totals.append(len(ids) // 4)
                    pieces.append(ids[start:start + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(rows)), pa.array(starts, pa.int64()),
                 pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(pieces, pa.binary())], names=[key, "start", "length", "doc_tokens", "ids"])

    return docs.select(key, "text").mapInArrow(encode, schema)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, units: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes that fits ``units`` (unbounded knapsack)."""
    value = np.zeros(units + 1)
    choice = np.full(units + 1, -1)
    for room in range(1, units + 1):
        value[room] = value[room - 1]
        fitting = np.searchsorted(sizes, room, "right")
        if fitting:
            totals = prices[:fitting] + value[room - sizes[:fitting]]
            k = int(np.argmax(totals))
            if totals[k] > value[room] + 1e-12:
                value[room], choice[room] = totals[k], k
    pattern, room = np.zeros(len(sizes)), units
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[units], pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, units: int = UNITS,
                   max_columns: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and fractional counts that cover ``demand`` with few sequences.

    Revised simplex with column generation.  Every basis is a valid packing, so
    stopping after ``max_columns`` columns costs at most some padding.
    """
    m = len(sizes)
    per_bin = units // sizes
    basis = np.diag(per_bin.astype(float))
    inverse = np.diag(1.0 / per_bin)
    counts = demand / per_bin
    for step in range(max_columns):
        value, column = best_pattern(inverse.sum(axis=0), sizes, units)
        if value <= 1 + 1e-7:
            break
        direction = inverse @ column
        ratios = np.where(direction > 1e-9, counts / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(np.argmin(ratios))
        if not np.isfinite(ratios[leaving]):
            break
        counts = counts - ratios[leaving] * direction
        counts[leaving] = ratios[leaving]
        basis[:, leaving] = column
        row = inverse[leaving] / direction[leaving]
        inverse = inverse - np.outer(direction, row)
        inverse[leaving] = row
        if step % 200 == 199:
            # One Newton step removes the rounding errors that the updates have gathered.
            inverse = 2 * inverse - np.einsum("ij,jk->ik", np.einsum("ij,jk->ik", inverse, basis), inverse)
            counts = np.maximum(inverse @ demand, 0)
    return basis, np.maximum(counts, 0)


def plan_places(histogram: dict[int, int], units: int = UNITS) -> list[tuple[int, int, int, int]]:
    """Places for all pieces of a histogram {class: count}: rows (class, first rank, first sequence, pieces per sequence).

    Pieces of a class with ranks from ``first rank`` up to the class's next row
    fill sequences one after the other, ``pieces per sequence`` in each.
    """
    sizes = np.array(sorted(histogram), dtype=np.int64)
    if not len(sizes):
        return []
    left = np.array([histogram[s] for s in sizes], dtype=np.int64)
    used = np.zeros(len(sizes), np.int64)
    places, sequence = [], 0

    def take(pattern: np.ndarray, times: int) -> None:
        nonlocal sequence
        for k in np.flatnonzero(pattern):
            places.append((int(sizes[k]), int(used[k]), sequence, int(pattern[k])))
            used[k] += times * pattern[k]
            left[k] -= times * pattern[k]
        sequence += times

    basis, counts = solve_patterns(sizes, left.astype(float), units)
    for j in np.argsort(-counts):
        pattern = basis[:, j].astype(np.int64)
        times = int(counts[j] + 1e-6)
        if pattern.any():
            times = min(times, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if times > 0:
            take(pattern, times)
    while left.any():  # fewer than one sequence for each pattern remains
        pattern, room = np.zeros(len(sizes), np.int64), units
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        fits = left[pattern > 0] // pattern[pattern > 0]
        take(pattern, int(fits.min()))
    return places


def pack_pieces(pieces: DataFrame, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    ``pieces`` has ``key``, start and length (1 to ``capacity``); its other
    columns are kept.  The lengths in a sequence sum to at most ``capacity`` and
    offsets are gapless from 0.  Equal pieces are placed one by one; an empty
    table gives an empty result.
    """
    width = -(-capacity // UNITS)
    units = capacity // width
    part = F.pmod(F.xxhash64(key, "start"), F.col("parts"))
    # A piece longer than the classes cover (capacity not a multiple of their width) fills a sequence alone.
    pieces = written(pieces.withColumn("length_class", F.least(F.lit(units), F.ceil(F.col("length") / width)).cast("int")), "pieces")
    sizes = pieces.groupBy("length_class").agg(F.count("*").alias("n")).collect()  # at most UNITS rows
    places = plan_places({r["length_class"]: r["n"] for r in sizes}, units)
    parts = F.element_at(F.create_map(*[F.lit(x) for r in sizes for x in (r["length_class"], 1 + r["n"] // _RANKED_TOGETHER)]),
                         F.col("length_class")) if sizes else F.lit(1)
    pieces = pieces.withColumn("parts", parts).withColumn("part", part).drop("parts")
    before = Window.partitionBy("length_class").orderBy("part")
    offsets = (pieces.groupBy("length_class", "part").agg(F.count("*").alias("in_part"))
               .withColumn("part_first", F.sum("in_part").over(before) - F.col("in_part")).drop("in_part"))
    ranked = (pieces.withColumn("rank", F.row_number().over(
        Window.partitionBy("length_class", "part").orderBy(key, "start")) - 1)
        .join(offsets, ["length_class", "part"]).withColumn("rank", F.col("rank") + F.col("part_first")))

    stride = 1 << 48
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    firsts = table[:, 0] * stride + table[:, 1]

    @F.pandas_udf("long")
    def sequence_of(length_class, rank):
        at = np.searchsorted(firsts, length_class.to_numpy() * stride + rank.to_numpy(), "right") - 1
        return length_class * 0 + table[at, 2] + (rank.to_numpy() - table[at, 1]) // table[at, 3]

    within = Window.partitionBy("sequence_id").orderBy("length_class", "rank")
    return (ranked.withColumn("sequence_id", sequence_of(F.col("length_class").cast("long"), F.col("rank").cast("long")))
            .withColumn("offset", F.sum("length").over(within) - F.col("length"))
            .drop("length_class", "part", "part_first", "rank"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   key: str = "doc_id") -> DataFrame:
    """Tokenise and pack whole documents; per piece the columns of :func:`tokenize`,
    with a CRC-32 (ids_crc32) in place of the ids, and of :func:`pack_pieces`."""
    pieces = tokenize(docs, tokenizer_path, end_id, capacity, key)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity, key)
