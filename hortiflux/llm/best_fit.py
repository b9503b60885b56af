"""Pack token pieces into as few sequences as possible by best-fit decreasing.

From the longest piece to the shortest, each goes into the open sequence with
the least room that still holds it.  A segment tree over the remaining
capacities finds that sequence in logarithmic time.  Pieces of one length are
interchangeable, so the plan needs only the number of pieces of each length:
one plan for the whole corpus, whose size depends on the capacity alone.  The
pieces then look up their places by their rank among those of their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hortiflux.llm.packing import tokenize
from hortiflux.llm.storage import written


class OpenRooms:
    """Segment tree over remaining capacities that finds the least open one of a given size or more."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        """Open (1) or close (-1) a sequence with this much room."""
        node = room + self.leaves
        while node:
            self.open[node] += change
            node //= 2

    def tightest(self, size: int) -> int | None:
        """The least open room of at least ``size``."""
        node = size + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child: everything above it within the parent is done
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        return node - self.leaves


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing places for a histogram {length: pieces}: rows
    (length, first rank, first sequence, offset, pieces per sequence).

    Pieces of a length with ranks from ``first rank`` up to the length's next row
    fill sequences one after the other, side by side from ``offset`` on.
    Sequences with equal contents are planned together.
    """
    rooms, tree = defaultdict(list), OpenRooms(capacity)  # room -> runs (first sequence, sequences)
    places, sequences = [], 0

    def leave(room: int, first: int, times: int) -> None:
        if times and room:
            rooms[room].append((first, times))
            tree.add(room, 1)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, times = capacity, sequences, -(-left // (capacity // length))
                sequences += times
            else:
                first, times = rooms[room].pop()
                tree.add(room, -1)
            each = room // length  # a sequence stays the tightest until it is too full for this length
            full = min(times, left // each)
            rest = left - full * each if full < times else 0
            places.append((length, rank, first, capacity - room, each))
            leave(room - each * length, first, full)
            if rest:
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + (rest > 0), times - full - (rest > 0))
            rank += full * each + rest
            left -= full * each + rest
    return places


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add the task that wrote each piece and the piece's number among those of its length there."""
    schema = pieces.withColumns({"task": F.lit(0), "number": F.lit(0).cast("long")}).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            if not len(lengths):
                continue
            if lengths.max() >= len(seen):
                seen = np.concatenate([seen, np.zeros(lengths.max() + 1 - len(seen), np.int64)])
            order = np.argsort(lengths, kind="stable")
            begins = np.searchsorted(lengths[order], lengths[order], "left")
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - begins + seen[lengths[order]]
            seen += np.bincount(lengths, minlength=len(seen))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(numbers)],
                                             names=[*batch.schema.names, "task", "number"])

    return pieces.mapInArrow(number, schema)


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    ``pieces`` has a length (1 to ``capacity``) and any columns other than task,
    number and earlier, which are kept.  The lengths in a sequence sum to at most
    ``capacity`` and offsets are gapless from 0.  Equal pieces are placed one by
    one; an empty table gives an empty result.
    """
    pieces = written(_numbered(pieces), "pieces")
    per_task = pieces.groupBy("task", "length").count()
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most capacity rows
    table = np.array(sorted(plan_best_fit(histogram, capacity)), dtype=np.int64).reshape(-1, 5)
    stride = 1 << 48
    firsts = table[:, 0] * stride + table[:, 1]
    before = Window.partitionBy("length").orderBy("task")
    earlier = per_task.select("task", "length", (F.sum("count").over(before) - F.col("count")).alias("earlier"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        at = np.searchsorted(firsts, length.to_numpy() * stride + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - table[at, 1]
        out = length.to_frame("sequence_id")
        out["sequence_id"] = table[at, 2] + nth // table[at, 4]
        out["offset"] = table[at, 3] + nth % table[at, 4] * length.to_numpy()
        return out

    placed = pieces.join(earlier, ["task", "length"]).withColumn("place", place("length", F.col("number") + F.col("earlier")))
    kept = [c for c in pieces.columns if c not in ("task", "number")]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def pack_whole_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, key: str = "doc_id") -> DataFrame:
    """Tokenise documents and pack them whole; only those longer than ``capacity`` tokens are cut.

    Per piece: ``key``, piece (from 0), start, length, ids_crc32 (of the ids as
    unsigned little-endian 32-bit numbers), sequence_id and offset.  A null or
    empty text holds ``end_id`` alone; repeated rows are packed each.
    """
    pieces = tokenize(docs, tokenizer_path, end_id, capacity, key).select(
        key, (F.col("start") / capacity).cast("int").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_best_fit(pieces, capacity)
