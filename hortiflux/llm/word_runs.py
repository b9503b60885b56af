"""Find periodic runs of words, such as a line or phrase repeated over and over, and keep one period of each.

A run is a stretch of words that equal the words one period before them and
that no neighbouring word continues.  Every run starts some Lyndon word of its
own period, in the order of the words or in the reverse one, so each position
offers two candidates.  Suffix trees of the words and of their reversal, with
constant-time lowest common ancestors, tell how far each candidate extends to
the right and to the left.

Trees hold only the stretches that can belong to a run: those whose three-word
shingles all occur often enough in their document.  This leaves out no run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.words import hashed_words, mix, shingle_hashes, slices, text_bytes

_SHINGLE = 3
_TOGETHER = 1 << 18  # bytes of text that share a tree


class SuffixTree:
    """Ukkonen's suffix tree of a list of positive integers, closed by a 0.

    ``start`` and ``end`` bound each node's edge label, ``kids`` maps an inner
    node's edges by their first symbol (None for a leaf); the root is node 0.
    """

    def __init__(self, symbols: list[int]) -> None:
        text = self.text = [*symbols, 0]
        size = len(text)
        start, end, kids, link = [0], [0], [{}], [0]
        node = edge = depth = pending = 0
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not depth:
                    edge = i
                child = kids[node].get(text[edge])
                if child is None:
                    kids[node][text[edge]] = len(start)
                    start.append(i)
                    end.append(size)
                    kids.append(None)
                    link.append(0)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    label = end[child] - start[child]
                    if depth >= label:
                        edge += label
                        depth -= label
                        node = child
                        continue
                    middle = start[child] + depth
                    if text[middle] == symbol:
                        depth += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    fork = len(start)
                    kids[node][text[edge]] = fork
                    start += [start[child], i]
                    end += [middle, size]
                    kids += [{text[middle]: child, symbol: fork + 1}, None]
                    link += [0, 0]
                    start[child] = middle
                    if unlinked:
                        link[unlinked] = fork
                    unlinked = fork
                pending -= 1
                if node:
                    node = link[node]
                elif depth:
                    depth -= 1
                    edge = i - pending + 1
        self.start, self.end, self.kids = start, end, kids

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's rank when symbols are visited in order (0 always first), and the
        least depth that the tour reaches between each leaf and the next."""
        start, end, kids, size = self.start, self.end, self.kids, len(self.text)
        ranks, between = np.zeros(size, np.int64), np.zeros(size, np.int32)
        rank, waiting = 0, [(0, 0)]
        while waiting:
            node, above = waiting.pop()
            depth = above + end[node] - start[node]
            below = kids[node]
            if below is None:
                ranks[size - depth] = rank
                rank += 1
                if waiting:
                    between[rank - 1] = waiting[-1][1]
            elif descending:
                waiting += [(below[k], depth) for k in sorted(below) if k]
                if 0 in below:
                    waiting.append((below[0], depth))
            else:
                waiting += [(below[k], depth) for k in sorted(below, reverse=True)]
        return ranks, between


class CommonExtension:
    """Length of the longest common prefix of any two suffixes, in constant time: the depth
    of their leaves' lowest common ancestor, a range minimum over the tour."""

    def __init__(self, ranks: np.ndarray, between: np.ndarray) -> None:
        self.ranks, self.minima = ranks, [between]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            step, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first, last = np.minimum(self.ranks[a], self.ranks[b]), np.maximum(self.ranks[a], self.ranks[b])
        level = np.frexp((last - first).astype(float))[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][first[at]], self.minima[k][last[at] - (1 << k)])
        return out


def lyndon_ends(ranks: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word that starts at each position ends: at the next smaller suffix."""
    ends, open_at, order = np.zeros(len(ranks), np.int64), [], ranks.tolist()
    for i, rank in enumerate(order):
        while open_at and order[open_at[-1]] > rank:
            ends[open_at.pop()] = i
        open_at.append(i)
    return ends[:-1]


def find_runs(symbols: list[int], exponent: int = 2, length: int = 2) -> np.ndarray:
    """All runs of at least ``exponent`` periods and ``length`` symbols: rows (start, length, smallest period), sorted."""
    size = len(symbols)
    if size < length:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(symbols)
    ranks, between = tree.tour()
    ends = np.concatenate([lyndon_ends(ranks), lyndon_ends(tree.tour(descending=True)[0])])
    starts = np.tile(np.arange(size), 2)
    starts, ends = starts[ends < size], ends[ends < size]
    period = ends - starts
    right = CommonExtension(ranks, between)(starts, ends)
    keep = right + period + np.minimum(period, starts) >= exponent * period  # a root lies in the run's first period
    starts, ends, period, right = starts[keep], ends[keep], period[keep], right[keep]
    left = np.zeros(len(starts), np.int64)
    inner = np.flatnonzero(starts)
    if len(inner):
        back = CommonExtension(*SuffixTree(symbols[::-1]).tour())
        left[inner] = back(size - starts[inner], size - ends[inner])
    runs = np.stack([starts - left, ends + right - starts + left, period], axis=1)
    return np.unique(runs[(runs[:, 1] >= exponent * period) & (runs[:, 1] >= length)], axis=0)


def _stretches(words: np.ndarray, offsets: np.ndarray, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one positions of the stretches in which runs can lie.

    In a run of ``exponent`` periods every shingle of three words occurs at least
    ``exponent - 1`` times, as a run has more words than ``exponent``.
    """
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if len(words) < _SHINGLE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = len(words) - _SHINGLE + 1
    within = rows[:last] == rows[_SHINGLE - 1:]
    _, which, times = np.unique(mix(shingle_hashes(words, _SHINGLE) + rows[:last].astype(np.uint64)), return_inverse=True, return_counts=True)
    often = np.concatenate([[False], within & (times[which] >= exponent - 1), [False]])
    edges = np.flatnonzero(often[1:] != often[:-1])
    return edges[::2], edges[1::2] + _SHINGLE - 1


def _runs_by_row(column: pa.Array, exponent: int, length: int) -> dict[int, np.ndarray]:
    """The runs of each text that has any."""
    hashes, offsets = hashed_words(column, fold_case=False)
    firsts, lasts = _stretches(hashes, offsets, exponent)
    long_enough = lasts - firsts >= length
    firsts, lasts = firsts[long_enough], lasts[long_enough]
    if not len(firsts):
        return {}
    rows = np.searchsorted(offsets, firsts, "right") - 1
    data, ends = text_bytes(column)
    numbers: dict[bytes, int] = {}
    fresh = count(1)
    symbols, origins, owners, split = [], [], [], (-1, [])
    for row, first, last in zip(rows.tolist(), firsts.tolist(), lasts.tolist()):
        if row != split[0]:
            split = row, data[ends[row]:ends[row + 1]].tobytes().split()
        shift = int(offsets[row])
        for word in split[1][first - shift:last - shift]:
            if word not in numbers:
                numbers[word] = next(fresh)
            symbols.append(numbers[word])
        symbols.append(next(fresh))  # a mark found nowhere else keeps stretches apart
        origins.append(first - shift)
        owners.append(row)
    runs = find_runs(symbols, exponent, length)
    begins = np.concatenate([[0], np.cumsum(lasts - firsts + 1)[:-1]])
    stretch = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] += np.array(origins)[stretch] - begins[stretch]
    owner = np.array(owners)[stretch]
    return {int(row): runs[owner == row] for row in np.unique(owner)}


def _collapsed(text: bytes, runs: np.ndarray | None) -> str:
    words = text.split()
    if runs is not None:
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, key: str = "doc_id", exponent: int = 4, length: int = 6) -> DataFrame:
    """Per row of ``docs``: ``key``, its runs and its text with one period of each run.

    Words are separated by white space and compared exactly.  ``runs`` lists
    (start, length, period), in words from 0, of every run of at least
    ``exponent`` smallest periods and ``length`` words, by start and period.
    ``collapsed`` joins the words left by single spaces.  A null, empty or blank
    text has no runs and an empty ``collapsed``; repeated rows and null keys give
    a row each.
    """
    if not 2 <= exponent < length:
        raise ValueError("a run needs at least two periods and more words than periods")
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    schema = docs.select(F.col(key), F.expr("CAST(NULL AS ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>)").alias("runs"),
                         F.lit("").alias("collapsed")).schema

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_TOGETHER):
            column = batch.column("text")
            found = _runs_by_row(column, exponent, length)
            data, ends = text_bytes(column)
            texts = [_collapsed(data[a:b].tobytes(), found.get(row)) for row, (a, b) in enumerate(zip(ends[:-1], ends[1:]))]
            lists = [[] if row not in found else [dict(zip(("start", "length", "period"), r)) for r in found[row].tolist()]
                     for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(lists, pa.list_(run)), pa.array(texts, pa.string())],
                                             names=[key, "runs", "collapsed"])

    return docs.select(key, "text").mapInArrow(collapse, schema)
