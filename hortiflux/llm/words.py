"""Words of whole texts as 64-bit hashes, computed column-wise on Arrow strings.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; letters A-Z
count as a-z.  A null text has no words.  Hashing runs over whole columns in
numpy, so a task's cost is a few operations per byte, whatever the word lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 20
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64, at least ``length`` of them."""
    if base not in _powers or len(_powers[base]) < length:
        factors = np.full(max(length, _PIECE + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if length > _PIECE + 1:
            return table
        _powers[base] = table
    return _powers[base]


def _hash_piece(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts`` in lower-cased bytes, white space zeroed."""
    terms = data * _power(_BASE, len(data))[:len(data)]
    return mix(np.add.reduceat(terms, starts) * _power(_INVERSE, len(data))[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and the offsets of its rows (a null is empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hashed_words(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows in order, and the offsets of each row's words.

    Without ``fold_case``, letters A-Z keep their case.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = ~space[rows]
    starts = np.flatnonzero(begins)
    word_offsets = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # pieces end where a word begins, so no word is cut
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(starts, begin + _PIECE, "right")) - 1)
        end = starts[last] if last < len(starts) else len(data)
        if last == len(starts) - 1 and len(data) - begin <= _PIECE:
            last, end = len(starts), len(data)
        piece = (_LOWER[data[begin:end]] if fold_case else data[begin:end]).astype(np.uint64) + np.uint64(1)
        piece[space[begin:end]] = 0
        hashes[first:last] = _hash_piece(piece, starts[first:last] - begin)
        first = last
    return hashes, word_offsets


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text each,
    so that working memory follows the longest text, not the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; of all words when there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = mix(h * np.uint64(_BASE) + words[k:k + n])
    return h
