"""A compact n-gram trie: Elias-Fano sequences over flat, memory-mappable levels."""

from __future__ import annotations

import numpy as np

MISSING = 255  # code of an n-gram that the trie does not hold
_STEP = 8  # codes per doubling of a count


class EliasFano:
    """A sorted sequence of unsigned 64-bit numbers in about 2 + log2(range / length) bits each.

    The upper bits of element i are written in unary, as a one at position
    (upper bits + i); the lower bits are packed side by side.
    """

    def __init__(self, words: np.ndarray) -> None:
        """``words``: what :meth:`pack` returned, in memory or mapped from a file."""
        self.length, self.low_bits, low_words = (int(x) for x in words[:3])
        self.low = words[3:3 + low_words]
        upper = np.flatnonzero(np.unpackbits(words[3 + low_words:].view(np.uint8), bitorder="little") == 0)
        # Elements before the end of each bucket of equal upper bits: the directory for searches.
        self.ends = upper - np.arange(len(upper))

    @staticmethod
    def pack(values: np.ndarray) -> np.ndarray:
        n = len(values)
        largest = int(values[-1]) if n else 0
        low_bits = max(0, (largest // max(n, 1)).bit_length() - 1)
        shift = np.uint64(low_bits)
        high = (values >> shift).astype(np.int64)
        bits = np.zeros(-(-(n + (largest >> low_bits) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        low = np.zeros(n * low_bits // 64 + 2, np.uint64)
        if low_bits and n:
            part = values & np.uint64((1 << low_bits) - 1)
            at = np.arange(n, dtype=np.int64) * low_bits
            word, offset = at >> 6, (at & 63).astype(np.uint64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[first]] = np.bitwise_or.reduceat(part << offset, first)
            over = np.flatnonzero(offset.astype(np.int64) + low_bits > 64)
            low[word[over] + 1] |= part[over] >> (np.uint64(64) - offset[over])
        head = np.array([n, low_bits, len(low)], np.uint64)
        return np.concatenate([head, low, np.packbits(bits, bitorder="little").view(np.uint64)])

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), np.uint64)
        at = i * self.low_bits
        word, offset = at >> 6, (at & 63).astype(np.uint64)
        over = np.where(offset > 0, self.low[word + 1] << ((np.uint64(64) - offset) & np.uint64(63)), np.uint64(0))
        return ((self.low[word] >> offset) | over) & np.uint64((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        high = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))[:self.length]
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(np.arange(self.length))

    def at(self, i: np.ndarray) -> np.ndarray:
        """The elements at positions ``i``."""
        return (np.searchsorted(self.ends, i, side="right").astype(np.uint64) << np.uint64(self.low_bits)) | self._low(i)

    def find(self, wanted: np.ndarray, first: np.ndarray | int = 0, stop: np.ndarray | int | None = None) -> np.ndarray:
        """Position of each wanted value among those from ``first`` to before ``stop``, or -1."""
        if not self.length:
            return np.full(len(wanted), -1)
        high = wanted >> np.uint64(self.low_bits)
        inside = high < np.uint64(len(self.ends))
        bucket = np.where(inside, high, np.uint64(0)).astype(np.int64)
        low = wanted & np.uint64((1 << self.low_bits) - 1)
        begin = np.maximum(np.where(bucket > 0, self.ends[bucket - 1], 0), first)
        end = np.where(inside, np.minimum(self.ends[bucket], self.length if stop is None else stop), begin)
        last = end.copy()
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) >> 1
            less = self._low(middle) < low[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[begin[open_] < end[open_]]
        found = np.flatnonzero(begin < last)
        result = np.full(len(wanted), -1)
        same = found[self._low(begin[found]) == low[found]]
        result[same] = begin[same]
        return result


def quantise(counts: np.ndarray) -> np.ndarray:
    """One byte per positive count, on a logarithmic scale."""
    return np.minimum(np.round(np.log2(counts) * _STEP), MISSING - 1).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for; 0 for MISSING."""
    return np.where(codes == MISSING, 0.0, 2.0 ** (codes / _STEP))


class BigramTrie:
    """Contexts, pointers to where each context's successors begin, and successors with a quantised weight.

    A successor is stored relative to its context: its 32 bits follow the
    context's rank, which keeps the whole level sorted.
    """

    def __init__(self, buffer) -> None:
        """``buffer``: bytes, a memory map or an array from :meth:`pack`."""
        words = np.frombuffer(buffer, np.uint64)
        sizes = words[:4].astype(np.int64)
        ends = 4 + np.cumsum(sizes)
        self.contexts, self.pointers, self.successors = (EliasFano(words[e - s:e]) for s, e in zip(sizes[:3], ends[:3]))
        self.codes = words[ends[2]:ends[3]].view(np.uint8)

    @staticmethod
    def pack(contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """From rows sorted by context (64 bits), then successor (32 bits), without repetition."""
        first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(contexts) else np.zeros(0, np.int64)
        rank = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(contexts)))).astype(np.uint64)
        codes = np.full(-(-len(counts) // 8) * 8, MISSING, np.uint8)
        codes[:len(counts)] = quantise(counts)
        levels = [EliasFano.pack(contexts[first]), EliasFano.pack(np.append(first, len(contexts)).astype(np.uint64)),
                  EliasFano.pack((rank << np.uint64(32)) | successors.astype(np.uint64)), codes.view(np.uint64)]
        return np.concatenate([np.array([len(x) for x in levels], np.uint64), *levels])

    def codes_of(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Code of each (context, successor), or MISSING: a search between the context's two pointers."""
        rank = self.contexts.find(contexts)
        known = np.flatnonzero(rank >= 0)
        rank = rank[known]
        first, stop = (self.pointers.at(r).astype(np.int64) for r in (rank, rank + 1))
        at = self.successors.find((rank.astype(np.uint64) << np.uint64(32)) | successors[known].astype(np.uint64), first, stop)
        result = np.full(len(contexts), MISSING, np.uint8)
        result[known[at >= 0]] = self.codes[at[at >= 0]]
        return result
