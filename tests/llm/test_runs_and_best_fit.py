"""Word runs and best-fit packing against direct versions, and on odd rows."""

import bisect
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hortiflux.llm.best_fit import pack_best_fit, pack_whole_documents, plan_best_fit
from hortiflux.llm.word_runs import collapse_runs, find_runs


def direct_runs(symbols, exponent, length):
    found, n = set(), len(symbols)
    for period in range(1, n):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and symbols[j] == symbols[j + period]:
                j += 1
            total = j + period - i
            smaller = any(symbols[i:i + total - q] == symbols[i + q:i + total] for q in range(1, period))
            if j > i and total >= max(length, exponent * period) and not smaller:
                found.add((i, total, period))
            i = j + 1
    return sorted(found)


@pytest.mark.parametrize("exponent, length", [(2, 2), (3, 4), (4, 6)])
def test_runs_equal_direct_search(exponent, length):
    rng = random.Random(exponent)
    for _ in range(800):
        symbols = [rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 26))]
        assert [tuple(r) for r in find_runs(symbols, exponent, length).tolist()] == direct_runs(symbols, exponent, length)


def test_collapsed_texts(spark):
    docs = spark.createDataFrame([
        (1, "so  a b a b\ta b a b a then"), (2, "x x x x x"), (3, "x x x x x x"), (4, None), (5, " \n"), (None, "A a A a"),
        (6, " ".join(["one two three"] * 5000)), (6, "end of it  here")], "doc_id long, text string")
    got = {(r.doc_id, len(r.runs)): (r.runs, r.collapsed) for r in collapse_runs(docs).collect()}
    assert got[1, 1] == ([(1, 9, 2)], "so a b then")
    assert got[2, 0] == ([], "x x x x x") and got[3, 1] == ([(0, 6, 1)], "x")
    assert got[4, 0] == ([], "") and got[5, 0] == ([], "") and got[None, 0] == ([], "A a A a")
    assert got[6, 1] == ([(0, 15000, 3)], "one two three") and got[6, 0] == ([], "end of it here")


def test_runs_of_odd_documents(spark, odd_docs):
    rows = collapse_runs(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert next(r for r in rows if r.doc_id == 6).collapsed == "the cat and the dog went to the sea"
    assert collapse_runs(odd_docs.limit(0)).count() == 0


def best_fit_bins(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return len(rooms)


def check_bins(pieces, capacity):
    """Offsets are gapless and lengths fit; returns the number of sequences."""
    bins = {}
    for sequence, offset, length in pieces:
        bins.setdefault(sequence, []).append((offset, length))
    for members in bins.values():
        offsets, lengths = np.array(sorted(members)).T
        assert offsets.tolist() == [0, *np.cumsum(lengths)[:-1]] and lengths.sum() <= capacity
    return len(bins)


def test_plan_equals_piecewise_best_fit():
    rng = random.Random(5)
    for _ in range(400):
        capacity = rng.choice([7, 16, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 120))]
        places, pieces = sorted(plan_best_fit(Counter(lengths), capacity)), []
        for length, times in Counter(lengths).items():
            for rank in range(times):
                _, first, sequence, offset, each = places[bisect.bisect_right(places, (length, rank, 1 << 60)) - 1]
                pieces.append((sequence + (rank - first) // each, offset + (rank - first) % each * length, length))
        assert check_bins(pieces, capacity) == best_fit_bins(lengths, capacity)


def test_pieces_with_one_common_length(spark):
    pieces = spark.range(0, 5000, 1, 7).selectExpr("id", "CASE WHEN id % 10 = 0 THEN 1 + id % 2048 ELSE 700 END AS length", "'x' AS offsets")
    rows = pack_best_fit(pieces, 2048).collect()
    assert len(rows) == 5000 and rows[0].offsets == "x"
    assert check_bins([(r.sequence_id, r.offset, r.length) for r in rows], 2048) == best_fit_bins([r.length for r in rows], 2048)


def test_whole_documents(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_whole_documents(odd_docs, path, 0).collect()
    check_bins([(r.sequence_id, r.offset, r.length) for r in rows], 2048)
    tokenizer, expected = Tokenizer.from_file(path), []
    for doc in odd_docs.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            part = ids[start:start + 2048]
            expected.append((doc.doc_id, start // 2048, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    assert pack_whole_documents(odd_docs.limit(0), path, 0).count() == 0
