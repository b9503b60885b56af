"""Vector searches, the trie and URL rules against brute force."""

import numpy as np
from pyspark.sql import functions as F

from hortiflux.llm import binary_codes, block_search, url_rules, vector_blocks
from hortiflux.llm.ngram_trie import MISSING, BigramTrie, EliasFano, quantise


def vectors(spark, n=400, width=12):
    data = np.random.default_rng(3).standard_normal((n, width)).round(3)
    rows = [(k, [float(x) for x in v], 0) for k, v in enumerate(data)]
    odd = [(9000, None, 0), (9001, [None] * width, 0), (9002, [float("nan")] * width, 0), (9003, [float("inf")] * width, 0),
           (None, [1.0] * width, 0), rows[5], rows[20]]
    return data, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id long")


def test_exact_search(spark):
    data, table = vectors(spark)
    whole = np.floor(64 * data)
    got = {}
    for r in block_search.search_exact(table, F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 400, 20))
    for q, found in got.items():
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:7]
        assert found == [(k, int(scores[k])) for k in order]
    assert block_search.search_exact(table.limit(0), F.lit(True)).count() == 0


def test_exact_search_over_many_groups(spark, monkeypatch):
    """Several groups of queries share each index, and some groups hold no candidate or no query."""
    for name, size in (("CANDIDATES", 4), ("QUERIES", 2), ("SPAN", 3)):
        monkeypatch.setattr(vector_blocks, name, size)
    data, table = vectors(spark, n=60, width=3)
    whole = np.floor(64 * data)
    rows = block_search.search_exact(table, F.col("id") % 4 == 0, k=5).orderBy("query_id", "rank").collect()
    expected = [(q, k) for q in range(0, 60, 4) for k in [k for k in np.lexsort((np.arange(60), -(whole @ whole[q]))) if k != q][:5]]
    assert [(r["query_id"], r["vec_id"]) for r in rows] == expected


def test_near_search_finds_most_neighbours(spark):
    data, table = vectors(spark)
    rows = binary_codes.search_near(table, F.col("id") % 20 == 0, k=10).collect()
    assert len(rows) == 200
    hits = 0
    for q in range(0, 400, 20):
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len({r["vec_id"] for r in rows if r["query_id"] == q} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 180
    assert all(np.isclose(r["score"], data[r["query_id"]] @ data[r["vec_id"]]) for r in rows)
    assert binary_codes.search_near(table.limit(0), F.lit(True)).count() == 0


def test_substring_index_is_complete():
    codes = np.random.default_rng(1).integers(0, 256, (500, 4), dtype=np.uint8)
    index = binary_codes.SubstringIndex(codes)
    for radius in (0, 3, 7, 12, 32):
        apart = np.unpackbits(codes ^ codes[0], axis=1).sum(axis=1)
        assert index.within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_trie_from_a_mapped_file(scratch):
    rng = np.random.default_rng(1)
    for top in (1, 50, 2 ** 40, 2 ** 64 - 1):
        values = np.unique(rng.integers(0, top, 3000, dtype=np.uint64, endpoint=True))
        packed = EliasFano(EliasFano.pack(values))
        assert (packed.values() == values).all() and (packed.find(values) == np.arange(len(values))).all()
        assert (packed.at(np.arange(len(values))) == values).all()
        assert (packed.find(values, 5) == np.where(np.arange(len(values)) < 5, -1, np.arange(len(values)))).all()
    pairs = np.unique(rng.integers(0, 300, (4000, 2)), axis=0)
    held, other = pairs[::2], pairs[1::2]
    counts = rng.integers(1, 1000, len(held))
    BigramTrie.pack(held[:, 0].astype(np.uint64), held[:, 1].astype(np.uint32), counts).tofile(f"{scratch}/trie")
    trie = BigramTrie(np.memmap(f"{scratch}/trie", np.uint8, "r"))
    assert (trie.codes_of(held[:, 0].astype(np.uint64), held[:, 1].astype(np.uint32)) == quantise(counts)).all()
    assert (trie.codes_of(other[:, 0].astype(np.uint64), other[:, 1].astype(np.uint32)) == MISSING).all()


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://b.net/q", "https://A.net/en/1?x#y", "x://w.a.net/en/xy", "http://anet/en/", "http://b.net", "no url", None, "http://xa.net/en/"]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)] + [(0, urls[0], "h")], "page_id long, url string, host string")
    got = sorted(tuple(r) for r in url_rules.judge_urls(pages, rules).fillna({"rule": "-"}).collect())
    assert got == [(0, "b.net", "/q", "net/", "block")] * 2 + [
        (1, "a.net", "/en/1", "a.net/en/", "allow"), (2, "w.a.net", "/en/xy", "a.net/en/x", "block"), (3, "anet", "/en/", "-", "allow"),
        (4, "b.net", "", "-", "allow"), (5, "", "", "-", "allow"), (6, "", "", "-", "allow"), (7, "xa.net", "/en/", "net/", "block")]
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 9
