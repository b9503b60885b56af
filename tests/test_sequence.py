"""Dense numbering against a brute-force ranking, with a hot key."""

import random

from hortiflux.operators.sequence import dense_sequence


def test_global_sequence_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.randint(0, 3), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "t int, p int, o int")
    got = {(r["p"], r["o"]): r["seq"] for r in
           dense_sequence(df, ("t", "p", "o"), start=10, num_partitions=7).collect()}
    expected = {(p, o): 10 + i for i, (t, p, o) in enumerate(sorted(rows))}
    assert got == expected


def test_per_key_sequence_with_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}"
        rows.append((key, rng.randint(0, 100), i))
    df = spark.createDataFrame(rows, "k string, n int, i int")
    got = {r["i"]: r["seq"] for r in dense_sequence(df, ("n", "i"), partition_by=("k",),
                                                    num_partitions=9).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        members = sorted((n, i) for k, n, i in rows if k == key)
        for pos, (_, i) in enumerate(members):
            expected[i] = pos
    assert got == expected
