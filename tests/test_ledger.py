"""The ledger of read offsets equals a plain set of them."""

import random

from hortiflux.streaming import ledger


def test_intervals_hold_exactly_the_offsets_read(spark):
    rng = random.Random(3)
    known, seen = set(), spark.createDataFrame([], ledger.SCHEMA)
    for step in range(4):
        batch = {(p, start + i) for p in (0, 1) for start in rng.sample([0, 900, 1000, 3000, 10**12], 2) for i in range(rng.randint(1, 400))}
        batch |= set(rng.sample(sorted(known), min(len(known), 50)))
        records = spark.createDataFrame(sorted(batch), "kafka_partition int, kafka_offset bigint")
        new = ledger.unseen(records, seen)
        assert {tuple(r) for r in new.collect()} == batch - known
        known |= batch
        seen = ledger.merge(seen.union(ledger.intervals_of(new)))
        rows = seen.collect()
        assert {(r["kafka_partition"], o) for r in rows for o in range(r["first"], r["last"] + 1)} == known
        assert len(rows) == sum((p, o - 1) not in known for p, o in known)  # one for each start after a gap
        seen = spark.createDataFrame(rows, ledger.SCHEMA)
