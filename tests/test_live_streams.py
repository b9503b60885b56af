"""Streams over the live topic give the same rows in one batch, in shuffled batches and after a restart."""

import os
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hortiflux import METRICS
from hortiflux.operators import records
from hortiflux.sources.tables import read_table, stream_table
from hortiflux.streaming import alerts, closed_windows, outages


@pytest.fixture(scope="module")
def readings(spark, small):
    """All readings of the live topic, decoded in one go."""
    return records.readings(records.decode_records(read_table(spark, small, "live_messages"))).collect()


def pieces(small, folder, count, seed):
    """The live topic in ``count`` files of shuffled rows, some delivered twice; files are picked up in order."""
    table = pq.read_table(f"{small}/live_messages.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(pa.array(order + order[:40]))
    os.makedirs(folder)
    size = -(-table.num_rows // count)
    for i in range(count):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + 60 * i,) * 2)


def run(start):
    query = start({"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def start_of(ts):
    return ts - timedelta(seconds=ts.second % 10, microseconds=ts.microsecond)


def flags(value, values, k=1.5):
    """1 if the value lies outside the band of all values of its window."""
    spread = statistics.stdev(values) if len(values) > 1 else 0
    middle = statistics.fmean(values) if values else 0
    return int(value is not None and spread > 0 and abs(value - middle) > k * spread * (1 + 1e-9))


def stop_and_resume(spark, source, job):
    """Run the job over two files, then over all."""
    os.makedirs(f"{source}-first")
    for name in sorted(os.listdir(source)):
        if len(os.listdir(f"{source}-first")) == 2:
            run(lambda t: job(stream_table(spark, f"{source}-first", "live_messages", 1), t))
        os.link(f"{source}/{name}", f"{source}-first/{name}")
    run(lambda t: job(stream_table(spark, f"{source}-first", "live_messages", 1), t))


def test_closed_windows_in_any_order(spark, small, scratch, readings):
    last = max(r["broker_ts"] for r in read_table(spark, small, "live_messages").select("broker_ts").collect())
    delay, length = timedelta(seconds=60), timedelta(seconds=10)
    windows, late = defaultdict(list), 0
    for r in readings:
        end = start_of(r["ts"]) + length
        if end <= r["broker_ts"] - delay:
            late += 1
        elif end <= last - delay:
            windows[r["site"], start_of(r["ts"])].append(r)
    expected = {}
    for rows in windows.values():
        for r in rows:
            expected[r["kafka_partition"], r["kafka_offset"]] = [flags(r[m], [o[m] for o in rows if o[m] is not None]) for m in METRICS]
    pieces(small, f"{scratch}/src", 5, seed=1)
    stop_and_resume(spark, f"{scratch}/src", lambda stream, t: closed_windows.start_score_closed_windows(stream, f"{scratch}/w", f"{scratch}/ck", t))
    whole = closed_windows.score_event_windows_closed(spark, small).collect()
    assert late > 0 and closed_windows.late_readings(spark, f"{scratch}/w") == late
    for found in (whole, closed_windows.read_closed_windows(spark, f"{scratch}/w").collect()):
        assert {(r["kafka_partition"], r["kafka_offset"]): [r[f"{m}_flag"] for m in METRICS] for r in found} == expected
        assert len(found) == len(expected) > 0 and all(r["window_start"] == start_of(r["ts"]) for r in found)
        assert any(r["int_temp_flag"] for r in found)


def test_alerts_rest_on_the_window_before(spark, small, scratch, readings):
    values = defaultdict(lambda: defaultdict(list))
    for r in readings:
        for m in METRICS:
            if r[m] is not None:
                values[r["site"], m][start_of(r["broker_ts"])].append(r[m])
    expected = {}
    for r in readings:
        verdicts = []
        for m in METRICS:
            earlier = [w for w in values[r["site"], m] if w < start_of(r["broker_ts"])]
            verdicts.append(flags(r[m], values[r["site"], m][max(earlier)]) if earlier else None)
        expected[r["kafka_partition"], r["kafka_offset"]] = verdicts
    pieces(small, f"{scratch}/src", 5, seed=2)
    stop_and_resume(spark, f"{scratch}/src", lambda stream, t: alerts.start_alerts(stream, f"{scratch}/w", f"{scratch}/ck", t))
    for found in (alerts.alert_on_arrival(spark, small).collect(), alerts.read_alerts(spark, f"{scratch}/w").collect()):
        assert {(r["kafka_partition"], r["kafka_offset"]): [r[f"{m}_flag"] for m in METRICS] for r in found} == expected
        assert len(found) == len(expected)


def test_outages_in_any_order(spark, small, scratch):
    gap, times = 20, defaultdict(set)
    for r in read_table(spark, small, "live_messages").select("msg_key", "broker_ts").collect():
        times[r["msg_key"]].add(r["broker_ts"])
    newest, expected = max(map(max, times.values())), set()
    for site, seen in times.items():
        seen = sorted(seen)
        for before, after in zip(seen, [*seen[1:], None]):
            length = ((after or newest) - before).total_seconds()
            if length > gap:
                expected.add((site, before, after, length))
    pieces(small, f"{scratch}/src", 4, seed=3)
    stop_and_resume(spark, f"{scratch}/src", lambda stream, t: outages.start_outage_watch(stream, f"{scratch}/w", f"{scratch}/ck", t, gap))
    found = [tuple(r) for r in outages.read_outages(spark, f"{scratch}/w", gap).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    assert {until is None for _, _, until, _ in found} == {True, False}
