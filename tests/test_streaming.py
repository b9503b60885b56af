"""Streams over growing folders equal their batch counterparts and survive restarts."""

import datetime as dt
import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hortiflux.functions.event_time import parse_event_time
from hortiflux.operators import records
from hortiflux.plans import scoring, topic
from hortiflux.sources.tables import SENSOR_MESSAGES

TRIGGER = {"availableNow": True}


def split_topic(small, folder, parts=3):
    """Copy the topic table into ``parts`` files in arrival order, plus a file
    replaying the first rows again (repeated deliveries in a later batch)."""
    table = pq.read_table(f"{small}/sensor_messages.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    replay = f"{folder}/part-{parts}.parquet"
    pq.write_table(table.slice(0, 50), replay)
    return paths + [replay]


def run(start):
    q = start(TRIGGER)
    q.awaitTermination()
    assert q.exception() is None


def by_partition(small, folder):
    """The topic as one file per topic partition: the first file ends days after the next begins."""
    table = pq.read_table(f"{small}/sensor_messages.parquet")
    os.makedirs(folder)
    for n in sorted(set(table.column("kafka_partition").to_pylist())):
        pq.write_table(table.filter(pc.equal(table.column("kafka_partition"), n)), f"{folder}/part-{n}.parquet")
    return table


def message(offset, seconds, value, clock=None):
    """An invented record that arrives ``seconds`` after noon."""
    at = dt.datetime(2025, 4, 7, 12) + dt.timedelta(seconds=seconds)
    text = clock or at.strftime("%Y-%m-%d %H:%M:%S")
    payload = '{"record":{"sdata":[{"timestamp":"%s","sensors":[{"value":%s},{},{},{"value":%s},{"value":50}]}]}}' % (text, value, value)
    return (0, offset, at, "f1g1", payload)


def write_files(spark, folder, files):
    """Each list of records as one Parquet file, in order."""
    os.makedirs(folder, exist_ok=True)
    for n, rows in enumerate(files):
        arrow = spark.createDataFrame(rows, SENSOR_MESSAGES).toArrow()
        pq.write_table(arrow, f"{folder}/part-{n}.parquet")
        os.utime(f"{folder}/part-{n}.parquet", (1_700_000_000 + 60 * n,) * 2)


def test_rewritten_batch_replaces_all_its_rows(spark, small, scratch):
    rows = scoring.scored_for_store(spark, small).orderBy("ts").limit(300)
    day = F.to_date("broker_ts")
    first = rows.groupBy(day.alias("d")).count().orderBy(F.desc("count")).first()["d"]
    batch = rows.where(day == F.lit(first))
    scoring.write_scored_batches(batch, f"{scratch}/t")
    scoring.write_scored_batches(batch.orderBy(F.desc("ts")).limit(1), f"{scratch}/t")
    assert scoring.read_scored(spark, f"{scratch}/t").count() == 1
