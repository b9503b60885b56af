"""The telemetry topic: reading records and publishing keyed records.

On a cluster the topic is Kafka; ``kafka_records`` projects Kafka's source
columns onto the ``sensor_messages`` layout.  Offline, the same layout is read
from Parquet files (``hortiflux.sources.tables``).  ``publish`` writes keyed
records so that all records of one key land in one partition, in ``seq``
order, which is what a reader of one key relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hortiflux.session import use_utc


def kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, partition, offset, timestamp) as
    ``kafka_partition, kafka_offset, broker_ts, msg_key, payload``."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream in the ``sensor_messages`` layout (needs the
    Spark Kafka connector on the classpath)."""
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_records(reader.load())


def kafka_values(records: DataFrame, topic: str) -> DataFrame:
    """Keyed records as the ``topic, key, value`` columns Kafka's sink writes,
    in ``seq`` order per key within each task."""
    return (records.repartitionByRange("msg_key", "seq").sortWithinPartitions("msg_key", "seq")
            .select(F.lit(topic).alias("topic"), F.col("msg_key").alias("key"),
                    F.col("payload").alias("value")))


def publish(records: DataFrame, out_dir: str) -> None:
    """Write keyed records (``msg_key, seq, payload`` and more) to a new folder, one
    sub-folder per key.  A key's files, in the order of their names, hold its
    records by ``seq``; a key with many records is written by several tasks.  The
    files hold the key as well, as a folder name cannot tell an empty one from null."""
    (records.repartitionByRange("msg_key", "seq").sortWithinPartitions("msg_key", "seq")
     .withColumn("key", F.col("msg_key")).write.partitionBy("key").parquet(out_dir))


def read_published(spark: SparkSession, out_dir: str, more: str = "") -> DataFrame:
    """Records written by ``publish``; ``more`` declares further columns."""
    schema = "seq bigint, payload string, msg_key string" + (f", {more}" if more else "")
    return spark.read.schema(schema).parquet(out_dir)
