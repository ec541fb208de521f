"""Producing to topics: generated events, replays of the archive, benchmarks.

Generated events are a projection of ``spark.range`` (see
:mod:`wayfarer.functions.generate`), encoded on Arrow batches and addressed
round-robin by their id, so publishing N events is one narrow stage with no
shuffle. On a cluster the topic sink is Spark's Kafka writer (``topic``,
``key``, ``value`` columns plus ``kafka.*`` producer options); offline it is
a topic table in Parquet.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import session
from wayfarer.functions.avro import encode_events
from wayfarer.functions.generate import event_columns
from wayfarer.functions.schema import EVENT_COLUMNS, TOPIC_SCHEMA
from wayfarer.operators.messages import address, as_topic_records, message_envelope

# Producer settings of the event simulator: acknowledgements, retries,
# batch size (bytes), linger (ms) and buffer memory (bytes).
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.retries": "2",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
}


def generate_events(spark: SparkSession, n: int, seed: int, anchor_ms: int,
                    partitions: int | None = None) -> DataFrame:
    """``n`` random events with ids 0..n-1; the same for any ``partitions``."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return ids.select("id", *event_columns(seed, anchor_ms))


def publish_generated(spark: SparkSession, n: int, seed: int, anchor_ms: int, topic: str,
                      partitions: int = 3, tasks: int | None = None) -> DataFrame:
    """Messages of ``n`` generated events: event ``id`` goes to partition
    ``id mod P`` at offset ``id div P``."""
    events = generate_events(spark, n, seed, anchor_ms, tasks)
    encoded = encode_events(events, keep=["id"])
    return address(encoded.withColumnRenamed("id", "seq"), topic, partitions)


def write_topic(messages: DataFrame, path: str, timestamp=None) -> None:
    """Append messages to a topic table (Parquet with the topic record columns).

    The table is partitioned by topic, so a reader of one topic lists and
    reads only that topic's folder.
    """
    ts = timestamp if timestamp is not None else F.current_timestamp()
    as_topic_records(messages, ts).write.mode("append").partitionBy("topic").parquet(path)


def write_kafka(messages: DataFrame, brokers: str, options: dict | None = None) -> None:
    """Publish messages with Spark's Kafka writer, on a cluster with the Kafka module."""
    opts = {"kafka.bootstrap.servers": brokers, **PRODUCER_OPTIONS, **(options or {})}
    messages.select("topic", "key", "value").write.format("kafka").options(**opts).save()


def read_topic_path(spark: SparkSession, path: str) -> DataFrame:
    """A topic table written by :func:`write_topic`, in record column order."""
    from wayfarer.functions.schema import TOPIC_COLUMNS

    return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*TOPIC_COLUMNS)


def replay_archive(events: DataFrame, topic: str, output: str, partitions: int = 3) -> DataFrame:
    """Re-publish archived events to a topic table, encoded like the producer."""
    messages = message_envelope(events.select(*EVENT_COLUMNS), topic, partitions)
    write_topic(messages, output)
    return read_topic_path(events.sparkSession, output)


@dataclass
class BenchmarkRun:
    topic_path: str
    archive_path: str
    events_archived: int
    seconds: float
    archive_bytes: int
    cores: int


def benchmark_archive(spark: SparkSession, work_dir: str, n: int = 5_000_000, partitions: int = 3,
                      seed: int = 42, anchor_ms: int = 1_772_409_600_000) -> BenchmarkRun:
    """Publish ``n`` generated events to a ``partitions``-partition topic, then
    archive it in batch; time the whole run and measure the archive."""
    from wayfarer.plans.archive import archive_topic

    topic_path = f"{work_dir}/topic"
    archive_path = f"{work_dir}/archive"
    start = time.perf_counter()
    write_topic(publish_generated(spark, n, seed, anchor_ms, "benchmark-events", partitions), topic_path)
    result = archive_topic(read_topic_path(spark, topic_path), archive_path, topic="benchmark-events")
    seconds = time.perf_counter() - start
    size = sum(s for _, s in session.data_files(spark, archive_path))
    return BenchmarkRun(topic_path, archive_path, result.events, seconds, size,
                        spark.sparkContext.defaultParallelism)
