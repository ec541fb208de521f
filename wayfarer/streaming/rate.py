"""A bounded stream of generated events at a fixed pace.

Spark's ``rate-micro-batch`` source emits exactly ``rows_per_batch``
consecutive ids per micro-batch. Spark aligns triggers to the clock, so a batch
may come early after a slow one; each batch therefore also waits until one
interval after the start of the last. Ids at or above ``n`` are filtered out and the query is
stopped once a batch brings the total to ``n``, so batches hold ``E`` rows,
the last the remainder. Each batch is written (at most once) with its batch
number, and the result is read back from what was written.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.avro import encode_events
from wayfarer.functions.generate import event_columns
from wayfarer.operators.messages import address, as_topic_records
from wayfarer.plans import publish
from wayfarer.streaming.common import batch_folder, check_pairing, write_batch_once


def rate_limited_events(spark: SparkSession, n: int, per_batch: int, seed: int, anchor_ms: int,
                        tasks: int | None = None) -> DataFrame:
    """The stream of generated events with id below ``n``, ``per_batch`` ids per batch."""
    ids = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_batch)
        .option("numPartitions", tasks or spark.sparkContext.defaultParallelism)
        .option("startTimestamp", 0)
        .load()
        .select(F.col("value").alias("id"))
        .filter(F.col("id") < F.lit(n))
    )
    return ids.select("id", *event_columns(seed, anchor_ms))


class Pace:
    """Lets batches start one interval apart, and keeps when they did."""

    def __init__(self, interval: str):
        unit = {"second": 1, "minute": 60, "hour": 3600, "millisecond": 0.001}
        number, name = interval.split()
        self.seconds = float(number) * unit[name.rstrip("s")]
        self.starts: list[float] = []

    def wait(self) -> None:
        if self.starts:
            time.sleep(max(0.0, self.starts[-1] + self.seconds - time.monotonic()))
        self.starts.append(time.monotonic())


def run_rate_limited(
    spark: SparkSession,
    output: str | None,
    checkpoint: str,
    n: int,
    per_batch: int,
    interval: str = "10 seconds",
    seed: int = 42,
    anchor_ms: int = 1_772_409_600_000,
    topic: str | None = None,
    partitions: int = 3,
    pace: Pace | None = None,
    brokers: str | None = None,
) -> StreamingQuery:
    """Generate ``n`` events, ``per_batch`` per interval, and stop after the last.

    Rows go to ``output/batch=<id>``: the events, or with ``topic`` set, the
    encoded messages addressed round-robin like the producer's. ``interval`` is
    a number and a unit; ``pace`` receives the start times of the batches.
    With ``brokers`` set, the messages go to the Kafka topic instead and
    ``output`` is not used; a batch cut short by a failure is published again.
    """
    pace = pace or Pace(interval)
    if brokers and topic is None:
        raise ValueError("publishing to Kafka needs a topic")
    if not brokers:
        check_pairing(spark, output, checkpoint)
    events = rate_limited_events(spark, n, per_batch, seed, anchor_ms)
    done = threading.Event()
    written = {"rows": 0}

    def sink(df: DataFrame, batch_id: int) -> None:
        pace.wait()
        if topic is not None:
            messages = address(encode_events(df, keep=["id"]).withColumnRenamed("id", "seq"), topic, partitions)
            df = messages if brokers else as_topic_records(messages, F.current_timestamp())
        # Rows are counted while they are written, not in a second pass.
        obs = Observation(f"rows-{batch_id}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if brokers:
            publish.write_kafka(counted, brokers)
            rows = int(obs.get.get("rows", 0))
        elif write_batch_once(counted, output, batch_id):
            rows = int(obs.get.get("rows", 0))
        else:
            rows = spark.read.parquet(batch_folder(output, batch_id)).count()
        written["rows"] += rows
        if written["rows"] >= n or rows == 0:
            done.set()

    query = (
        events.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
    try:
        while not done.is_set():
            if query.exception() is not None:
                raise query.exception()
            if not query.isActive:
                break
            done.wait(0.2)
    finally:
        query.stop()
    return query


def batches_written(spark: SparkSession, output: str) -> DataFrame:
    """Rows per micro-batch, from what the rate-limited stream wrote."""
    data = spark.read.parquet(output)
    return data.groupBy(F.col("batch").cast("bigint").alias("batch")).agg(F.count(F.lit(1)).alias("rows"))


def written_records(spark: SparkSession, output: str) -> DataFrame:
    """The topic records a rate-limited publish wrote, all batches together."""
    from wayfarer.functions.schema import TOPIC_SCHEMA

    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(output)
