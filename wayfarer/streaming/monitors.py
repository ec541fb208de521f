"""Live counters over a topic stream: hourly events, throughput, lateness.

Counters run in update mode with checkpointed state: each micro-batch writes
only the buckets it changed (:func:`wayfarer.streaming.common.snapshot_sink`),
and a reader keeps, per bucket, the row of the latest batch
(:func:`wayfarer.streaming.common.read_latest_rows`). State holds one row per
bucket (hour or second), so it grows with the time covered, not with the
number of events, and late records always count. The watermarked hourly
variant finalises each hour once, appends it and forgets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.avro import decode_events
from wayfarer.functions.time import utc_hour
from wayfarer.operators.topic_reports import lag_aggregates_of
from wayfarer.sources import topics
from wayfarer.streaming.common import check_pairing, finish, snapshot_sink, with_trigger

HOURLY_SCHEMA = T.StructType(
    [T.StructField("hour", T.TimestampType(), True), T.StructField("events", T.LongType(), True)]
)
THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("records", T.LongType(), True),
        T.StructField("throughput", T.DoubleType(), True),
    ]
)
LAG_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType(), True),
        T.StructField("records", T.LongType(), True),
        T.StructField("late", T.LongType(), True),
        T.StructField("early", T.LongType(), True),
        T.StructField("max_lag_ms", T.LongType(), True),
        T.StructField("min_lag_ms", T.LongType(), True),
    ]
)


def _start_updates(agg: DataFrame, output: str, checkpoint: str, trigger: str | None,
                   wait: bool) -> StreamingQuery:
    check_pairing(agg.sparkSession, output, checkpoint)
    w = (
        agg.writeStream.outputMode("update")
        .foreachBatch(snapshot_sink(output))
        .option("checkpointLocation", checkpoint)
    )
    query = with_trigger(w, trigger).start()
    if wait:
        finish(agg.sparkSession, query)
    return query


def hourly_counts(records: DataFrame, output: str, checkpoint: str, topic: str = topics.MAIN_TOPIC,
                  trigger: str | None = None, wait: bool = True) -> StreamingQuery:
    """Events per UTC hour of event time, updated as events (late ones too) arrive."""
    events = decode_events(topics.topic_records(records, topic).select("value"))
    agg = events.groupBy(utc_hour(F.col("dateTime")).alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    return _start_updates(agg, output, checkpoint, trigger, wait)


def hourly_counts_watermarked(records: DataFrame, output: str, checkpoint: str,
                              topic: str = topics.MAIN_TOPIC, delay: str = "2 hours",
                              trigger: str | None = None, wait: bool = True) -> StreamingQuery:
    """Hourly counts emitted once per hour when the watermark (``delay`` behind
    the latest event time) passes its end; events older than the watermark
    are dropped. Appends to a Parquet folder."""
    check_pairing(records.sparkSession, output, checkpoint)
    events = decode_events(topics.topic_records(records, topic).select("value"))
    agg = (
        events.withWatermark("dateTime", delay)
        .groupBy(F.window("dateTime", "1 hour"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("window.start").alias("hour"), "events")
    )
    w = (
        agg.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    query = with_trigger(w, trigger).start()
    if wait:
        finish(records.sparkSession, query)
    return query


def throughput(records: DataFrame, output: str, checkpoint: str, topic: str = topics.MAIN_TOPIC,
               interval_seconds: int = 1, trigger: str | None = None,
               wait: bool = True) -> StreamingQuery:
    """Records per epoch-aligned window of record time, and records per second."""
    recs = topics.topic_records(records, topic)
    start = F.window("timestamp", f"{interval_seconds} seconds").start
    agg = recs.groupBy(start.alias("window_start")).agg(F.count(F.lit(1)).alias("records")).select(
        "window_start",
        (F.col("window_start") + F.make_interval(secs=F.lit(interval_seconds))).alias("window_end"),
        "records",
        F.round(F.col("records") / F.lit(float(interval_seconds)), 2).alias("throughput"),
    )
    return _start_updates(agg, output, checkpoint, trigger, wait)


def late_events(records: DataFrame, output: str, checkpoint: str, topic: str = topics.MAIN_TOPIC,
                trigger: str | None = None, wait: bool = True) -> StreamingQuery:
    """Per UTC hour of arrival: records, late and early events, largest and smallest lag."""
    recs = topics.topic_records(records, topic)
    decoded = decode_events(recs, keep=["timestamp"])
    agg = (
        decoded.groupBy(F.window("timestamp", "1 hour").start.alias("hour"))
        .agg(*lag_aggregates_of(F.unix_millis("timestamp") - F.unix_millis("dateTime")))
    )
    return _start_updates(agg, output, checkpoint, trigger, wait)
