"""Reports over topic records: sizes, offsets, duplicates, lag and throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.avro import decode_events
from wayfarer.functions.time import utc_hour, utc_window
from wayfarer.operators.sequence import offset_gaps

LATE_MS = 3_600_000


def partition_payload_stats(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, null values, payload bytes, lengths and time range."""
    length = F.length("value")
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    ).withColumn("avg_bytes", F.col("payload_bytes") / F.col("records"))


def offset_gap_check(records: DataFrame) -> DataFrame:
    """Missing offset ranges and repeated offsets per (topic, partition)."""
    return offset_gaps(records.select("topic", "partition", "offset"), ["topic", "partition"])


def _first_record():
    return F.min(F.struct("timestamp", "partition", "offset")).alias("_first")


def _payload_digest() -> F.Column:
    """SHA-256 of the payload: equal digests mean equal payloads, at 32 bytes each."""
    return F.unhex(F.sha2("value", 256)).alias("digest")


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads sent two or more times within a topic, with where each first appeared.

    Grouped by a digest of the payload with partial aggregation, so a payload
    repeated in a large share of the topic still costs one partial row per
    task, and payloads are fetched for the repeated ones alone.
    """
    present = records.filter(F.col("value").isNotNull() & (F.length("value") > 0))
    grouped = present.groupBy("topic", _payload_digest()).agg(
        F.count(F.lit(1)).alias("copies"),
        _first_record(),
        F.count_distinct("partition").cast("int").alias("partitions"),
    )
    repeated = grouped.filter(F.col("copies") > 1).select(
        "topic", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"), "copies", "partitions"
    )
    values = present.select("topic", "partition", "offset", F.lower(F.hex("value")).alias("value_hex"))
    return repeated.join(values, ["topic", "partition", "offset"]).select(
        "topic", "value_hex", "copies", F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"), "partitions"
    )


def first_copies(records: DataFrame) -> DataFrame:
    """One record per distinct payload of a topic: the smallest (timestamp, partition, offset)."""
    digest = F.coalesce(_payload_digest(), F.lit(b"")).alias("digest")
    grouped = records.groupBy("topic", digest).agg(_first_record())
    first = grouped.select("topic", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"))
    return records.join(first, ["topic", "partition", "offset"], "left_semi").select(
        "topic", "partition", "offset", "timestamp", "value"
    )


def retry_dedup(records: DataFrame) -> DataFrame:
    """Decoded events of a topic keeping one record per distinct payload.

    Duplicates are dropped before decoding, so the codec sees each payload
    once. A null, empty or undecodable payload fails the job.
    """
    kept = first_copies(records)
    return decode_events(kept, keep=["topic", "partition", "offset"])


def lag_columns(decoded: DataFrame) -> DataFrame:
    lag = F.unix_millis("timestamp") - F.unix_millis("dateTime")
    return decoded.select(utc_hour(F.col("timestamp")).alias("hour"), lag.alias("lag"))


def lag_aggregates_of(lag) -> list:
    """Records, late and early counts, and lag extremes, for a lag column in ms."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > LATE_MS).alias("late"),
        F.count_if(lag < -LATE_MS).alias("early"),
        F.max(lag).alias("max_lag_ms"),
        F.min(lag).alias("min_lag_ms"),
    ]


def lag_aggregates():
    return lag_aggregates_of(F.col("lag"))


def event_lag_report(records: DataFrame) -> DataFrame:
    """Delay between event time and record time per UTC hour of record time."""
    decoded = decode_events(records, keep=["timestamp"])
    return lag_columns(decoded).groupBy("hour").agg(*lag_aggregates())


def throughput_per_interval(records: DataFrame, interval_seconds: int = 1) -> DataFrame:
    """Records per epoch-aligned window of record time and records per second.

    Throughput is rounded half up to two decimals.
    """
    start = utc_window(F.col("timestamp"), interval_seconds)
    per = records.groupBy(start.alias("window_start")).agg(F.count(F.lit(1)).alias("records"))
    return per.select(
        "window_start",
        (F.col("window_start") + F.make_interval(secs=F.lit(interval_seconds))).alias("window_end"),
        "records",
        F.round(F.col("records") / F.lit(float(interval_seconds)), 2).alias("throughput"),
    )
