"""Topic messages: keyless ones from encoded events, and records keyed by user.

Keyless messages are spread round-robin over ``partitions``: the n-th message goes to
partition ``n mod P`` at offset ``n div P``, so partition sizes differ by at
most one and every partition's offsets run from 0 without gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.avro import decode_events, encode_events
from wayfarer.functions.schema import TOPIC_COLUMNS
from wayfarer.operators.sequence import dense_sequence


def address(df: DataFrame, topic: str, partitions: int, seq: str = "seq") -> DataFrame:
    """Add topic, null key, partition and offset from a dense sequence number."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.pmod(F.col(seq), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col(seq) / F.lit(partitions)).cast("bigint").alias("offset"),
        *[c for c in df.columns if c != seq],
    )


def message_envelope(events: DataFrame, topic: str, partitions: int = 3,
                     keep: list[str] | tuple = ()) -> DataFrame:
    """Encode each event and address it to ``topic`` as a keyless message.

    Rows are numbered before encoding: the numbering's counting pass then
    reads no columns at all, and the codec runs once. Numbering uses
    per-task counts (no sort, no shuffle of the rows); the input must be
    deterministic, such as a table scan.
    """
    numbered = dense_sequence(events)
    encoded = encode_events(numbered, keep=list(keep) + ["seq"])
    return address(encoded, topic, partitions)


def as_topic_records(messages: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """The seven topic record columns, with a create time for each message."""
    ts = timestamp if timestamp is not None else F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    return messages.select(
        "key", "value", "topic", "partition", "offset",
        ts.alias("timestamp"), F.lit(0).alias("timestampType"),
    ).select(*TOPIC_COLUMNS)


def keyed_by_user(records: DataFrame, topic: str, partitions: int = 6, chunk_seconds: int = 1) -> DataFrame:
    """Address topic records to ``topic`` so that a user's records share a partition, in order of time.

    Returns topic, key (the user id as text), value (unchanged), partition,
    offset, timestamp, source_partition and source_offset. Offsets count from 0
    without gaps and ascend by timestamp, source partition and source offset.
    They are numbered inside short chunks of record time, on top of the number of
    records in earlier chunks, so a partition is never sorted as a whole.
    """
    kept = records.select("value", "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    chunk = F.floor(F.unix_micros("timestamp") / (chunk_seconds * 1_000_000))
    dealt = decode_events(kept, keep=kept.columns).select(
        *kept.columns, "userId", F.pmod(F.xxhash64("userId"), F.lit(partitions)).cast("int").alias("partition"), chunk.alias("chunk")
    )
    before = Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("partition", "chunk").agg(F.count("*").alias("n"))
    starts = sizes.select("partition", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("partition", "chunk").orderBy("timestamp", "source_partition", "source_offset")
    return dealt.withColumn("place", F.row_number().over(inside)).join(starts, ["partition", "chunk"]).select(
        F.lit(topic).alias("topic"),
        F.col("userId").cast("string").cast("binary").alias("key"),
        "value",
        "partition",
        (F.col("start") + F.col("place") - 1).alias("offset"),
        "timestamp",
        "source_partition",
        "source_offset",
    )
