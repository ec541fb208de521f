"""Dropping producer retries from a topic stream.

A record is a retry when another record of the topic carries a byte-identical
payload, a record time at most ``window`` earlier (or equal), and a smaller
(timestamp, partition, offset).

Each micro-batch is reduced to *units*: the copies of one payload within one
minute, of which only the first can be anything but a retry. The units of every
batch are kept in a table by hour of record time. A new batch is compared with
the units of the hours around its own records alone, so a record is never
dropped for being late, and a batch costs the same however old the stream is. However
hot a payload is, it has one unit for each minute and batch.

When a copy arrives late but earlier in record time, a record that was kept
before can turn out to be a retry. Its position is then written as retracted;
the archive is the kept records minus the retracted ones, whatever the order of
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfarer import session
from wayfarer.functions.avro import decode_events
from wayfarer.sources import topics
from wayfarer.streaming.common import check_pairing, finish, with_trigger, write_batch_once

HOUR_MS = 3_600_000
POSITION = ["partition", "offset"]
_UNITS = "digest binary, first struct<ts: bigint, partition: int, offset: bigint>, last bigint, kept boolean, hour bigint, batch bigint"


def payload_units(records: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Copies of a payload within one minute (or the window, if shorter): (digest, first, last, hour).

    ``first`` is the earliest copy's time and position, ``last`` the latest time.
    The digest is SHA-256, so equal digests mean equal payloads.
    """
    ts = F.unix_millis("timestamp")
    chunk = min(60_000, max(window_ms, 1))
    return (
        records.select(F.unhex(F.sha2("value", 256)).alias("digest"), ts.alias("ts"), *POSITION)
        .groupBy("digest", F.floor(F.col("ts") / chunk).alias("chunk"))
        .agg(F.min(F.struct("ts", *POSITION)).alias("first"), F.max("ts").alias("last"))
        .select("digest", "first", "last", F.floor(F.col("first.ts") / HOUR_MS).alias("hour"))
    )


def _units_around(spark: SparkSession, seen: str, hours: list[int], reach: int, before_batch: int) -> DataFrame:
    """Units of earlier batches in the given hours and up to ``reach`` hours around them."""
    wanted = sorted({h + d for h in hours for d in range(-reach, reach + 1)})
    present = set(session.list_dirs(spark, seen))
    paths = [f"{seen}/hour={h}" for h in wanted if f"hour={h}" in present]
    if not paths:
        return spark.createDataFrame([], _UNITS)
    return spark.read.schema(_UNITS).option("basePath", seen).parquet(*paths).where(F.col("batch") < before_batch)


def split_retries(records: DataFrame, seen: str, batch_id: int, window_ms: int = HOUR_MS) -> tuple[DataFrame, DataFrame]:
    """Positions to keep of a micro-batch, and positions kept earlier that it turns into retries.

    ``seen`` is the folder of the units of all batches; those of this batch are
    added. A batch that is run again finds the same and replaces its own units.
    """
    spark = records.sparkSession
    fresh = session.checkpointed(payload_units(records, window_ms))
    hours = [r.hour for r in fresh.select("hour").distinct().collect()]
    reach = -(-window_ms // HOUR_MS)
    known = _units_around(spark, seen, hours, reach, batch_id)
    both = fresh.select("digest", "first", "last", F.lit(False).alias("kept"), "hour", F.lit(batch_id).cast("bigint").alias("batch"))
    both = both.unionByName(known)
    earlier = Window.partitionBy("digest").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last").over(earlier) >= F.col("first.ts") - window_ms, F.lit(False))
    decided = session.checkpointed(both.withColumn("retry", covered & F.col("digest").isNotNull()))
    own = F.col("batch") == batch_id
    (
        decided.where(own).withColumn("kept", ~F.col("retry")).select("digest", "first", "last", "kept", "hour", "batch")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(seen)
    )
    position = [F.col(f"first.{c}").alias(c) for c in POSITION]
    return decided.where(own & ~F.col("retry")).select(*position), decided.where(~own & F.col("kept") & F.col("retry")).select(*position)


def stream_without_retries(records: DataFrame, output: str, checkpoint: str,
                           topic: str = topics.MAIN_TOPIC, trigger: str | None = None,
                           wait: bool = True, window_ms: int = HOUR_MS) -> StreamingQuery:
    """Archive a topic stream without producer retries: positions plus the 24 fields.

    Each micro-batch writes the kept events to ``output/archive`` and the
    retracted positions to ``output/retracted`` (each batch written once);
    :func:`read_without_retries` gives the archive minus the retractions.
    """
    spark = records.sparkSession
    check_pairing(spark, f"{output}/archive", checkpoint)
    check_pairing(spark, f"{output}/retracted", checkpoint)

    def sink(df: DataFrame, batch_id: int) -> None:
        kept, retracted = split_retries(df, f"{output}/seen", batch_id, window_ms)
        events = decode_events(df.join(kept, POSITION, "left_semi"), keep=["topic", *POSITION])
        write_batch_once(events, f"{output}/archive", batch_id)
        write_batch_once(retracted.select(F.lit(topic).alias("topic"), *POSITION), f"{output}/retracted", batch_id)

    w = topics.topic_records(records, topic).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query = with_trigger(w, trigger).start()
    if wait:
        finish(spark, query)
    return query


def read_without_retries(spark: SparkSession, output: str) -> DataFrame:
    """The deduplicated archive: kept events whose position was not retracted."""
    from wayfarer.plans.archive import INCREMENTAL_SCHEMA

    kept = spark.read.schema(INCREMENTAL_SCHEMA).parquet(f"{output}/archive")
    positions = T.StructType(INCREMENTAL_SCHEMA.fields[:3])
    if not session.exists(spark, f"{output}/retracted"):
        return kept
    gone = spark.read.schema(positions).parquet(f"{output}/retracted")
    return kept.join(gone, ["topic", "partition", "offset"], "left_anti")
