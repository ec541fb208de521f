"""Streaming archives of a topic into Parquet.

The file sink records committed batches in ``_spark_metadata`` and the
checkpoint records planned offsets, so a restarted query with the same
checkpoint neither loses nor repeats rows. The two must stay paired: an
output folder written under one checkpoint and resumed with a fresh one
would silently skip batches, so that pairing is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.avro import DECODABLE, decode_events
from wayfarer.functions.schema import EVENT_COLUMNS
from wayfarer.plans.archive import QUARANTINE_COLUMNS, split_payloads
from wayfarer.sources import topics
from wayfarer.streaming.common import (
    StreamCounter,
    check_pairing,
    finish,
    observe_count,
    run_counted,
    with_trigger,
    write_batch_once,
)


@dataclass
class StreamRun:
    query: StreamingQuery
    counter: StreamCounter

    @property
    def events(self) -> int:
        return self.counter.total


def stream_archive(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topic: str = topics.MAIN_TOPIC,
    trigger: str | None = None,
    query_name: str | None = None,
    wait: bool = True,
    starting_offsets: str | dict = "latest",
    snapshot: DataFrame | None = None,
) -> StreamRun:
    """Follow a topic stream and append its decoded events to a Parquet folder.

    Late and repeated events are all kept: no watermark, nothing dropped. A
    bad payload stops the query with its error, raised here when ``wait``.
    The cumulative count of events written is ``StreamRun.events``.
    ``starting_offsets`` and ``snapshot`` say where a stream over a topic table
    begins on its first run (see :func:`topics.topic_stream`).
    """
    spark = records.sparkSession
    check_pairing(spark, output, checkpoint)
    recs = topics.topic_stream(records, topic, checkpoint, starting_offsets, snapshot)
    events = observe_count(decode_events(recs.select("partition", "offset", "value"), keep=["partition", "offset"]))
    events = events.select(*EVENT_COLUMNS)

    def start():
        w = (
            events.writeStream.format("parquet")
            .outputMode("append")
            .option("path", output)
            .option("checkpointLocation", checkpoint)
        )
        if query_name:
            w = w.queryName(query_name)
        return with_trigger(w, trigger).start()

    query, counter = run_counted(spark, start)
    if wait:
        finish(spark, query, counter)
    return StreamRun(query, counter)


def stream_quarantine(
    records: DataFrame,
    archive_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    topic: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Stream a topic: decodable events to the archive, the other records
    (status, payload hex) to a quarantine. One query and one checkpoint feed
    both folders; each batch is written to both at most once."""
    for folder in (archive_dir, quarantine_dir):
        check_pairing(records.sparkSession, folder, checkpoint)
    decoded = split_payloads(topics.topic_records(records, topic))

    def sink(df: DataFrame, batch_id: int) -> None:
        bad = df.filter(~F.col("status").isin(*DECODABLE)).select(*QUARANTINE_COLUMNS)
        good = df.filter(F.col("status").isin(*DECODABLE)).select(*EVENT_COLUMNS)
        write_batch_once(bad, quarantine_dir, batch_id)
        write_batch_once(good, archive_dir, batch_id)

    w = decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query = with_trigger(w, trigger).start()
    finish(records.sparkSession, query)
    return query
