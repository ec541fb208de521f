"""Live session counts: the same whatever the order, the batches and the restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.event_rows import START, random_events
from wayfarer import session
from wayfarer.functions.avro import encode_events
from wayfarer.functions.schema import TOPIC_COLUMNS
from wayfarer.plans import jobs
from wayfarer.sources import topics
from wayfarer.streaming.active_sessions import active_sessions, read_active_sessions


@pytest.fixture(scope="module")
def topic(spark):
    """Made-up records whose times are often exactly the gap before the newest one."""
    folder = random_events(9, 240, session.new_work_dir(spark, "test"))
    rng = random.Random(2)
    values = encode_events(spark.read.parquet(f"{folder}/hotel_events.parquet")).collect()
    rows = [
        (None, bytes(r[0]), topics.MAIN_TOPIC, i % 3, i // 3, START + dt.timedelta(minutes=rng.randint(0, 90)), 0)
        for i, r in enumerate(values)
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def expected(topic, gap=1800):
    from wayfarer.functions.avro import decode_events

    last = {}
    for r in decode_events(topic.select("timestamp", "value"), keep=["timestamp"]).collect():
        last[r.siteName, r.userId] = max(r.timestamp, last.get((r.siteName, r.userId), r.timestamp))
    newest = max(last.values())
    counts = {}
    for (site, _), time in last.items():
        if newest - time <= dt.timedelta(seconds=gap):
            counts[site] = counts.get(site, 0) + 1
    return sorted(counts.items())


@pytest.mark.parametrize(("order", "gap"), [("timestamp", 0), ("-timestamp", 1800), ("offset", 300)])
def test_order_batches_and_restarts_change_nothing(spark, topic, scratch, order, gap):
    by = F.desc("timestamp") if order == "-timestamp" else F.asc(order)
    rows = topic.orderBy(by, "partition", "offset").collect()
    source, out, checkpoint = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/checkpoint"
    for part in range(4):
        batch = spark.createDataFrame(rows[part * 80 : (part + 1) * 80], topic.schema).select(*TOPIC_COLUMNS)
        batch.repartition(2).write.mode("append").parquet(source)
        if part != 1:  # the second part waits and comes together with the third
            stream = topics.read_topic_table(spark, source, streaming=True, maxFilesPerTrigger=1 + part)
            active_sessions(stream, out, checkpoint, gap_seconds=gap, trigger="available_now")
    assert sorted(map(tuple, read_active_sessions(spark, out).collect())) == expected(topic, gap)
    # The state holds open sessions only.
    states = [spark.read.parquet(f"{out}/open/{name}").count() for name in sorted(session.list_dirs(spark, f"{out}/open"))]
    assert states[-1] == sum(n for _, n in expected(topic, gap))


def test_replayed_batch_and_new_checkpoint(spark, topic, scratch):
    topic.write.parquet(f"{scratch}/topic")
    stream = topics.read_topic_table(spark, f"{scratch}/topic", streaming=True)
    active_sessions(stream, f"{scratch}/out", f"{scratch}/checkpoint", trigger="available_now")
    with pytest.raises(ValueError):
        active_sessions(stream, f"{scratch}/out", f"{scratch}/other", trigger="available_now")


def test_job_on_the_topic(spark, sf001):
    main = topics.topic_records(topics.read_topic_table(spark, jobs.topic_path(sf001)))
    assert sorted(map(tuple, jobs.stream_active_sessions(spark, sf001).collect())) == expected(main)
