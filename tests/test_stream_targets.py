"""Streams into the search server and Kafka: what reaches the connectors, and where streams start."""

import pytest

from tests.test_jobs import records, same_multiset
from wayfarer.functions import avro, documents
from wayfarer.plans import archive, index, jobs, publish
from wayfarer.sources import topics
from wayfarer.streaming import index as stream_index
from wayfarer.streaming import rate


def same_documents(sent, events):
    docs = documents.index_documents(events)
    return sent.exceptAll(docs).count() == 0 and docs.exceptAll(sent).count() == 0


@pytest.fixture()
def server(monkeypatch):
    """Stands in for the search server's connector and keeps what each batch would send."""
    batches = []

    def write(docs, name, nodes, id_column=None):
        batches.append((index.connector_options(name, nodes, id_column), docs.collect()))

    def read(spark, name, nodes):
        return spark.createDataFrame([d[: len(documents.DOCUMENT_SCHEMA)] for _, docs in batches for d in docs], documents.DOCUMENT_SCHEMA)

    monkeypatch.setattr(stream_index, "write_to_server", write)
    monkeypatch.setattr(index, "read_from_server", read)
    return batches


def test_topic_streams_to_the_search_server(spark, sf0001, scratch, server):
    source = topics.read_topic_table(spark, jobs.topic_path(sf0001), streaming=True)
    _, counter = stream_index.stream_index(
        source, None, f"{scratch}/c", "hotels/event", nodes="es1:9200", with_ids=True, trigger="available_now"
    )
    main = topics.topic_records(records(spark, sf0001))
    options, docs = server[0]
    assert (options["es.resource"], options["es.nodes"], options["es.mapping.id"]) == ("hotels/event", "es1:9200", "id")
    assert options["es.index.auto.create"] == "true"
    assert counter.total == main.count() == len({d.id for _, sent in server for d in sent})
    stream_index.stream_index(source, None, f"{scratch}/c", "hotels/event", nodes="es1:9200", with_ids=True, trigger="available_now")
    assert sum(len(sent) for _, sent in server) == main.count()


def test_archived_events_stream_to_the_search_server(spark, sf0001, scratch, server):
    sent = jobs.index_stream_sink(spark, sf0001, nodes="es1:9200", checkpoint=scratch)
    assert len(server) == 1
    assert same_documents(sent, spark.read.parquet(f"{sf0001}/hotel_events.parquet"))


def test_index_job_feeds_the_search_server(spark, sf0001, scratch, server):
    events = avro.decode_events(topics.topic_records(records(spark, sf0001)).select("value"))
    for _ in range(2):  # the second run finds nothing new
        assert same_documents(jobs.stream_index_job(spark, sf0001, nodes="es1:9200", checkpoint=scratch), events)


def test_a_stream_has_one_target(spark, sf0001, scratch):
    docs = documents.index_documents(jobs._archive_stream(spark, sf0001))
    for target in ({}, {"root": f"{scratch}/i", "nodes": "es1:9200"}):
        with pytest.raises(ValueError):
            stream_index.index_stream(docs, f"{scratch}/c", **target)


def test_index_stream_from_latest(spark, sf0001, scratch):
    """The first run fixes the position and finds nothing; the next one takes what came since."""
    main = topics.topic_records(records(spark, sf0001))
    later = main.where("offset >= 200")
    main.where("offset < 200").write.parquet(f"{scratch}/t/part=1")

    def follow():
        read = {streaming: topics.read_topic_table(spark, f"{scratch}/t", streaming, recursiveFileLookup="true") for streaming in (True, False)}
        _, counter = stream_index.stream_index(read[True], f"{scratch}/i", f"{scratch}/c", snapshot=read[False], trigger="available_now")
        return counter.total

    assert follow() == 0
    later.write.parquet(f"{scratch}/t/part=2")
    assert follow() == later.count() == index.read_index(spark, f"{scratch}/i").count()


def test_archive_job_resumes_and_starts_from_latest(spark, sf0001, scratch):
    folders = {"output": f"{scratch}/o", "checkpoint": f"{scratch}/c"}
    assert jobs.stream_archive_job(spark, sf0001, **folders, starting_offsets="latest").count() == 0
    full = {"output": f"{scratch}/p", "checkpoint": f"{scratch}/d"}
    events = avro.decode_events(topics.topic_records(records(spark, sf0001)).select("value"))
    for _ in range(2):
        assert same_multiset(jobs.stream_archive_job(spark, sf0001, **full), events)


def test_paced_publishing_to_kafka(spark, scratch, monkeypatch):
    sent = []
    monkeypatch.setattr(publish, "write_kafka", lambda messages, brokers, options=None: sent.append((brokers, messages.collect())))
    rate.run_rate_limited(spark, None, scratch, n=250, per_batch=100, interval="1 seconds", topic="events", brokers="b:9092")
    assert [len(rows) for _, rows in sent if rows] == [100, 100, 50]
    assert {b for b, _ in sent} == {"b:9092"} and {r.topic for _, rows in sent for r in rows} == {"events"}
