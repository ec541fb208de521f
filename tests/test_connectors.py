"""Options handed to the cluster connectors (Kafka, the search server).

The connectors themselves are not on this machine; these tests pin the
options the jobs pass to them.
"""

import json

from wayfarer.functions.documents import index_mapping, split_index
from wayfarer.plans import index, publish
from wayfarer.sources import topics


def test_kafka_source_options():
    assert topics.kafka_options("b1:9092,b2:9092", "hotel-events") == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "hotel-events",
        "startingOffsets": "earliest",
    }
    per_partition = json.dumps({"hotel-events": {"0": 100, "1": -2}})
    assert topics.kafka_options("b:1", "hotel-events", per_partition)["startingOffsets"] == per_partition
    assert topics.parse_starting_offsets(per_partition) == {0: 100, 1: -2}


def test_producer_options():
    assert publish.PRODUCER_OPTIONS == {
        "kafka.acks": "1",
        "kafka.retries": "2",
        "kafka.batch.size": "16384",
        "kafka.linger.ms": "1",
        "kafka.buffer.memory": "33554432",
    }


def test_search_server_options():
    opts = index.connector_options("events/event", "es1:9200")
    assert opts == {
        "es.resource": "events/event",
        "es.nodes": "es1:9200",
        "es.nodes.wan.only": "true",
        "es.index.auto.create": "true",
        "es.mapping.date.rich": "false",
    }
    with_ids = index.connector_options("events", "es1:9200", id_column="id")
    assert with_ids["es.mapping.id"] == "id" and with_ids["es.mapping.exclude"] == "id"


def test_index_names_and_mapping():
    assert split_index("events/event") == ("events", "event")
    assert split_index("events") == ("events", None)
    props = index_mapping()["mappings"]["properties"]
    assert props["dateTime"] == {"type": "date", "format": "epoch_millis"}
    assert props["srchCi"] == {"type": "long"} and props["userId"] == {"type": "long"}
    assert props["origDestinationDistance"] == {"type": "float"}
    assert props["isBooking"] == {"type": "boolean"}
    assert len(props) == 24
    assert "event" in index_mapping("event")["mappings"]
