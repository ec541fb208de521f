"""The codec against the Apache Avro library that ships with Spark.

A round trip alone would hide an encoder and decoder that agree with each
other but not with Avro. Here the library writes each event (given as an Avro
JSON datum) on the driver, and the bytes must equal ours. NaN distances have
no Avro JSON form and are covered by the golden and round-trip tests.
"""

import json
import math

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import avro
from wayfarer.functions.schema import EVENT_COLUMNS

AVRO_TYPES = {"long": "long", "int": "int", "date": "int", "float": "float", "bool": "boolean"}


@pytest.fixture(scope="module")
def library_encoder(spark):
    jvm = spark.sparkContext._jvm
    schema_json = json.dumps(
        {"type": "record", "name": "Event",
         "fields": [{"name": n, "type": AVRO_TYPES[k]} for n, k in avro.FIELD_KINDS]}
    )
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    writer = jvm.org.apache.avro.generic.GenericDatumWriter(schema)

    def encode(datum: dict) -> bytes:
        decoder = jvm.org.apache.avro.io.DecoderFactory.get().jsonDecoder(schema, json.dumps(datum))
        record = reader.read(None, decoder)
        out = jvm.java.io.ByteArrayOutputStream()
        encoder = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(out, None)
        writer.write(record, encoder)
        encoder.flush()
        return bytes(out.toByteArray())

    return encode


def test_encoder_matches_the_avro_library(spark, odd, library_encoder):
    events = spark.read.parquet(f"{odd}/hotel_events.parquet").filter(~F.isnan("origDestinationDistance"))
    extremes = events.filter(
        (F.col("srchDestinationId").isin(-1, 2147483647, -2147483648))
        | (F.year("dateTime") < 1971) | (F.year("srchCi") < 1971) | (F.year("srchCo") > 2099)
        | (F.col("origDestinationDistance") == 0) | (F.abs("origDestinationDistance") < 1e-37)
        | (F.abs("origDestinationDistance") > 1e38)
    ).limit(150)
    sample = extremes.unionByName(events.limit(150))
    wired = sample.select(
        (F.unix_micros("dateTime") - F.pmod(F.unix_micros("dateTime"), F.lit(1000))).alias("_ms"),
        F.unix_date("srchCi").alias("_ci"),
        F.unix_date("srchCo").alias("_co"),
        *EVENT_COLUMNS,
    )
    encoded = avro.encode_events(wired, keep=["_ms", "_ci", "_co"] + EVENT_COLUMNS).collect()
    assert len(encoded) >= 150
    for row in encoded:
        datum = {c: row[c] for c in EVENT_COLUMNS}
        datum["dateTime"] = row["_ms"] // 1000
        datum["srchCi"] = row["_ci"]
        datum["srchCo"] = row["_co"]
        assert not math.isnan(datum["origDestinationDistance"])
        assert bytes(row["value"]) == library_encoder(datum)
