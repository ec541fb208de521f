"""Payload statuses and values of the vectorized codec against a plain
row-at-a-time reader of the wire format."""

import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wayfarer.functions import avro


def read_one(payload):
    """Status and field values of one payload, reading byte by byte."""
    if payload is None:
        return "null", None
    if len(payload) == 0:
        return "empty", None
    pos = 0
    values = []
    for _, kind in avro.FIELD_KINDS:
        if kind in ("int", "date", "long"):
            limit = 10 if kind == "long" else 5
            acc = 0
            for k in range(limit):
                if pos >= len(payload):
                    return "truncated", None
                b = payload[pos]
                pos += 1
                acc |= (b & 0x7F) << (7 * k)
                if b < 0x80:
                    break
            else:
                return "invalid", None
            acc &= (1 << 64) - 1
            if kind != "long" and acc >= 1 << 32:
                return "invalid", None
            values.append((acc >> 1) ^ -(acc & 1))
        elif kind == "float":
            if pos + 4 > len(payload):
                return "truncated", None
            values.append(struct.unpack("<I", payload[pos:pos + 4])[0])
            pos += 4
        else:
            if pos >= len(payload):
                return "truncated", None
            if payload[pos] > 1:
                return "invalid", None
            values.append(payload[pos])
            pos += 1
    return ("ok" if pos == len(payload) else "extra_bytes"), values


def vectorized(payloads):
    fields, status = avro.decode_arrays(pa.array(payloads, type=pa.binary()))
    out = []
    for i, s in enumerate(status):
        name = avro.STATUS_NAMES[s]
        if name not in avro.DECODABLE:
            out.append((name, None))
            continue
        vals = []
        for n, kind in avro.FIELD_KINDS:
            v = fields[n][i]
            if kind == "float":
                vals.append(int(v.view("uint32")))
            else:
                vals.append(int(v))
        out.append((name, vals))
    return out


GOOD = bytes.fromhex("f6d18fa59863020406080a0000c0400e01001096b40298b402121416181a001c1e202224")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.binary(max_size=80),
    st.integers(0, len(GOOD)).map(lambda n: GOOD[:n]),
    st.tuples(st.integers(0, len(GOOD) - 1), st.integers(0, 255)).map(
        lambda t: GOOD[:t[0]] + bytes([t[1]]) + GOOD[t[0] + 1:]),
    st.binary(max_size=8).map(lambda b: GOOD + b),
), min_size=1, max_size=30))
def test_statuses_and_values_match_a_plain_reader(payloads):
    # Random, truncated, mutated and padded payloads, all made up for the test.
    assert vectorized(payloads) == [read_one(p) for p in payloads]


def test_staging_topic_matches_a_plain_reader(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/topic_messages.parquet").select("value").collect()
    payloads = [None if r["value"] is None else bytes(r["value"]) for r in recs]
    assert vectorized(payloads) == [read_one(p) for p in payloads]
