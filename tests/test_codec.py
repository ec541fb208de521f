"""The Arrow codec against golden bytes, hand-made faults and random extremes."""

import datetime as dt
import math
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfarer.functions import avro
from wayfarer.functions.schema import EVENT_COLUMNS

UTC = dt.timezone.utc
CANONICAL = [
    dt.datetime(2024, 1, 1, 0, 0, 0, 123000, tzinfo=UTC), 1, 2, 3, 4, 5, 6.0, 7, True, False, 8,
    dt.date(2024, 1, 1), dt.date(2024, 1, 2), 9, 10, 11, 12, 13, False, 14, 15, 16, 17, 18,
]
GOLDEN = "f6d18fa59863020406080a0000c0400e01001096b40298b402121416181a001c1e202224"


def arrays(rows):
    cols = list(zip(*rows))
    return [pa.array(list(c), type=avro._ARROW_TYPES[k]) for (_, k), c in zip(avro.FIELD_KINDS, cols)]


def encode_rows(rows):
    return avro.encode_arrays(arrays(rows))


def with_field(row, name, value):
    out = list(row)
    out[EVENT_COLUMNS.index(name)] = value
    return out


def test_canonical_event_encodes_to_golden_bytes():
    assert encode_rows([CANONICAL])[0].as_py().hex() == GOLDEN


@pytest.mark.parametrize(
    "value,hexed",
    [(0, "00"), (-1, "01"), (1, "02"), (63, "7e"), (-64, "7f"), (64, "8001"), (-65, "8101"),
     (2147483647, "feffffff0f"), (-2147483648, "ffffffff0f")],
)
def test_int_varints(value, hexed):
    payload = encode_rows([with_field(CANONICAL, "siteName", value)])[0].as_py().hex()
    assert payload[12:12 + len(hexed)] == hexed
    fields, status = avro.decode_arrays(pa.array([bytes.fromhex(payload)]))
    assert status[0] == avro.OK and fields["siteName"][0] == value


def statuses(payloads):
    _, status = avro.decode_arrays(pa.array(payloads, type=pa.binary()))
    return [avro.STATUS_NAMES[s] for s in status]


def test_fault_kinds():
    # Corrupted payloads made up for the test from the canonical datum.
    good = bytes.fromhex(GOLDEN)
    bad_bool = bytearray(good)
    bad_bool[16] = 2  # the isMobile byte of the canonical datum
    long_int = good[:6] + b"\xff\xff\xff\xff\xff\x01" + good[7:]
    wide_int = good[:6] + b"\xff\xff\xff\xff\x1f" + good[7:]
    assert statuses([good, None, b"", good[:-1], good[:3], bytes(bad_bool), long_int, wide_int, good + b"\x00"]) == [
        "ok", "null", "empty", "truncated", "truncated", "invalid", "invalid", "invalid", "extra_bytes",
    ]


def test_two_datums_decode_to_the_first():
    # Two datums back to back, made up for the test.
    two = bytes.fromhex(GOLDEN) + encode_rows([with_field(CANONICAL, "siteName", 99)])[0].as_py()
    fields, status = avro.decode_arrays(pa.array([two]))
    assert avro.STATUS_NAMES[status[0]] == "extra_bytes" and fields["siteName"][0] == 1


def test_null_field_fails_naming_it():
    arrs = arrays([CANONICAL])
    arrs[EVENT_COLUMNS.index("userId")] = pa.array([None], type=pa.int32())
    with pytest.raises(avro.PayloadError, match="userId"):
        avro.encode_arrays(arrs)


def test_microseconds_truncate_to_the_earlier_millisecond():
    row = with_field(CANONICAL, "dateTime", dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC))
    fields, _ = avro.decode_arrays(encode_rows([row]))
    assert fields["dateTime"][0] == -1


def float_bits(x):
    return struct.unpack("<I", struct.pack("<f", x))[0]


EXTREME_FLOATS = [0.0, -0.0, float("nan"), float("inf"), -float("inf"), 1e-45, -1e-45, 3.4028235e38, 6.0]


@settings(max_examples=60, deadline=None)
@given(
    ints=st.lists(st.integers(-(2**31), 2**31 - 1), min_size=17, max_size=17),
    ms=st.integers(-(2**41), 2**41),
    days=st.tuples(st.integers(-700000, 700000), st.integers(-700000, 700000)),
    dist=st.one_of(st.sampled_from(EXTREME_FLOATS), st.floats(width=32, allow_nan=True)),
    flags=st.tuples(st.booleans(), st.booleans(), st.booleans()),
)
def test_round_trip_is_exact(ints, ms, days, dist, flags):
    it, dit, fit = iter(ints), iter(days), iter(flags)
    cols = []
    for _, kind in avro.FIELD_KINDS:
        if kind == "long":
            cols.append(pa.array([ms * 1000], type=pa.timestamp("us", tz="UTC")))
        elif kind == "date":
            cols.append(pa.array(np.array([next(dit)], dtype=np.int32)).cast(pa.date32()))
        elif kind == "float":
            cols.append(pa.array(np.array([dist], dtype=np.float32)))
        elif kind == "bool":
            cols.append(pa.array([next(fit)]))
        else:
            cols.append(pa.array([next(it)], type=pa.int32()))
    fields, status = avro.decode_arrays(avro.encode_arrays(cols))
    assert status[0] == avro.OK
    assert fields["dateTime"][0] == ms
    assert [int(fields[n][0]) for n, k in avro.FIELD_KINDS if k == "date"] == list(days)
    got = float(fields["origDestinationDistance"][0])
    assert float_bits(got) == float_bits(dist) or (math.isnan(dist) and math.isnan(got))
    assert [int(fields[n][0]) for n, k in avro.FIELD_KINDS if k == "int"] == ints
    assert [bool(fields[n][0]) for n, k in avro.FIELD_KINDS if k == "bool"] == list(flags)


def test_spark_decode_fails_on_a_bad_payload(spark):
    # A truncated payload between two good ones, made up for the test.
    good = bytes.fromhex(GOLDEN)
    df = spark.createDataFrame([(0, good), (1, good[:5]), (2, good)], "offset long, value binary")
    with pytest.raises(Exception, match="truncated"):
        avro.decode_events(df, keep=["offset"]).collect()


def test_spark_round_trip_keeps_odd_rows_bitwise(spark, odd):
    events = spark.read.parquet(f"{odd}/hotel_events.parquet").select(*EVENT_COLUMNS)
    encoded = avro.encode_events(events, keep=EVENT_COLUMNS)
    decoded = avro.decode_events(encoded.select(*[F.col(c).alias("in_" + c) for c in EVENT_COLUMNS], "value"),
                                 keep=["in_" + c for c in EVENT_COLUMNS])
    d = F.col("origDestinationDistance")
    same = F.lit(True)
    for c in EVENT_COLUMNS:
        same = same & F.col("in_" + c).eqNullSafe(F.col(c))
    same = same & (d.cast("string") == F.col("in_origDestinationDistance").cast("string"))
    assert decoded.filter(~same).count() == 0
    assert decoded.count() == events.count()
