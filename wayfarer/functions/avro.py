"""Bare Avro datums of the event record, encoded and decoded on Arrow batches.

A payload is one Avro binary datum of the 24 event fields with no header,
schema id or compression: ints and longs as zig-zag varints, ``dateTime`` as a
long of epoch milliseconds, the stay dates as ints of epoch days, the distance
as 4 little-endian IEEE-754 bytes and booleans as one byte.

Spark has no built-in codec for bare datums without the separate Avro module.
In Spark SQL every field's position depends on the lengths of all earlier
varints, and reading a byte costs a substring plus a conversion, several
operations per payload byte; float bits have no direct conversion either.
The codec therefore runs as ``mapInArrow`` / ``arrow_udf`` over whole Arrow
record batches: NumPy loops over the 24 fields (and the at most ten bytes of
a varint), never over rows, so one batch of rows costs a few hundred
vectorised array operations.
Spark partitions the work as usual and only the payload column crosses into
Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.schema import EVENT_FIELDS

# Wire kind of each field: a zig-zag varint of at most 10 bytes ("long") or
# 5 bytes ("int", "date"), a 4-byte float or a 1-byte boolean.
_KIND_BY_TYPE = {
    T.TimestampType: "long",
    T.IntegerType: "int",
    T.DateType: "date",
    T.FloatType: "float",
    T.BooleanType: "bool",
}
FIELD_KINDS: list[tuple[str, str]] = [(n, _KIND_BY_TYPE[type(t)]) for n, t in EVENT_FIELDS]

# Payload status codes, in the order of STATUS_NAMES.
OK, EXTRA_BYTES, NULL, EMPTY, TRUNCATED, INVALID = range(6)
STATUS_NAMES = ["ok", "extra_bytes", "null", "empty", "truncated", "invalid"]
DECODABLE = ("ok", "extra_bytes")

#: Furthest time from 1970 that fits a timestamp in microseconds.
LAST_MILLIS = ((1 << 63) - 1) // 1000
_ARROW_TYPES = {
    "long": pa.timestamp("us", tz="UTC"),
    "int": pa.int32(),
    "date": pa.date32(),
    "float": pa.float32(),
    "bool": pa.bool_(),
}


class PayloadError(ValueError):
    """A payload that is null, empty, truncated or not a valid event datum."""


def _binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end offsets, validity and data bytes (padded) of a binary array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_binary(arr.type):
        off_type = np.int64
    elif pa.types.is_binary(arr.type):
        off_type = np.int32
    else:
        arr = arr.cast(pa.large_binary())
        off_type = np.int64
    n = len(arr)
    bufs = arr.buffers()
    width = np.dtype(off_type).itemsize
    offsets = np.frombuffer(bufs[1], dtype=off_type, count=n + 1, offset=arr.offset * width)
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    data = np.concatenate([raw, np.zeros(16, np.uint8)])
    if arr.null_count:
        valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    else:
        valid = np.ones(n, dtype=bool)
    return offsets[:-1], offsets[1:], valid, data


def decode_arrays(arr: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Decode a binary array of payloads.

    Returns one NumPy array per field (meaningless where the row is not
    decodable) and a status code per row. The fields are read in order and the
    first problem met decides the status: ``truncated`` when the bytes run out,
    ``invalid`` for an over-long varint, an int outside 32 bits or a boolean
    byte other than 0 or 1. A complete datum followed by more bytes is
    ``extra_bytes``; only its first datum is returned.
    """
    start, end, valid, data = _binary_parts(arr)
    n = len(start)
    status = np.full(n, OK, dtype=np.int8)
    status[~valid] = NULL
    status[valid & (end == start)] = EMPTY
    alive = status == OK
    pos = start.copy()
    out: dict[str, np.ndarray] = {}
    for name, kind in FIELD_KINDS:
        if kind in ("long", "int", "date"):
            max_bytes = 10 if kind == "long" else 5
            acc = np.zeros(n, dtype=np.uint64)
            done = np.zeros(n, dtype=bool)
            width = np.zeros(n, dtype=np.int64)
            for k in range(max_bytes):
                active = alive & ~done
                if not active.any():
                    break
                idx = pos + k
                short = active & (idx >= end)
                status[short] = TRUNCATED
                alive &= ~short
                active &= ~short
                b = data[np.where(active, idx, 0)]
                part = (b & 0x7F).astype(np.uint64) << np.uint64(7 * k)
                acc |= np.where(active, part, np.uint64(0))
                fin = active & (b < 0x80)
                done |= fin
                width[fin] = k + 1
            too_long = alive & ~done
            status[too_long] = INVALID
            alive &= ~too_long
            if kind != "long":
                wide = alive & (acc >= np.uint64(1 << 32))
                status[wide] = INVALID
                alive &= ~wide
            value = (acc >> np.uint64(1)).astype(np.int64) ^ -((acc & np.uint64(1)).astype(np.int64))
            out[name] = value if kind == "long" else value.astype(np.int32)
            pos = np.where(alive, pos + width, pos)
        elif kind == "float":
            short = alive & (pos + 4 > end)
            status[short] = TRUNCATED
            alive &= ~short
            at = np.where(alive, pos, 0)
            bits = (
                data[at].astype(np.uint32)
                | (data[at + 1].astype(np.uint32) << np.uint32(8))
                | (data[at + 2].astype(np.uint32) << np.uint32(16))
                | (data[at + 3].astype(np.uint32) << np.uint32(24))
            )
            out[name] = bits.view(np.float32)
            pos = np.where(alive, pos + 4, pos)
        else:  # bool
            short = alive & (pos >= end)
            status[short] = TRUNCATED
            alive &= ~short
            b = data[np.where(alive, pos, 0)]
            bad = alive & (b > 1)
            status[bad] = INVALID
            alive &= ~bad
            out[name] = b == 1
            pos = np.where(alive, pos + 1, pos)
    status[alive & (pos < end)] = EXTRA_BYTES
    return out, status


def _field_array(kind: str, values: np.ndarray, mask: np.ndarray | None) -> pa.Array:
    if kind == "long":
        values = values * 1000
    return pa.array(values, type=_ARROW_TYPES[kind], mask=mask)


def _describe(batch: pa.RecordBatch, row: int, keep: Sequence[str], status: str) -> str:
    where = ", ".join(f"{k}={batch.column(k)[row].as_py()!r}" for k in keep)
    return f"undecodable event payload ({status})" + (f" at {where}" if where else "")


def _decoder(payload: str, keep: Sequence[str], permissive: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields, status = decode_arrays(batch.column(payload))
            millis = fields["dateTime"]
            status[(status < NULL) & ((millis > LAST_MILLIS) | (millis < -LAST_MILLIS))] = INVALID
            bad = status >= NULL
            if not permissive and bad.any():
                row = int(np.argmax(bad))
                raise PayloadError(_describe(batch, row, keep, STATUS_NAMES[status[row]]))
            mask = bad if bad.any() else None
            cols = [batch.column(k) for k in keep]
            cols += [_field_array(kind, fields[name], mask) for name, kind in FIELD_KINDS]
            names = list(keep) + [name for name, _ in FIELD_KINDS]
            if permissive:
                cols.append(pa.array(np.array(STATUS_NAMES, dtype=object)[status], type=pa.string()))
                names.append("status")
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return decode


def decode_events(
    df: DataFrame,
    column: str = "value",
    keep: Sequence[str] = (),
    permissive: bool = False,
) -> DataFrame:
    """Decode a binary column of event payloads into the 24 typed fields.

    Only ``keep`` columns survive besides the fields, so select the columns a
    query needs before calling this: filters and pruning stop at the Python
    step. By default a null, empty, truncated or invalid payload fails the
    task, naming the record by its ``keep`` columns, and so does an event time
    beyond the range of Spark's timestamps, which counts as invalid here. With ``permissive`` the
    fields of such rows are null and a ``status`` column tells why.
    """
    keep = list(keep)
    if column in keep and isinstance(df.schema[column].dataType, T.BinaryType):
        # A kept payload column crosses into Python once and is decoded there.
        src, payload = df.select(*[F.col(k) for k in keep]), column
    else:
        src = df.select(*[F.col(k) for k in keep], F.col(column).cast("binary").alias("_payload"))
        payload = "_payload"
    fields = [src.schema[k] for k in keep] + [T.StructField(n, t, True) for n, t in EVENT_FIELDS]
    if permissive:
        fields.append(T.StructField("status", T.StringType(), True))
    return src.mapInArrow(_decoder(payload, keep, permissive), T.StructType(fields))


def _status_of(values: pa.Array) -> pa.Array:
    _, status = decode_arrays(values)
    return pa.array(np.array(STATUS_NAMES, dtype=object)[status], type=pa.string())


_status_udf = F.arrow_udf(_status_of, T.StringType())


def payload_status(c: Column) -> Column:
    """Status of each payload: ok, extra_bytes, null, empty, truncated or invalid."""
    return _status_udf(c)


# Encoding ---------------------------------------------------------------


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


def _varint_widths(z: np.ndarray, max_bytes: int) -> np.ndarray:
    width = np.ones(len(z), dtype=np.int64)
    for k in range(1, max_bytes):
        width += z >= np.uint64(1 << (7 * k))
    return width


def _numpy_of(arr: pa.Array, kind: str) -> np.ndarray:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if kind == "long":
        micros = arr.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64()).to_numpy(zero_copy_only=False)
        return np.floor_divide(micros, 1000)
    if kind == "date":
        return arr.cast(pa.int32()).to_numpy(zero_copy_only=False)
    if kind == "bool":
        return np.asarray(arr.to_numpy(zero_copy_only=False), dtype=np.uint8)
    if kind == "float":
        return np.asarray(arr.to_numpy(zero_copy_only=False), dtype=np.float32)
    return arr.to_numpy(zero_copy_only=False).astype(np.int64)


def encode_arrays(columns: Sequence[pa.Array]) -> pa.Array:
    """Encode the 24 field arrays (in wire order) as a binary array of datums.

    ``dateTime`` is truncated toward the earlier millisecond. A null in any
    field raises an error naming the field.
    """
    n = len(columns[0])
    parts = []
    for (name, kind), arr in zip(FIELD_KINDS, columns):
        if arr.null_count:
            raise PayloadError(f"null value in event field {name} cannot be encoded")
        v = _numpy_of(arr, kind)
        if kind == "float":
            raw = v.view(np.uint32)
            parts.append(("fixed", [(raw >> np.uint32(8 * i)) & np.uint32(0xFF) for i in range(4)], None))
        elif kind == "bool":
            parts.append(("fixed", [v], None))
        else:
            z = _zigzag(v)
            max_bytes = 10 if kind == "long" else 5
            parts.append(("varint", z, (_varint_widths(z, max_bytes), max_bytes)))
    lengths = np.zeros(n, dtype=np.int64)
    for kind, payload, extra in parts:
        lengths += extra[0] if kind == "varint" else len(payload)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    cursor = offsets[:-1].copy()
    for kind, payload, extra in parts:
        if kind == "fixed":
            for i, b in enumerate(payload):
                out[cursor + i] = b.astype(np.uint8)
            cursor += len(payload)
        else:
            widths, max_bytes = extra
            z = payload
            for k in range(max_bytes):
                m = widths > k
                if not m.any():
                    break
                byte = ((z >> np.uint64(7 * k)) & np.uint64(0x7F)).astype(np.uint8)
                byte |= np.where(widths > k + 1, np.uint8(0x80), np.uint8(0))
                out[cursor[m] + k] = byte[m]
            cursor += widths
    if offsets[-1] < 2**31 - 1:
        return pa.BinaryArray.from_buffers(
            pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)]
        )
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out)]
    )


def _encoder(fields: Sequence[str], keep: Sequence[str], value: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = encode_arrays([batch.column(f) for f in fields])
            cols = [batch.column(k) for k in keep] + [payload.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(cols, names=list(keep) + [value])

    return encode


def encode_events(df: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Encode the 24 event fields of each row as one bare Avro datum.

    Returns the ``keep`` columns plus the binary ``value``. Field columns are
    cast to their event types first, so wider inputs are accepted; a kept
    field that already has its event type crosses into Python only once. A
    null in any field fails the task, naming the field.
    """
    keep = list(keep)
    cols = [F.col(k) for k in keep]
    field_names = []
    for i, (name, dtype) in enumerate(EVENT_FIELDS):
        if name in keep and df.schema[name].dataType == dtype:
            field_names.append(name)
        else:
            cols.append(F.col(name).cast(dtype).alias(f"_f{i}"))
            field_names.append(f"_f{i}")
    src = df.select(*cols)
    schema = T.StructType(
        [src.schema[k] for k in keep] + [T.StructField(value, T.BinaryType(), True)]
    )
    return src.mapInArrow(_encoder(field_names, keep, value), schema)


def with_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Keep all columns of an event table and add the encoded datum."""
    return encode_events(df, keep=df.columns, value=value)
