"""Random hotel events as column expressions of a row id.

Every field is drawn from its own 64-bit hash of ``(seed, field, id)``
(``xxhash64``), so the same (seed, anchor, id) gives the same event whatever
the number of tasks, and generation is plain projection on ``spark.range``:
whole-stage generated code, no Python, no shuffle.

Draws follow the producer's random source: ints over the full 32-bit range,
any float bit pattern (NaN, infinities, -0.0 and subnormals included),
booleans either way, ``dateTime`` the anchor plus whole seconds in
[-3600, 3600] (so it keeps the anchor's millisecond part) and each stay date
the UTC date of the anchor plus its own such draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.schema import EVENT_FIELDS

JITTER_SECONDS = 3600


def draw(seed: int, field: int, id_col: Column) -> Column:
    """A 64-bit hash of (seed, field, id)."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(field).cast("int"), id_col)


def _int32(h: Column) -> Column:
    return F.shiftright(h, 32).cast("int")


def bits_to_float(bits: Column) -> Column:
    """The float whose IEEE-754 bit pattern is the low 32 bits of ``bits``."""
    b = F.pmod(bits, F.lit(1 << 32))
    sign = F.when(F.shiftright(b, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(b, 23).bitwiseAND(F.lit(0xFF))
    mant = b.bitwiseAND(F.lit(0x7FFFFF)).cast("double")
    normal = sign * (F.lit(1.0) + mant / F.lit(float(1 << 23))) * F.pow(F.lit(2.0), exp - F.lit(127))
    subnormal = sign * mant * F.pow(F.lit(2.0), F.lit(-149.0))
    special = F.when(mant == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return (
        F.when(exp == 0, subnormal).when(exp == 255, special).otherwise(normal).cast("float")
    )


def jittered_millis(anchor_ms: int, h: Column) -> Column:
    seconds = F.pmod(h, F.lit(2 * JITTER_SECONDS + 1)) - F.lit(JITTER_SECONDS)
    return F.lit(anchor_ms).cast("bigint") + seconds * F.lit(1000)


def utc_date_of_millis(ms: Column) -> Column:
    day_ms = F.lit(86_400_000)
    return F.date_from_unix_date(((ms - F.pmod(ms, day_ms)) / day_ms).cast("int"))


def event_columns(seed: int, anchor_ms: int, id_col: Column | None = None) -> list[Column]:
    """The 24 event fields, named and typed as the event record, drawn for each id."""
    id_col = F.col("id") if id_col is None else id_col
    cols = []
    for i, (name, dtype) in enumerate(EVENT_FIELDS):
        h = draw(seed, i, id_col)
        if isinstance(dtype, T.TimestampType):
            c = F.timestamp_millis(jittered_millis(anchor_ms, h))
        elif isinstance(dtype, T.DateType):
            c = utc_date_of_millis(jittered_millis(anchor_ms, h))
        elif isinstance(dtype, T.FloatType):
            c = bits_to_float(h)
        elif isinstance(dtype, T.BooleanType):
            c = h.bitwiseAND(F.lit(1)) == 1
        else:
            c = _int32(h)
        cols.append(c.alias(name))
    return cols


def jittered_timestamp(seed: int, field: int, anchor_ms: int, id_col: Column) -> Column:
    """The anchor plus a whole number of seconds in [-3600, 3600], drawn per id."""
    return F.timestamp_millis(jittered_millis(anchor_ms, draw(seed, field, id_col)))


def jittered_date(seed: int, field: int, anchor_ms: int, id_col: Column) -> Column:
    """The UTC date of the anchor plus its own draw of whole seconds in [-3600, 3600]."""
    return utc_date_of_millis(jittered_millis(anchor_ms, draw(seed, field, id_col)))
