"""The hotel event record and the column-level conversions around it.

One flat 24-field record describes a hotel search or booking. Its field order
is also the Avro wire order, so every encoder, decoder and projection in the
package derives from ``EVENT_FIELDS`` below.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 24 event fields in wire order, with their Spark types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("dateTime", T.TimestampType()),
    ("siteName", T.IntegerType()),
    ("posaContinent", T.IntegerType()),
    ("userLocationCountry", T.IntegerType()),
    ("userLocationRegion", T.IntegerType()),
    ("userLocationCity", T.IntegerType()),
    ("origDestinationDistance", T.FloatType()),
    ("userId", T.IntegerType()),
    ("isMobile", T.BooleanType()),
    ("isPackage", T.BooleanType()),
    ("channel", T.IntegerType()),
    ("srchCi", T.DateType()),
    ("srchCo", T.DateType()),
    ("srchAdultsCnt", T.IntegerType()),
    ("srchChildrenCnt", T.IntegerType()),
    ("srchRmCnt", T.IntegerType()),
    ("srchDestinationId", T.IntegerType()),
    ("srchDestinationTypeId", T.IntegerType()),
    ("isBooking", T.BooleanType()),
    ("cnt", T.IntegerType()),
    ("hotelContinent", T.IntegerType()),
    ("hotelCountry", T.IntegerType()),
    ("hotelMarket", T.IntegerType()),
    ("hotelCluster", T.IntegerType()),
]

EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Columns of a topic record, as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

DISTANCE = "origDestinationDistance"


def event_columns() -> list[Column]:
    return [F.col(c) for c in EVENT_COLUMNS]


def _utc_fields_timestamp(c: Column) -> Column:
    """A zone-less timestamp read as UTC wall-clock time (its fields, not the
    session time zone, decide the instant)."""
    micros = F.second(c).cast("decimal(12,0)") * F.lit(1_000_000) + F.date_format(c, "SSSSSS").cast("decimal(12,0)")
    secs = (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), secs, F.lit("UTC"))


def _fitting(c: F.Column, name: str, source: T.DataType, dtype: T.DataType) -> F.Column:
    """The value in the field's type; an error that names the field if the type cannot hold it."""
    if source == dtype:
        return c
    typed = c.try_cast(dtype)
    fits = typed.isNotNull()
    if isinstance(source, T.NumericType):
        if isinstance(dtype, T.FloatType):
            fits &= (F.abs(typed) < float("inf")) | (F.abs(c.cast("double")) == float("inf")) | F.isnan(c.cast("double"))
        else:
            fits &= F.coalesce(typed.try_cast(source) == c, F.lit(False))
    return F.when(fits, typed).otherwise(F.raise_error(F.lit(f"value does not fit event field {name}")))


def typed_events(df: DataFrame) -> DataFrame:
    """Give a table the 24 event fields in wire order and type, failing on nulls.

    The input may hold the fields in any order, as wider or text types, and
    with extra columns; extras are dropped. A value that does not fit its field,
    such as 1.5 or 2**40 for an int, raises whatever the session's ANSI setting.
    A double distance is rounded to a float, unless it is beyond a float's range. Text
    and zone-less times are read as UTC. A null in any field, or a text time
    that does not parse, raises an error that names the field.
    """
    cols = []
    for name, dtype in EVENT_FIELDS:
        c = F.col(name)
        source = df.schema[name].dataType
        if isinstance(dtype, T.TimestampType) and isinstance(source, T.StringType):
            typed = parse_text_time(c)
            checked = F.when(typed.isNull(), F.raise_error(F.lit(f"unparseable time in event field {name}")))
            value = checked.otherwise(typed)
        elif isinstance(dtype, T.TimestampType) and isinstance(source, T.TimestampNTZType):
            value = _utc_fields_timestamp(c)
        else:
            value = _fitting(c, name, source, dtype)
        cols.append(
            F.when(c.isNull(), F.raise_error(F.lit(f"null value in event field {name}")))
            .otherwise(value)
            .alias(name)
        )
    return df.select(*cols)


def _snake(name: str) -> str:
    return re.sub(r"([A-Z])", r"_\1", name).lower()


SNAKE_CASE = {name: _snake(name) for name in EVENT_COLUMNS}


def snake_case(df: DataFrame) -> DataFrame:
    """Rename the event fields to snake case (``srchCi`` to ``srch_ci``)."""
    return df.withColumnsRenamed({k: v for k, v in SNAKE_CASE.items() if k in df.columns})


def camel_case(df: DataFrame) -> DataFrame:
    """Inverse of :func:`snake_case`."""
    return df.withColumnsRenamed({v: k for k, v in SNAKE_CASE.items() if v in df.columns})


def negative_zero(c: Column) -> Column:
    """True where a float column holds -0.0.

    Spark normalises -0.0 to 0.0 when grouping or joining, so code that must
    tell them apart (bitwise row equality) carries this flag as an extra key.
    """
    return (c == 0) & F.startswith(c.cast("string"), F.lit("-"))


def bitwise_event_key() -> list[Column]:
    """Grouping columns under which two events are equal exactly when all 24
    fields are bit-for-bit equal (NaN equals NaN, -0.0 differs from 0.0)."""
    return event_columns() + [negative_zero(F.col(DISTANCE)).alias("_negzero")]


def restore_negative_zero(df: DataFrame) -> DataFrame:
    """Undo Spark's -0.0 normalisation after grouping by :func:`bitwise_event_key`."""
    d = F.col(DISTANCE)
    return df.withColumn(DISTANCE, F.when(F.col("_negzero"), -F.abs(d)).otherwise(d)).drop("_negzero")


# Text formats of the text-date variant of the record.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
TEXT_DATE_FORMAT = "yyyy-MM-dd"
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?$"
_TIME_SHAPE_GROUPS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{3}))?$"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _floor_div(c: Column, unit: int) -> Column:
    return ((c - F.pmod(c, F.lit(unit))) / F.lit(unit)).cast("bigint")


def utc_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of a timestamp in UTC, whatever the session time zone."""
    from wayfarer.functions.time import MICROS_PER_DAY, utc_date

    of_day = F.pmod(F.unix_micros(c), F.lit(MICROS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d.%03d",
        F.date_format(utc_date(c), TEXT_DATE_FORMAT),
        _floor_div(of_day, 3_600_000_000),
        F.pmod(_floor_div(of_day, 60_000_000), F.lit(60)),
        F.pmod(_floor_div(of_day, 1_000_000), F.lit(60)),
        F.pmod(_floor_div(of_day, 1_000), F.lit(1000)),
    )


def to_text_dates(df: DataFrame) -> DataFrame:
    """Convert typed events to the text-date variant.

    ``dateTime`` becomes ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, the stay dates
    ``yyyy-MM-dd`` and the float distance widens exactly to double.
    """
    replace = {
        "dateTime": utc_text(F.col("dateTime")),
        "srchCi": F.date_format("srchCi", TEXT_DATE_FORMAT),
        "srchCo": F.date_format("srchCo", TEXT_DATE_FORMAT),
        DISTANCE: F.col(DISTANCE).cast("double"),
    }
    return df.select(*[replace.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS])


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_text_time(c: Column) -> Column:
    """Strict parse of a UTC event time string; null when it does not fit.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with optional ``.SSS`` and a space or
    ``T`` separator, after trimming white space. Impossible calendar days and
    times give null. The fields are assembled in UTC, so the result does not
    depend on the session time zone.
    """
    s = strip_space(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _TIME_SHAPE_GROUPS, i).try_cast("int")

    millis = F.coalesce(part(7), F.lit(0))
    thousandths = (part(6) * F.lit(1000) + millis).cast("decimal(12,0)")
    seconds = (thousandths / F.lit(1000).cast("decimal(4,0)")).try_cast("decimal(8,6)")
    made = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), seconds, F.lit("UTC"))
    return F.when(s.rlike(_TIME_SHAPE) & (part(6) < 60), made)


def parse_text_date(c: Column) -> Column:
    """Strict parse of a ``yyyy-MM-dd`` date string; null when it does not fit."""
    s = strip_space(c)
    return F.when(s.rlike(_DATE_SHAPE), F.try_to_date(s, TEXT_DATE_FORMAT))


def text_date_columns() -> list[Column]:
    """The 24 fields of a text-date row typed as events (unnamed expressions,
    in field order); unparseable times and dates become null."""
    out = []
    for name, dtype in EVENT_FIELDS:
        c = F.col(name)
        if name == "dateTime":
            out.append(parse_text_time(c))
        elif name in ("srchCi", "srchCo"):
            out.append(parse_text_date(c))
        elif name == DISTANCE:
            out.append(c.cast("float"))
        else:
            out.append(c.cast(dtype))
    return out


def from_text_dates(df: DataFrame) -> DataFrame:
    """Convert text-date rows to typed events, leaving unparseable values null."""
    return df.select(*[c.alias(name) for c, name in zip(text_date_columns(), EVENT_COLUMNS)])
