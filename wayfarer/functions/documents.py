"""Search-index documents of events, and the bulk format that carries them.

The index mapping types the 17 ints as longs, ``dateTime`` as a date in epoch
milliseconds, the stay dates as longs (epoch milliseconds of UTC midnight),
the distance as a float and the flags as booleans. The mapping is derived from
the event schema, like everything else here.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.schema import EVENT_FIELDS
from wayfarer.functions.time import date_millis, epoch_millis


def _doc_type(name: str, dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, (T.IntegerType, T.TimestampType, T.DateType)):
        return T.LongType()
    return dtype


DOCUMENT_SCHEMA = T.StructType([T.StructField(n, _doc_type(n, t), True) for n, t in EVENT_FIELDS])


def _mapping_type(dtype: T.DataType) -> dict:
    if isinstance(dtype, T.TimestampType):
        return {"type": "date", "format": "epoch_millis"}
    if isinstance(dtype, (T.IntegerType, T.DateType)):
        return {"type": "long"}
    if isinstance(dtype, T.FloatType):
        return {"type": "float"}
    return {"type": "boolean"}


def index_mapping(doc_type: str | None = None) -> dict:
    """The index mapping, optionally nested under a document type (older servers)."""
    props = {"properties": {n: _mapping_type(t) for n, t in EVENT_FIELDS}}
    return {"mappings": {doc_type: props} if doc_type else props}


def _doc_column(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return epoch_millis(c).cast("bigint")
    if isinstance(dtype, T.DateType):
        return date_millis(c)
    if isinstance(dtype, T.IntegerType):
        return c.cast("bigint")
    return c


def index_documents(events: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Shape events to index documents (typed columns), one per event."""
    return events.select(*keep, *[_doc_column(n, t).alias(n) for n, t in EVENT_FIELDS])


def split_index(index: str) -> tuple[str, str | None]:
    """``events/event`` to ``("events", "event")``; a bare name has no type."""
    name, _, doc_type = index.partition("/")
    return name, (doc_type or None)


def bulk_lines(documents: DataFrame, index: str, id_column: str | None = None) -> DataFrame:
    """Bulk-API text: each row holds an action line and its document line.

    Keeping both lines in one row means no file boundary can separate them.
    NaN distances are written as the string ``"NaN"``.
    """
    name, doc_type = split_index(index)
    meta = [F.lit("_index"), F.lit(name)]
    if doc_type:
        meta += [F.lit("_type"), F.lit(doc_type)]
    if id_column:
        meta += [F.lit("_id"), F.col(id_column)]
    action = F.to_json(F.struct(F.create_map(*meta).alias("index")))
    fields = [c for c in documents.columns if c != id_column]
    doc = F.to_json(F.struct(*[F.col(c) for c in fields]))
    return documents.select(F.concat_ws("\n", action, doc).alias("value"))


def mapping_json(doc_type: str | None = None) -> str:
    return json.dumps(index_mapping(doc_type), indent=2)
