"""Topic sources: a partitioned log of records, read as a table or a stream.

On a cluster the source is Kafka (``format="kafka"`` with
``kafka.bootstrap.servers`` and ``subscribe``); starting and ending positions
go to the source as options. Offline, and in tests, a *topic table* stands in:
Parquet files with the Kafka source's seven columns. Everything after the scan
is the same code, so the topic table also serves for replays and backfills.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer import session
from wayfarer.functions.schema import TOPIC_COLUMNS, TOPIC_SCHEMA

MAIN_TOPIC = "hotel-events"
EARLIEST = -2
LATEST = -1


def read_topic_table(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Read a topic table (a Parquet file or folder) as a table or a stream."""
    if streaming:
        records = session.table_stream(spark, path, TOPIC_SCHEMA, **options)
    else:
        records = spark.read.schema(TOPIC_SCHEMA).options(**options).parquet(path)
    # A table partitioned by topic yields that column last; restore the order.
    return records.select(*TOPIC_COLUMNS)


def kafka_options(brokers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for Spark's Kafka source, for use on a cluster with the Kafka module."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }


def read_kafka(spark: SparkSession, brokers: str, topic: str, starting_offsets: str | None = None,
               streaming: bool = False) -> DataFrame:
    """Read a Kafka topic, as a table (from ``earliest`` by default) or a
    stream (from ``latest`` by default), on a cluster with the Kafka module."""
    if starting_offsets is None:
        starting_offsets = "latest" if streaming else "earliest"
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**kafka_options(brokers, topic, starting_offsets)).load()


def topic_records(records: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """All records of one topic, every partition, the seven columns unchanged.

    The topic predicate reaches the Parquet scan as a pushed filter.
    """
    return records.filter(F.col("topic") == F.lit(topic)).select(*TOPIC_COLUMNS)


def payload_projection(records: DataFrame) -> DataFrame:
    """Keep only the payload bytes, named ``event``."""
    return records.select(F.col("value").cast("binary").alias("event"))


def parse_starting_offsets(spec: str | Mapping) -> dict[int, int] | str:
    """``earliest``, ``latest`` or a per-partition map (a dict or Kafka-style JSON).

    JSON may be ``{"topic": {"0": 100}}`` or ``{"0": 100}``; -2 means earliest
    and -1 latest.
    """
    if isinstance(spec, str):
        s = spec.strip()
        if s in ("earliest", "latest"):
            return s
        spec = json.loads(s)
    if spec and all(isinstance(v, Mapping) for v in spec.values()):
        if len(spec) != 1:
            raise ValueError("starting offsets name more than one topic")
        spec = next(iter(spec.values()))
    return {int(k): int(v) for k, v in spec.items()}


def end_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, end offset (largest plus one), records.

    A partial aggregate per task, so a partition holding most of the records
    does not load one task.
    """
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def offset_range_filter(bounds: Mapping[int, tuple[int | None, int | None]]) -> Column | None:
    """``(partition = p AND offset >= lo AND offset < hi) OR ...`` for the listed partitions."""
    clauses = []
    for p, (lo, hi) in bounds.items():
        c = F.col("partition") == F.lit(p)
        if lo is not None:
            c = c & (F.col("offset") >= F.lit(lo))
        if hi is not None:
            c = c & (F.col("offset") < F.lit(hi))
        clauses.append(c)
    if not clauses:
        return None
    out = clauses[0]
    for c in clauses[1:]:
        out = out | c
    return out


def read_from_offsets(records: DataFrame, starting: str | Mapping = "earliest") -> DataFrame:
    """Records of one topic from given per-partition starting offsets.

    Partitions missing from the map start at their first offset. ``latest``
    is rejected in batch, as Spark's Kafka source does, and so is a start
    outside ``[first offset, end offset]`` of its partition. The per-partition
    bounds are collected once (one row per partition, like the offset ranges
    a Kafka source plans on the driver) and become a filter that reaches the
    scan.
    """
    spec = parse_starting_offsets(starting)
    if spec == "earliest":
        return records
    if spec == "latest":
        raise ValueError("starting offsets 'latest' are not allowed in a batch query")
    assert isinstance(spec, dict)
    ends = {r["partition"]: (r["first_offset"], r["end_offset"]) for r in end_offsets(records).collect()}
    bounds: dict[int, tuple[int | None, int | None]] = {}
    for p, start in spec.items():
        if start == EARLIEST:
            continue
        if start == LATEST:
            raise ValueError("starting offset -1 (latest) is not allowed in a batch query")
        if p not in ends:
            raise ValueError(f"partition {p} has no records")
        first, end = ends[p]
        if start < first or start > end:
            raise ValueError(f"starting offset {start} of partition {p} is outside [{first}, {end}]")
        bounds[p] = (start, None)
    if not bounds:
        return records
    listed = list(bounds)
    keep_rest = ~F.col("partition").isin(listed)
    return records.filter(offset_range_filter(bounds) | keep_rest)


def consumer_lag(records: DataFrame, positions: Mapping[int, int]) -> DataFrame:
    """How far saved positions trail each partition's end.

    ``positions`` maps a partition to the next offset to read; a partition
    missing from it counts as not yet read (its first offset). One pass: end
    offsets and pending records are aggregated together; the positions are a
    literal map expression, bounded by the number of partitions.
    """
    if positions:
        pairs = [x for p, o in positions.items() for x in (F.lit(int(p)), F.lit(int(o)).cast("bigint"))]
        saved = F.try_element_at(F.create_map(*pairs), F.col("partition"))
    else:
        saved = F.lit(None).cast("bigint")
    per = records.select("partition", "offset", saved.alias("saved")).groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.first("saved", ignorenulls=True).alias("saved"),
        F.count_if(F.col("saved").isNull() | (F.col("offset") >= F.col("saved"))).alias("pending"),
    )
    position = F.coalesce(F.col("saved"), F.col("first_offset"))
    return per.select(
        "partition",
        position.alias("position"),
        "end_offset",
        F.greatest(F.col("end_offset") - position, F.lit(0)).alias("lag"),
        "pending",
    )


def stream_start(spark: SparkSession, snapshot: DataFrame, checkpoint: str,
                 starting: str | Mapping = "latest") -> Column | None:
    """Filter that starts a stream over a topic table at given positions.

    A Kafka source takes ``startingOffsets`` itself. A topic table has no
    such option, so the positions are fixed once: on the first run they are
    resolved against ``snapshot`` (a batch read of the topic; ``latest``
    means each partition's current end) and saved beside the checkpoint;
    restarts reuse the saved positions, so no record that arrived in between
    is skipped. Partitions unknown at the start are read from their first
    offset. Returns None when the stream starts at the beginning.
    """
    saved_path = f"{checkpoint.rstrip('/')}/starting_offsets.json"
    text = session.read_text(spark, saved_path)
    if text is None:
        spec = parse_starting_offsets(starting)
        if spec == "earliest":
            positions: dict[int, int] = {}
        elif spec == "latest":
            positions = {int(r["partition"]): int(r["end_offset"]) for r in end_offsets(snapshot).collect()}
        else:
            positions = {p: o for p, o in spec.items() if o != EARLIEST}
            if any(o == LATEST for o in positions.values()):
                ends = {int(r["partition"]): int(r["end_offset"]) for r in end_offsets(snapshot).collect()}
                positions = {p: (ends.get(p, 0) if o == LATEST else o) for p, o in positions.items()}
        session.write_text(spark, saved_path, json.dumps({str(p): o for p, o in positions.items()}))
    else:
        positions = {int(p): int(o) for p, o in json.loads(text).items()}
    if not positions:
        return None
    return offset_range_filter({p: (o, None) for p, o in positions.items()}) | ~F.col("partition").isin(list(positions))


def topic_stream(records: DataFrame, topic: str, checkpoint: str, starting: str | Mapping = "latest",
                 snapshot: DataFrame | None = None) -> DataFrame:
    """The records of one topic of a stream, from a starting position on.

    A Kafka source is positioned by its own ``startingOffsets``
    (:func:`read_kafka`, latest by default) and needs no ``snapshot``. For a
    stream over a topic table, ``snapshot`` is a batch read of the same table,
    against which ``starting`` is resolved on the first run; without it the
    stream starts at the beginning of the table.
    """
    recs = topic_records(records, topic)
    if snapshot is None:
        return recs
    start = stream_start(records.sparkSession, topic_records(snapshot, topic), checkpoint, starting)
    return recs if start is None else recs.filter(start)
