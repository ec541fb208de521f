"""Archive jobs: topics and exports into typed Parquet folders.

Every job reads its input with Spark, decodes or types it on the executors,
and writes with Spark's commit protocol, so a failed job leaves no visible
partial output. Outputs that evolve over several runs (incremental archives,
compacted archives) publish a run or version only after its data is
committed.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import session
from wayfarer.functions.avro import DECODABLE, decode_events
from wayfarer.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA, text_date_columns
from wayfarer.functions.time import utc_date
from wayfarer.sources import topics

POSITION_KEYS = ["topic", "partition", "offset"]


@dataclass
class ArchiveResult:
    path: str
    events: int


def read_archive(spark: SparkSession, *paths: str) -> DataFrame:
    """Read an event archive, given as folders or files, back with the event schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(*paths)


#: More parts than this are not read one by one, as each needs planning of its own.
MOST_PARTS = 100


def read_in_even_parts(spark: SparkSession, path: str, parts: int) -> DataFrame:
    """Read a Parquet table so that coalescing it to ``parts`` tasks gives them about equal shares.

    Coalescing joins neighbouring splits, which Spark sorts by size, so one
    task can get nearly all rows. Here whole files are dealt out in turn, the
    largest first, and read part by part. The table is read as it is for more
    than ``MOST_PARTS`` parts, where a few large files can't be dealt out
    evenly, and where Spark reads other files than those listed.
    """
    table = spark.read.parquet(path)
    if not 1 < parts <= MOST_PARTS:
        return table
    files = sorted(session.data_files(spark, path), key=lambda file: file[1], reverse=True)
    share = sum(size for _, size in files) / parts
    if sum(size for _, size in files[::parts]) > 1.5 * share or len(files) != len(table.inputFiles()):
        return table
    reader = spark.read.schema(table.schema).option("basePath", path)
    dealt = [[name for name, _ in files[i::parts]] for i in range(min(parts, len(files)))]
    return reduce(DataFrame.unionAll, [reader.parquet(*names) for names in dealt])


def write_archive(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write events as Parquet. ``files`` caps the data files by coalescing
    tasks (no shuffle); leave it unset for large outputs, as it also caps the
    parallelism of the whole stage that feeds the write."""
    if files is not None:
        df = df.coalesce(files)
    df.write.mode(mode).parquet(path)


def count_while_writing(df: DataFrame, name: str = "events") -> tuple[DataFrame, Observation]:
    """Attach an observed row count, filled in when the write completes.

    The count is an aggregate of the rows reaching the sink in the same job:
    no second pass, and only successful task attempts contribute.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("events")), obs


def archive_topic(
    records: DataFrame,
    output: str,
    topic: str = topics.MAIN_TOPIC,
    starting_offsets: str | dict = "earliest",
    files: int | None = None,
) -> ArchiveResult:
    """Decode every record of one topic and write the events as a new Parquet folder.

    Fails if the output exists (leaving it unchanged), or if any payload of
    the topic is null, empty, truncated or invalid. Message metadata is
    dropped. Returns the folder and the number of events written.
    """
    chosen = topics.read_from_offsets(topics.topic_records(records, topic), starting_offsets)
    # Positions ride along only to name a failing record in the error.
    events = decode_events(chosen.select("partition", "offset", "value"), keep=["partition", "offset"])
    observed, obs = count_while_writing(events.select(*EVENT_COLUMNS))
    write_archive(observed, output, files=files)
    return ArchiveResult(output, int(obs.get.get("events", 0)))


def archive_by_day(events: DataFrame, output: str) -> DataFrame:
    """Write events with one folder per UTC event date (``eventDate=YYYY-MM-DD``).

    Rows are rebalanced by date before the write: adaptive execution gives a
    large day several tasks and small days one together, so the number of files
    follows the size of the days, not tasks times days. Day queries then read
    only their folder through partition pruning.
    """
    dated = events.withColumn("eventDate", utc_date(F.col("dateTime")))
    dated.hint("rebalance", F.col("eventDate")).write.mode("errorifexists").partitionBy(
        "eventDate"
    ).parquet(output)
    return read_by_day(events.sparkSession, output)


DAY_ARCHIVE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("eventDate", T.DateType(), True)])


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAY_ARCHIVE_SCHEMA).parquet(path)


# Versioned archives -------------------------------------------------------

POINTERS = "_versions"
KEPT_FILES = "_kept_files"


def write_version(df: DataFrame, root: str, files: int | None = None, repartition: int | None = None,
                  kept_files: Sequence[str] = ()) -> str:
    """Write a new version folder under ``root`` and make it current.

    ``kept_files`` names data files of earlier versions, relative to ``root``,
    that belong to the new version as they are.

    A version becomes current when a new numbered pointer file naming it is
    created in ``_versions``, after its data is committed. Pointer files are
    only ever created, never overwritten, so a reader resolving the highest
    number sees either the old or the new version, whole.
    """
    spark = df.sparkSession
    name = f"v={uuid.uuid4().hex[:16]}"
    path = f"{root.rstrip('/')}/{name}"
    if repartition is not None:
        df = df.repartition(repartition)
    write_archive(df, path, files=files)
    if kept_files:
        session.write_text(spark, f"{path}/{KEPT_FILES}", "\n".join(kept_files))
    pointers = session.list_files(spark, f"{root.rstrip('/')}/{POINTERS}")
    number = max((int(p) for p in pointers), default=0) + 1
    session.write_text(spark, f"{root.rstrip('/')}/{POINTERS}/{number:012d}", name)
    return path


def current_version(spark: SparkSession, root: str) -> str:
    pointers = session.list_files(spark, f"{root.rstrip('/')}/{POINTERS}")
    if not pointers:
        raise FileNotFoundError(f"{root} has no current version")
    latest = max(pointers, key=int)
    name = session.read_text(spark, f"{root.rstrip('/')}/{POINTERS}/{latest}")
    return f"{root.rstrip('/')}/{name.strip()}"


def version_paths(spark: SparkSession, root: str) -> list[str]:
    """The folder of the current version and the files of earlier ones that it kept."""
    path = current_version(spark, root)
    kept = session.read_text(spark, f"{path}/{KEPT_FILES}") or ""
    return [path, *(f"{root.rstrip('/')}/{name}" for name in kept.splitlines())]


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    return read_archive(spark, *version_paths(spark, root))


def compact(spark: SparkSession, root: str, files: int | None = None,
            target_file_bytes: int = 256 << 20) -> str:
    """Rewrite the current version of an archive into fewer, larger files.

    The file count is ``files`` or the current size divided by
    ``target_file_bytes``. Tasks are coalesced, not shuffled: each output
    task concatenates whole input splits, so rows (NaN and -0.0 included)
    are copied as they are.
    """
    src = version_paths(spark, root)
    if files is None:
        size = sum(n for path in src for _, n in session.data_files(spark, path))
        files = max(1, math.ceil(size / target_file_bytes))
    return write_version(read_archive(spark, *src), root, files=files)


# Incremental archive -------------------------------------------------------

_POSITIONS = T.StructType(
    [
        T.StructField("run", T.StringType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("end_offset", T.LongType(), False),
    ]
)
INCREMENTAL_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
    ]
    + EVENT_SCHEMA.fields
)


def _saved_positions(spark: SparkSession, positions_dir: str, topic: str) -> tuple[dict[int, int], list[str]]:
    if not session.exists(spark, positions_dir):
        return {}, []
    saved = spark.read.schema(_POSITIONS).parquet(positions_dir).filter(F.col("topic") == topic)
    rows = saved.groupBy("partition").agg(F.max("end_offset").alias("end")).collect()
    runs = [r["run"] for r in saved.select("run").distinct().collect()]
    return {r["partition"]: r["end"] for r in rows}, runs


def archive_increment(
    spark: SparkSession,
    records: DataFrame,
    archive_dir: str,
    positions_dir: str,
    topic: str = topics.MAIN_TOPIC,
) -> ArchiveResult:
    """Archive the records after the positions saved by the last successful run.

    Only records at or after the saved positions are read. The end offsets
    are fixed first (one row per partition), so records that arrive during
    the run wait for the next one. Events are written to a new
    run folder; the new positions are saved only after that write commits,
    and readers see only runs with saved positions. A failed run therefore
    leaves archive and positions as before, and a run with nothing new writes
    nothing.
    """
    recs = topics.topic_records(records, topic)
    saved, _ = _saved_positions(spark, positions_dir, topic)
    # Only records at or after the saved positions are read: the offset
    # bounds reach the scan, so row groups of earlier runs are skipped.
    if saved:
        newer = topics.offset_range_filter({p: (o, None) for p, o in saved.items()})
        recs = recs.filter(newer | ~F.col("partition").isin(list(saved)))
    ends = {r["partition"]: (r["first_offset"], r["end_offset"]) for r in topics.end_offsets(recs).collect()}
    bounds = {}
    for p, (first, end) in ends.items():
        start = saved.get(p, first)
        if end > start:
            bounds[p] = (start, end)
    if not bounds:
        return ArchiveResult(archive_dir, 0)
    batch = recs.filter(topics.offset_range_filter(bounds))
    events = decode_events(batch, keep=POSITION_KEYS)
    observed, obs = count_while_writing(events)
    run = f"{len(_saved_positions(spark, positions_dir, topic)[1]) + 1:08d}-{uuid.uuid4().hex[:8]}"
    write_archive(observed, f"{archive_dir.rstrip('/')}/run={run}")
    new_positions = {**saved, **{p: end for p, (_, end) in bounds.items()}}
    rows = [(topic, int(p), int(e)) for p, e in sorted(new_positions.items())]
    spark.createDataFrame(rows, T.StructType(_POSITIONS.fields[1:])).coalesce(1).write.mode("errorifexists").parquet(
        f"{positions_dir.rstrip('/')}/run={run}"
    )
    return ArchiveResult(archive_dir, int(obs.get.get("events", 0)))


def read_increments(spark: SparkSession, archive_dir: str, positions_dir: str,
                    topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """The incremental archive as committed: runs with saved positions only."""
    _, runs = _saved_positions(spark, positions_dir, topic)
    schema = T.StructType(INCREMENTAL_SCHEMA.fields + [T.StructField("run", T.StringType(), True)])
    if not runs:
        return spark.createDataFrame([], INCREMENTAL_SCHEMA)
    data = spark.read.schema(schema).parquet(archive_dir)
    return data.filter(F.col("run").isin(runs)).select(*[f.name for f in INCREMENTAL_SCHEMA.fields])


# Quarantine ---------------------------------------------------------------

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "status", "value_hex"]


def split_payloads(records: DataFrame) -> DataFrame:
    """Decode permissively: positions, status, the 24 fields and the payload as hex."""
    decoded = decode_events(records, keep=POSITION_KEYS + ["value"], permissive=True)
    return decoded.withColumn("value_hex", F.lower(F.hex("value"))).drop("value")


def archive_with_quarantine(records: DataFrame, archive_dir: str, quarantine_dir: str) -> tuple[int, int]:
    """Archive decodable records (first datum) and set the others aside with their fault.

    Each write is one narrow pass over the records, so nothing is held on the
    executors. The quarantine comes first: an archive never stands without it.
    """
    decoded = split_payloads(records)
    good = decoded.filter(F.col("status").isin(*DECODABLE)).select(*EVENT_COLUMNS)
    bad = decoded.filter(~F.col("status").isin(*DECODABLE)).select(*QUARANTINE_COLUMNS)
    return _write_both(good, archive_dir, bad, quarantine_dir)


def _write_both(good: DataFrame, archive_dir: str, bad: DataFrame, quarantine_dir: str) -> tuple[int, int]:
    bad, obs_bad = count_while_writing(bad)
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    good, obs_good = count_while_writing(good)
    write_archive(good, archive_dir)
    return int(obs_good.get.get("events", 0)), int(obs_bad.get.get("events", 0))


# Legacy import ------------------------------------------------------------


def legacy_reason() -> F.Column:
    """Name of the first field, in column order, that is null or does not parse."""
    typed = {c: f"_t_{c}" for c in EVENT_COLUMNS}
    return F.coalesce(
        *[
            F.when(
                F.col(typed[c]).isNull(),
                F.when(F.col(c).isNull(), F.lit(f"{c}: null")).otherwise(F.lit(f"{c}: unparseable")),
            )
            for c in EVENT_COLUMNS
        ]
    )


def type_legacy(legacy: DataFrame) -> DataFrame:
    """Raw legacy columns, their typed versions (``_t_`` prefix) and the rejection reason."""
    typed = legacy.select(
        *EVENT_COLUMNS,
        *[col.alias(f"_t_{c}") for c, col in zip(EVENT_COLUMNS, text_date_columns())],
    )
    return typed.withColumn("reason", legacy_reason())


def import_legacy(legacy: DataFrame, archive_dir: str, quarantine_dir: str) -> tuple[int, int]:
    """Type the text-date export into the archive; rows that cannot be typed go,
    unchanged and with the reason, to a quarantine folder."""
    typed = type_legacy(legacy)
    good = typed.filter(F.col("reason").isNull()).select(*[F.col(f"_t_{c}").alias(c) for c in EVENT_COLUMNS])
    bad = typed.filter(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")
    return _write_both(good, archive_dir, bad, quarantine_dir)
