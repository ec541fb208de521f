"""Pieces shared by the streaming jobs: triggers, counters and snapshot sinks."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from wayfarer import session


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``available_now`` (drain what is there, then stop), ``once``, a
    processing-time interval such as ``"10 seconds"``, or None for Spark's
    default of starting each batch as soon as the previous one ends."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


class StreamCounter(StreamingQueryListener):
    """Sums an observed metric over the batches of one query run.

    Each batch id counts once, so a batch re-planned after a restart within
    the same run is not added twice; a batch with no new records adds zero.
    Batches of other queries of the session are told apart by ``query_id``.
    """

    def __init__(self, metric: str = "events", column: str = "events"):
        self.metric = metric
        self.column = column
        self.query_id: str | None = None
        self._seen: dict[tuple[str, int], int] = {}
        self._lock = threading.Lock()

    @property
    def total(self) -> int:
        with self._lock:
            return sum(n for (query, _), n in self._seen.items() if query == self.query_id)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        row = p.observedMetrics.get(self.metric)
        if row is None:
            return
        with self._lock:
            self._seen[str(p.id), int(p.batchId)] = int(row[self.column] or 0)

    def add_progress(self, progress: dict) -> None:
        """Take a batch's metric from a progress report (``query.recentProgress``)."""
        row = (progress.get("observedMetrics") or {}).get(self.metric)
        if row is None:
            return
        value = row[self.column] if not isinstance(row, dict) else row.get(self.column)
        with self._lock:
            self._seen.setdefault((str(progress["id"]), int(progress["batchId"])), int(value or 0))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def check_pairing(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse an output folder with committed batches under a new checkpoint.

    Batches are recognised by a file sink's ``_spark_metadata`` or by the
    per-batch folders (``batch=`` or ``part=``) that ``foreachBatch`` sinks
    here write: a new checkpoint restarts batch ids, so such a folder would
    silently skip or mix batches.
    """
    out = output.rstrip("/")
    has_output = session.exists(spark, f"{out}/_spark_metadata") or any(
        d.startswith(("batch=", "part=")) for d in session.list_dirs(spark, out)
    )
    has_checkpoint = session.exists(spark, f"{checkpoint.rstrip('/')}/commits")
    if has_output and not has_checkpoint:
        raise ValueError(
            f"{output} already holds batches of another checkpoint; resume with that "
            "checkpoint or write to a new folder"
        )


def observe_count(df: DataFrame, metric: str = "events") -> DataFrame:
    return df.observe(metric, F.count(F.lit(1)).alias("events"))


def run_counted(spark: SparkSession, start, metric: str = "events") -> tuple[StreamingQuery, StreamCounter]:
    """Start a query (``start`` returns it) with a counter listening to it."""
    counter = StreamCounter(metric)
    spark.streams.addListener(counter)
    query = start()
    counter.query_id = str(query.id)
    return query, counter


def finish(spark: SparkSession, query: StreamingQuery, counter: StreamingQueryListener | None = None) -> None:
    """Block until the query ends, rethrowing its failure; then drop the listener."""
    try:
        query.awaitTermination()
        # Listener events arrive asynchronously; the query's own recent
        # progress fills in any batch whose event has not arrived yet.
        if isinstance(counter, StreamCounter):
            for progress in query.recentProgress:
                counter.add_progress(progress)
    finally:
        if counter is not None:
            spark.streams.removeListener(counter)


# Per-batch sinks ------------------------------------------------------------


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> bool:
    """Write one micro-batch to ``path/batch=<id>`` unless that batch already
    committed (a replay after a restart), giving exactly-once output. What an
    attempt that died left in the batch's own folder is replaced.
    Returns whether it wrote."""
    spark = df.sparkSession
    target = batch_folder(path, batch_id)
    if session.exists(spark, f"{target}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def snapshot_sink(path: str):
    """foreachBatch function keeping each batch's output (a complete result,
    or the rows an update-mode query changed) in its own folder."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch_once(df, path, batch_id)

    return sink


def read_latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current result of an update-mode query kept by :func:`snapshot_sink`:
    for each key, the row from the latest committed batch that changed it.

    This reads every batch folder; for a stream that runs for months, write
    the result of this function to a new folder now and then and read from
    there plus the batches after it.
    """
    if not session.exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(schema.fields + [T.StructField("batch", T.LongType(), True)])
    rows = spark.read.schema(with_batch).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*[f.name for f in schema.fields])
