"""Open user sessions per site, counted live from a topic stream.

A session is open while the newest record of the whole topic is at most the gap
later than the session's last record. So all there is to remember is the time of
each user's last record on a site, and only for users whose session is open:
whatever has closed can only be opened again by a newer record. Each micro-batch
writes this small table anew and the counts that follow from it, and drops the
table of two batches ago. Maximums don't depend on order, so late records,
other batches and restarts give the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer import session
from wayfarer.functions.avro import decode_events
from wayfarer.sources import topics
from wayfarer.streaming.common import batch_folder, check_pairing, finish, with_trigger, write_batch_once

STATE_SCHEMA = "siteName int, userId int, last timestamp"
COUNT_SCHEMA = "siteName int, open_sessions bigint"


def _committed(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches that were written whole, in order."""
    batches = (name for name in session.list_dirs(spark, folder) if name.startswith("batch="))
    return sorted(int(b[6:]) for b in batches if session.exists(spark, f"{folder}/{b}/_SUCCESS"))


def still_open(last_records: DataFrame, gap_seconds: int) -> DataFrame:
    """Of the last records per site and user, those at most the gap older than the newest of all."""
    newest = last_records.agg(F.max("last").alias("newest"))
    open_from = F.col("newest") - F.make_dt_interval(secs=F.lit(gap_seconds))
    # The newest time is one row.
    return last_records.join(F.broadcast(newest), F.col("last") >= open_from).drop("newest")


def active_sessions(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topic: str = topics.MAIN_TOPIC,
    gap_seconds: int = 30 * 60,
    trigger: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the number of open sessions per site current as records arrive.

    ``output`` gets the counts of each batch in ``counts`` and the open
    sessions themselves in ``open``; read them with :func:`read_active_sessions`.
    A bad payload stops the query. Run it again with the same folders to
    resume; a replayed batch changes nothing.
    """
    spark, output = records.sparkSession, output.rstrip("/")
    state, counts = f"{output}/open", f"{output}/counts"
    check_pairing(spark, counts, checkpoint)
    seen = decode_events(topics.topic_records(records, topic).select("timestamp", "value"), keep=["timestamp"])
    written = set()

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [b for b in _committed(spark, state) if b < batch_id]
        last = batch.groupBy("siteName", "userId").agg(F.max("timestamp").alias("last"))
        if earlier:
            before = spark.read.schema(STATE_SCHEMA).parquet(batch_folder(state, earlier[-1]))
            last = before.unionByName(last).groupBy("siteName", "userId").agg(F.max("last").alias("last"))
        if write_batch_once(still_open(session.checkpointed(last), gap_seconds), state, batch_id):
            written.add(batch_id)
        now = spark.read.schema(STATE_SCHEMA).parquet(batch_folder(state, batch_id))
        write_batch_once(now.groupBy("siteName").agg(F.count("*").alias("open_sessions")), counts, batch_id)
        # A replay needs the state before its own batch, so the last two stay.
        for old in earlier[:-1]:
            if old in written:
                session.remove_own_folder(spark, batch_folder(state, old))
                written.remove(old)

    writer = seen.select("siteName", "userId", "timestamp").writeStream.foreachBatch(sink)
    query = with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
    if wait:
        finish(spark, query)
    return query


def read_active_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The latest counts: (siteName, open_sessions), a row for each site with an open session."""
    counts = f"{output.rstrip('/')}/counts"
    batches = _committed(spark, counts)
    if not batches:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(batch_folder(counts, batches[-1]))


#: The counts after a whole topic, in DuckDB, over its decoded events and their record times.
ACTIVE_SESSIONS_SQL = """
WITH last AS (SELECT siteName, userId, max(timestamp) AS last FROM decoded GROUP BY 1, 2)
SELECT siteName, count(*) AS open_sessions FROM last
WHERE last >= (SELECT max(last) FROM last) - INTERVAL 30 MINUTE GROUP BY 1
"""
