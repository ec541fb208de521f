"""Streaming a topic into the search index.

Each micro-batch is decoded, shaped to index documents and written in bulk.
Without ids a replayed batch could repeat documents on a server; the offline
index folder skips batches that already committed. With ids taken from the
record position (``topic/partition/offset``) every replay, even from a new
checkpoint, overwrites the same documents.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.avro import decode_events
from wayfarer.functions.documents import index_documents
from wayfarer.plans.index import DOCS, ensure_index, write_documents, write_to_server
from wayfarer.sources import topics
from wayfarer.streaming.common import StreamCounter, check_pairing, finish, observe_count, run_counted, with_trigger


def position_id() -> F.Column:
    return F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def index_stream(
    docs: DataFrame,
    checkpoint: str,
    index: str = "events/event",
    root: str | None = None,
    nodes: str | None = None,
    id_column: str | None = None,
    trigger: str | None = None,
    wait: bool = True,
) -> tuple[StreamingQuery, StreamCounter]:
    """Write a stream of documents in bulk, batch by batch, to a search server or an index folder.

    ``nodes`` names the server's nodes (``"es1:9200,es2:9200"``); it creates a
    missing index itself. A batch that an interruption cut short is sent again,
    so without ids some of its documents can occur twice. An index folder at
    ``root`` skips batches that it holds already. The documents written are
    counted over all batches.
    """
    if (root is None) == (nodes is None):
        raise ValueError("give either the nodes of a search server or the root of an index folder")
    spark = docs.sparkSession
    # Batch ids restart with a new checkpoint; the checkpoint's token keeps
    # the parts of different checkpoints apart.
    token = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:8]
    if root is not None:
        if id_column is None:
            # Without ids a new checkpoint would index everything again.
            check_pairing(spark, f"{root.rstrip('/')}/{DOCS}", checkpoint)
        ensure_index(spark, root, index)

    def sink(df: DataFrame, batch_id: int) -> None:
        if nodes is not None:
            write_to_server(df, index, nodes, id_column)
        else:
            write_documents(df, root, index, id_column=id_column, part=f"{batch_id:012d}-{token}")

    def start():
        w = observe_count(docs).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
        return with_trigger(w, trigger).start()

    query, counter = run_counted(spark, start)
    if wait:
        finish(spark, query, counter)
    return query, counter


def stream_index(
    records: DataFrame,
    index_root: str | None,
    checkpoint: str,
    index: str = "events/event",
    topic: str = topics.MAIN_TOPIC,
    with_ids: bool = False,
    trigger: str | None = None,
    wait: bool = True,
    nodes: str | None = None,
    starting_offsets: str | dict = "latest",
    snapshot: DataFrame | None = None,
) -> tuple[StreamingQuery, StreamCounter]:
    """Index a topic stream: one document per record, with position ids if asked.

    The documents go to the search server at ``nodes``, or to the index folder
    ``index_root`` (see :func:`index_stream`). ``starting_offsets`` and
    ``snapshot`` say where a stream over a topic table begins on its first run
    (see :func:`topics.topic_stream`).
    """
    recs = topics.topic_stream(records, topic, checkpoint, starting_offsets, snapshot)
    keep = ["topic", "partition", "offset"] if with_ids else []
    docs = index_documents(decode_events(recs, keep=keep), keep=[position_id().alias("id")] if with_ids else [])
    return index_stream(docs, checkpoint, index, index_root, nodes, "id" if with_ids else None, trigger, wait)
