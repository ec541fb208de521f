"""Search-index targets: documents written in bulk, with or without ids.

On a cluster the target is the search server through its Spark connector
(``format="es"``: ``es.nodes``, ``es.nodes.wan.only=true``,
``es.index.auto.create=true``, ``es.mapping.date.rich=false`` and, for ids,
``es.mapping.id``). Offline the target is an *index folder*: the mapping in
``_mapping.json`` and documents as JSON lines, one object per document with
its ``_id`` when it has one. A document id makes writes idempotent: reading
an index keeps one document per id, as the server would after overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import session
from wayfarer.functions.documents import DOCUMENT_SCHEMA, mapping_json, split_index

MAPPING_FILE = "_mapping.json"
DOCS = "docs"
STORED_SCHEMA = T.StructType([T.StructField("_id", T.StringType(), True)] + DOCUMENT_SCHEMA.fields)


def connector_options(index: str, nodes: str, id_column: str | None = None) -> dict[str, str]:
    """Options for the search server's Spark connector on a cluster."""
    opts = {
        "es.resource": index,
        "es.nodes": nodes,
        "es.nodes.wan.only": "true",
        "es.index.auto.create": "true",
        "es.mapping.date.rich": "false",
    }
    if id_column:
        opts["es.mapping.id"] = id_column
        opts["es.mapping.exclude"] = id_column
    return opts


def ensure_index(spark: SparkSession, root: str, index: str) -> bool:
    """Create the index folder's mapping if missing; True when it was created."""
    path = f"{root.rstrip('/')}/{MAPPING_FILE}"
    if session.exists(spark, path):
        return False
    _, doc_type = split_index(index)
    try:
        session.write_text(spark, path, mapping_json(doc_type))
    except FileExistsError:
        return False
    return True


def _stored(docs: DataFrame, id_column: str | None) -> DataFrame:
    ident = F.col(id_column).cast("string") if id_column else F.lit(None).cast("string")
    return docs.select(ident.alias("_id"), *[F.col(f.name) for f in DOCUMENT_SCHEMA.fields])


def write_documents(docs: DataFrame, root: str, index: str, id_column: str | None = None,
                    part: str | None = None) -> None:
    """Append documents to an index folder in bulk (one JSON line each).

    ``part`` names a sub-folder for one write (a stream's batch id); a part
    that already committed is skipped, so replaying a batch writes nothing
    twice, and what an attempt that died left in the part is replaced.
    """
    spark = docs.sparkSession
    ensure_index(spark, root, index)
    target = f"{root.rstrip('/')}/{DOCS}" + (f"/part={part}" if part is not None else "")
    if part is not None and session.exists(spark, f"{target}/_SUCCESS"):
        return
    _stored(docs, id_column).write.mode("append" if part is None else "overwrite").json(target)


def write_to_server(docs: DataFrame, index: str, nodes: str, id_column: str | None = None) -> None:
    """Bulk-write documents to a search server through its Spark connector."""
    docs.write.format("es").options(**connector_options(index, nodes, id_column)).mode("append").save()


def read_from_server(spark: SparkSession, index: str, nodes: str) -> DataFrame:
    """All documents of an index on a search server, through its Spark connector."""
    stored = spark.read.format("es").schema(DOCUMENT_SCHEMA).options(**connector_options(index, nodes))
    return stored.load()


def read_index(spark: SparkSession, root: str, with_ids: bool = True) -> DataFrame:
    """Documents of an index folder: per id the document of the latest write
    (parts sort in write order, as a server's overwrites would leave it), and
    every document without an id.

    With ``with_ids=False`` only the documents without an id, in one pass over
    the files; an index written without ids holds no others.
    """
    fields = [f.name for f in DOCUMENT_SCHEMA.fields]
    with_part = T.StructType(STORED_SCHEMA.fields + [T.StructField("part", T.StringType(), True)])
    stored = spark.read.schema(with_part).json(f"{root.rstrip('/')}/{DOCS}")
    without = stored.filter(F.col("_id").isNull()).select(F.col("_id").alias("id"), *fields)
    if not with_ids:
        return without
    with_id = (
        stored.filter(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.max_by(F.struct(*fields), F.coalesce(F.col("part"), F.lit(""))).alias("d"))
        .select(F.col("_id").alias("id"), "d.*")
    )
    return with_id.unionByName(without)


def mapping_of(spark: SparkSession, root: str) -> str | None:
    return session.read_text(spark, f"{root.rstrip('/')}/{MAPPING_FILE}")
