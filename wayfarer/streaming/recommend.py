"""Serving hotel-cluster recommendations to the searches of a topic stream.

The model's recommendations are precomputed per context seen in training and
per destination; each incoming search is matched to them by a stream-static
left join (context first, then destination, then the overall list). No state
is kept and nothing is evaluated per event beyond the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.avro import decode_events
from wayfarer.operators.joins import join_lookup
from wayfarer.operators.models import CONTEXT, ClusterModel, _popular_list, recommend
from wayfarer.sources import topics
from wayfarer.streaming.common import check_pairing, finish, with_trigger

RECOMMENDATION_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("srchDestinationId", T.IntegerType(), True),
        T.StructField("clusters", T.ArrayType(T.IntegerType()), True),
    ]
)


def serving_tables(model: ClusterModel) -> tuple[DataFrame, DataFrame]:
    """Recommendations per training context and per training destination."""
    contexts = model.tables["dest_market"].select(*CONTEXT).distinct()
    by_context = recommend(model, contexts)
    dests = model.tables["dest"].select("srchDestinationId").distinct()
    by_dest = recommend(model, dests.select("srchDestinationId", F.lit(None).cast("int").alias("hotelCountry"),
                                            F.lit(None).cast("int").alias("hotelMarket")))
    return by_context, by_dest.select("srchDestinationId", F.col("clusters").alias("dest_clusters"))


def recommend_stream(records: DataFrame, model: ClusterModel, output: str, checkpoint: str,
                     topic: str = topics.MAIN_TOPIC, trigger: str | None = None,
                     wait: bool = True) -> StreamingQuery:
    """Five clusters for every search (not booking) event of a topic stream."""
    spark = records.sparkSession
    check_pairing(spark, output, checkpoint)
    by_context, by_dest = serving_tables(model)
    by_context = by_context.persist()
    by_dest = by_dest.persist()
    overall = _popular_list(model.popular).first()["_fill"][:5]
    events = decode_events(topics.topic_records(records, topic), keep=["topic", "partition", "offset"])
    searches = events.filter(~F.col("isBooking"))
    # Static sides are checked for size; a streaming join gets no run-time
    # skew handling, so a hot destination is best served from a broadcast.
    served = join_lookup(searches, by_context, CONTEXT, "left")
    served = join_lookup(served, by_dest, "srchDestinationId", "left").select(
        "topic", "partition", "offset", "srchDestinationId",
        F.coalesce("clusters", "dest_clusters", F.array(*[F.lit(int(c)) for c in overall])).alias("clusters"),
    )
    w = (
        served.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    query = with_trigger(w, trigger).start()
    if wait:
        try:
            finish(spark, query)
        finally:
            by_context.unpersist()
            by_dest.unpersist()
    return query
