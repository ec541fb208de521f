"""Which marketing channels start, assist and close a booking.

A booking is credited to the searches that its user made for the same
destination before. The first search, and the first one on each channel, are
plain minimums. The latest search before a booking is found inside short chunks
of time, with the last search of all earlier chunks carried forward, so a user
who makes a tenth of all events is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.joins import spread_lookup
from wayfarer.operators.reports import dedup_events

PAIR = ["userId", "srchDestinationId"]


def latest_search(searches: DataFrame, bookings: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """``bookings`` with ``last_search``, the channel of the latest earlier search, or null.

    Both have userId, srchDestinationId, ``at`` (microseconds) and channel. Of
    searches at the same moment the smallest channel counts; a search at the
    moment of the booking is not earlier. ``chunk_seconds`` shapes the work,
    never the result.
    """
    chunk = F.floor(F.col("at") / (chunk_seconds * 1_000_000)).alias("chunk")
    # The latest time wins, then the smallest channel.
    seen = F.struct("at", (-F.col("channel").cast("long")).alias("channel"))
    rows = searches.select(*PAIR, "at", chunk, F.lit(None).cast("int").alias("channel"), seen.alias("seen")).unionByName(
        bookings.select(*PAIR, "at", chunk, "channel", F.lit(None).cast("struct<at: bigint, channel: bigint>").alias("seen"))
    )
    inside = Window.partitionBy(*PAIR, "chunk").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("inside", F.max("seen").over(inside)).where("seen is null")
    earlier = Window.partitionBy(*PAIR).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*PAIR, "chunk").agg(F.max("seen").alias("seen"), F.count_if(F.col("seen").isNull()).alias("booked"))
    carried = chunks.withColumn("carried", F.max("seen").over(earlier)).where("booked > 0").select(*PAIR, "chunk", "carried")
    last = F.coalesce("inside", "carried")
    return found.join(carried, [*PAIR, "chunk"]).select(*PAIR, "at", "channel", (-last["channel"]).cast("int").alias("last_search"))


def booking_attribution(events: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Bookings credited per channel: (channel, bookings, first_touch, last_touch, assisted).

    ``first_touch`` and ``last_touch`` count the bookings whose earliest and
    latest search was on the channel, ``assisted`` those with any search on it.
    A booking without searches is its own first and last touch. Events that are
    equal in all fields count once. Every channel of the table has a row.
    """
    timed = events.withColumn("at", F.unix_micros("dateTime"))
    searches = timed.where("not isBooking").select(*PAIR, "at", "channel")
    bookings = dedup_events(events.where("isBooking")).withColumn("at", F.unix_micros("dateTime")).select(*PAIR, "at", "channel")
    firsts = (
        searches.groupBy(*PAIR, "channel").agg(F.min("at").alias("at"))
        .groupBy(*PAIR).agg(F.collect_list(F.struct("at", "channel")).alias("firsts"))
    )
    credited = spread_lookup(latest_search(searches, bookings, chunk_seconds), firsts, PAIR, "at", "left")
    before = F.filter(F.coalesce("firsts", F.array().cast("array<struct<at: bigint, channel: int>>")), lambda s: s["at"] < F.col("at"))
    credited = credited.select("channel", "last_search", before.alias("before"))

    def credit(channel, kind):
        return F.struct(channel.cast("int").alias("channel"), F.lit(kind).alias("kind"))

    own = F.col("channel")
    credits = F.concat(
        F.array(
            credit(own, "bookings"),
            credit(F.coalesce(F.array_min("before")["channel"], own), "first_touch"),
            credit(F.coalesce("last_search", own), "last_touch"),
        ),
        F.transform("before", lambda s: credit(s["channel"], "assisted")),
    )
    given = credited.select(F.explode(credits).alias("credit")).select("credit.*")
    everywhere = events.select("channel").distinct().withColumn("kind", F.lit(None).cast("string"))
    kinds = ["bookings", "first_touch", "last_touch", "assisted"]
    return given.unionByName(everywhere).groupBy("channel").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])


#: The same in DuckDB, booking by booking.
BOOKING_ATTRIBUTION_SQL = """
WITH e AS (SELECT *, CAST(origDestinationDistance AS VARCHAR) AS distance FROM hotel_events),
b AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM e WHERE isBooking)),
s AS (SELECT b.id, b.channel AS own, x.channel, x.dateTime AS moment
      FROM b LEFT JOIN hotel_events x ON NOT x.isBooking AND x.userId = b.userId
       AND x.srchDestinationId = b.srchDestinationId AND x.dateTime < b.dateTime),
t AS (SELECT id, any_value(own) AS own,
             coalesce(arg_min(channel, (moment, channel)), any_value(own)) AS first,
             coalesce(arg_min(channel, (-epoch_us(moment), channel)), any_value(own)) AS last
      FROM s GROUP BY id),
a AS (SELECT DISTINCT id, channel FROM s WHERE channel IS NOT NULL)
SELECT c.channel, (SELECT count(*) FROM t WHERE own = c.channel) AS bookings,
       (SELECT count(*) FROM t WHERE first = c.channel) AS first_touch,
       (SELECT count(*) FROM t WHERE last = c.channel) AS last_touch,
       (SELECT count(*) FROM a WHERE a.channel = c.channel) AS assisted
FROM (SELECT DISTINCT channel FROM hotel_events) c
"""
