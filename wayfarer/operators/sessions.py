"""Sessions of user activity split by gaps of inactivity.

A plain ``Window.partitionBy(user).orderBy(time)`` sends each user's whole
history to one task, and one crawler account can hold a tenth of all events.
Here rows are first cut into short time chunks per user; a window inside each
(user, chunk) finds local sessions, which become small units (start, end,
counts). Units of a user are then chained across chunks with a second window
over units only - a busy user has at most one unit per chunk of active time -
and the distinct destinations per session come from a (user, unit,
destination) aggregate joined to the unit-to-session map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.time import utc_date


def sessionize(
    events: DataFrame,
    user: str = "userId",
    time: str = "dateTime",
    gap_seconds: int = 30 * 60,
    chunk_seconds: int = 60,
) -> DataFrame:
    """One row per session: user, session_start, session_end, events, bookings, destinations.

    A session starts at a user's first event and wherever the time since the
    previous event exceeds the gap (exactly the gap continues it). Equal
    times and duplicates stay in one session. ``chunk_seconds`` only shapes
    the work, never the result.
    """
    gap_us = gap_seconds * 1_000_000
    chunk_us = chunk_seconds * 1_000_000
    t = F.unix_micros(F.col(time))
    rows = events.select(
        F.col(user).alias("_u"),
        t.alias("_t"),
        F.col("isBooking").alias("_b"),
        F.col("srchDestinationId").alias("_d"),
    ).withColumn("_c", F.floor(F.col("_t") / F.lit(chunk_us)))

    w_local = Window.partitionBy("_u", "_c").orderBy("_t")
    prev = F.lag("_t").over(w_local)
    rows = rows.withColumn(
        "_start", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(gap_us)), F.col("_t"))
    ).withColumn(
        "_ls", F.max("_start").over(w_local.rowsBetween(Window.unboundedPreceding, 0))
    )

    units = rows.groupBy("_u", "_c", "_ls").agg(
        F.max("_t").alias("_le"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_b")).alias("_nb"),
    )
    w_units = Window.partitionBy("_u").orderBy("_ls")
    prev_end = F.lag("_le").over(w_units)
    units = units.withColumn(
        "_us", F.when(prev_end.isNull() | (F.col("_ls") - prev_end > F.lit(gap_us)), F.col("_ls"))
    ).withColumn("_ss", F.max("_us").over(w_units.rowsBetween(Window.unboundedPreceding, 0)))

    sessions = units.groupBy("_u", "_ss").agg(
        F.max("_le").alias("_se"), F.sum("_n").alias("events"), F.sum("_nb").alias("bookings")
    )
    unit_dest = rows.select("_u", "_c", "_ls", "_d").distinct()
    dests = (
        unit_dest.join(units.select("_u", "_c", "_ls", "_ss"), ["_u", "_c", "_ls"])
        .groupBy("_u", "_ss")
        .agg(F.count_distinct("_d").alias("destinations"))
    )
    return sessions.join(dests, ["_u", "_ss"]).select(
        F.col("_u").alias(user),
        F.timestamp_micros("_ss").alias("session_start"),
        F.timestamp_micros("_se").alias("session_end"),
        F.col("events").cast("bigint"),
        F.col("bookings").cast("bigint"),
        "destinations",
    )


def session_conversion_by_day(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, sessions with a booking, and their share."""
    return sessions.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("bookings") > 0).alias("booked_sessions"),
    ).withColumn("conversion", F.col("booked_sessions") / F.col("sessions"))
