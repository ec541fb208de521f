"""Rooms taken per night and stays booked twice, from stays that are intervals.

A stay changes the occupancy of its market twice: its rooms are added on the
night of arrival and leave on the day of departure. Summing these changes day
by day gives every night's occupancy, so a stay costs two rows however many
nights it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.time import utc_date
from wayfarer.operators.reports import dedup_events


def booked_stays(events: DataFrame) -> DataFrame:
    """Bookings that describe a possible stay, each once: rooms, arrival not before the booking, at least a night."""
    booked = dedup_events(events.where("isBooking and srchRmCnt > 0 and srchCo > srchCi"))
    return booked.where(F.col("srchCi") >= utc_date(F.col("dateTime")))


def nightly_occupancy_by_market(events: DataFrame) -> DataFrame:
    """Stays, rooms and arriving rooms of each night in each market: (hotelMarket, night, stays, rooms, arrivals).

    A night is named by the date it begins. Nights without stays have no row.
    """
    rooms = F.col("srchRmCnt").cast("long")
    none = F.lit(0).cast("long")
    changes = F.array(
        F.struct(F.col("srchCi").alias("night"), F.lit(1).cast("long").alias("stays"), rooms.alias("rooms"), rooms.alias("arrivals")),
        F.struct(F.col("srchCo").alias("night"), F.lit(-1).cast("long").alias("stays"), (-rooms).alias("rooms"), none.alias("arrivals")),
    )
    daily = (
        booked_stays(events).select("hotelMarket", F.explode(changes).alias("change")).select("hotelMarket", "change.*")
        .groupBy("hotelMarket", "night")
        .agg(F.sum("stays").alias("stays"), F.sum("rooms").alias("rooms"), F.sum("arrivals").alias("arrivals"))
    )
    # At most a row per market and day is left to walk through.
    walk = Window.partitionBy("hotelMarket").orderBy("night")
    so_far = walk.rowsBetween(Window.unboundedPreceding, 0)
    levels = daily.select(
        "hotelMarket",
        "night",
        F.lead("night").over(walk).alias("until"),
        F.sum("stays").over(so_far).alias("stays"),
        F.sum("rooms").over(so_far).alias("rooms"),
        "arrivals",
    ).where("stays > 0")
    nights = levels.withColumn("each", F.explode(F.sequence("night", F.date_sub("until", 1))))
    return nights.select(
        "hotelMarket",
        F.col("each").alias("night"),
        "stays",
        "rooms",
        F.when(F.col("each") == F.col("night"), F.col("arrivals")).otherwise(0).alias("arrivals"),
    )


def double_booked_stays_by_market(events: DataFrame) -> DataFrame:
    """Stays per market that share a night with another stay of their user: (hotelMarket, stays, double_booked, rooms_at_risk).

    The other stay may be in any market. Leaving on the day the other begins is
    no overlap. ``rooms_at_risk`` sums the rooms of the double-booked stays.
    """
    each = ["userId", "srchCi", "srchCo", "hotelMarket"]
    stays = booked_stays(events).groupBy(*each).agg(F.count("*").alias("stays"), F.sum("srchRmCnt").alias("rooms"))
    # One row per user and day of arrival: however active a user is, there are only so many days.
    arrivals = stays.groupBy("userId", "srchCi").agg(F.sum("stays").alias("arriving"), F.max("srchCo").alias("last_leaves"))
    by_day = Window.partitionBy("userId").orderBy("srchCi")
    around = arrivals.select(
        "userId",
        "srchCi",
        "arriving",
        F.max("last_leaves").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("occupied_until"),
        F.lead("srchCi").over(by_day).alias("next_arrival"),
    )
    shared = (F.col("arriving") > 1) | (F.col("occupied_until") > F.col("srchCi")) | (F.col("next_arrival") < F.col("srchCo"))
    none = F.lit(0).cast("long")
    return stays.join(around, ["userId", "srchCi"]).groupBy("hotelMarket").agg(
        F.sum("stays").alias("stays"),
        F.sum(F.when(shared, F.col("stays")).otherwise(none)).alias("double_booked"),
        F.sum(F.when(shared, F.col("rooms")).otherwise(none)).alias("rooms_at_risk"),
    )


#: The same in DuckDB, stay against stay.
DOUBLE_BOOKED_STAYS_SQL = """
WITH stays AS (SELECT row_number() OVER () AS id, * FROM (
  SELECT DISTINCT *, CAST(origDestinationDistance AS VARCHAR) AS distance FROM hotel_events
  WHERE isBooking AND srchRmCnt > 0 AND srchCo > srchCi AND srchCi >= CAST(dateTime AT TIME ZONE 'UTC' AS DATE)
)), marked AS (
  SELECT hotelMarket, srchRmCnt, EXISTS (
    SELECT 1 FROM stays o WHERE o.userId = s.userId AND o.id <> s.id AND o.srchCi < s.srchCo AND s.srchCi < o.srchCo) AS twice
  FROM stays s
)
SELECT hotelMarket, count(*) AS stays, count(*) FILTER (WHERE twice) AS double_booked,
       CAST(coalesce(sum(srchRmCnt) FILTER (WHERE twice), 0) AS BIGINT) AS rooms_at_risk
FROM marked GROUP BY 1
"""

#: Nightly occupancy in DuckDB, one row per stay and night.
NIGHTLY_OCCUPANCY_SQL = """
WITH stays AS (
  SELECT DISTINCT *, CAST(origDestinationDistance AS VARCHAR) AS distance FROM hotel_events
  WHERE isBooking AND srchRmCnt > 0 AND srchCo > srchCi AND srchCi >= CAST(dateTime AT TIME ZONE 'UTC' AS DATE)
), nights AS (
  SELECT hotelMarket, srchRmCnt, srchCi,
         CAST(unnest(generate_series(srchCi, srchCo - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM stays
)
SELECT hotelMarket, night, count(*) AS stays, CAST(sum(srchRmCnt) AS BIGINT) AS rooms,
       CAST(sum(CASE WHEN night = srchCi THEN srchRmCnt ELSE 0 END) AS BIGINT) AS arrivals
FROM nights GROUP BY 1, 2
"""
