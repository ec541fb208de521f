"""Reports over the event archive: hourly and daily volumes, conversion, user
profiles, demand, data quality and duplicates.

Every report is one or two aggregations that Spark computes with partial
(map-side) aggregation, so a hot key such as the crawler account costs a
handful of partial rows per task, not a skewed shuffle. Rankings use the
salted top-k of :mod:`wayfarer.operators.sequence`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.schema import DISTANCE, EVENT_COLUMNS, bitwise_event_key, restore_negative_zero
from wayfarer.functions.time import monday_on_or_before, utc_date, utc_hour
from wayfarer.operators.sequence import top_k_per_group



def _bookings() -> Column:
    return F.count_if(F.col("isBooking")).alias("bookings")


def events_per_hour(events: DataFrame) -> DataFrame:
    """Events per UTC hour of ``dateTime``; hours without events have no row."""
    return events.groupBy(utc_hour(F.col("dateTime")).alias("hour")).agg(F.count(F.lit(1)).alias("events"))


def events_per_hour_for_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """The 24 hourly counts of one UTC day, zero where no event fell.

    The day bounds become a range filter on ``dateTime`` that reaches the scan;
    of an archive with day folders (``eventDate``) only the day's own is read.
    The 24-row hour table is generated, not read, so joining it costs nothing.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    spark = events.sparkSession
    if "eventDate" in events.columns:
        events = events.filter(F.col("eventDate") == F.lit(day))
    counts = events.filter((F.col("dateTime") >= F.lit(start)) & (F.col("dateTime") < F.lit(end)))
    counts = events_per_hour(counts)
    start_us = int(start.timestamp()) * 1_000_000
    hours = spark.range(24).select(
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(3_600_000_000)).alias("hour")
    )
    return (
        F.broadcast(hours)
        .join(counts, "hour", "left")
        .select("hour", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))
    )


def current_hour_count(events: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Events from the start of the UTC hour holding ``as_of`` up to ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    as_of = as_of.astimezone(dt.timezone.utc)
    hour = as_of.replace(minute=0, second=0, microsecond=0)
    kept = events.filter((F.col("dateTime") >= F.lit(hour)) & (F.col("dateTime") <= F.lit(as_of)))
    return kept.agg(F.count(F.lit(1)).alias("events")).select(
        F.lit(hour).cast("timestamp").alias("hour_start"), "events"
    )


def hourly_counts_by_type(events: DataFrame) -> DataFrame:
    """Hourly events split into bookings and searches, mobile and package."""
    return events.groupBy(utc_hour(F.col("dateTime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        _bookings(),
        F.count_if(~F.col("isBooking")).alias("searches"),
        F.count_if(F.col("isMobile")).alias("mobile"),
        F.count_if(F.col("isPackage")).alias("package"),
    )


def daily_site_summary(events: DataFrame) -> DataFrame:
    """Per UTC day and site: events, bookings, distinct users and booking rate."""
    return events.groupBy(utc_date(F.col("dateTime")).alias("day"), "siteName").agg(
        F.count(F.lit(1)).alias("events"),
        _bookings(),
        F.count_distinct("userId").alias("users"),
    ).withColumn("booking_rate", F.col("bookings") / F.col("events"))


def booking_conversion_by_channel(events: DataFrame) -> DataFrame:
    """Share of events that are bookings per channel and device."""
    return events.groupBy("channel", "isMobile").agg(
        F.count(F.lit(1)).alias("events"), _bookings()
    ).withColumn("conversion", F.col("bookings") / F.col("events"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per user: events, bookings, distinct destinations, first and last seen, mobile share."""
    return events.groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"),
        _bookings(),
        F.count_distinct("srchDestinationId").alias("destinations"),
        F.min("dateTime").alias("first_seen"),
        F.max("dateTime").alias("last_seen"),
        (F.count_if(F.col("isMobile")) / F.count(F.lit(1))).alias("mobile_share"),
    )


def heavy_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users whose events are at least ``share`` of all rows.

    The total is a scalar subquery, planned as its own small aggregate.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    per_user = events.groupBy("userId").agg(F.count(F.lit(1)).alias("events"))
    return per_user.filter(F.col("events") >= F.lit(share) * total).select(
        "userId", "events", (F.col("events") / total).alias("share")
    )


def top_destinations_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` destinations with most events on each UTC day, ties by smaller id."""
    per = events.groupBy(utc_date(F.col("dateTime")).alias("day"), "srchDestinationId").agg(
        F.count(F.lit(1)).alias("events"), _bookings()
    )
    ranked = top_k_per_group(
        per,
        ["day"],
        [F.col("events").desc(), F.col("srchDestinationId").asc()],
        k,
        salt_of=F.xxhash64("srchDestinationId"),
    )
    return ranked.select("day", F.col("rank").cast("int"), "srchDestinationId", "events", "bookings")


def hotel_cluster_popularity(events: DataFrame, k: int = 5) -> DataFrame:
    """Per destination, the ``k`` hotel clusters with most events, ties by smaller cluster."""
    per = events.groupBy("srchDestinationId", "hotelCluster").agg(
        F.count(F.lit(1)).alias("events"), _bookings()
    )
    ranked = top_k_per_group(
        per,
        ["srchDestinationId"],
        [F.col("events").desc(), F.col("hotelCluster").asc()],
        k,
        salt_of=F.xxhash64("hotelCluster"),
        salt_buckets=8,
    )
    return ranked.select(
        "srchDestinationId", F.col("rank").cast("int"), "hotelCluster", "events", "bookings"
    )


def destination_demand_by_checkin_week(events: DataFrame) -> DataFrame:
    """Searches, bookings and booked room nights per destination and check-in week."""
    nights = F.datediff("srchCo", "srchCi")
    booked = F.col("isBooking") & (F.col("srchRmCnt") > 0) & (nights > 0)
    return events.groupBy("srchDestinationId", monday_on_or_before(F.col("srchCi")).alias("week")).agg(
        F.count(F.lit(1)).alias("events"),
        _bookings(),
        F.coalesce(
            F.sum(F.when(booked, F.col("srchRmCnt").cast("bigint") * nights)), F.lit(0)
        ).cast("bigint").alias("room_nights"),
    )


def stay_length_distribution(events: DataFrame) -> DataFrame:
    """Events and bookings per requested stay length in nights (may be zero or negative)."""
    return events.groupBy(F.datediff("srchCo", "srchCi").alias("nights")).agg(
        F.count(F.lit(1)).alias("events"), _bookings()
    )


# Kinds of implausible search values, in report order, with their tests.
INVALID_SEARCH_KINDS = [
    ("checkout_not_after_checkin", "srchCo <= srchCi"),
    ("checkin_before_event", "srchCi < {day}"),
    ("no_adults", "srchAdultsCnt <= 0"),
    ("negative_count", "srchAdultsCnt < 0 OR srchChildrenCnt < 0 OR srchRmCnt < 0 OR cnt < 0"),
    ("no_rooms", "srchRmCnt <= 0"),
    ("unknown_destination", "srchDestinationId <= 0"),
    ("distance_not_finite", "isnan(origDestinationDistance) OR abs(origDestinationDistance) = double('inf')"),
]


def invalid_search_report(events: DataFrame) -> DataFrame:
    """Rows per kind of implausible search value, every kind listed, in one pass."""
    day = "date_from_unix_date(CAST((unix_micros(dateTime) - pmod(unix_micros(dateTime), 86400000000)) / 86400000000 AS INT))"
    aggs = [
        F.count_if(F.expr(test.format(day=day))).alias(kind) for kind, test in INVALID_SEARCH_KINDS
    ]
    wide = events.agg(*aggs)
    return wide.unpivot([], [k for k, _ in INVALID_SEARCH_KINDS], "kind", "events")


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """Events present two or more times with all 24 fields bitwise equal, with copies."""
    grouped = events.groupBy(*bitwise_event_key()).agg(F.count(F.lit(1)).alias("copies"))
    return restore_negative_zero(grouped.filter(F.col("copies") > 1)).select(*EVENT_COLUMNS, "copies")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (bitwise equality of the 24 fields)."""
    return restore_negative_zero(events.select(*bitwise_event_key()).distinct()).select(*EVENT_COLUMNS)


def approx_distinct_users_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog++ distinct users per UTC hour.

    Each task keeps one sketch per hour, so the cost does not depend on how
    many users an hour has; ``rsd`` sets the relative standard deviation.
    """
    per = events.groupBy(utc_hour(F.col("dateTime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("userId", rsd).alias("users"),
    )
    return per.withColumn("users", F.least(F.col("users"), F.col("events")))


def distance_quantiles_approx(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of finite distances per hotel continent.

    Greenwald-Khanna summaries per task; the rank error is at most
    ``1 / accuracy`` of the group's rows. -0.0 counts as 0.
    """
    d = F.col(DISTANCE)
    finite = events.filter(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))))
    per = finite.groupBy("hotelContinent").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(d + F.lit(0.0).cast("float"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select(
        "hotelContinent",
        "rows",
        F.col("_q")[0].cast("float").alias("p50"),
        F.col("_q")[1].cast("float").alias("p90"),
    )


OVERLAP_STATUSES = ["only_archive", "only_legacy", "both"]


def archive_overlap(archive: DataFrame, legacy: DataFrame) -> DataFrame:
    """Distinct events found only in the archive, only in the legacy export, or in both.

    One shuffle: both sides are tagged and grouped together by the bitwise
    event key, instead of a join of two deduplicated tables.
    """
    a = archive.select(*bitwise_event_key(), F.lit(True).alias("_a"), F.lit(False).alias("_l"))
    l = legacy.select(*bitwise_event_key(), F.lit(False).alias("_a"), F.lit(True).alias("_l"))
    keys = EVENT_COLUMNS + ["_negzero"]
    tagged = a.unionByName(l).groupBy(*keys).agg(F.max("_a").alias("a"), F.max("_l").alias("l"))
    wide = tagged.agg(
        F.count_if(F.col("a") & ~F.col("l")).alias("only_archive"),
        F.count_if(~F.col("a") & F.col("l")).alias("only_legacy"),
        F.count_if(F.col("a") & F.col("l")).alias("both"),
    )
    return wide.unpivot([], OVERLAP_STATUSES, "status", "events")


def booking_lead_time(events: DataFrame) -> DataFrame:
    """Events and bookings per lead time: days from the UTC event date to check-in
    (negative when the requested check-in lies in the past)."""
    lead = F.datediff("srchCi", utc_date(F.col("dateTime")))
    return events.groupBy(lead.alias("lead_days")).agg(F.count(F.lit(1)).alias("events"), _bookings()).withColumn(
        "booking_rate", F.col("bookings") / F.col("events")
    )


def destination_conversion_ranking(events: DataFrame, k: int = 10, min_events: int = 20) -> DataFrame:
    """Per week of event date (weeks start on Monday), the ``k`` destinations
    with the lowest share of bookings among destinations with at least
    ``min_events`` events; ties by smaller destination id."""
    week = monday_on_or_before(utc_date(F.col("dateTime")))
    per = events.groupBy(week.alias("week"), "srchDestinationId").agg(
        F.count(F.lit(1)).alias("events"), _bookings()
    ).filter(F.col("events") >= min_events).withColumn("conversion", F.col("bookings") / F.col("events"))
    ranked = top_k_per_group(
        per, ["week"], [F.col("conversion").asc(), F.col("srchDestinationId").asc()], k,
        salt_of=F.xxhash64("srchDestinationId"),
    )
    return ranked.select("week", F.col("rank").cast("int"), "srchDestinationId", "events", "bookings", "conversion")
