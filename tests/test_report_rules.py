"""Report rules on small built rows, odd values included (all made up for the test)."""

import datetime as dt


from wayfarer.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA
from wayfarer.operators import models, reports

UTC = dt.timezone.utc
BASE = {
    "dateTime": dt.datetime(2026, 3, 4, 10, 0, tzinfo=UTC), "siteName": 2, "posaContinent": 3,
    "userLocationCountry": 66, "userLocationRegion": 1, "userLocationCity": 1,
    "origDestinationDistance": 10.0, "userId": 1, "isMobile": False, "isPackage": False, "channel": 9,
    "srchCi": dt.date(2026, 3, 10), "srchCo": dt.date(2026, 3, 12), "srchAdultsCnt": 2,
    "srchChildrenCnt": 0, "srchRmCnt": 1, "srchDestinationId": 100, "srchDestinationTypeId": 1,
    "isBooking": False, "cnt": 1, "hotelContinent": 2, "hotelCountry": 50, "hotelMarket": 628,
    "hotelCluster": 1,
}


def events(spark, *changes):
    rows = [tuple({**BASE, **c}[name] for name in EVENT_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def at(h, m=0, s=0, us=0, day=4):
    return dt.datetime(2026, 3, day, h, m, s, us, tzinfo=UTC)


def test_events_on_the_hour_count_in_the_hour_that_starts(spark):
    df = events(spark, {"dateTime": at(10)}, {"dateTime": at(10, 59, 59, 999000)}, {"dateTime": at(11)})
    got = {r["hour"].hour: r["events"] for r in reports.events_per_hour(df).collect()}
    assert got == {10: 2, 11: 1}


def test_day_report_lists_all_24_hours(spark):
    df = events(spark, {"dateTime": at(0)}, {"dateTime": at(23, 59)}, {"dateTime": at(0, day=5)})
    got = [(r["hour"].hour, r["events"]) for r in reports.events_per_hour_for_day(df, "2026-03-04").orderBy("hour").collect()]
    assert len(got) == 24 and got[0] == (0, 1) and got[23] == (23, 1) and sum(n for _, n in got) == 2


def test_current_hour_on_the_hour_counts_only_that_instant(spark):
    df = events(spark, {"dateTime": at(9, 59)}, {"dateTime": at(10)}, {"dateTime": at(10)}, {"dateTime": at(10, 0, 1)})
    on_the_hour = reports.current_hour_count(df, "2026-03-04T10:00:00+00:00").first()
    later = reports.current_hour_count(df, "2026-03-04T10:30:00+00:00").first()
    empty = reports.current_hour_count(df, "2026-03-04T12:00:00+00:00").first()
    assert (on_the_hour["events"], later["events"], empty["events"]) == (2, 3, 0)
    assert on_the_hour["hour_start"] == dt.datetime(2026, 3, 4, 10, 0)


def test_invalid_kinds_are_all_listed(spark):
    clean = {r["kind"]: r["events"] for r in reports.invalid_search_report(events(spark, {})).collect()}
    assert list(clean) == [k for k, _ in reports.INVALID_SEARCH_KINDS] and set(clean.values()) == {0}
    odd = events(
        spark,
        {"srchCo": dt.date(2026, 3, 10)},
        {"srchCi": dt.date(2026, 3, 3)},
        {"srchAdultsCnt": -1, "srchRmCnt": 0},
        {"srchDestinationId": -1, "origDestinationDistance": float("nan")},
        {"cnt": -2, "origDestinationDistance": float("inf")},
    )
    got = {r["kind"]: r["events"] for r in reports.invalid_search_report(odd).collect()}
    assert got == {
        "checkout_not_after_checkin": 1, "checkin_before_event": 1, "no_adults": 1, "negative_count": 2,
        "no_rooms": 1, "unknown_destination": 1, "distance_not_finite": 2,
    }


def test_room_nights_count_only_positive_bookings(spark):
    df = events(
        spark,
        {"isBooking": True, "srchRmCnt": 2},
        {"isBooking": True, "srchRmCnt": 0},
        {"isBooking": True, "srchCo": dt.date(2026, 3, 9)},
        {"isBooking": False, "srchRmCnt": 5},
        {"isBooking": True, "srchCi": dt.date(2026, 3, 15), "srchCo": dt.date(2026, 3, 16)},
        {"isBooking": True, "srchCi": dt.date(2026, 3, 16), "srchCo": dt.date(2026, 3, 19), "srchRmCnt": 2},
    )
    got = sorted((r["week"], r["events"], r["bookings"], r["room_nights"])
                 for r in reports.destination_demand_by_checkin_week(df).collect())
    # 2026-03-10 and 03-15 (a Sunday) fall in the week of Monday 03-09; 03-16 is a Monday.
    assert got == [(dt.date(2026, 3, 9), 5, 4, 2 * 2 + 1), (dt.date(2026, 3, 16), 1, 1, 2 * 3)]


def test_negative_zero_and_nan_in_duplicates(spark):
    df = events(
        spark,
        {"origDestinationDistance": -0.0}, {"origDestinationDistance": -0.0}, {"origDestinationDistance": 0.0},
        {"origDestinationDistance": float("nan")}, {"origDestinationDistance": float("nan")},
    )
    got = sorted((str(r["origDestinationDistance"]), r["copies"]) for r in reports.duplicate_events_report(df).collect())
    assert got == [("-0.0", 2), ("nan", 2)]
    distinct = sorted(str(r["origDestinationDistance"]) for r in reports.dedup_events(df).collect())
    assert distinct == ["-0.0", "0.0", "nan"]


def test_auc_without_one_of_the_classes_is_null(spark):
    scored = spark.createDataFrame([(0.5, True), (0.7, True)], "score double, isBooking boolean")
    assert tuple(models.exact_auc(scored).first()) == (2, 2, None)
    assert tuple(models.exact_auc(scored.limit(0)).first()) == (0, 0, None)
