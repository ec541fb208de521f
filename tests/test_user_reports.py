"""Reports on users and stays against pair-by-pair SQL, on made-up rows full of ties and one very busy user."""

import random

import pytest

from tests.event_rows import START, event, random_events, write_events
from tests.helpers import duckdb_rows, spark_rows
from wayfarer.operators import attribution, audiences
from wayfarer.plans import jobs

REPORTS = [
    "destinations_searched_together",
    "booking_attribution",
    "nightly_occupancy_by_market",
    "double_booked_stays_by_market",
    "user_retention_by_first_day",
    "booking_training_features",
]


@pytest.mark.parametrize("rows", [0, 1, 700])
@pytest.mark.parametrize("name", REPORTS)
def test_report_on_rows_with_ties(spark, scratch, name, rows):
    folder = random_events(rows, rows, scratch)
    assert spark_rows(getattr(jobs, name)(spark, folder)) == duckdb_rows(jobs.REFERENCE_SQL[name], folder, ["hotel_events"])


def test_user_with_thousands_of_destinations(spark, scratch):
    """One user searches everything, others a few destinations each; small slices cut the busy user into many cells."""
    rng = random.Random(4)
    rows = [event(rng, userId=0, srchDestinationId=d) for d in range(1500)]
    rows += [event(rng, userId=1 + i // 4, srchDestinationId=rng.randrange(1500)) for i in range(2000)]
    folder = write_events(rows, scratch)
    expected = duckdb_rows(audiences.DESTINATIONS_SEARCHED_TOGETHER_SQL, folder, ["hotel_events"])
    events = spark.read.parquet(f"{folder}/hotel_events.parquet")
    for slice_size in (64, 4096):
        assert spark_rows(audiences.destinations_searched_together(events, slice_size=slice_size)) == expected


def test_attribution_does_not_depend_on_chunks(spark, scratch):
    folder = random_events(5, 400, scratch, userId=7, srchDestinationId=1)
    events = spark.read.parquet(f"{folder}/hotel_events.parquet")
    expected = duckdb_rows(attribution.BOOKING_ATTRIBUTION_SQL, folder, ["hotel_events"])
    for seconds in (1, 3600, 10**6):
        found = spark_rows(attribution.booking_attribution(events, seconds))
        assert found == expected
        assert sum(r[1] for r in found) == sum(r[2] for r in found) == sum(r[3] for r in found)


def test_search_at_the_moment_of_the_booking_is_not_earlier(spark, scratch):
    rng = random.Random(1)
    rows = [event(rng, userId=1, srchDestinationId=1, dateTime=START, isBooking=b, channel=c) for b, c in ((False, 1), (True, 2))]
    found = jobs.booking_attribution(spark, write_events(rows, scratch))
    assert spark_rows(found) == [(1, 0, 0, 0, 0), (2, 1, 1, 1, 0)]
