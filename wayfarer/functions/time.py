"""UTC time buckets computed from epoch microseconds.

Integer arithmetic on the epoch keeps hour and day buckets in UTC whatever the
session time zone, and exact for times before 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _floor_to(c: Column, unit: int) -> Column:
    u = F.unix_micros(c)
    return u - F.pmod(u, F.lit(unit))


def utc_hour(c: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(_floor_to(c, MICROS_PER_HOUR))


def utc_window(c: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding a timestamp."""
    return F.timestamp_micros(_floor_to(c, seconds * 1_000_000))


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date((_floor_to(c, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_millis(c: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated toward the earlier millisecond."""
    u = F.unix_micros(c)
    return (u - F.pmod(u, F.lit(1000))) / F.lit(1000)


def date_millis(c: Column) -> Column:
    """Epoch milliseconds of UTC midnight of a date (negative before 1970)."""
    return F.unix_date(c).cast("bigint") * F.lit(86_400_000)


def monday_on_or_before(d: Column) -> Column:
    """The Monday on or before a date (ISO weeks)."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
