"""Text time and date parsing against a plain Python parser on random strings
(all made up for the test)."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wayfarer.functions.schema import parse_text_date, parse_text_time

SPACE = " \t\n\x0b\x0c\r"
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{3}))?")
DATE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")


def python_time(text):
    if text is None:
        return None
    m = TIME.fullmatch(text.strip(SPACE))
    if not m:
        return None
    y, mo, d, h, mi, s, ms = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(ms or 0) * 1000)
    except ValueError:
        return None


def python_date(text):
    if text is None:
        return None
    m = DATE.fullmatch(text.strip(SPACE))
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


dates = st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", st.integers(1, 2200), two(0, 13), two(0, 32))
times = st.builds(
    lambda day, sep, h, mi, s, frac: f"{day}{sep}{h}:{mi}:{s}{frac}",
    dates, st.sampled_from([" ", "T", "  ", "/"]), two(0, 25), two(0, 61), two(0, 61),
    st.sampled_from(["", ".000", ".5", ".123", ".999", ".1234"]),
)
padded = st.builds(lambda a, t, b: a + t + b, st.sampled_from(["", " ", "\t", "\n "]), times,
                    st.sampled_from(["", " ", "  \t"]))
odd = st.one_of(st.none(), st.just(""), st.just("0000-00-00"), st.text(max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(padded, odd, dates), min_size=1, max_size=200))
def test_text_times_and_dates_parse_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(parse_text_time(df.s).alias("t"), parse_text_date(df.s).alias("d")).collect()
    got = [(None if r["t"] is None else r["t"].replace(tzinfo=None), r["d"]) for r in rows]
    assert got == [(python_time(t), python_date(t)) for t in texts]
