"""Chunked operators against brute force on random small inputs (made up for the test)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.test_operators import brute_sessions
from wayfarer.operators import sequence, sessions

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 23, 0, tzinfo=UTC)

events = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 777777]),
        st.integers(0, 6 * 3600).map(lambda s: BASE + dt.timedelta(seconds=s)),
        st.booleans(),
        st.integers(0, 4),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(rows=events, gap_minutes=st.sampled_from([1, 5, 30]), chunk=st.sampled_from([7, 60, 3600]))
def test_sessions_match_brute_force_on_random_rows(spark, rows, gap_minutes, chunk):
    # Runs of equal times and exact gaps are likely with whole-second times.
    df = spark.createDataFrame(rows, "userId int, dateTime timestamp, isBooking boolean, srchDestinationId int")
    got = sorted(
        (r["userId"], r["session_start"].replace(tzinfo=UTC), r["session_end"].replace(tzinfo=UTC),
         r["events"], r["bookings"], r["destinations"])
        for r in sessions.sessionize(df, gap_seconds=gap_minutes * 60, chunk_seconds=chunk).collect()
    )
    assert got == brute_sessions(rows, gap_minutes * 60)


def brute_gaps(rows):
    out = []
    by_key = {}
    for t, p, o in rows:
        by_key.setdefault((t, p), []).append(o)
    for (t, p), offs in by_key.items():
        counts = {}
        for o in offs:
            counts[o] = counts.get(o, 0) + 1
        present = sorted(counts)
        for a, b in zip(present, present[1:]):
            if b > a + 1:
                out.append((t, p, "gap", a + 1, b - 1, b - a - 1))
        out += [(t, p, "repeat", o, o, n) for o, n in counts.items() if n > 1]
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 2), st.integers(0, 40)), min_size=1, max_size=60),
    chunk=st.sampled_from([1, 4, 16, 1 << 20]),
)
def test_offset_gaps_match_brute_force_on_random_rows(spark, rows, chunk):
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in sequence.offset_gaps(df, ["topic", "partition"], chunk=chunk).collect())
    assert got == brute_gaps(rows)


@settings(max_examples=6, deadline=None)
@given(
    hot=st.integers(1, 50),
    rest=st.lists(st.integers(0, 300), min_size=0, max_size=400),
    hot_copies=st.integers(0, 600),
    tasks=st.integers(1, 7),
    share=st.sampled_from([0.01, 0.05, 0.2]),
)
def test_heavy_hitter_guarantees_on_random_skew(spark, hot, rest, hot_copies, tasks, share):
    from collections import Counter

    from wayfarer.operators import sketches

    values = rest + [hot] * hot_copies
    if not values:
        return
    df = spark.createDataFrame([(v,) for v in values], "userId int").repartition(tasks)
    got = {r["userId"]: r["events"] for r in sketches.heavy_hitters(df, "userId", share).collect()}
    exact = Counter(values)
    n = len(values)
    assert all(k in got for k, c in exact.items() if c >= share * n)
    assert all(exact[k] >= share * n / 2 and exact[k] <= est <= exact[k] + share * n / 2 for k, est in got.items())


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(0, 5)), min_size=1, max_size=120),
    k=st.integers(1, 6),
    buckets=st.sampled_from([1, 3, 16]),
)
def test_top_k_matches_a_full_sort_on_random_rows(spark, rows, k, buckets):
    from pyspark.sql import functions as F

    rows = list({(g, i): (g, i, s) for g, i, s in rows}.values())
    df = spark.createDataFrame(rows, "g int, item int, score int")
    got = sequence.top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("item").asc()], k, salt_buckets=buckets)
    got = sorted((r["g"], r["rank"], r["item"]) for r in got.collect())
    want = []
    for g in {r[0] for r in rows}:
        items = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:k]
        want += [(g, i + 1, r[1]) for i, r in enumerate(items)]
    assert got == sorted(want)
