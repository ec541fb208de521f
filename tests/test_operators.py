"""Distributed operators against brute-force versions on small built rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.event_rows import random_events

from wayfarer.functions.schema import EVENT_COLUMNS
from wayfarer.operators import models, reports, sequence, sessions, sketches
from wayfarer.operators.messages import message_envelope
from wayfarer.plans import publish
from wayfarer.sources import topics

UTC = dt.timezone.utc


def test_offset_gaps_find_gaps_and_repeats(spark):
    offsets = [0, 1, 2, 2, 2, 5, 6, 10, 11, 11]
    rows = [("t", 0, o) for o in offsets] + [("t", 1, o) for o in (3, 4, 5)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in sequence.offset_gaps(df, ["topic", "partition"], chunk=4).collect())
    assert got == [
        ("t", 0, "gap", 3, 4, 2), ("t", 0, "gap", 7, 9, 3),
        ("t", 0, "repeat", 2, 2, 3), ("t", 0, "repeat", 11, 11, 2),
    ]


def test_dense_sequence_numbers_every_row_once(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", F.col("id") * 2)
    seqs = [r["seq"] for r in sequence.dense_sequence(df).collect()]
    assert sorted(seqs) == list(range(1000))


def test_top_k_matches_a_full_sort(spark):
    rows = [(g, i, (i * 37 + g) % 11) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, item int, score int")
    got = sequence.top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("item").asc()], 5, salt_buckets=16)
    got = sorted((r["g"], r["rank"], r["item"]) for r in got.collect())
    want = []
    for g in range(3):
        items = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(items)]
    assert got == sorted(want)


def brute_sessions(rows, gap):
    out = []
    by_user = {}
    for u, t, b, d in rows:
        by_user.setdefault(u, []).append((t, b, d))
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for t, b, d in evs:
            if cur is None or (t - cur["end"]).total_seconds() > gap:
                cur = {"start": t, "end": t, "n": 0, "b": 0, "d": set()}
                out.append((u, cur))
            cur["end"] = t
            cur["n"] += 1
            cur["b"] += int(b)
            cur["d"].add(d)
    return sorted((u, s["start"], s["end"], s["n"], s["b"], len(s["d"])) for u, s in out)


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2026, 3, 2, 23, 50, tzinfo=UTC)
    offsets_min = [0, 0, 10, 40, 70.0001, 100, 130, 130, 200, 230, 1000]
    rows = [(777777, base + dt.timedelta(minutes=m), i % 3 == 0, i % 4) for i, m in enumerate(offsets_min)]
    rows += [(1, base, True, 5), (1, base + dt.timedelta(minutes=30), False, 6), (2, base, False, 7)]
    rows += [(3, base + dt.timedelta(seconds=s), False, 1) for s in range(0, 7200, 59)]
    df = spark.createDataFrame(rows, "userId int, dateTime timestamp, isBooking boolean, srchDestinationId int")
    got = sorted(
        (r["userId"], r["session_start"].replace(tzinfo=UTC), r["session_end"].replace(tzinfo=UTC),
         r["events"], r["bookings"], r["destinations"])
        for r in sessions.sessionize(df, chunk_seconds=60).collect()
    )
    assert got == brute_sessions(rows, 1800)


def test_heavy_hitters_guarantees(spark, sf001):
    events = spark.read.parquet(f"{sf001}/hotel_events.parquet").repartition(13)
    exact = Counter(r["userId"] for r in events.select("userId").collect())
    n = sum(exact.values())
    share = 0.01
    got = {r["userId"]: r["events"] for r in sketches.heavy_hitters(events, "userId", share).collect()}
    for user, count in exact.items():
        if count >= share * n:
            assert user in got
    for user, est in got.items():
        assert exact[user] >= share * n / 2
        assert exact[user] <= est <= exact[user] + share * n / 2


def test_approx_distinct_users_within_five_percent(spark, sf001):
    events = spark.read.parquet(f"{sf001}/hotel_events.parquet")
    approx = {r["hour"]: (r["users"], r["events"]) for r in reports.approx_distinct_users_per_hour(events).collect()}
    exact = events.groupBy(reports.utc_hour(F.col("dateTime")).alias("hour")).agg(F.count_distinct("userId").alias("u"))
    for r in exact.collect():
        users, n = approx[r["hour"]]
        assert abs(users - r["u"]) <= 0.05 * r["u"] and users <= n


def test_distance_quantiles_rank_error(spark, sf001):
    events = spark.read.parquet(f"{sf001}/hotel_events.parquet")
    got = reports.distance_quantiles_approx(events).collect()
    for r in got:
        vals = sorted(
            x["d"] + 0.0 for x in events.filter(F.col("hotelContinent") == r["hotelContinent"])
            .select(F.col("origDestinationDistance").alias("d")).collect()
            if x["d"] == x["d"] and abs(x["d"]) != float("inf")
        )
        assert len(vals) == r["rows"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * len(vals)) for i in ranks) <= 0.01 * len(vals) + 1


def test_starting_offsets(spark, sf001):
    recs = topics.topic_records(topics.read_topic_table(spark, f"{sf001}/topic_messages.parquet"))
    total = recs.count()
    assert topics.read_from_offsets(recs, {0: 100}).count() == total - 100
    assert topics.read_from_offsets(recs, '{"hotel-events": {"0": -2, "1": 10}}').count() == total - 10
    with pytest.raises(ValueError):
        topics.read_from_offsets(recs, "latest")
    with pytest.raises(ValueError):
        topics.read_from_offsets(recs, {0: 10**9})


def test_consumer_lag(spark):
    rows = [("t", p, o) for p in range(2) for o in range(5, 15)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in topics.consumer_lag(df, {0: 12, 9: 3}).collect())
    assert got == [(0, 12, 15, 3, 3), (1, 5, 15, 10, 10)]


def test_envelope_balances_partitions_and_decodes_back(spark, odd):
    events = spark.read.parquet(f"{odd}/hotel_events.parquet").select(*EVENT_COLUMNS)
    msgs = message_envelope(events, "t", 3)
    sizes = {r["partition"]: (r["records"], r["end_offset"]) for r in topics.end_offsets(msgs).collect()}
    counts = [c for c, _ in sizes.values()]
    assert max(counts) - min(counts) <= 1 and all(c == e for c, e in sizes.values())
    assert msgs.count() == events.count()


def test_generated_events_do_not_depend_on_task_count(spark):
    a = publish.generate_events(spark, 500, 7, 1_772_755_200_123, partitions=1)
    b = publish.generate_events(spark, 500, 7, 1_772_755_200_123, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    lo = dt.datetime.fromtimestamp(1_772_755_200.123 - 3600, UTC)
    hi = dt.datetime.fromtimestamp(1_772_755_200.123 + 3600, UTC)
    assert a.filter((F.col("dateTime") < F.lit(lo)) | (F.col("dateTime") > F.lit(hi))).count() == 0
    assert a.filter(F.unix_millis("dateTime") % 1000 != 123).count() == 0
    assert a.select(*EVENT_COLUMNS).dropna(how="any").count() + a.filter(F.isnan("origDestinationDistance")).count() >= 500


def test_training_rows_are_dealt_out_to_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(models, "TASK_ROWS", 100)
    events = spark.read.parquet(f"{random_events(5, 1000, scratch)}/hotel_events.parquet")
    rows = models.training_rows(events)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) <= 110
    assert Counter(rows.select("f_channel").collect()) == Counter(events.selectExpr("double(channel)").collect())
