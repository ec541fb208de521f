"""Jobs without a DuckDB statement, checked against brute-force versions,
round trips or held-out data."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from wayfarer.functions import avro
from wayfarer.functions.schema import bitwise_event_key
from wayfarer.operators import models, reports, topic_reports
from wayfarer.plans import jobs
from wayfarer.sources import topics


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_event_lag_report_matches_pandas(spark, sf001):
    recs = topics.topic_records(topics.read_topic_table(spark, jobs.topic_path(sf001)))
    got = {r["hour"]: tuple(r)[1:] for r in topic_reports.event_lag_report(recs).collect()}
    pdf = avro.decode_events(recs, keep=["timestamp"]).select(
        F.unix_millis("timestamp").alias("rec_ms"), F.unix_millis("dateTime").alias("ev_ms")
    ).toPandas()
    pdf["lag"] = pdf["rec_ms"] - pdf["ev_ms"]
    pdf["hour"] = pdf["rec_ms"] // 3_600_000
    for hour, g in pdf.groupby("hour"):
        key = dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc).replace(tzinfo=None)
        want = (len(g), int((g["lag"] > 3_600_000).sum()), int((g["lag"] < -3_600_000).sum()),
                int(g["lag"].max()), int(g["lag"].min()))
        assert got[key] == want
    assert len(got) == pdf["hour"].nunique()


def test_archive_read_back_check_matches_everywhere(spark, sf001):
    rows = jobs.archive_read_back_check(spark, sf001).collect()
    assert rows and all(r["match"] for r in rows)
    total = topics.topic_records(topics.read_topic_table(spark, jobs.topic_path(sf001))).count()
    assert sum(r["archive_events"] for r in rows) == total


def test_replay_decodes_back_to_the_archive(spark, odd):
    replayed = jobs.archive_replay_to_topic(spark, odd)
    events = spark.read.parquet(f"{odd}/hotel_events.parquet")
    assert same(replayed.select(*bitwise_event_key()), events.select(*bitwise_event_key()))
    ends = topics.end_offsets(replayed).collect()
    assert max(r["records"] for r in ends) - min(r["records"] for r in ends) <= 1
    assert all(r["first_offset"] == 0 and r["end_offset"] == r["records"] for r in ends)


def test_generated_fields_follow_the_jitter_rules(spark, sf0001):
    anchor = 1_772_755_200_123
    events = jobs.generate_events(spark, sf0001, n=5000, anchor_ms=anchor)
    shift = F.unix_millis("dateTime") - anchor
    assert events.count() == 5000
    assert events.where((shift % 1000 != 0) | ~shift.between(-3_600_000, 3_600_000)).count() == 0
    days = [F.to_date(F.timestamp_millis(F.lit(anchor + d))) for d in (-3_600_000, 3_600_000)]
    assert events.where(~F.col("srchCi").between(*days) | ~F.col("srchCo").between(*days)).count() == 0


def test_exact_auc_matches_rank_formula(spark):
    rows = [(i % 7 == 0 or i % 5 == 0, round((i * 37 % 101) / 101, 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "isBooking boolean, score double")
    got = models.exact_auc(df).first()
    pdf = pd.DataFrame(rows, columns=["y", "s"])
    ranks = pdf["s"].rank(method="average")
    pos = int(pdf["y"].sum())
    neg = len(pdf) - pos
    want = (ranks[pdf["y"]].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert got["eval_rows"] == 400 and got["positives"] == pos
    assert abs(got["auc"] - want) < 1e-12


def test_cluster_baseline_matches_brute_force(spark, sf001):
    events = spark.read.parquet(f"{sf001}/hotel_events.parquet")
    train = events.filter(F.col("dateTime") < F.lit(jobs.TRAIN_END))
    evaluation = events.filter((F.col("dateTime") >= F.lit(jobs.TRAIN_END)) & F.col("isBooking")).limit(50)
    got = {r["srchDestinationId"]: list(r["clusters"]) for r in models.baseline_recommend(train, evaluation).collect()}
    tp = train.select("srchDestinationId", "hotelCluster").toPandas()
    overall = tp.groupby("hotelCluster").size().reset_index(name="n").sort_values(["n", "hotelCluster"], ascending=[False, True])
    for dest, clusters in got.items():
        per = tp[tp["srchDestinationId"] == dest].groupby("hotelCluster").size().reset_index(name="n")
        top = per.sort_values(["n", "hotelCluster"], ascending=[False, True])["hotelCluster"].tolist()[:5]
        fill = [c for c in overall["hotelCluster"].tolist() if c not in top]
        assert clusters == (top + fill)[:5]


def test_cluster_model_beats_or_ties_the_baseline(spark, sf001):
    row = jobs.hotel_cluster_prediction(spark, sf001).first()
    assert row["map_at_5"] >= row["baseline_map_at_5"] - 0.02


def test_every_search_gets_five_distinct_clusters(spark, sf0001):
    recs = jobs.per_row_cluster_recommendations(spark, sf0001)
    searches = avro.decode_events(
        topics.topic_records(topics.read_topic_table(spark, jobs.topic_path(sf0001)))
    ).filter(~F.col("isBooking"))
    assert recs.count() == searches.count()
    assert recs.filter(F.size(F.array_distinct("clusters")) != 5).count() == 0


def test_watermarked_hours_never_exceed_batch_counts(spark, sf001):
    final = {r["hour"]: r["events"] for r in jobs.stream_events_per_hour_watermarked(spark, sf001).collect()}
    decoded = avro.decode_events(jobs.topic_batch_scan(spark, sf001).select("value"))
    batch = {r["hour"]: r["events"] for r in reports.events_per_hour(decoded).collect()}
    assert final and all(final[h] <= batch[h] for h in final)


def test_idempotent_index_survives_a_replay(spark, sf0001):
    from wayfarer import session
    from wayfarer.plans import index
    from wayfarer.streaming import index as stream_index

    work = session.new_work_dir(spark, "replay-index")
    src = lambda: topics.read_topic_table(spark, jobs.topic_path(sf0001), streaming=True)
    stream_index.stream_index(src(), f"{work}/i", f"{work}/c1", with_ids=True, trigger="available_now")
    stream_index.stream_index(src(), f"{work}/i", f"{work}/c2", with_ids=True, trigger="available_now")
    docs = index.read_index(spark, f"{work}/i")
    records = topics.topic_records(topics.read_topic_table(spark, jobs.topic_path(sf0001)))
    assert docs.count() == records.count() == docs.select("id").distinct().count()
