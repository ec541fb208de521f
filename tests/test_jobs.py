"""Archive, index and streaming jobs: laws that must hold on the tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from wayfarer import session
from wayfarer.functions import avro
from wayfarer.functions.schema import EVENT_COLUMNS, bitwise_event_key
from wayfarer.operators import reports, topic_reports
from wayfarer.plans import archive, index, jobs
from wayfarer.sources import topics
from wayfarer.streaming import archive as stream_archive
from wayfarer.streaming import dedup, monitors
from wayfarer.streaming.common import read_latest_rows


def same_multiset(a, b):
    ka, kb = a.select(*bitwise_event_key()), b.select(*bitwise_event_key())
    return ka.exceptAll(kb).count() == 0 and kb.exceptAll(ka).count() == 0


def records(spark, tables):
    return topics.read_topic_table(spark, jobs.topic_path(tables))


def test_batch_archive_counts_and_refuses_an_existing_folder(spark, sf001, scratch):
    recs = records(spark, sf001)
    result = archive.archive_topic(recs, f"{scratch}/a")
    direct = avro.decode_events(topics.topic_records(recs).select("value"))
    assert result.events == direct.count() == archive.read_archive(spark, f"{scratch}/a").count()
    assert same_multiset(archive.read_archive(spark, f"{scratch}/a"), direct)
    with pytest.raises(Exception):
        archive.archive_topic(recs, f"{scratch}/a")


def test_batch_archive_fails_on_the_staging_topic(spark, sf001, scratch):
    with pytest.raises(Exception):
        archive.archive_topic(records(spark, sf001), f"{scratch}/s", topic=jobs.STAGING_TOPIC)
    assert not session.exists(spark, f"{scratch}/s/_SUCCESS")


def test_quarantine_law(spark, odd, scratch):
    recs = topics.topic_records(records(spark, odd), jobs.STAGING_TOPIC)
    good, bad = archive.archive_with_quarantine(recs, f"{scratch}/a", f"{scratch}/q")
    assert good + bad == recs.count()
    assert spark.read.parquet(f"{scratch}/q").filter(F.col("status").isin("ok", "extra_bytes")).count() == 0


def test_legacy_import_law(spark, odd, scratch):
    legacy = spark.read.parquet(f"{odd}/legacy_events.parquet")
    good, bad = archive.import_legacy(legacy, f"{scratch}/a", f"{scratch}/q")
    assert good + bad == legacy.count()
    accepted = archive.read_archive(spark, f"{scratch}/a")
    assert accepted.dropna(how="any", subset=[c for c in EVENT_COLUMNS if c != "origDestinationDistance"]).count() == good


def test_text_date_export_imports_back(spark, odd):
    events = spark.read.parquet(f"{odd}/hotel_events.parquet").filter(F.year("dateTime").between(1000, 9999))
    from wayfarer.functions.schema import from_text_dates, to_text_dates

    assert same_multiset(from_text_dates(to_text_dates(events)), events.select(*EVENT_COLUMNS))


def test_day_folders_hold_their_days(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/hotel_events.parquet")
    back = archive.archive_by_day(events, f"{scratch}/d")
    assert same_multiset(back, events)
    day = back.select("eventDate").first()["eventDate"]
    one = archive.read_archive(spark, f"{scratch}/d/eventDate={day.isoformat()}")
    want = events.filter(reports.utc_date(F.col("dateTime")) == F.lit(day))
    assert same_multiset(one, want)


def test_compaction_keeps_rows_and_swaps_whole(spark, odd, scratch):
    events = spark.read.parquet(f"{odd}/hotel_events.parquet")
    root = f"{scratch}/c"
    first = archive.write_version(events, root, repartition=16)
    second = archive.compact(spark, root, files=2)
    assert archive.current_version(spark, root) == second != first
    assert len(session.data_files(spark, second)) <= 2
    assert same_multiset(archive.read_versioned(spark, root), events)


def test_incremental_archive_is_exactly_once(spark, sf001, scratch):
    recs = topics.topic_records(records(spark, sf001))
    end = F.max("offset").over(Window.partitionBy("partition")) + 1
    tagged = recs.withColumn("_early", F.col("offset") < F.floor(end / 2))
    tagged.filter("_early").drop("_early").write.parquet(f"{scratch}/t/part=1")
    read = lambda: topics.read_topic_table(spark, f"{scratch}/t", recursiveFileLookup="true")
    first = archive.archive_increment(spark, read(), f"{scratch}/a", f"{scratch}/p")
    tagged.filter("not _early").drop("_early").write.parquet(f"{scratch}/t/part=2")
    second = archive.archive_increment(spark, read(), f"{scratch}/a", f"{scratch}/p")
    third = archive.archive_increment(spark, read(), f"{scratch}/a", f"{scratch}/p")
    back = archive.read_increments(spark, f"{scratch}/a", f"{scratch}/p")
    assert third.events == 0 and first.events + second.events == recs.count() == back.count()
    assert back.select("partition", "offset").distinct().count() == back.count()


def test_index_backfill_and_ids(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/hotel_events.parquet")
    from wayfarer.functions.documents import index_documents

    docs = index_documents(events)
    index.write_documents(docs, f"{scratch}/i", "events/event")
    assert index.mapping_of(spark, f"{scratch}/i") is not None
    back = index.read_index(spark, f"{scratch}/i").drop("id")
    assert back.exceptAll(docs).count() == 0 and back.count() == events.count()
    with_ids = docs.withColumn("id", F.monotonically_increasing_id().cast("string"))
    index.write_documents(with_ids, f"{scratch}/j", "events", id_column="id", part="1")
    index.write_documents(with_ids, f"{scratch}/j", "events", id_column="id", part="2")
    assert index.read_index(spark, f"{scratch}/j").count() == events.count()


def test_index_backfill_reads_the_index_once(spark, sf0001, scratch):
    from wayfarer.functions.documents import index_documents

    events = spark.read.parquet(f"{sf0001}/hotel_events.parquet").limit(5)
    nothing = events.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema.fields])
    events.union(events).union(nothing).write.parquet(f"{scratch}/hotel_events.parquet")
    back = jobs.archive_to_index_backfill(spark, scratch)
    assert back._jdf.queryExecution().executedPlan().toString().count("FileScan json") == 1
    assert same_multiset(back, index_documents(spark.read.parquet(f"{scratch}/hotel_events.parquet")))


def test_stream_archive_equals_batch_and_resumes(spark, sf001, scratch):
    recs = topics.topic_records(records(spark, sf001))
    end = F.max("offset").over(Window.partitionBy("partition")) + 1
    tagged = recs.withColumn("_early", F.col("offset") < F.floor(end / 2))
    tagged.filter("_early").drop("_early").write.parquet(f"{scratch}/t/part=1")
    src = lambda: topics.read_topic_table(spark, f"{scratch}/t", streaming=True, recursiveFileLookup="true")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run1 = stream_archive.stream_archive(src(), out, ckpt, trigger="available_now")
    tagged.filter("not _early").drop("_early").write.parquet(f"{scratch}/t/part=2")
    run2 = stream_archive.stream_archive(src(), out, ckpt, trigger="available_now")
    run3 = stream_archive.stream_archive(src(), out, ckpt, trigger="available_now")
    batch = avro.decode_events(recs.select("value"))
    assert run1.events + run2.events == batch.count() and run3.events == 0
    assert same_multiset(archive.read_archive(spark, out), batch)
    with pytest.raises(ValueError):
        stream_archive.stream_archive(src(), out, f"{scratch}/fresh", trigger="available_now")


def test_stream_hourly_counts_equal_batch(spark, sf001, scratch):
    src = topics.read_topic_table(spark, jobs.topic_path(sf001), streaming=True)
    monitors.hourly_counts(src, f"{scratch}/o", f"{scratch}/c", trigger="available_now")
    got = read_latest_rows(spark, f"{scratch}/o", monitors.HOURLY_SCHEMA, ["hour"])
    want = reports.events_per_hour(avro.decode_events(topics.topic_records(records(spark, sf001)).select("value")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def brute_retries(spark, recs):
    w = Window.partitionBy("value").orderBy("timestamp", "partition", "offset")
    prev = F.lag("timestamp").over(w)
    flagged = recs.withColumn("_retry", prev.isNotNull() & (F.unix_millis("timestamp") - F.unix_millis(prev) <= 3_600_000))
    return flagged.filter(~F.col("_retry")).select("topic", "partition", "offset")


def test_stream_dedup_matches_brute_force(spark, sf001, scratch):
    src = topics.read_topic_table(spark, jobs.topic_path(sf001), streaming=True)
    dedup.stream_without_retries(src, f"{scratch}/o", f"{scratch}/c", trigger="available_now")
    got = dedup.read_without_retries(spark, f"{scratch}/o").select("topic", "partition", "offset")
    want = brute_retries(spark, topics.topic_records(records(spark, sf001)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_dedup_loses_no_record_that_arrives_days_late(spark, sf001, scratch):
    recs = topics.topic_records(records(spark, sf001)).orderBy("timestamp").limit(900)
    hot = recs.limit(1).select("value").first()[0]
    shifted = F.col("timestamp") - F.make_interval(days=F.col("offset") % 3)
    mixed = recs.withColumn("timestamp", shifted).withColumn("value", F.when(F.col("offset") % 3 == 0, F.lit(hot)).otherwise(F.col("value")))
    mixed = session.checkpointed(mixed.select(*topics.TOPIC_SCHEMA.fieldNames()))
    for day, part in enumerate((2, 0, 1)):
        mixed.filter(F.col("offset") % 3 == part).coalesce(1).write.parquet(f"{scratch}/t/part={day}")
    src = topics.read_topic_table(spark, f"{scratch}/t", streaming=True, recursiveFileLookup="true", maxFilesPerTrigger=1)
    dedup.stream_without_retries(src, f"{scratch}/o", f"{scratch}/c", trigger="available_now")
    got = dedup.read_without_retries(spark, f"{scratch}/o").select("topic", "partition", "offset")
    want = brute_retries(spark, mixed)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_replayed_batch_replaces_what_a_dead_attempt_left(spark, scratch):
    from wayfarer.functions.documents import index_documents
    from wayfarer.plans import index
    from wayfarer.streaming.common import batch_folder, write_batch_once

    spark.range(10).write.parquet(batch_folder(scratch, 3))
    fs, path = session._fs(spark, f"{batch_folder(scratch, 3)}/_SUCCESS")
    fs.delete(path, False)
    assert write_batch_once(spark.range(10), scratch, 3) and not write_batch_once(spark.range(10), scratch, 3)
    assert spark.read.parquet(batch_folder(scratch, 3)).count() == 10
    docs = index_documents(jobs.generate_events(spark, None, n=10).drop("id"))
    index.write_documents(docs, f"{scratch}/i", "events/event", part="0")
    fs, path = session._fs(spark, f"{scratch}/i/{index.DOCS}/part=0/_SUCCESS")
    fs.delete(path, False)
    index.write_documents(docs, f"{scratch}/i", "events/event", part="0")
    assert index.read_index(spark, f"{scratch}/i").count() == 10


def test_retry_dedup_archive_keeps_the_first_copy_of_each_payload(spark, sf001):
    recs = topics.topic_records(records(spark, sf001))
    kept = topic_reports.retry_dedup(recs).select("topic", "partition", "offset")
    first = F.row_number().over(Window.partitionBy("value").orderBy("timestamp", "partition", "offset"))
    want = recs.withColumn("_n", first).filter("_n = 1").select("topic", "partition", "offset")
    assert kept.exceptAll(want).count() == 0 and want.exceptAll(kept).count() == 0


def test_typed_events_names_the_null_field(spark, odd):
    from wayfarer.functions.schema import typed_events

    events = spark.read.parquet(f"{odd}/hotel_events.parquet").limit(5)
    widened = events.withColumn("siteName", F.col("siteName").cast("bigint")).withColumn(
        "srchCo", F.when(F.col("userId") == F.col("userId"), F.lit(None).cast("date"))
    )
    with pytest.raises(Exception, match="srchCo"):
        typed_events(widened).collect()
    assert typed_events(events.withColumn("siteName", F.col("siteName").cast("string"))).schema == \
        typed_events(events).schema


def test_snake_case_renames_back(spark, odd):
    from wayfarer.functions.schema import camel_case, snake_case

    events = spark.read.parquet(f"{odd}/hotel_events.parquet")
    snake = snake_case(events)
    assert "srch_adults_cnt" in snake.columns and "cnt" in snake.columns
    assert camel_case(snake).columns == events.columns


def test_bulk_lines_keep_action_and_document_together(spark, sf0001):
    import json

    from wayfarer.functions.documents import bulk_lines, index_documents

    docs = index_documents(spark.read.parquet(f"{sf0001}/hotel_events.parquet"))
    rows = bulk_lines(docs.withColumn("id", F.lit("x/0/1")), "events/event", id_column="id").limit(3).collect()
    for r in rows:
        action, doc = r["value"].split("\n")
        assert json.loads(action) == {"index": {"_index": "events", "_type": "event", "_id": "x/0/1"}}
        assert set(json.loads(doc)) == set(docs.columns)


def test_stream_monitors_equal_batch_reports(spark, sf001, scratch):
    recs = topics.topic_records(records(spark, sf001))
    src = lambda: topics.read_topic_table(spark, jobs.topic_path(sf001), streaming=True)
    monitors.throughput(src(), f"{scratch}/t", f"{scratch}/tc", trigger="available_now")
    monitors.late_events(src(), f"{scratch}/l", f"{scratch}/lc", trigger="available_now")
    got_t = read_latest_rows(spark, f"{scratch}/t", monitors.THROUGHPUT_SCHEMA, ["window_start"])
    got_l = read_latest_rows(spark, f"{scratch}/l", monitors.LAG_SCHEMA, ["hour"])
    want_t = topic_reports.throughput_per_interval(recs)
    want_l = topic_reports.event_lag_report(recs)
    for got, want in ((got_t, want_t), (got_l, want_l)):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_quarantine_equals_batch(spark, odd, scratch):
    src = topics.read_topic_table(spark, jobs.topic_path(odd), streaming=True)
    stream_archive.stream_quarantine(src, f"{scratch}/a", f"{scratch}/q", f"{scratch}/c", jobs.STAGING_TOPIC, trigger="available_now")
    stream_archive.stream_quarantine(
        topics.read_topic_table(spark, jobs.topic_path(odd), streaming=True),
        f"{scratch}/a", f"{scratch}/q", f"{scratch}/c", jobs.STAGING_TOPIC, trigger="available_now"
    )
    got = spark.read.parquet(f"{scratch}/q").select(*archive.QUARANTINE_COLUMNS)
    recs = topics.topic_records(records(spark, odd), jobs.STAGING_TOPIC)
    archive.archive_with_quarantine(recs, f"{scratch}/ba", f"{scratch}/bq")
    want = spark.read.parquet(f"{scratch}/bq").select(*archive.QUARANTINE_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    good = spark.read.parquet(f"{scratch}/a").count()
    assert good + got.count() == recs.count()


def test_paced_publish_respects_the_limit(spark, sf0001):
    from wayfarer.streaming import rate

    work = session.new_work_dir(spark, "paced")
    pace = rate.Pace("2 seconds")
    rate.run_rate_limited(spark, f"{work}/d", f"{work}/c", 1000, 300, "2 seconds", topic="t", pace=pace)
    assert len(pace.starts) >= 4 and all(b - a >= 2 for a, b in zip(pace.starts, pace.starts[1:]))
    per_batch = sorted(tuple(r) for r in rate.batches_written(spark, f"{work}/d").collect())
    assert [n for _, n in per_batch] == [300, 300, 300, 100]
    written = rate.written_records(spark, f"{work}/d")
    assert written.count() == 1000 and avro.decode_events(written).count() == 1000


def test_stream_from_latest_skips_the_backlog_but_not_later_records(spark, sf001, scratch):
    recs = topics.topic_records(records(spark, sf001))
    end = F.max("offset").over(Window.partitionBy("partition")) + 1
    tagged = recs.withColumn("_early", F.col("offset") < F.floor(end / 2))
    tagged.filter("_early").drop("_early").write.parquet(f"{scratch}/t/part=1")
    src = lambda: topics.read_topic_table(spark, f"{scratch}/t", streaming=True, recursiveFileLookup="true")
    snap = lambda: topics.read_topic_table(spark, f"{scratch}/t", recursiveFileLookup="true")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    first = stream_archive.stream_archive(src(), out, ckpt, starting_offsets="latest", snapshot=snap(), trigger="available_now")
    tagged.filter("not _early").drop("_early").write.parquet(f"{scratch}/t/part=2")
    second = stream_archive.stream_archive(src(), out, ckpt, starting_offsets="latest", snapshot=snap(), trigger="available_now")
    late = tagged.filter("not _early")
    assert first.events == 0 and second.events == late.count()
    assert same_multiset(archive.read_archive(spark, out), avro.decode_events(late.select("value")))


def test_failed_incremental_run_changes_nothing(spark, sf0001, scratch):
    recs = topics.topic_records(records(spark, sf0001))
    recs.write.parquet(f"{scratch}/t/part=1")
    read = lambda: topics.read_topic_table(spark, f"{scratch}/t", recursiveFileLookup="true")
    archive.archive_increment(spark, read(), f"{scratch}/a", f"{scratch}/p")
    before = archive.read_increments(spark, f"{scratch}/a", f"{scratch}/p").count()
    saved_before = archive._saved_positions(spark, f"{scratch}/p", topics.MAIN_TOPIC)
    # A later record whose payload is cut short, made up for the test.
    broken = recs.filter((F.col("partition") == 0)).orderBy(F.col("offset").desc()).limit(1).select(
        "key", F.substring("value", 1, 3).alias("value"), "topic", "partition",
        (F.col("offset") + 1).alias("offset"), "timestamp", "timestampType",
    )
    broken.write.parquet(f"{scratch}/t/part=2")
    with pytest.raises(Exception):
        archive.archive_increment(spark, read(), f"{scratch}/a", f"{scratch}/p")
    assert archive.read_increments(spark, f"{scratch}/a", f"{scratch}/p").count() == before
    assert archive._saved_positions(spark, f"{scratch}/p", topics.MAIN_TOPIC) == saved_before


def test_coalesced_archive_has_at_most_n_files(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/hotel_events.parquet").repartition(9)
    archive.write_archive(events, f"{scratch}/c", files=2)
    assert len(session.data_files(spark, f"{scratch}/c")) <= 2
    assert same_multiset(archive.read_archive(spark, f"{scratch}/c"), events)


def test_coalesced_files_share_the_rows_evenly(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/hotel_events.parquet")
    table = f"{scratch}/t/hotel_events.parquet"
    for rows in (4000, 4000, 4000, 4000, 10, 10, 10, 10):
        events.limit(rows).coalesce(1).write.mode("append").parquet(table)
    merged = jobs.coalesce_partitions(spark, f"{scratch}/t")
    sizes = [r["count"] for r in merged.groupBy("_metadata.file_path").count().collect()]
    assert sizes == [8020, 8020]
    assert same_multiset(merged, spark.read.parquet(table))


@pytest.mark.parametrize("arrival", ["in_time_order", "reversed"])
def test_retry_state_carries_across_batches(spark, scratch, arrival):
    import datetime as dt

    # Made-up topic records: repeated payloads spread over three files, read
    # one file per micro-batch, so decisions depend on state kept between them.
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    minutes = {
        b"a": [0, 50, 100, 170, 230.5],
        b"b": [10, 70, 130.0001],
        b"c": [5],
        b"hot": [i * 7 for i in range(40)],
    }
    rows = []
    offset = 0
    for payload, times in minutes.items():
        for m in times:
            rows.append((None, payload, "t", 0, offset, base + dt.timedelta(minutes=m), 0))
            offset += 1
    rows.sort(key=lambda r: r[5])
    df = spark.createDataFrame(rows, topics.TOPIC_SCHEMA)
    cut1, cut2 = base + dt.timedelta(minutes=60), base + dt.timedelta(minutes=150)
    parts = [
        df.filter(F.col("timestamp") < cut1),
        df.filter((F.col("timestamp") >= cut1) & (F.col("timestamp") < cut2)),
        df.filter(F.col("timestamp") >= cut2),
    ]
    if arrival == "reversed":
        parts.reverse()
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch}/t/part={i}")
    kept = gone = None
    for batch in range(3):
        for _ in range(2):  # a batch that runs again decides the same
            part = spark.read.schema(topics.TOPIC_SCHEMA).parquet(f"{scratch}/t/part={batch}")
            keep, retract = dedup.split_retries(part, f"{scratch}/seen", batch)
        kept = keep if kept is None else kept.union(keep)
        gone = retract if gone is None else gone.union(retract)
    got = kept.join(gone, ["partition", "offset"], "left_anti")
    want = brute_retries(spark, df).select("partition", "offset")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == 7


def test_results_do_not_depend_on_the_session_time_zone(spark, odd):
    from tests.helpers import spark_rows

    names = ["events_per_hour", "daily_site_summary", "text_date_export", "text_date_import",
             "top_destinations_per_day", "invalid_search_report", "index_documents", "booking_lead_time"]
    utc = {n: spark_rows(getattr(jobs, n)(spark, odd)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in names:
            assert spark_rows(getattr(jobs, n)(spark, odd)) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_typed_events_reads_text_and_zoneless_times_as_utc(spark, odd):
    from wayfarer.functions.schema import typed_events

    events = spark.read.parquet(f"{odd}/hotel_events.parquet").filter(F.year("dateTime").between(1000, 9999))
    # Written in a session five and a half hours east of UTC, so wall-clock
    # texts and zone-less values are that much ahead of the instants.
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        text = events.withColumn("dateTime", F.date_format("dateTime", "yyyy-MM-dd HH:mm:ss.SSS"))
        zoneless = events.withColumn("dateTime", F.col("dateTime").cast("timestamp_ntz"))
        shifted = events.withColumn("dateTime", F.col("dateTime") + F.expr("INTERVAL 5 HOURS 30 MINUTES"))
        assert same_multiset(typed_events(text), shifted)
        assert same_multiset(typed_events(zoneless), shifted)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    broken = events.limit(3).withColumn("dateTime", F.lit("2026-02-30 10:00:00"))
    with pytest.raises(Exception, match="unparseable time in event field dateTime"):
        typed_events(broken).collect()


def test_index_keeps_the_latest_write_per_id(spark, sf0001, scratch):
    from wayfarer.functions.documents import index_documents

    docs = index_documents(spark.read.parquet(f"{sf0001}/hotel_events.parquet")).limit(5)
    first = docs.withColumn("id", F.monotonically_increasing_id().cast("string"))
    rows = first.collect()
    second = spark.createDataFrame(rows, first.schema).withColumn("cnt", F.lit(99).cast("bigint"))
    index.write_documents(first, f"{scratch}/i", "events", id_column="id", part="000000000001")
    index.write_documents(second, f"{scratch}/i", "events", id_column="id", part="000000000002")
    back = index.read_index(spark, f"{scratch}/i")
    assert back.count() == 5 and back.filter(F.col("cnt") != 99).count() == 0


def test_index_stream_restart_adds_nothing(spark, sf0001, scratch):
    from wayfarer.streaming import index as stream_index

    src = lambda: topics.read_topic_table(spark, jobs.topic_path(sf0001), streaming=True)
    _, first = stream_index.stream_index(src(), f"{scratch}/i", f"{scratch}/c", trigger="available_now")
    _, again = stream_index.stream_index(src(), f"{scratch}/i", f"{scratch}/c", trigger="available_now")
    total = topics.topic_records(topics.read_topic_table(spark, jobs.topic_path(sf0001))).count()
    assert first.total == total and again.total == 0
    assert index.read_index(spark, f"{scratch}/i").count() == total


def test_live_counters_over_several_batches_equal_batch_reports(spark, sf001, scratch):
    recs = topics.topic_records(records(spark, sf001))
    for i in range(3):
        recs.filter(F.pmod(F.col("offset"), F.lit(3)) == i).coalesce(1).write.parquet(f"{scratch}/t/part={i}")
    src = lambda: topics.read_topic_table(spark, f"{scratch}/t", streaming=True, recursiveFileLookup="true",
                                          maxFilesPerTrigger=1)
    monitors.hourly_counts(src(), f"{scratch}/h", f"{scratch}/hc", trigger="available_now")
    monitors.late_events(src(), f"{scratch}/l", f"{scratch}/lc", trigger="available_now")
    assert len([d for d in session.list_dirs(spark, f"{scratch}/h") if d.startswith("batch=")]) == 3
    got_h = read_latest_rows(spark, f"{scratch}/h", monitors.HOURLY_SCHEMA, ["hour"])
    got_l = read_latest_rows(spark, f"{scratch}/l", monitors.LAG_SCHEMA, ["hour"])
    want_h = reports.events_per_hour(avro.decode_events(recs.select("value")))
    want_l = topic_reports.event_lag_report(recs)
    for got, want in ((got_h, want_h), (got_l, want_l)):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batch_folders_refuse_a_new_checkpoint(spark, sf0001, scratch):
    src = lambda: topics.read_topic_table(spark, jobs.topic_path(sf0001), streaming=True)
    monitors.hourly_counts(src(), f"{scratch}/h", f"{scratch}/c1", trigger="available_now")
    monitors.hourly_counts(src(), f"{scratch}/h", f"{scratch}/c1", trigger="available_now")
    with pytest.raises(ValueError, match="another checkpoint"):
        monitors.hourly_counts(src(), f"{scratch}/h", f"{scratch}/c2", trigger="available_now")


def test_stream_event_count_sums_over_batches(spark, sf001, scratch):
    recs = topics.topic_records(records(spark, sf001))
    for i in range(3):
        recs.filter(F.pmod(F.col("offset"), F.lit(3)) == i).coalesce(1).write.parquet(f"{scratch}/t/part={i}")
    src = topics.read_topic_table(spark, f"{scratch}/t", streaming=True, recursiveFileLookup="true",
                                  maxFilesPerTrigger=1)
    run = stream_archive.stream_archive(src, f"{scratch}/o", f"{scratch}/c", trigger="available_now")
    assert len(run.counter._seen) >= 3
    assert run.events == recs.count() == archive.read_archive(spark, f"{scratch}/o").count()
