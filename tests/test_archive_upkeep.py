"""Erasing users, merging sources and reports on files, against plain counts over made-up rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.event_rows import random_events
from tests.helpers import spark_rows
from wayfarer import session
from wayfarer.functions import avro, schema
from wayfarer.plans import archive, erasure, history, jobs, storage
from wayfarer.sources import topics


def counted(df):
    """Rows with their number of copies; repr tells -0.0 from 0.0 and finds NaN equal to itself."""
    return Counter(repr(tuple(r)) for r in df.collect())


@pytest.fixture()
def events(spark, scratch):
    return spark.read.parquet(f"{random_events(2, 300, f'{scratch}-tables')}/hotel_events.parquet")


def files_with(spark, root, users):
    """Data files anywhere below an archive's root that hold one of the users."""
    found = spark.read.option("recursiveFileLookup", "true").schema(schema.EVENT_SCHEMA).parquet(root)
    return found.where(F.col("userId").isin(users)).select("_metadata.file_path").distinct().count()


def test_erasure_rewrites_only_files_with_the_users(spark, events, scratch):
    archive.write_version(events.repartitionByRange(6, "userId"), scratch)
    before = {path for path, _ in session.data_files(spark, scratch)}
    done = erasure.erase_users(spark, scratch, [1, 2, 2, 99])
    assert 0 < len(done.replaced) < len(before)
    sizes = dict(events.groupBy("userId").count().collect())
    assert spark_rows(done.receipt) == [(1, sizes[1]), (2, sizes[2]), (99, 0)]
    for path in done.replaced:
        session.remove_own_folder(spark, path)
    assert files_with(spark, scratch, [1, 2]) == 0
    assert counted(archive.read_versioned(spark, scratch)) == counted(events.where("userId not in (1, 2)"))
    again = erasure.erase_users(spark, scratch, [1, 2])
    assert again.replaced == [] and spark_rows(again.receipt) == [(1, 0), (2, 0)]
    # A second erasure and a compaction keep the files that the first one kept.
    erasure.erase_users(spark, scratch, [7])
    archive.compact(spark, scratch)
    assert counted(archive.read_versioned(spark, scratch)) == counted(events.where("userId = 3"))


def test_failed_erasure_changes_nothing(spark, events, scratch, monkeypatch):
    archive.write_version(events, scratch)

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(session, "write_text", fail)
        with pytest.raises(OSError):
            erasure.erase_users(spark, scratch, [7])
    assert counted(archive.read_versioned(spark, scratch)) == counted(events)
    assert erasure.erase_users(spark, scratch, []).replaced == []


def test_erasure_job(spark, odd, scratch):
    left = jobs.user_erasure_job(spark, odd, receipt=scratch)
    events = spark.read.parquet(f"{odd}/hotel_events.parquet")
    assert counted(left) == counted(events.where("userId not in (777777, 1000000)"))
    assert spark.read.parquet(scratch).agg(F.sum("removed")).first()[0] + left.count() == events.count()
    assert files_with(spark, left.inputFiles()[0].rsplit("/", 2)[0], [777777, 1000000]) == 0


def test_history_counts_copies_per_source(spark, sf0001, scratch):
    records = topics.read_topic_table(spark, jobs.topic_path(sf0001))
    staging = topics.topic_records(records, jobs.STAGING_TOPIC)
    events = spark.read.parquet(f"{sf0001}/hotel_events.parquet")
    legacy = spark.read.parquet(f"{sf0001}/legacy_events.parquet")
    # The archive also holds some of the topic's events, so that sources overlap.
    readable = archive.split_payloads(staging).where(F.col("status").isin(*avro.DECODABLE)).select(*schema.EVENT_COLUMNS)
    events = events.unionByName(readable).unionByName(readable)
    typed = archive.type_legacy(legacy).where("reason is null").select(*[F.col(f"_t_{c}").alias(c) for c in schema.EVENT_COLUMNS])
    merged = history.merge_history(events, staging, legacy, scratch)
    sources = [counted(events), counted(readable), counted(typed)]
    found = {repr(tuple(r[:24])): tuple(r[25:]) for r in merged.collect()}
    assert found == {key: tuple(source[key] for source in sources) for key in set().union(*sources)}
    assert merged.count() == len(found) and any(a and t for a, t, _ in found.values())
    sums = merged.agg(*[F.sum(f"{s}_copies") for s in history.SOURCES]).first()
    assert sums[1] + spark.read.parquet(f"{scratch}/bad_records").count() == staging.count()
    assert sums[2] + spark.read.parquet(f"{scratch}/bad_legacy").count() == legacy.count()
    assert {f"eventDate={d[0]}" for d in merged.select("eventDate").distinct().collect()} <= set(session.list_dirs(spark, f"{scratch}/history"))


@pytest.mark.parametrize("files", [1, 7])
def test_partition_drift(spark, events, scratch, files):
    events.repartition(files).write.parquet(scratch)
    day = F.to_date("dateTime")
    days_of = [Counter(r[0] for r in spark.read.parquet(path).select(day).collect()) for path, _ in session.data_files(spark, scratch)]
    expected = {
        (d, sum(f[d] for f in days_of), sum(d in f for f in days_of), sum(f.total() for f in days_of if d in f))
        for d in set().union(*days_of)
    }
    assert {tuple(r) for r in storage.partition_drift(spark.read.parquet(scratch)).collect()} == expected


def test_size_by_day(spark, odd, scratch):
    archive.archive_by_day(spark.read.parquet(f"{odd}/hotel_events.parquet"), scratch)
    found = jobs.archive_size_by_day(spark, odd, scratch).collect()
    listed = session.data_files(spark, scratch)
    assert sum(r.files for r in found) == len(listed) and sum(r.bytes for r in found) == sum(size for _, size in listed)
    for r in found:
        own = [size for path, size in listed if f"eventDate={r.eventDate}" in path]
        assert (r.files, r.bytes) == (len(own), sum(own))
        assert r.events == spark.read.parquet(f"{scratch}/eventDate={r.eventDate}").count()
