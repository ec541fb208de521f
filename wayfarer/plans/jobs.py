"""Runnable jobs: each reads the tables of a folder and returns its result.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults a scheduled run uses. ``tables_dir`` holds ``hotel_events.parquet``
(the event archive), ``legacy_events.parquet`` (the text-date export) and
``topic_messages.parquet`` (a topic table). Jobs that write get fresh folders
under the cluster's shared checkpoint folder and return what they wrote, read
back. All times are UTC.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import session
from wayfarer.functions import avro, documents, schema
from wayfarer.operators import anonymise, attribution, audiences, models, occupancy, past, reports, retention, sessions, sketches, topic_reports
from wayfarer.operators.joins import join_lookup
from wayfarer.operators.messages import keyed_by_user, message_envelope
from wayfarer.plans import archive, erasure, history, index, publish, storage
from wayfarer.sources import topics
from wayfarer.streaming import active_sessions, dedup, monitors, rate
from wayfarer.streaming import archive as stream_archive
from wayfarer.streaming import index as stream_index
from wayfarer.streaming import common as stream_common
from wayfarer.streaming import recommend as stream_recommend

STAGING_TOPIC = "hotel-events-staging"
TRAIN_END = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
EVAL_END = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.table(spark, tables_dir, "hotel_events")


def _legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.table(spark, tables_dir, "legacy_events")


def topic_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/topic_messages.parquet"


def _event_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive, checked to have the event record's names, types and order;
    generated events take this shape."""
    events = _events(spark, tables_dir)
    shape = [(f.name, f.dataType) for f in events.schema.fields]
    if shape != [(f.name, f.dataType) for f in schema.EVENT_SCHEMA.fields]:
        raise ValueError(f"the archive does not have the event record's shape: {shape}")
    return events


def _records(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    return topics.read_topic_table(spark, topic_path(tables_dir), streaming=streaming)


# Reports over the archive ----------------------------------------------------


def events_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour of event time; hours without events have no row."""
    return reports.events_per_hour(_events(spark, tables_dir))


def events_per_hour_for_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-04") -> DataFrame:
    """The 24 hourly event counts of one UTC day, zero where none fell."""
    return reports.events_per_hour_for_day(_events(spark, tables_dir), day)


def current_hour_count(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-05T14:25:00+00:00") -> DataFrame:
    """Events from the start of the UTC hour holding ``as_of`` up to ``as_of``."""
    return reports.current_hour_count(_events(spark, tables_dir), as_of)


def hourly_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly events split into bookings and searches, mobile and package."""
    return reports.hourly_counts_by_type(_events(spark, tables_dir))


def daily_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and site: events, bookings, distinct users and booking rate."""
    return reports.daily_site_summary(_events(spark, tables_dir))


def booking_conversion_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of events that are bookings per marketing channel and device."""
    return reports.booking_conversion_by_channel(_events(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: events, bookings, destinations, first and last seen, mobile share."""
    return reports.user_activity_summary(_events(spark, tables_dir))


def heavy_users(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Users with at least ``share`` of all events, such as crawler accounts."""
    return reports.heavy_users(_events(spark, tables_dir), share)


def approx_heavy_users(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy users found in one bounded-memory pass (Misra-Gries), with upper-bound counts."""
    return sketches.heavy_hitters(_events(spark, tables_dir), "userId", share)


def top_destinations_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most searched destinations of each UTC day."""
    return reports.top_destinations_per_day(_events(spark, tables_dir), k)


def hotel_cluster_popularity(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per destination, the ``k`` hotel clusters with most events."""
    return reports.hotel_cluster_popularity(_events(spark, tables_dir), k)


def destination_demand_by_checkin_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches, bookings and booked room nights per destination and check-in week."""
    return reports.destination_demand_by_checkin_week(_events(spark, tables_dir))


def stay_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and bookings per requested stay length in nights."""
    return reports.stay_length_distribution(_events(spark, tables_dir))


def invalid_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with implausible search values, counted per kind."""
    return reports.invalid_search_report(_events(spark, tables_dir))


def duplicate_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events present more than once with all 24 fields bitwise equal."""
    return reports.duplicate_events_report(_events(spark, tables_dir))


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with exact duplicate events removed."""
    return reports.dedup_events(_events(spark, tables_dir))


def approx_distinct_users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and approximate distinct users per UTC hour."""
    return reports.approx_distinct_users_per_hour(_events(spark, tables_dir))


def distance_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of finite distances per hotel continent."""
    return reports.distance_quantiles_approx(_events(spark, tables_dir))


def sessionize_user_events(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """User sessions split by gaps of inactivity longer than ``gap_minutes``."""
    return sessions.sessionize(_events(spark, tables_dir), gap_seconds=gap_minutes * 60)


def booking_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, bookings and booking rate per day count from event date to check-in."""
    return reports.booking_lead_time(_events(spark, tables_dir))


def destination_conversion_ranking(spark: SparkSession, tables_dir: str, k: int = 10, min_events: int = 20) -> DataFrame:
    """Per week, the destinations that convert searches to bookings least."""
    return reports.destination_conversion_ranking(_events(spark, tables_dir), k, min_events)


def session_conversion_by_day(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per UTC day of their start and the share that include a booking."""
    events = _events(spark, tables_dir)
    return sessions.session_conversion_by_day(sessions.sessionize(events, gap_seconds=gap_minutes * 60))


def legacy_vs_archive_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events found only in the archive, only in the legacy export, or in both."""
    typed = schema.from_text_dates(_legacy(spark, tables_dir))
    complete = F.lit(True)
    for c in schema.EVENT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    legacy = typed.filter(complete)
    return reports.archive_overlap(_events(spark, tables_dir), legacy)


# Record shapes ---------------------------------------------------------------


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive read with its columns in reverse order, put back in shape."""
    events = _events(spark, tables_dir)
    return schema.typed_events(events.select(*reversed(events.columns)))


def snake_case_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with snake-case column names."""
    return schema.snake_case(_events(spark, tables_dir))


def text_date_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive in the text-date variant: string times and dates, double distance."""
    return schema.to_text_dates(_events(spark, tables_dir))


def text_date_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy export typed back to events; unparseable times and dates become null."""
    return schema.from_text_dates(_legacy(spark, tables_dir))


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as written in bulk and parsed back."""
    docs = documents.index_documents(_events(spark, tables_dir))
    text = docs.select(F.to_json(F.struct(*docs.columns)).alias("doc"))
    return text.select(F.from_json("doc", documents.DOCUMENT_SCHEMA).alias("d")).select("d.*")


def avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived event with its bare Avro datum."""
    return avro.with_payload(_events(spark, tables_dir).select(*schema.EVENT_COLUMNS))


def avro_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the archive; any row that differs fails the job."""
    events = _events(spark, tables_dir).select(*schema.EVENT_COLUMNS)
    encoded = avro.encode_events(events, keep=schema.EVENT_COLUMNS)
    both = avro.decode_events(
        encoded.select(*[F.col(c).alias(f"_in_{c}") for c in schema.EVENT_COLUMNS], "value"),
        keep=[f"_in_{c}" for c in schema.EVENT_COLUMNS],
    )
    same = [
        F.col(f"_in_{c}").eqNullSafe(F.col(c))
        & (schema.negative_zero(F.col(f"_in_{c}")) == schema.negative_zero(F.col(c)))
        if c == schema.DISTANCE
        else F.col(f"_in_{c}").eqNullSafe(F.col(c))
        for c in schema.EVENT_COLUMNS
    ]
    ok = same[0]
    for s in same[1:]:
        ok = ok & s
    checked = both.withColumn(
        "_ok", F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("round trip changed an event")))
    )
    return checked.filter(F.col("_ok")).select(*schema.EVENT_COLUMNS)


def message_envelope_job(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, partitions: int = 3) -> DataFrame:
    """Archived events encoded and addressed round-robin to a topic's partitions."""
    return message_envelope(_events(spark, tables_dir).select(*schema.EVENT_COLUMNS), topic, partitions).select(
        "topic", "key", "partition", "offset", "value"
    )


def generate_events(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42,
                    anchor_ms: int = 1_772_755_200_123) -> DataFrame:
    """``n`` generated events shaped like the archive's rows; as many as it holds by default."""
    n = _event_shape(spark, tables_dir).count() if n is None else n
    return publish.generate_events(spark, n, seed, anchor_ms)


# Topic records -----------------------------------------------------------------


def topic_batch_scan(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """All records of one topic, every partition, the seven record columns."""
    return topics.topic_records(_records(spark, tables_dir), topic)


def topic_starting_offsets(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC,
                           starting: str = '{"hotel-events": {"0": 100}}'):
    """Records of one topic from given per-partition starting offsets."""
    return topics.read_from_offsets(topics.topic_records(_records(spark, tables_dir), topic), starting)


def topic_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First offset, end offset and record count per topic partition."""
    return topics.end_offsets(_records(spark, tables_dir)).select(
        "topic", "partition", "first_offset", "end_offset", "records"
    )


def topic_consumer_lag(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC,
                       positions: dict | None = None):
    """How far saved consumer positions trail each partition's end."""
    positions = {0: 100, 1: 2000} if positions is None else positions
    return topics.consumer_lag(topics.topic_records(_records(spark, tables_dir), topic), positions)


def partition_payload_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, null values, payload bytes, lengths and time range per topic partition."""
    return topic_reports.partition_payload_stats(_records(spark, tables_dir))


def offset_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges and repeated offsets per topic partition."""
    return topic_reports.offset_gap_check(_records(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent more than once within a topic, with where each first appeared."""
    return topic_reports.duplicate_payloads(_records(spark, tables_dir))


def payload_projection(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """The payload bytes of one topic's records, named ``event``."""
    return topics.payload_projection(topics.topic_records(_records(spark, tables_dir), topic))


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's payload classified as decodable or broken, with the fault."""
    recs = _records(spark, tables_dir)
    return recs.select(
        "topic", "partition", "offset",
        F.length("value").cast("int").alias("length"),
        avro.payload_status(F.col("value")).alias("status"),
    )


def avro_decode(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """The main topic's payloads decoded into the 24 event fields, with record positions."""
    recs = topics.topic_records(_records(spark, tables_dir), topic)
    return avro.decode_events(recs, keep=["topic", "partition", "offset"])


def event_lag_report(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Delay between event time and record time per UTC hour of record time."""
    return topic_reports.event_lag_report(topics.topic_records(_records(spark, tables_dir), topic))


def throughput_per_interval(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, interval_seconds: int = 1) -> DataFrame:
    """Records per epoch-aligned window of record time and records per second."""
    return topic_reports.throughput_per_interval(
        topics.topic_records(_records(spark, tables_dir), topic), interval_seconds
    )


def retry_dedup_archive(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Decoded events keeping one record per distinct payload (the first copy)."""
    return topic_reports.retry_dedup(topics.topic_records(_records(spark, tables_dir), topic))


# Reports on users and stays -----------------------------------------------------


def destinations_searched_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per destination, the ``k`` others most alike by the users who search both."""
    return audiences.destinations_searched_together(_events(spark, tables_dir), k)


def booking_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per channel, and how many each channel started, assisted and closed."""
    return attribution.booking_attribution(_events(spark, tables_dir))


def nightly_occupancy_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays, rooms and arriving rooms per hotel market and night."""
    return occupancy.nightly_occupancy_by_market(_events(spark, tables_dir))


def double_booked_stays_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays per hotel market that overlap another stay of the same user, and their rooms."""
    return occupancy.double_booked_stays_by_market(_events(spark, tables_dir))


def user_retention_by_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who come back so many days after the day they first appeared."""
    return retention.user_retention_by_first_day(_events(spark, tables_dir))


def booking_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event with what was known about its user and destination before it."""
    return past.booking_training_features(_events(spark, tables_dir))


# Archive jobs -------------------------------------------------------------------


def anonymised_archive_export(spark: SparkSession, tables_dir: str, k: int = 5, secret: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Write the archive for outside analysts, with tokens for user ids and homes that ``k`` users share.

    Without a ``secret`` the run makes one up and forgets it, so the tokens of
    two exports can't be matched.
    """
    output = output or session.new_work_dir(spark, "export")
    archive.write_archive(anonymise.anonymised(_events(spark, tables_dir), secret or secrets.token_hex(32), k), output)
    return spark.read.parquet(output)


def batch_archive_job(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, output: str | None = None,
                      starting_offsets: str = "earliest"):
    """Archive every record of a topic as typed events in a new Parquet folder."""
    output = output or session.new_work_dir(spark, "archive")
    archive.archive_topic(_records(spark, tables_dir), output, topic, starting_offsets)
    return archive.read_archive(spark, output)


def events_count(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """The number of events the batch archive wrote, observed during its write."""
    result = archive.archive_topic(_records(spark, tables_dir), session.new_work_dir(spark, "archive"), topic)
    return spark.createDataFrame([(result.events,)], "events bigint")


def archive_read_back_check(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Archive a topic, read the folder back, and compare hourly counts with the topic."""
    output = session.new_work_dir(spark, "archive")
    records = _records(spark, tables_dir)
    archive.archive_topic(records, output, topic)
    direct = reports.events_per_hour(avro.decode_events(topics.topic_records(records, topic).select("value")))
    written = reports.events_per_hour(archive.read_archive(spark, output))
    joined = direct.withColumnRenamed("events", "topic_events").join(
        written.withColumnRenamed("events", "archive_events"), "hour", "full"
    )
    return joined.select(
        "hour",
        F.coalesce("topic_events", F.lit(0)).alias("topic_events"),
        F.coalesce("archive_events", F.lit(0)).alias("archive_events"),
        (F.coalesce("topic_events", F.lit(0)) == F.coalesce("archive_events", F.lit(0))).alias("match"),
    )


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str, topic: str = STAGING_TOPIC) -> DataFrame:
    """Archive decodable records and return the quarantined ones with their fault."""
    work = session.new_work_dir(spark, "quarantine")
    recs = topics.topic_records(_records(spark, tables_dir), topic)
    archive.archive_with_quarantine(recs, f"{work}/archive", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").select(*archive.QUARANTINE_COLUMNS)


def coalesce_partitions(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Write the archive in at most ``n`` files without a shuffle and read it back."""
    output = session.new_work_dir(spark, "coalesced")
    events = archive.read_in_even_parts(spark, f"{tables_dir.rstrip('/')}/hotel_events.parquet", n)
    archive.write_archive(events, output, files=n)
    return archive.read_archive(spark, output)


def archive_partitioned_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive with one folder per UTC event date and read it back."""
    return archive.archive_by_day(_events(spark, tables_dir), session.new_work_dir(spark, "by-day"))


def archive_partition_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event date, over how many of the archive's files its events are spread."""
    return storage.partition_drift(_events(spark, tables_dir))


def archive_size_by_day(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Events, files and bytes per day folder of ``archive_dir``, or of the archive newly written by day."""
    if archive_dir is None:
        archive_dir = session.new_work_dir(spark, "by-day")
        archive.archive_by_day(_events(spark, tables_dir), archive_dir)
    return storage.size_by_day(spark, archive_dir)


def user_erasure_job(spark: SparkSession, tables_dir: str, user_ids: tuple[int, ...] = (777777, 1000000),
                     receipt: str | None = None) -> DataFrame:
    """Copy the events into an archive without the given users and return it.

    The number of rows removed per user is written to ``receipt``. To erase users
    from an archive that exists already, call :func:`erasure.erase_users`.
    """
    root = session.new_work_dir(spark, "erasure")
    archive.write_version(_events(spark, tables_dir), root)
    erased = erasure.erase_users(spark, root, user_ids)
    erased.receipt.write.mode("errorifexists").parquet(receipt or f"{root}-receipt")
    for path in erased.replaced:  # written above, by this run
        session.remove_own_folder(spark, path)
    return archive.read_versioned(spark, root)


def event_history_merge(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, output: str | None = None) -> DataFrame:
    """Merge archive, topic and text-date export into one history by event date, each event once."""
    records = topics.topic_records(_records(spark, tables_dir), topic)
    output = output or session.new_work_dir(spark, "history")
    return history.merge_history(_events(spark, tables_dir), records, _legacy(spark, tables_dir), output)


def legacy_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the text-date export into a typed archive, quarantining rows that do not type."""
    work = session.new_work_dir(spark, "legacy")
    archive.import_legacy(_legacy(spark, tables_dir), f"{work}/archive", f"{work}/quarantine")
    return archive.read_archive(spark, f"{work}/archive")


def archive_to_index_backfill(spark: SparkSession, tables_dir: str, index_name: str = "events/event") -> DataFrame:
    """Bulk-load the archive into an index folder and read the documents back."""
    root = session.new_work_dir(spark, "index")
    docs = documents.index_documents(_events(spark, tables_dir))
    index.write_documents(docs, root, index_name)
    return index.read_index(spark, root, with_ids=False).drop("id")


def archive_replay_to_topic(spark: SparkSession, tables_dir: str, topic: str = "hotel-events-replay", partitions: int = 3) -> DataFrame:
    """Re-publish the archive to a new topic table and decode it back."""
    output = session.new_work_dir(spark, "replay")
    written = publish.replay_archive(_events(spark, tables_dir), topic, output, partitions)
    decoded = avro.decode_events(written, keep=["topic", "key", "partition", "offset", "value"])
    return decoded


def topic_keyed_by_user(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, target: str = "hotel-events-by-user",
                        partitions: int = 6, output: str | None = None) -> DataFrame:
    """Republish a topic keyed by user, each user's records in one partition and in order, and read it back."""
    output = output or session.new_work_dir(spark, "keyed")
    messages = keyed_by_user(topics.topic_records(_records(spark, tables_dir), topic), target, partitions)
    messages.withColumn("timestampType", F.lit(0)).write.partitionBy("topic").parquet(output)
    return spark.read.parquet(output).select(*messages.columns)


def publish_events_job(spark: SparkSession, tables_dir: str, n: int = 5_000_000, seed: int = 42, anchor_ms: int = 1_772_755_200_123,
                       topic: str = "hotel-events-generated", partitions: int = 3,
                       per_interval: int | None = None, interval: str = "10 seconds") -> DataFrame:
    """Publish ``n`` generated events to a new topic table.

    With ``per_interval`` set, at most that many events are published per
    ``interval``, through a paced stream; otherwise in one batch write.
    """
    output = session.new_work_dir(spark, "topic")
    if per_interval:
        rate.run_rate_limited(spark, f"{output}/data", f"{output}/checkpoint", n, per_interval, interval,
                              seed, anchor_ms, topic=topic, partitions=partitions)
        written = rate.written_records(spark, f"{output}/data")
    else:
        publish.write_topic(publish.publish_generated(spark, n, seed, anchor_ms, topic, partitions), output)
        written = publish.read_topic_path(spark, output)
    return written.select("topic", "key", "partition", "offset", "value")


BENCHMARK_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("records", T.LongType()),
        T.StructField("events_archived", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("archive_bytes", T.LongType()),
        T.StructField("bytes_per_event", T.DoubleType()),
        T.StructField("events_per_second", T.DoubleType()),
        T.StructField("cores", T.IntegerType()),
    ]
)


def benchmark_archive_5m(spark: SparkSession, tables_dir: str, n: int = 5_000_000, partitions: int = 3, keep_files: bool = False) -> DataFrame:
    """Publish ``n`` generated events shaped like the archive's rows to a
    3-partition topic, archive it in batch, and report counts, time and size.

    The benchmark's topic and archive (about 700 MB for 5,000,000 events) are
    removed once measured, unless ``keep_files``.
    """
    _event_shape(spark, tables_dir)
    work = session.new_work_dir(spark, "benchmark")
    run = publish.benchmark_archive(spark, work, n, partitions)
    per = topics.end_offsets(publish.read_topic_path(spark, run.topic_path)).collect()
    rows = [
        (int(r["partition"]), int(r["records"]), run.events_archived, float(run.seconds), run.archive_bytes,
         run.archive_bytes / max(run.events_archived, 1), run.events_archived / run.seconds, run.cores)
        for r in per
    ]
    if not keep_files:
        session.remove_own_folder(spark, work)
    return spark.createDataFrame(rows, BENCHMARK_SCHEMA)


# Sources and sinks on their own ----------------------------------------------


def parquet_batch_sink(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the archive as a new Parquet folder (an existing folder is an error) and read it back."""
    output = output or session.new_work_dir(spark, "sink")
    archive.write_archive(_events(spark, tables_dir), output)
    return archive.read_archive(spark, output)


def topic_sink(spark: SparkSession, tables_dir: str, topic: str = "hotel-events-copy", partitions: int = 3) -> DataFrame:
    """Publish the archive's events as keyless messages to a new topic table; return its records."""
    output = session.new_work_dir(spark, "topic")
    events = _events(spark, tables_dir).select(*schema.EVENT_COLUMNS)
    publish.write_topic(message_envelope(events, topic, partitions), output)
    return publish.read_topic_path(spark, output)


def _archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.table_stream(spark, f"{tables_dir.rstrip('/')}/hotel_events.parquet", schema.EVENT_SCHEMA)


def topic_stream_scan(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Follow the topic as a stream from its beginning; return every record the stream delivered."""
    _, out, ckpt = _stream_dirs(spark, "topic-stream")
    stream_common.check_pairing(spark, out, ckpt)
    recs = topics.topic_records(_records(spark, tables_dir, streaming=True), topic)
    query = recs.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
    stream_common.finish(spark, query.trigger(availableNow=True).start())
    return spark.read.schema(schema.TOPIC_SCHEMA).parquet(out)


def parquet_stream_sink(spark: SparkSession, tables_dir: str, query_name: str = "archive_copy") -> DataFrame:
    """Append a stream of events to a Parquet folder under a named query; return the folder."""
    _, out, ckpt = _stream_dirs(spark, "stream-sink")
    stream_common.check_pairing(spark, out, ckpt)
    w = (
        _archive_stream(spark, tables_dir).writeStream.format("parquet").outputMode("append")
        .queryName(query_name).option("path", out).option("checkpointLocation", ckpt)
    )
    stream_common.finish(spark, w.trigger(availableNow=True).start())
    return archive.read_archive(spark, out)


def index_stream_sink(spark: SparkSession, tables_dir: str, index_name: str = "events/event", nodes: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream archived events as documents into an index folder, or to the search server at ``nodes``; return the index."""
    work, _, ckpt = _stream_dirs(spark, "index-sink")
    root = None if nodes else f"{work}/index"
    stream_index.index_stream(
        documents.index_documents(_archive_stream(spark, tables_dir)), checkpoint or ckpt, index_name, root, nodes, trigger="available_now"
    )
    return index.read_index(spark, root).drop("id") if root else index.read_from_server(spark, index_name, nodes)


# Models ----------------------------------------------------------------------


def hotel_cluster_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the recommender on events before the split day, save it, and score
    later bookings by mean average precision at 5 against the popularity baseline."""
    events = _events(spark, tables_dir)
    train = events.filter(F.col("dateTime") < F.lit(TRAIN_END))
    evaluation = events.filter(
        (F.col("dateTime") >= F.lit(TRAIN_END)) & (F.col("dateTime") < F.lit(EVAL_END)) & F.col("isBooking")
    )
    model_dir = session.new_work_dir(spark, "cluster-model")
    models.fit_cluster_model(train).save(model_dir)
    model = models.ClusterModel.load(spark, model_dir)
    # Both lookups are small (one row per context or destination requested);
    # they are materialised once, then size-checked and joined.
    recs = session.checkpointed(models.recommend(model, evaluation))
    base = session.checkpointed(models.baseline_recommend(train, evaluation))
    scored = join_lookup(evaluation.select(*models.CONTEXT, "hotelCluster"), recs, models.CONTEXT, "left")
    scored = join_lookup(scored, base.withColumnRenamed("clusters", "base"), "srchDestinationId", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("eval_rows"),
        F.coalesce(F.avg(models.average_precision(F.col("clusters"), F.col("hotelCluster"))), F.lit(0.0)).alias(
            "map_at_5"
        ),
        F.coalesce(F.avg(models.average_precision(F.col("base"), F.col("hotelCluster"))), F.lit(0.0)).alias(
            "baseline_map_at_5"
        ),
    )


def booking_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the booking classifier on events before the split day, save it,
    and report exact ROC AUC on the later events."""
    events = _events(spark, tables_dir)
    train = events.filter(F.col("dateTime") < F.lit(TRAIN_END))
    evaluation = events.filter((F.col("dateTime") >= F.lit(TRAIN_END)) & (F.col("dateTime") < F.lit(EVAL_END)))
    model = models.fit_propensity(train)
    model.write().save(session.new_work_dir(spark, "propensity-model"))
    return models.exact_auc(models.propensity_scores(model, evaluation))


# Streams -----------------------------------------------------------------------


def _stream_dirs(spark, name):
    work = session.new_work_dir(spark, name)
    return work, f"{work}/out", f"{work}/checkpoint"


def _followed(spark: SparkSession, tables_dir: str, topic: str, brokers: str | None, starting_offsets: str | None) -> dict:
    """A topic as a stream and where it starts: from Kafka at its latest position, from a topic table at its first."""
    if brokers:
        return {"records": topics.read_kafka(spark, brokers, topic, starting_offsets, streaming=True)}
    return {
        "records": _records(spark, tables_dir, streaming=True),
        "snapshot": _records(spark, tables_dir),
        "starting_offsets": starting_offsets or "earliest",
    }


def stream_archive_job(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, output: str | None = None,
                       checkpoint: str | None = None, starting_offsets: str | None = None, brokers: str | None = None,
                       trigger: str | None = "available_now") -> DataFrame:
    """Follow a topic into a Parquet folder, then read the folder back.

    With ``brokers`` the topic is read from Kafka, from latest by default;
    otherwise from the topic table, which is complete, from its beginning. Give
    ``output`` and ``checkpoint`` to go on where an earlier run stopped, and a
    ``trigger`` such as "10 seconds" to keep following.
    """
    _, out, ckpt = _stream_dirs(spark, "stream-archive")
    source = _followed(spark, tables_dir, topic, brokers, starting_offsets)
    stream_archive.stream_archive(output=output or out, checkpoint=checkpoint or ckpt, topic=topic, trigger=trigger, **source)
    return archive.read_archive(spark, output or out)


def stream_quarantine_bad_payloads(spark: SparkSession, tables_dir: str, topic: str = STAGING_TOPIC) -> DataFrame:
    """Stream a topic, quarantining undecodable records; return the quarantine."""
    work, _, ckpt = _stream_dirs(spark, "stream-quarantine")
    stream_archive.stream_quarantine(
        _records(spark, tables_dir, streaming=True), f"{work}/archive", f"{work}/quarantine", ckpt, topic, trigger="available_now"
    )
    return spark.read.parquet(f"{work}/quarantine").select(*archive.QUARANTINE_COLUMNS)


def stream_events_per_hour(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Hourly event counts kept up to date by a stream over the topic."""
    _, out, ckpt = _stream_dirs(spark, "stream-hourly")
    monitors.hourly_counts(_records(spark, tables_dir, streaming=True), out, ckpt, topic, trigger="available_now")
    return stream_common.read_latest_rows(spark, out, monitors.HOURLY_SCHEMA, ["hour"])


def stream_events_per_hour_watermarked(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Hourly counts finalised once per hour behind a two-hour watermark."""
    _, out, ckpt = _stream_dirs(spark, "stream-hourly-final")
    monitors.hourly_counts_watermarked(_records(spark, tables_dir, streaming=True), out, ckpt, topic, trigger="available_now")
    return spark.read.schema(monitors.HOURLY_SCHEMA).parquet(out)


def stream_throughput_per_second(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Records per second of record time, kept by a stream."""
    _, out, ckpt = _stream_dirs(spark, "stream-throughput")
    monitors.throughput(_records(spark, tables_dir, streaming=True), out, ckpt, topic, trigger="available_now")
    return stream_common.read_latest_rows(spark, out, monitors.THROUGHPUT_SCHEMA, ["window_start"])


def stream_late_event_monitor(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Late and early events per hour of arrival, kept by a stream."""
    _, out, ckpt = _stream_dirs(spark, "stream-lateness")
    monitors.late_events(_records(spark, tables_dir, streaming=True), out, ckpt, topic, trigger="available_now")
    return stream_common.read_latest_rows(spark, out, monitors.LAG_SCHEMA, ["hour"])


def stream_active_sessions(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, gap_seconds: int = 1800) -> DataFrame:
    """Open user sessions per site at the end of the topic, kept current by a stream."""
    _, out, ckpt = _stream_dirs(spark, "stream-sessions")
    records = _records(spark, tables_dir, streaming=True)
    active_sessions.active_sessions(records, out, ckpt, topic, gap_seconds, trigger="available_now")
    return active_sessions.read_active_sessions(spark, out)


def stream_dedup_retries(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Stream a topic into an archive without producer retries."""
    _, out, ckpt = _stream_dirs(spark, "stream-dedup")
    dedup.stream_without_retries(_records(spark, tables_dir, streaming=True), out, ckpt, topic, trigger="available_now")
    return dedup.read_without_retries(spark, out)


def stream_index_job(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, index_name: str = "events/event",
                     nodes: str | None = None, root: str | None = None, checkpoint: str | None = None,
                     starting_offsets: str | None = None, brokers: str | None = None,
                     trigger: str | None = "available_now") -> DataFrame:
    """Stream a topic into the search index, one document per record, and return the index.

    The index is on the search server at ``nodes`` or, without them, in a folder.
    Source, position and checkpoint work as in :func:`stream_archive_job`.
    """
    work, _, ckpt = _stream_dirs(spark, "stream-index")
    root = None if nodes else root or f"{work}/index"
    source = _followed(spark, tables_dir, topic, brokers, starting_offsets)
    stream_index.stream_index(
        index_root=root, checkpoint=checkpoint or ckpt, index=index_name, topic=topic, nodes=nodes, trigger=trigger, **source
    )
    return index.read_index(spark, root).drop("id") if root else index.read_from_server(spark, index_name, nodes)


def stream_index_idempotent(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC, index_name: str = "events/event") -> DataFrame:
    """Stream a topic into an index folder with position ids, so replays overwrite."""
    work, _, ckpt = _stream_dirs(spark, "stream-index-ids")
    stream_index.stream_index(
        _records(spark, tables_dir, streaming=True), f"{work}/index", ckpt, index_name, topic, with_ids=True, trigger="available_now"
    )
    return index.read_index(spark, f"{work}/index")


def per_row_cluster_recommendations(spark: SparkSession, tables_dir: str, topic: str = topics.MAIN_TOPIC) -> DataFrame:
    """Fit the recommender on the archive, then serve five clusters to every
    search event of the topic stream."""
    work, out, ckpt = _stream_dirs(spark, "stream-recommend")
    models.fit_cluster_model(_events(spark, tables_dir)).save(f"{work}/model")
    model = models.ClusterModel.load(spark, f"{work}/model")
    stream_recommend.recommend_stream(_records(spark, tables_dir, streaming=True), model, out, ckpt, topic, trigger="available_now")
    return spark.read.schema(stream_recommend.RECOMMENDATION_SCHEMA).parquet(out)


def rate_limited_stream(spark: SparkSession, tables_dir: str, n: int | None = None, per_interval: int | None = None,
                        interval: str = "10 seconds", seed: int = 42) -> DataFrame:
    """Generate ``n`` events, at most ``per_interval`` in each interval: (batch, rows).

    By default as many events as the archive holds, a third of them at a time.
    """
    n = _event_shape(spark, tables_dir).count() if n is None else n
    per_batch = per_interval or max(1, -(-n // 3))
    work, out, ckpt = _stream_dirs(spark, "rate")
    rate.run_rate_limited(spark, out, ckpt, n, per_batch, interval, seed)
    return rate.batches_written(spark, out)



# DuckDB statements of the exact results of some jobs, over views named after
# the tables. They serve as independent checks of the Spark plans. Timestamps
# are naive UTC.

_HOUR = "date_trunc('hour', dateTime AT TIME ZONE 'UTC')"
_DAY = "CAST(dateTime AT TIME ZONE 'UTC' AS DATE)"
_EVENT_LIST = ", ".join(schema.EVENT_COLUMNS)
_NEGZERO = "(origDestinationDistance = 0 AND CAST(origDestinationDistance AS VARCHAR) LIKE '-%')"
_NAIVE = {"dateTime": "dateTime AT TIME ZONE 'UTC' AS dateTime"}
_EVENT_SELECT = ", ".join(_NAIVE.get(c, c) for c in schema.EVENT_COLUMNS)

EVENTS_PER_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS events FROM hotel_events GROUP BY 1
"""

EVENTS_PER_HOUR_FOR_DAY_SQL = f"""
WITH hours AS (
  SELECT TIMESTAMP '2026-03-04 00:00:00' + INTERVAL (h) HOUR AS hour FROM range(24) t(h)
), counts AS (
  SELECT {_HOUR} AS hour, count(*) AS events FROM hotel_events GROUP BY 1
)
SELECT hours.hour, coalesce(counts.events, 0) AS events FROM hours LEFT JOIN counts USING (hour)
"""

CURRENT_HOUR_COUNT_SQL = """
SELECT TIMESTAMP '2026-03-05 14:00:00' AS hour_start, count(*) AS events FROM hotel_events
WHERE dateTime >= TIMESTAMPTZ '2026-03-05 14:00:00+00' AND dateTime <= TIMESTAMPTZ '2026-03-05 14:25:00+00'
"""

HOURLY_COUNTS_BY_TYPE_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS events,
       count(*) FILTER (WHERE isBooking) AS bookings, count(*) FILTER (WHERE NOT isBooking) AS searches,
       count(*) FILTER (WHERE isMobile) AS mobile, count(*) FILTER (WHERE isPackage) AS package
FROM hotel_events GROUP BY 1
"""

DAILY_SITE_SUMMARY_SQL = f"""
SELECT {_DAY} AS day, siteName, count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings,
       count(DISTINCT userId) AS users, count(*) FILTER (WHERE isBooking) / count(*) AS booking_rate
FROM hotel_events GROUP BY 1, 2
"""

BOOKING_CONVERSION_BY_CHANNEL_SQL = """
SELECT channel, isMobile, count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings,
       count(*) FILTER (WHERE isBooking) / count(*) AS conversion
FROM hotel_events GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT userId, count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings,
       count(DISTINCT srchDestinationId) AS destinations,
       min(dateTime) AT TIME ZONE 'UTC' AS first_seen, max(dateTime) AT TIME ZONE 'UTC' AS last_seen,
       count(*) FILTER (WHERE isMobile) / count(*) AS mobile_share
FROM hotel_events GROUP BY 1
"""

HEAVY_USERS_SQL = """
SELECT userId, count(*) AS events, count(*) / (SELECT count(*) FROM hotel_events) AS share
FROM hotel_events GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM hotel_events)
"""

TOP_DESTINATIONS_PER_DAY_SQL = f"""
WITH per AS (
  SELECT {_DAY} AS day, srchDestinationId, count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings
  FROM hotel_events GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY events DESC, srchDestinationId) AS rank FROM per
)
SELECT day, CAST(rank AS INT) AS rank, srchDestinationId, events, bookings FROM ranked WHERE rank <= 10
"""

HOTEL_CLUSTER_POPULARITY_SQL = """
WITH per AS (
  SELECT srchDestinationId, hotelCluster, count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings
  FROM hotel_events GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY srchDestinationId ORDER BY events DESC, hotelCluster) AS rank FROM per
)
SELECT srchDestinationId, CAST(rank AS INT) AS rank, hotelCluster, events, bookings FROM ranked WHERE rank <= 5
"""

DESTINATION_DEMAND_BY_CHECKIN_WEEK_SQL = """
SELECT srchDestinationId, CAST(srchCi - CAST(isodow(srchCi) - 1 AS INT) AS DATE) AS week,
       count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings,
       coalesce(sum(CASE WHEN isBooking AND srchRmCnt > 0 AND srchCo - srchCi > 0
                         THEN CAST(srchRmCnt AS BIGINT) * (srchCo - srchCi) END), 0) AS room_nights
FROM hotel_events GROUP BY 1, 2
"""

STAY_LENGTH_DISTRIBUTION_SQL = """
SELECT CAST(srchCo - srchCi AS INT) AS nights, count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings
FROM hotel_events GROUP BY 1
"""

INVALID_SEARCH_REPORT_SQL = f"""
SELECT 'checkout_not_after_checkin' AS kind, count(*) FILTER (WHERE srchCo <= srchCi) AS events FROM hotel_events
UNION ALL SELECT 'checkin_before_event', count(*) FILTER (WHERE srchCi < {_DAY}) FROM hotel_events
UNION ALL SELECT 'no_adults', count(*) FILTER (WHERE srchAdultsCnt <= 0) FROM hotel_events
UNION ALL SELECT 'negative_count', count(*) FILTER (
  WHERE srchAdultsCnt < 0 OR srchChildrenCnt < 0 OR srchRmCnt < 0 OR cnt < 0) FROM hotel_events
UNION ALL SELECT 'no_rooms', count(*) FILTER (WHERE srchRmCnt <= 0) FROM hotel_events
UNION ALL SELECT 'unknown_destination', count(*) FILTER (WHERE srchDestinationId <= 0) FROM hotel_events
UNION ALL SELECT 'distance_not_finite', count(*) FILTER (WHERE NOT isfinite(origDestinationDistance)) FROM hotel_events
"""

DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT {_EVENT_SELECT}, count(*) AS copies FROM hotel_events
GROUP BY {_EVENT_LIST}, {_NEGZERO} HAVING count(*) > 1
"""

DEDUP_EVENTS_SQL = f"""
SELECT {_EVENT_SELECT} FROM hotel_events GROUP BY {_EVENT_LIST}, {_NEGZERO}
"""

SESSIONIZE_USER_EVENTS_SQL = """
WITH r AS (
  SELECT userId, dateTime AS t, isBooking, srchDestinationId,
         lag(dateTime) OVER (PARTITION BY userId ORDER BY dateTime) AS p
  FROM hotel_events
), s AS (
  SELECT *, sum(CASE WHEN p IS NULL OR t - p > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY userId ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT userId, min(t) AT TIME ZONE 'UTC' AS session_start, max(t) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings,
       count(DISTINCT srchDestinationId) AS destinations
FROM s GROUP BY userId, sid
"""

_LEGACY_TYPED = r"""
SELECT
  CASE WHEN regexp_full_match(regexp_replace(dateTime, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3})?')
       THEN try_strptime(replace(regexp_replace(dateTime, '^\s+|\s+$', '', 'g'), 'T', ' '), ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS dateTime,
  siteName, posaContinent, userLocationCountry, userLocationRegion, userLocationCity,
  CAST(origDestinationDistance AS FLOAT) AS origDestinationDistance,
  userId, isMobile, isPackage, channel,
  CASE WHEN regexp_full_match(regexp_replace(srchCi, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(regexp_replace(srchCi, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS srchCi,
  CASE WHEN regexp_full_match(regexp_replace(srchCo, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(regexp_replace(srchCo, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS srchCo,
  srchAdultsCnt, srchChildrenCnt, srchRmCnt, srchDestinationId, srchDestinationTypeId, isBooking, cnt,
  hotelContinent, hotelCountry, hotelMarket, hotelCluster
FROM legacy_events
"""

TEXT_DATE_IMPORT_SQL = _LEGACY_TYPED

LEGACY_VS_ARCHIVE_OVERLAP_SQL = f"""
WITH legacy AS (
  SELECT * FROM ({_LEGACY_TYPED}) WHERE {" AND ".join(c + " IS NOT NULL" for c in schema.EVENT_COLUMNS)}
), tagged AS (
  SELECT {_EVENT_SELECT}, {_NEGZERO} AS nz, true AS a, false AS l FROM hotel_events
  UNION ALL
  SELECT {_EVENT_LIST}, {_NEGZERO}, false, true FROM legacy
), keyed AS (
  SELECT bool_or(a) AS a, bool_or(l) AS l FROM tagged GROUP BY {_EVENT_LIST}, nz
)
SELECT 'only_archive' AS status, count(*) FILTER (WHERE a AND NOT l) AS events FROM keyed
UNION ALL SELECT 'only_legacy', count(*) FILTER (WHERE l AND NOT a) FROM keyed
UNION ALL SELECT 'both', count(*) FILTER (WHERE a AND l) FROM keyed
"""

TYPED_EVENTS_SQL = f"SELECT {_EVENT_SELECT} FROM hotel_events"

SNAKE_CASE_COLUMNS_SQL = "SELECT " + ", ".join(
    f"{_NAIVE.get(c, c).split(' AS ')[0]} AS {schema.SNAKE_CASE[c]}" for c in schema.EVENT_COLUMNS
) + " FROM hotel_events"

TEXT_DATE_EXPORT_SQL = "SELECT " + ", ".join(
    {
        "dateTime": "strftime(dateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS dateTime",
        "srchCi": "strftime(srchCi, '%Y-%m-%d') AS srchCi",
        "srchCo": "strftime(srchCo, '%Y-%m-%d') AS srchCo",
        "origDestinationDistance": "CAST(origDestinationDistance AS DOUBLE) AS origDestinationDistance",
    }.get(c, c)
    for c in schema.EVENT_COLUMNS
) + " FROM hotel_events"

INDEX_DOCUMENTS_SQL = "SELECT " + ", ".join(
    {
        "dateTime": "epoch_ms(dateTime) AS dateTime",
        "srchCi": "CAST(srchCi - DATE '1970-01-01' AS BIGINT) * 86400000 AS srchCi",
        "srchCo": "CAST(srchCo - DATE '1970-01-01' AS BIGINT) * 86400000 AS srchCo",
        "origDestinationDistance": "origDestinationDistance",
        "isMobile": "isMobile", "isPackage": "isPackage", "isBooking": "isBooking",
    }.get(c, f"CAST({c} AS BIGINT) AS {c}")
    for c in schema.EVENT_COLUMNS
) + " FROM hotel_events"

ARCHIVE_PARTITIONED_BY_DAY_SQL = f"SELECT {_EVENT_SELECT}, {_DAY} AS eventDate FROM hotel_events"

TOPIC_BATCH_SCAN_SQL = """
SELECT key, value, topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, timestampType
FROM topic_messages WHERE topic = 'hotel-events'
"""

TOPIC_STARTING_OFFSETS_SQL = """
SELECT key, value, topic, partition, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, timestampType
FROM topic_messages WHERE topic = 'hotel-events' AND NOT (partition = 0 AND "offset" < 100)
"""

TOPIC_END_OFFSETS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset, count(*) AS records
FROM topic_messages GROUP BY 1, 2
"""

TOPIC_CONSUMER_LAG_SQL = """
WITH per AS (
  SELECT partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset,
         CASE partition WHEN 0 THEN 100 WHEN 1 THEN 2000 END AS saved
  FROM topic_messages WHERE topic = 'hotel-events' GROUP BY 1
), pos AS (SELECT partition, coalesce(saved, first_offset) AS position, end_offset FROM per)
SELECT pos.partition, position, end_offset, greatest(end_offset - position, 0) AS lag,
       (SELECT count(*) FROM topic_messages t
        WHERE t.topic = 'hotel-events' AND t.partition = pos.partition AND t."offset" >= pos.position) AS pending
FROM pos
"""

PARTITION_PAYLOAD_STATS_SQL = """
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS payload_bytes,
       CAST(min(octet_length(value)) AS INT) AS min_len, CAST(max(octet_length(value)) AS INT) AS max_len,
       min(timestamp) AT TIME ZONE 'UTC' AS first_ts, max(timestamp) AT TIME ZONE 'UTC' AS last_ts,
       coalesce(sum(octet_length(value)), 0) / count(*) AS avg_bytes
FROM topic_messages GROUP BY 1, 2
"""

OFFSET_GAP_CHECK_SQL = """
WITH d AS (SELECT topic, partition, "offset", count(*) AS n FROM topic_messages GROUP BY 1, 2, 3),
g AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nx FROM d)
SELECT topic, partition, 'gap' AS kind, "offset" + 1 AS from_offset, nx - 1 AS to_offset, nx - "offset" - 1 AS count
FROM g WHERE nx > "offset" + 1
UNION ALL
SELECT topic, partition, 'repeat', "offset", "offset", n FROM d WHERE n > 1
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT topic, lower(hex(value)) AS value_hex, count(*) AS copies,
       arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset,
       CAST(count(DISTINCT partition) AS INT) AS partitions
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) > 1
"""

PAYLOAD_PROJECTION_SQL = "SELECT value AS event FROM topic_messages WHERE topic = 'hotel-events'"

THROUGHPUT_PER_INTERVAL_SQL = """
WITH w AS (
  SELECT make_timestamp(CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT) * 1000000) AS window_start
  FROM topic_messages WHERE topic = 'hotel-events'
)
SELECT window_start, window_start + INTERVAL 1 SECOND AS window_end, count(*) AS records,
       round(count(*) / 1.0, 2) AS throughput
FROM w GROUP BY 1
"""

BOOKING_LEAD_TIME_SQL = f"""
SELECT CAST(srchCi - {_DAY} AS INT) AS lead_days, count(*) AS events,
       count(*) FILTER (WHERE isBooking) AS bookings, count(*) FILTER (WHERE isBooking) / count(*) AS booking_rate
FROM hotel_events GROUP BY 1
"""

SESSION_CONVERSION_BY_DAY_SQL = f"""
WITH sessions AS ({SESSIONIZE_USER_EVENTS_SQL})
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE bookings > 0) AS booked_sessions,
       count(*) FILTER (WHERE bookings > 0) / count(*) AS conversion
FROM sessions GROUP BY 1
"""

DESTINATION_CONVERSION_RANKING_SQL = f"""
WITH per AS (
  SELECT CAST({_DAY} - CAST(isodow({_DAY}) - 1 AS INT) AS DATE) AS week, srchDestinationId,
         count(*) AS events, count(*) FILTER (WHERE isBooking) AS bookings
  FROM hotel_events GROUP BY 1, 2 HAVING count(*) >= 20
), ranked AS (
  SELECT *, bookings / events AS conversion,
         row_number() OVER (PARTITION BY week ORDER BY bookings / events, srchDestinationId) AS rank
  FROM per
)
SELECT week, CAST(rank AS INT) AS rank, srchDestinationId, events, bookings, conversion
FROM ranked WHERE rank <= 10
"""

REFERENCE_SQL: dict[str, str] = {
    "destinations_searched_together": audiences.DESTINATIONS_SEARCHED_TOGETHER_SQL,
    "booking_attribution": attribution.BOOKING_ATTRIBUTION_SQL,
    "nightly_occupancy_by_market": occupancy.NIGHTLY_OCCUPANCY_SQL,
    "double_booked_stays_by_market": occupancy.DOUBLE_BOOKED_STAYS_SQL,
    "user_retention_by_first_day": retention.USER_RETENTION_SQL,
    "booking_training_features": past.BOOKING_TRAINING_FEATURES_SQL,
    "destination_conversion_ranking": DESTINATION_CONVERSION_RANKING_SQL,
    "booking_lead_time": BOOKING_LEAD_TIME_SQL,
    "session_conversion_by_day": SESSION_CONVERSION_BY_DAY_SQL,
    "events_per_hour": EVENTS_PER_HOUR_SQL,
    "events_per_hour_for_day": EVENTS_PER_HOUR_FOR_DAY_SQL,
    "current_hour_count": CURRENT_HOUR_COUNT_SQL,
    "hourly_counts_by_type": HOURLY_COUNTS_BY_TYPE_SQL,
    "daily_site_summary": DAILY_SITE_SUMMARY_SQL,
    "booking_conversion_by_channel": BOOKING_CONVERSION_BY_CHANNEL_SQL,
    "user_activity_summary": USER_ACTIVITY_SUMMARY_SQL,
    "heavy_users": HEAVY_USERS_SQL,
    "top_destinations_per_day": TOP_DESTINATIONS_PER_DAY_SQL,
    "hotel_cluster_popularity": HOTEL_CLUSTER_POPULARITY_SQL,
    "destination_demand_by_checkin_week": DESTINATION_DEMAND_BY_CHECKIN_WEEK_SQL,
    "stay_length_distribution": STAY_LENGTH_DISTRIBUTION_SQL,
    "invalid_search_report": INVALID_SEARCH_REPORT_SQL,
    "duplicate_events_report": DUPLICATE_EVENTS_REPORT_SQL,
    "dedup_events": DEDUP_EVENTS_SQL,
    "sessionize_user_events": SESSIONIZE_USER_EVENTS_SQL,
    "text_date_import": TEXT_DATE_IMPORT_SQL,
    "legacy_vs_archive_overlap": LEGACY_VS_ARCHIVE_OVERLAP_SQL,
    "typed_events": TYPED_EVENTS_SQL,
    "parquet_batch_sink": TYPED_EVENTS_SQL,
    "parquet_stream_sink": TYPED_EVENTS_SQL,
    "topic_stream_scan": TOPIC_BATCH_SCAN_SQL,
    "snake_case_columns": SNAKE_CASE_COLUMNS_SQL,
    "text_date_export": TEXT_DATE_EXPORT_SQL,
    "index_documents": INDEX_DOCUMENTS_SQL,
    "archive_to_index_backfill": INDEX_DOCUMENTS_SQL,
    "index_stream_sink": INDEX_DOCUMENTS_SQL,
    "archive_partitioned_by_day": ARCHIVE_PARTITIONED_BY_DAY_SQL,
    "coalesce_partitions": TYPED_EVENTS_SQL,
    "topic_batch_scan": TOPIC_BATCH_SCAN_SQL,
    "topic_starting_offsets": TOPIC_STARTING_OFFSETS_SQL,
    "topic_end_offsets": TOPIC_END_OFFSETS_SQL,
    "topic_consumer_lag": TOPIC_CONSUMER_LAG_SQL,
    "partition_payload_stats": PARTITION_PAYLOAD_STATS_SQL,
    "offset_gap_check": OFFSET_GAP_CHECK_SQL,
    "duplicate_payloads": DUPLICATE_PAYLOADS_SQL,
    "payload_projection": PAYLOAD_PROJECTION_SQL,
    "throughput_per_interval": THROUGHPUT_PER_INTERVAL_SQL,
}
