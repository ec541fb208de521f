"""Physical plans keep the properties the jobs rely on at scale: narrow
archive stages, filters and pruning at the scan, partial top-k, no cross
joins, and generation without shuffles."""

from wayfarer.functions import avro
from wayfarer.operators import reports
from wayfarer.plans import jobs, publish
from wayfarer.sources import topics


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_a_topic_is_one_narrow_stage_with_pushed_filters(spark, sf001):
    recs = topics.topic_records(topics.read_topic_table(spark, jobs.topic_path(sf001)))
    plan = plan_of(avro.decode_events(recs.select("value")))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,hotel-events)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_day_report_pushes_its_time_range_to_the_scan(spark, sf001):
    plan = plan_of(jobs.events_per_hour_for_day(spark, sf001))
    assert "GreaterThanOrEqual(dateTime," in plan and "LessThan(dateTime," in plan
    assert "ReadSchema: struct<dateTime:timestamp>" in plan


def test_rankings_limit_each_group_before_the_final_shuffle(spark, sf001):
    plan = plan_of(jobs.top_destinations_per_day(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_no_job_plans_a_cross_join(spark, sf001):
    for job in (jobs.heavy_users, jobs.events_per_hour_for_day, jobs.sessionize_user_events,
                jobs.legacy_vs_archive_overlap, jobs.duplicate_payloads, jobs.offset_gap_check):
        plan = plan_of(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_generation_needs_no_shuffle(spark):
    plan = plan_of(publish.publish_generated(spark, 1000, 1, 0, "t", 3))
    assert "Exchange" not in plan


def test_hourly_counts_aggregate_partially_before_shuffling(spark, sf001):
    events = spark.read.parquet(f"{sf001}/hotel_events.parquet")
    plan = plan_of(reports.events_per_hour(events))
    assert "partial_count" in plan


def test_training_features_join_each_history_once(spark, sf0001):
    plan = jobs.booking_training_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert sum("Join" in line for line in plan.splitlines()) == 3
