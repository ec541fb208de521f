"""Values that do not fit an event field, and the size and balance of generated topics."""

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import avro, schema
from wayfarer.plans import jobs


@pytest.fixture(scope="module")
def events(spark):
    return jobs.generate_events(spark, None, n=20).drop("id")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", [1.5, 2**32 + 5, "x"])
def test_typed_events_reject_values_that_do_not_fit(spark, events, value, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="siteName"):
            schema.typed_events(events.withColumn("siteName", F.lit(value))).collect()
        wide = events.withColumn("siteName", F.col("siteName").cast("long")).withColumn("channel", F.col("channel").cast("string"))
        assert schema.typed_events(wide).exceptAll(schema.typed_events(events)).count() == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_event_times_beyond_timestamps_are_invalid(spark, events):
    payload = bytes(avro.encode_events(events.limit(1)).first()["value"])
    rest = payload[next(i for i, b in enumerate(payload) if b < 128) + 1 :]
    n, head = 2 * 10**17, b""
    while n > 127:
        head, n = head + bytes([n & 127 | 128]), n >> 7
    made = spark.createDataFrame([(head + bytes([n]) + rest,)], "value binary")
    with pytest.raises(Exception, match="invalid"):
        avro.decode_events(made).collect()
    row = avro.decode_events(made, permissive=True).first()
    assert row["status"] == "invalid" and row["dateTime"] is None


def test_published_events_have_the_asked_size_and_balance(spark):
    topic = jobs.publish_events_job(spark, None, n=1000).cache()
    sizes = {r["partition"]: (r["n"], r["last"]) for r in topic.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("last")).collect()}
    assert sorted(n for n, _ in sizes.values()) == [333, 333, 334] and all(last == n - 1 for n, last in sizes.values())
    assert avro.decode_events(topic).count() == 1000 and topic.where("key is not null").count() == 0
