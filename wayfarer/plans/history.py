"""One history from the three places where events are kept.

The archive, the topic and the older text-date export overlap, and each misses
some events. Their rows are tagged with where they come from and grouped once
by all fields, so every event is in the history once, with the number of its
copies in each source. What can't be read as an event is set aside with the
reason, and nothing is lost: copies and rows set aside add up to the source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.avro import DECODABLE
from wayfarer.functions.schema import EVENT_COLUMNS, EVENT_SCHEMA, bitwise_event_key, restore_negative_zero
from wayfarer.functions.time import utc_date
from wayfarer.plans.archive import QUARANTINE_COLUMNS, split_payloads, type_legacy

SOURCES = ["archive", "topic", "legacy"]
HISTORY_SCHEMA = T.StructType(
    [*EVENT_SCHEMA.fields, T.StructField("eventDate", T.DateType()), *(T.StructField(f"{s}_copies", T.LongType()) for s in SOURCES)]
)


def merged_events(**sources: DataFrame) -> DataFrame:
    """Each distinct event of the named sources once, with a column ``<name>_copies`` per source.

    Events are equal if all 24 fields are, NaN with NaN and -0.0 apart from 0.0.
    """
    tagged = [df.select(*EVENT_COLUMNS, F.lit(name).alias("source")) for name, df in sources.items()]
    counts = [F.count_if(F.col("source") == name).alias(f"{name}_copies") for name in sources]
    return restore_negative_zero(reduce(DataFrame.unionByName, tagged).groupBy(*bitwise_event_key()).agg(*counts))


def merge_history(events: DataFrame, records: DataFrame, legacy: DataFrame, output: str) -> DataFrame:
    """Merge an archive, a topic's records and a text-date export; return the history as read back.

    ``output`` gets three folders: ``history`` with one folder per UTC event
    date, ``bad_records`` with the payloads that don't decode and their fault,
    and ``bad_legacy`` with the rows that can't be typed, unchanged, and the
    reason. These two are written first, so a history never stands without them.
    """
    decoded, typed = split_payloads(records), type_legacy(legacy)
    readable = F.col("status").isin(*DECODABLE)
    decoded.where(~readable).select(*QUARANTINE_COLUMNS).write.mode("errorifexists").parquet(f"{output}/bad_records")
    typed.where("reason is not null").select(*EVENT_COLUMNS, "reason").write.mode("errorifexists").parquet(f"{output}/bad_legacy")
    merged = merged_events(
        archive=events,
        topic=decoded.where(readable),
        legacy=typed.where("reason is null").select(*[F.col(f"_t_{c}").alias(c) for c in EVENT_COLUMNS]),
    )
    dated = merged.withColumn("eventDate", utc_date(F.col("dateTime"))).hint("rebalance", F.col("eventDate"))
    dated.write.mode("errorifexists").partitionBy("eventDate").parquet(f"{output}/history")
    return events.sparkSession.read.schema(HISTORY_SCHEMA).parquet(f"{output}/history").select(*HISTORY_SCHEMA.fieldNames())
