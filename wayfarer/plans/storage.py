"""How an archive lies on disk: days spread over files, and the size of day folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.time import utc_date
from wayfarer.plans.archive import read_by_day


def partition_drift(events: DataFrame) -> DataFrame:
    """What a reader of one day has to go through: (eventDate, events, files, events_in_files).

    ``events`` must come straight from data files. ``files`` holds at least one
    event of the day each, ``events_in_files`` is all they hold of any day. Once
    that is many times ``events``, an archive with day folders pays off.
    """
    per_file = events.groupBy(utc_date(F.col("dateTime")).alias("eventDate"), F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("events")
    )
    totals = per_file.groupBy("file").agg(F.sum("events").alias("total"))
    return per_file.join(totals, "file").groupBy("eventDate").agg(
        F.sum("events").alias("events"), F.count("*").alias("files"), F.sum("total").alias("events_in_files")
    )


def size_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, data files and their bytes per day folder of an archive: (eventDate, events, files, bytes).

    Sizes come from a listing of the files, which reads none of them. Markers
    and hidden files don't count; a day without events has no row.
    """
    events = read_by_day(spark, folder).groupBy("eventDate").agg(F.count("*").alias("events"))
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    stored = listed.groupBy(F.col("eventDate").cast("date").alias("day")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    return events.join(stored, F.col("eventDate").eqNullSafe(F.col("day"))).drop("day")
