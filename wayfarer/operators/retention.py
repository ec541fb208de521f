"""Do visitors come back? Users per day since they first appeared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.time import utc_date


def user_retention_by_first_day(events: DataFrame) -> DataFrame:
    """Users with an event so many days after their first: (first_day, days_after, users, new_users, share).

    Days are UTC dates. ``new_users`` counts all users with that first day, and
    ``share`` is users / new_users. Days on which nobody came back have no row.
    """
    # A row per user and day is left after the first step, whatever a user did on it.
    days = events.select("userId", utc_date(F.col("dateTime")).alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("userId")))
    found = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count("*").alias("users"))
    new_users = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return found.withColumn("new_users", new_users).withColumn("share", F.col("users") / F.col("new_users"))


#: The same in DuckDB.
USER_RETENTION_SQL = """
WITH e AS (SELECT userId, CAST(dateTime AT TIME ZONE 'UTC' AS DATE) AS day FROM hotel_events),
f AS (SELECT userId, min(day) AS first_day FROM e GROUP BY 1),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INT) AS days_after, count(DISTINCT userId) AS users,
       any_value(new_users) AS new_users, count(DISTINCT userId) / any_value(new_users) AS share
FROM e JOIN f USING (userId) JOIN n USING (first_day) GROUP BY 1, 2
"""
