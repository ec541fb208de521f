"""Events for outside analysts: no user ids, no rare home locations.

A home location is only as precise as keeps at least ``k`` users together:
city, region and country are blanked one after the other, each where those that
still share the location are too few. What becomes of a location is decided on
the list of locations, not on the events.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.schema import DISTANCE, EVENT_COLUMNS
from wayfarer.operators.joins import join_lookup
from wayfarer.session import checkpointed

PLACE = ["userLocationCountry", "userLocationRegion", "userLocationCity"]


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value's text, in hex, computed inside Spark's own expressions.

    Keys derived from the secret are part of the query plan, so plans and event
    logs of the job must be kept as safe as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def rare_places(events: DataFrame, k: int) -> DataFrame:
    """Locations with under ``k`` users and how many of their three levels may be shown: (*PLACE, shown).

    ``shown`` is 2 if country and region may, 1 for the country alone, 0 for
    neither, and null if the rows must go. Only locations whose city is blanked
    are listed.
    """
    homes = events.select(*PLACE, "userId").distinct()
    left = homes.join(homes.groupBy(*PLACE).agg(F.count("*").alias("_n")).where(F.col("_n") < k).drop("_n"), PLACE)
    left = checkpointed(left)
    places = left.select(*PLACE).distinct().withColumn("shown", F.lit(None).cast("int"))
    for shown in (2, 1):
        level = PLACE[:shown]
        enough = left.groupBy(*level).agg(F.count_distinct("userId").alias("_n")).where(F.col("_n") >= k).drop("_n")
        places = places.join(enough.withColumn("_enough", F.lit(shown)), level, "left")
        places = places.withColumn("shown", F.coalesce("shown", "_enough")).drop("_enough")
        left = left.join(enough, level, "left_anti")
    together = left.agg(F.count_distinct("userId") >= k).first()[0]
    return places.withColumn("shown", F.coalesce("shown", F.when(F.lit(together), F.lit(0))))


def anonymised(events: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """The events with ``userToken`` for ``userId`` and home locations that at least ``k`` users share.

    Equal ids get equal tokens under the same secret. Where the city is blank, so
    is the distance, which would give it away. If those left without any
    location are under ``k`` users, their events are left out. All other fields
    and the number of copies stay as they are.
    """
    places = checkpointed(rare_places(events, k)).withColumn("_rare", F.lit(True))
    found = join_lookup(events, places, PLACE, "left").where("_rare is null or shown is not null")
    clear = F.col("_rare").isNull()
    changed = {
        "userId": keyed_token(F.col("userId"), secret).alias("userToken"),
        DISTANCE: F.when(clear, F.col(DISTANCE)).alias(DISTANCE),
    }
    changed |= {c: F.when(clear | (F.col("shown") > level), F.col(c)).alias(c) for level, c in enumerate(PLACE)}
    return found.select(*[changed.get(c, F.col(c)) for c in EVENT_COLUMNS])
