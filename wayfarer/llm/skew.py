"""Joins whose hot keys Spark can split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on one shared column, with both sides shuffled for this join alone.

    Spark splits the partition of a hot key only where both inputs of a join
    come straight from a shuffle. A side that an aggregation or an earlier join
    has already dealt out by the key would be taken as it is, so the join also
    asks for a hash of the key, by which no side is dealt out yet.
    """
    slot = F.xxhash64(key)
    joined = left.withColumn("_slot", slot).join(right.withColumn("_slot", slot), ["_slot", key], how)
    return joined.drop("_slot")
