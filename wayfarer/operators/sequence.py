"""Ordering operators that stay distributed: dense numbering, top-k per group,
and neighbours in a sequence.

Each avoids a window or sort over a whole table or a whole (possibly hot)
group in one task: numbering uses per-task counts and prefix sums, top-k is
taken in salted sub-groups first, and neighbour lookups run inside bounded
chunks of the ordering key with a small table to stitch chunk borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = (1 << 33) - 1


def dense_sequence(df: DataFrame, name: str = "seq") -> DataFrame:
    """Number the rows 0..n-1 without moving them.

    Each task's rows get consecutive numbers after the rows of lower-numbered
    tasks: one small aggregate gives the count per task, a prefix sum over
    those counts (one row per input partition) gives each task's first
    number, and that small table is broadcast back. The input must be
    deterministic (a scan, or a generated range), as it is evaluated twice.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    return (
        tagged.join(F.broadcast(starts), "_pid")
        .withColumn(name, F.col("_start") + F.col("_local"))
        .drop("_pid", "_local", "_start")
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
    salt_of: Column | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    ``order`` must be a total order within a group (add a tie-breaker), so
    the result is exact. A group can be huge (a hot day, a hot destination):
    rows are first spread over ``salt_buckets`` sub-groups by ``salt_of``
    (default: a hash of all columns), the top ``k`` of each sub-group is
    kept, and the final ranking sees at most ``salt_buckets * k`` rows per
    group.
    """
    group = list(group)
    salt = salt_of if salt_of is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    pre = df.withColumn("_salt", F.pmod(salt, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = pre.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(w2)).filter(F.col(rank) <= k)


def offset_gaps(records: DataFrame, keys: Sequence[str], offset: str = "offset",
                chunk: int = 1 << 20) -> DataFrame:
    """Missing ranges and repeated values of an integer sequence per key.

    Repeats come from one aggregate. Gaps come from neighbours: inside each
    chunk of ``chunk`` consecutive offsets a window finds the next present
    offset; across chunks a table of one row per non-empty chunk finds the
    next chunk's first offset. No task sees more than one chunk of one key.
    """
    keys = list(keys)
    per = records.groupBy(*keys, offset).agg(F.count(F.lit(1)).alias("_n"))
    repeats = per.filter(F.col("_n") > 1).select(
        *keys,
        F.lit("repeat").alias("kind"),
        F.col(offset).alias("from_offset"),
        F.col(offset).alias("to_offset"),
        F.col("_n").alias("count"),
    )
    present = per.select(*keys, offset).withColumn("_chunk", F.floor(F.col(offset) / F.lit(chunk)))
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(offset)
    inner = present.withColumn("_next", F.lead(offset).over(w_in)).filter(
        F.col("_next").isNotNull()
    )
    chunks = present.groupBy(*keys, "_chunk").agg(
        F.min(offset).alias("_first"), F.max(offset).alias("_last")
    )
    w_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    across = (
        chunks.withColumn("_next", F.lead("_first").over(w_chunk))
        .filter(F.col("_next").isNotNull())
        .select(*keys, F.col("_last").alias(offset), "_next")
    )
    pairs = inner.select(*keys, offset, "_next").unionByName(across)
    gaps = pairs.filter(F.col("_next") > F.col(offset) + 1).select(
        *keys,
        F.lit("gap").alias("kind"),
        (F.col(offset) + 1).alias("from_offset"),
        (F.col("_next") - 1).alias("to_offset"),
        (F.col("_next") - F.col(offset) - 1).alias("count"),
    )
    return gaps.unionByName(repeats)
