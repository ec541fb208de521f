"""Things that the same users look at: similarity of destinations by their audiences.

Two destinations are alike if most users who search one also search the other.
Counting shared users means counting pairs of destinations per user, which is
little work for most users and a lot for one with thousands of destinations. A
user's destinations are therefore cut into slices; every pair of slices is a
cell of bounded size, and the cells of one user are dealt out over all tasks.
Counts are summed where they arise, so a pair crosses the network once per task,
not once per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.joins import join_lookup
from wayfarer.operators.sequence import top_k_per_group
from wayfarer.session import checkpointed

SLICE = 256


def shared_members(memberships: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """How many members each two groups share, if any: (left_id, right_id, shared), left_id < right_id.

    ``memberships`` has distinct rows (group_id, member).
    """
    counted = memberships.join(memberships.groupBy("member").agg(F.count("*").alias("n")), "member").where("n > 1")
    slices = F.ceil(F.col("n") / slice_size).cast("int")
    lists = (
        counted.withColumn("slices", slices)
        .groupBy("member", "slices", F.pmod(F.xxhash64("group_id"), "slices").cast("int").alias("slice"))
        .agg(F.collect_list("group_id").alias("groups"))
    )
    few = lists.where("slices = 1").select(F.col("groups").alias("left"), F.col("groups").alias("right"))
    sent = lists.where("slices > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    cells = (
        sent.withColumn("low", F.least("slice", "other"))
        .withColumn("high", F.greatest("slice", "other"))
        # By member alone the rows would stay where they are, and all cells of a busy one in one task.
        .repartition("member", "low", "high")
        .groupBy("member", "low", "high")
        .agg(F.min_by("groups", "slice").alias("left"), F.max_by("groups", "slice").alias("right"), F.count("*").alias("parts"))
    )
    # Two different slices of which one is empty have nothing to pair.
    many = cells.where("low = high or parts = 2")
    one_way = many.where("low < high").select("left", "right").unionByName(
        many.where("low < high").select(F.col("right").alias("left"), F.col("left").alias("right"))
    )
    paired = few.unionByName(many.where("low = high").select("left", "right")).unionByName(one_way)
    return (
        paired.select(F.explode("left").alias("left_id"), "right")
        .select("left_id", F.explode("right").alias("right_id"))
        .where("left_id < right_id")
        .groupBy("left_id", "right_id")
        .agg(F.count("*").alias("shared"))
    )


def destinations_searched_together(events: DataFrame, k: int = 10, slice_size: int = SLICE) -> DataFrame:
    """For each destination the ``k`` others most alike by the users who search both.

    (srchDestinationId, rank, similarDestinationId, shared_users, similarity):
    similarity is the share of users of either destination who use both. Equal
    ones rank by more shared users, then by smaller id. A destination whose
    users searched nothing else has no row. Repeated events add nothing.
    """
    memberships = checkpointed(
        events.select(F.col("srchDestinationId").alias("group_id"), F.col("userId").alias("member"))
        .where("group_id is not null and member is not null")
        .distinct()
    )
    sizes = checkpointed(memberships.groupBy("group_id").agg(F.count("*").alias("n")))
    pairs = shared_members(memberships, slice_size)
    pairs = join_lookup(pairs, sizes.select(F.col("group_id").alias("left_id"), F.col("n").alias("left_n")), "left_id")
    pairs = join_lookup(pairs, sizes.select(F.col("group_id").alias("right_id"), F.col("n").alias("right_n")), "right_id")
    similarity = F.col("shared") / (F.col("left_n") + F.col("right_n") - F.col("shared"))
    scored = pairs.select("left_id", "right_id", F.col("shared").alias("shared_users"), similarity.alias("similarity"))
    both = F.explode(F.array(F.struct("left_id", "right_id"), F.struct(F.col("right_id").alias("left_id"), F.col("left_id").alias("right_id"))))
    ways = scored.select(both.alias("way"), "shared_users", "similarity").select(
        F.col("way.left_id").alias("srchDestinationId"),
        F.col("way.right_id").alias("similarDestinationId"),
        "shared_users",
        "similarity",
    )
    order = [F.desc("similarity"), F.desc("shared_users"), F.asc("similarDestinationId")]
    return top_k_per_group(ways, ["srchDestinationId"], order, k).select(
        "srchDestinationId", "rank", "similarDestinationId", "shared_users", "similarity"
    )


#: The same in DuckDB, pair by pair.
DESTINATIONS_SEARCHED_TOGETHER_SQL = """
WITH m AS (SELECT DISTINCT srchDestinationId AS d, userId AS u FROM hotel_events),
s AS (SELECT d, count(*) AS n FROM m GROUP BY d),
p AS (SELECT a.d AS a, b.d AS b, count(*) AS shared FROM m a JOIN m b ON a.u = b.u AND a.d <> b.d GROUP BY 1, 2),
r AS (SELECT a, b, shared, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN s x ON x.d = a JOIN s y ON y.d = b),
o AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, shared DESC, b) AS rank FROM r)
SELECT a AS srchDestinationId, CAST(rank AS INT) AS rank, b AS similarDestinationId, shared AS shared_users, similarity
FROM o WHERE rank <= 10
"""
