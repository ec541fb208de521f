"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.skew import spread_join
from wayfarer.session import checkpointed


#: Links, in both directions, that count as few, and the tasks that they are dealt to at most.
FEW_LINKS = 1_000_000
FEW_TASKS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links(a, b)`` is connected to: (node, component).

    Every round gives a node the smallest label among its own and its
    neighbours', then follows the label one step further, so the number of
    rounds grows with the logarithm of the longest chain. A node that holds a
    large share of the links is only ever aggregated or joined, never gathered.
    Links with a null end are left out; no links give no rows.

    A round takes several shuffles, each with a file for every task, so few
    links go through few tasks.
    """
    links = links.where("a is not null and b is not null and a <> b").select("a", "b")
    edges = checkpointed(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    few = edges.count() <= FEW_LINKS

    def gathered(df: DataFrame) -> DataFrame:
        return df.coalesce(FEW_TASKS) if few else df

    edges = gathered(edges)
    labels = checkpointed(gathered(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))))
    while True:
        neighbours = labels.select(F.col("node").alias("b"), "component")
        near = gathered(spread_join(edges, neighbours, "b")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lowered = checkpointed(gathered(
            labels.join(near, "node").select(
                "node", F.col("component").alias("before"), F.least("component", "near").alias("label")
            )
        ))
        onward = lowered.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = checkpointed(gathered(
            spread_join(lowered, onward, "label").select("node", F.col("further").alias("component"), "before")
        ))
        if labels.where("component <> before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
