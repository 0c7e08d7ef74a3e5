"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialised


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Every round gives each node the smallest name among its neighbours and then that name's own
    name, so long chains halve from round to round. Rounds end when no name changes.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialised(both.where(F.col("a") != F.col("b")).distinct())
    names = materialised(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        nearby = (both.join(names, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                      .agg(F.min("component").alias("_near")))
        lower = names.join(nearby, "node").select("node", F.least("component", "_near").alias("_next"), F.col("component").alias("_old"))
        onward = names.select(F.col("node").alias("_next"), F.col("component").alias("_further"))
        lower = materialised(lower.join(onward, "_next").select("node", F.least("_next", "_further").alias("component"), "_old"))
        names = lower.select("node", "component")
        if lower.where(F.col("component") != F.col("_old")).isEmpty():
            return names
