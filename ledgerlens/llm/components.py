"""Connected components of a graph of any size.

Large-star and small-star steps (Kiveris et al., 2014) take turns.  The first
links the larger neighbours of every node to its smallest neighbour, the second
its smaller ones.  Links grow shorter until every node links straight to the
smallest one of its component.  Neighbours are never gathered: each step takes
a minimum for each node and joins it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return (both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), "low").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = links.join(lowest, "high")
    moved = joined.where("low != lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.union(lowest.select("high", F.col("lowest").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for each node of ``links``, two integer columns.

    A component is named by its smallest node.  Repeated links, links in both
    directions and links of a node to itself do no harm.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"),
                          F.expr("sum(cast(xxhash64(low, high) as decimal(20)))")).first()
        if state == before or not state[0]:
            break
        before = state
    lows = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(lows)
