"""Connected components of a graph whose edges no single machine holds.

Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller ones,
to the smallest node it knows. Each step is one hash aggregation and one join on the edges, so a node
with very many neighbours is split like any skewed join key. Components end as stars around their
smallest node, after a number of rounds that grows with the logarithm of the component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.shared import cut


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for nodes that are not roots themselves.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Loops, repeated edges and edges with a null
    end say nothing. No edges give no rows.
    """
    stars = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a is not null and b is not null and a > b").distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        small = joined.where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = cut(small.unionByName(joined.select("a", F.col("root").alias("b"))).distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
