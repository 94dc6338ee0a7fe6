"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemass.session import stage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link: the smallest node it can reach.

    ``links`` has two columns of node numbers, ``a`` and ``b``. Each turn hangs every
    node's larger neighbours below its smallest neighbour, then does the same with the
    smaller ones, until each component is a star around its smallest node. Minima are
    taken before rows move, so a node with very many links does no harm.
    """
    edges = stage(links.selectExpr("greatest(a, b) high", "least(a, b) low").filter("high <> low").distinct(), "links")
    while True:
        both = edges.unionByName(edges.selectExpr("low high", "high low"))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        large = both.filter("low > high").join(least, "high").selectExpr("low high", "least low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        small = small.filter("low <> least").selectExpr("low high", "least low").unionByName(small.selectExpr("high", "least low"))
        after = stage(small.distinct(), "links")
        if not after.groupBy("high").count().filter("count > 1").limit(1).count() and not after.join(
            after.selectExpr("high low"), "low", "left_semi"
        ).limit(1).count():
            break
        edges = after
    return after.selectExpr("high node", "low component").unionByName(after.selectExpr("low node", "low component").distinct())
