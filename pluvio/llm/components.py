"""Connected components of a link table, by alternating stars.

Every pass links each node's neighbours to the smallest of them, so the links of
a component end as one star around its smallest node.  The passes are joins and
aggregations; nothing but the pass's check sum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.work import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one, itself included."""
    if larger:
        ways = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
    else:
        ways = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    hubs = ways.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("hub"))
    joined = ways.join(hubs, "node")
    if larger:
        linked = joined.where("near > node").select(F.col("near").alias("a"), F.col("hub").alias("b"))
    else:
        linked = joined.select(F.col("near").alias("a"), F.col("hub").alias("b")).union(
            hubs.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return linked.where("a != b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest reachable node.

    ``links`` holds two bigint columns.  Links with a null end, from a node to
    itself or repeated ones change nothing.
    """
    links = saved(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        links = saved(_star(_star(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
