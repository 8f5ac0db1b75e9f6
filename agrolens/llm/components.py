"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.session import checkpoint


def _to_smaller(links: DataFrame) -> DataFrame:
    """One round: every link (a > b) is replaced by links to smaller nodes, and no component falls apart.

    First each a moves from its b to the smallest node that b is linked to, then all that hangs on one a,
    and a itself, moves to the smallest b of that a.  Smallest nodes come from aggregations, so a node with
    very many links adds one row per task; Spark can split the joins, which are between plain shuffles.
    """
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
    moved = links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()
    least = moved.groupBy("a").agg(F.min("b").alias("least"))
    ends = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.join(least, "a").select(F.inline(ends)).where("a > b").distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    ``links`` has the columns a and b with ids that can be ordered; direction, repeats and loops do not
    matter, and links with a null end are ignored.  No links give no rows.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpoint(ordered.where("a > b AND a IS NOT NULL AND b IS NOT NULL").distinct())
    while True:
        # Done when every node has one link at most and links to a node that has none.
        unsettled = links.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").unionByName(
            links.join(links.select(F.col("b").alias("a")), "a", "left_semi").select("a"))
        if unsettled.isEmpty():
            break
        links = checkpoint(_to_smaller(links))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
