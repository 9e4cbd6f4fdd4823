"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.tables import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one (or to itself)."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _parents_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph with links ``(a, b)``.

    Returns ``node, component`` for every node with a link to another node;
    ``component`` is the smallest node that can be reached. Links to itself and
    links with a null end are ignored. Both steps of each pass only aggregate
    and join on nodes, so no component is ever gathered in one place.
    """
    now = written(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = now.agg(mark).first()[0]
    while before[0]:
        now = written(_parents_to_smallest(_to_smallest(now)))
        after = now.agg(mark).first()[0]
        if after == before:
            break
        before = after
    least = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(least)
