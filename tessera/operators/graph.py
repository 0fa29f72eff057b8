"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import stored


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a``, ``b``) by component.

    Returns ``node`` and ``component``, the smallest node that can be reached;
    nodes without a link to another one are left out.  Each round points every
    node and its neighbours at the smallest node nearby, first upwards and then
    downwards, until only stars are left.  That takes a few rounds even for
    long chains, and no round gathers the neighbours of a node.
    """
    stars = stored(_downwards(links.where("a <> b")))
    while not _settled(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        upwards = (
            both.where("b > a")
            .join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        )
        stars = _downwards(upwards.distinct())
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        stars = stored(
            stars.join(least, "a")
            .select(F.explode(F.array(
                F.struct("a", F.col("m").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            )).alias("link"))
            .select("link.*")
            .where("a <> b")
            .distinct()
        )
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _settled(stars: DataFrame) -> bool:
    """Whether every node points at one node, which points nowhere."""
    torn = stars.groupBy("a").count().where("count > 1").select("a")
    chained = stars.join(stars.select(F.col("b").alias("a")), "a", "left_semi").select("a")
    return torn.union(chained).isEmpty()


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its greater node to its smaller one."""
    return links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
