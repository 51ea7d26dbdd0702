"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest neighbour of its first node. The minimum is
    combined before the shuffle and joined back, so that a node with very many
    neighbours is never gathered."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each first node has one edge and no second node is a first one."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("first")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("first")))))
    count = ends.groupBy("node").agg(F.sum("first").alias("edges"), F.min("first").alias("first"))
    return count.where("edges > 1 OR edges = 1 AND first = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their component.

    ``links`` has two columns of one orderable type, the ends of each link; a
    link with a null end or from a node to itself is ignored. Returns ``node,
    component`` for every node with a link, the component named by its smallest
    node. Alternates large-star and small-star steps until each component is a
    star around that node; their number grows with the logarithm of the graph,
    and each is stored.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        pairs = F.array(F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
                        F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(_nearest(large).select(F.inline(pairs)).where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
