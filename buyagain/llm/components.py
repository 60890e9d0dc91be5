"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyagain.llm.storage import written


def _settled(edges: DataFrame) -> bool:
    """Whether every node of distinct edges (a > b) has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")),
    )).alias("x")).select("x.*")
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller + larger > 1 and smaller > 0").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); the component is its smallest node.

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are linked to
    the smallest node it knows, until every component is one star around its smallest node. The number
    of rounds grows with the logarithm of the graph; edges that are such stars need none. Minima combine
    before the shuffle and are written, so the join can split the rows of a node with very many
    neighbours. Loops and repeated edges are allowed; edges with a null end are ignored.
    """
    given = edges.select("a", "b").where("a is not null and b is not null")
    alone = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = written(given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _settled(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "least_neighbours")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "edges")
        least = written(large.groupBy("a").agg(F.min("b").alias("m")), "least_neighbours")
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        stars = written(small.where("a <> b").distinct(), "edges")
    return alone.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
