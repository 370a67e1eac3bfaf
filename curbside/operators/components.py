"""Connected components of a large graph, by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import written


def _placed(node: str, turn: int) -> Column:
    """A node behind its place in this turn's random order."""
    return F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with the edges ``a``, ``b`` (long): one row ``node``, ``component`` per node.

    ``component`` is one of its nodes. Each round, every node points to the neighbour that comes first in
    a random order, and the graph shrinks to the nodes pointed at; the number of rounds
    grows with the logarithm of the graph, long chains included. Edges with a null end are ignored.
    """
    edges = written(edges.select("a", "b").filter("a != b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    members = written(nodes.select("node", F.col("node").alias("component")), "members")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        first = (
            both.groupBy("a")
            .agg(F.min(_placed("b", turn)).alias("other"))
            .select(F.col("a").alias("old"), F.least("other", _placed("a", turn)).node.alias("new"))
        )
        first = written(first, "pointers")
        members = written(
            members.join(first, members.component == first.old, "left").select(
                "node", F.coalesce("new", "component").alias("component")
            ),
            "members",
        )
        edges = written(
            edges.join(first.select(F.col("old").alias("a"), F.col("new").alias("x")), "a")
            .join(first.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
            .filter("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "edges",
        )
    return members
