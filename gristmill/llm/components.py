"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``(id, component_id)``.

    ``links`` has ids ``a`` and ``b``.  In each round every group joins the
    neighbour (or itself) that comes first in an order, links between the
    joined groups remain, and the rest is done when none do.  The first order
    is that of the ids; later ones are drawn anew, which keeps chains short, so
    a round removes a fixed share of the groups whatever their shape.  Only ids
    move, and every round rests in the shared folder.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    groups = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().select("id", F.col("id").alias("g"))
    turn = 0
    while not links.isEmpty():
        order = (lambda c: F.col(c)) if turn == 0 else (lambda c, turn=turn: F.xxhash64(F.lit(turn), c))
        ranked = lambda c: F.struct(order(c).alias("r"), F.col(c).alias("to"))
        ends = links.union(links.select("b", "a"))
        joined = stored(ends.groupBy(F.col("a").alias("g")).agg(F.min(ranked("b")).alias("first"))
                        .select("g", F.least("first", ranked("g"))["to"].alias("to")), "joined-groups")
        groups = stored(groups.join(joined, "g", "left").select("id", F.coalesce("to", "g").alias("g")), "groups")
        links = stored(links.join(joined.select(F.col("g").alias("a"), F.col("to").alias("x")), "a")
                       .join(joined.select(F.col("g").alias("b"), F.col("to").alias("y")), "b")
                       .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    least = groups.groupBy("g").agg(F.min("id").alias("component_id"))
    return groups.join(least, "g").select("id", "component_id")
