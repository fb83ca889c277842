"""Connected components by alternating stars.

Every round first joins a node's larger neighbours to its smallest neighbour,
then its smaller ones.  Distances halve, so the number of rounds grows with the
logarithm of the longest chain, and the loop ends when a round changes no edge.
A step is an aggregate that combines map-side and a join back, so a hub costs
one partial row per task; its edges can be split by the skew join.  Each
round's edges are written under ``spark.checkpoint.dir``; only their number and
a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import written


def _towards_smallest(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    """``high, low`` edges from each pair's ``to`` to the smallest neighbour of its ``node``."""
    return (pairs.join(smallest, "node").where("to > smallest")
            .select(F.col("to").alias("high"), F.col("smallest").alias("low")).distinct())


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of the edges: the smallest node it is connected with.

    Both columns have one orderable type.  Directions, repeated edges and loops
    don't matter; edges with a null end are left out.
    """
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    nodes = written(ends.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    now = written(ends.where("a != b").select(F.greatest("a", "b").alias("high"),
                                             F.least("a", "b").alias("low")).distinct(), "edges")
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    seen = None
    while (found := now.select(mark).first()[0]) != seen:
        seen = found
        both = now.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("to")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("to")))).alias("pair")).select("pair.*")
        smallest = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("smallest"))
        larger = _towards_smallest(both.where("to > node"), smallest)
        smallest = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
        pairs = larger.select(F.col("high").alias("node"), F.explode(F.array("high", "low")).alias("to"))
        now = written(_towards_smallest(pairs, smallest), "edges")
    return (nodes.join(now, F.col("node") == F.col("high"), "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left, component, size`` for every left node of a two-sided graph.

    ``component`` is the smallest left node (in the column's order) that shares
    right nodes with it, directly or through others; ``size`` counts left nodes.
    Joining each left node to the smallest one at the same right node keeps
    the components and needs no pairs of left nodes.
    """
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    hubs = pairs.groupBy("r").agg(F.min("l").alias("hub"))
    found = written(components(pairs.join(hubs, "r"), "l", "hub"), "components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias(left), "component", "size")
