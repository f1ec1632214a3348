"""Shortest paths from one node over edges with lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import Scratch


def shortest_paths(edges: DataFrame, origin: str) -> DataFrame:
    """``(node, length, hops, path)`` of the shortest path from ``origin`` to every node it reaches.

    ``edges (src, dst, length)`` must have one row per pair and positive whole lengths.
    Of equally long paths one with the fewest edges is taken. ``path`` lists the nodes
    with both ends; ``origin`` itself is not in the result.

    In each round only nodes whose path just became shorter pass it on to their
    neighbours, so there are about as many rounds as the longest such path has edges.
    Each round's paths are stored, which keeps plans short and makes a lost executor
    cost one round at most.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "shortest-paths")
    edges = scratch.keep(edges.select("src", "dst", "length"))
    node = edges.schema["src"].dataType.simpleString()
    best = scratch.keep(spark.createDataFrame(
        [(origin, 0, 0, [origin], True)], f"node {node}, length long, hops int, path array<{node}>, shorter boolean"
    ))
    while not (moved := best.where("shorter")).isEmpty():
        step = moved.select(F.col("node").alias("src"), F.col("length").alias("so_far"), "hops", "path").join(edges, "src")
        offers = step.groupBy(F.col("dst").alias("node")).agg(F.min(F.struct(
            (F.col("so_far") + F.col("length")).alias("length"), (F.col("hops") + 1).alias("hops"), F.concat("path", F.array("dst")).alias("path")
        )).alias("offer"))
        held = F.struct("length", "hops")
        offered = F.struct("offer.length", "offer.hops")
        wins = F.col("offer").isNotNull() & (F.col("length").isNull() | (offered < held))
        chosen = [F.when(wins, F.col(f"offer.{c}")).otherwise(F.col(c)).alias(c) for c in ("length", "hops", "path")]
        later = scratch.keep(best.drop("shorter").join(offers, "node", "full").select("node", *chosen, wins.alias("shorter")))
        scratch.drop(best)
        best = later
    return best.drop("shorter").where(F.col("node") != origin)
