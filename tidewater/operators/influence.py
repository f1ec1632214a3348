"""PageRank over directed edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.session import Scratch


def page_rank(edges: DataFrame, damping: float = 0.85, error: float = 0.004) -> DataFrame:
    """``(node, score)`` for every node of the distinct edges ``(src, dst)``; scores sum to 1.

    A node passes ``damping`` of its score on to the nodes it points to, in equal parts.
    The rest, and all that reaches nodes without outgoing edges, is spread evenly.

    Spreading evenly only scales all scores, so they are worked out without it: every node
    starts with 1, each round moves what arrived last one edge further, and a node's score
    is the sum of all that passed through it. What still moves can raise no score by a
    larger share than the largest amount that arrived at one node. So the rounds end once
    that is below ``error``, and each score is then within twice ``error`` of the exact one.

    The joins are merge joins: a broadcast would send all amounts to the driver in every round.
    """
    scratch = Scratch(edges.sparkSession, "page-rank")
    degrees = edges.groupBy("src").agg(F.count("*").alias("degree"))
    passed = scratch.keep(edges.join(degrees.hint("merge"), "src").select("src", "dst", (F.lit(damping) / F.col("degree")).alias("share")))
    ends = passed.select(F.col("src").alias("node")).unionByName(passed.select(F.col("dst").alias("node")))
    moving = scratch.keep(ends.distinct().withColumn("amount", F.lit(1.0)))
    arrived = [moving]
    largest = 1.0
    while largest > error:
        seen = Observation()
        step = passed.join(moving.withColumnRenamed("node", "src").hint("merge"), "src").groupBy(F.col("dst").alias("node"))
        step = step.agg(F.sum(F.col("share") * F.col("amount")).alias("amount"))
        moving = scratch.keep(step.observe(seen, F.max("amount").alias("largest")))
        largest = seen.get["largest"] or 0.0
        arrived.append(moving)
    scores = scratch.keep(reduce(DataFrame.unionByName, arrived).groupBy("node").agg(F.sum("amount").alias("score")))
    total = scores.agg(F.sum("score")).first()[0]
    scratch.drop(passed, *arrived)
    return scores.withColumn("score", F.col("score") / F.lit(total))
