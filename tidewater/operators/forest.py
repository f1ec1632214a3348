"""Finding the top of each chain of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import Scratch


def find_roots(links: DataFrame) -> DataFrame:
    """``(node, root, depth)`` of every node whose chain of parents reaches a root.

    ``links (node, parent, root)`` gives each node either a ``root`` it hangs on directly
    (depth 1) or a ``parent`` node. Chains that end at a missing parent or run in a circle
    have no root and no row.

    Each open node holds a link to a node further up and takes over that node's own link
    in every round, so links double in length and a chain of depth n needs log2(n) rounds.
    Some node settles in every round until only circles are left, so a round without
    one is the last.
    """
    scratch = Scratch(links.sparkSession, "roots")
    settled = [scratch.keep(links.where("root IS NOT NULL").select("node", "root", F.lit(1).alias("depth")))]
    waiting = scratch.keep(links.where("root IS NULL AND parent IS NOT NULL").select("node", "parent", F.lit(1).alias("steps")))
    while True:
        tops = reduce(DataFrame.unionByName, settled).withColumnRenamed("node", "parent")
        found = scratch.keep(waiting.join(tops, "parent").select("node", "root", (F.col("steps") + F.col("depth")).alias("depth")))
        if found.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        settled.append(found)
        above = waiting.select(F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("steps").alias("more"))
        further = scratch.keep(waiting.join(above, "parent").select("node", F.col("next").alias("parent"), (F.col("steps") + F.col("more")).alias("steps")))
        scratch.drop(waiting)
        waiting = further
