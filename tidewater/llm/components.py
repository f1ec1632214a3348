"""Connected components of links between rows, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import Scratch


def merge_labels(labels: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Update ``labels (node, label)`` so that nodes joined by ``links (a, b)`` share one.

    Linked labels are contracted round by round: each gives way to its smallest
    neighbour, and links within a label vanish, until none are left. Every component
    ends with its smallest label. Only the links and labels that still change move.
    """
    names = labels.select("node", "label")
    open_links = scratch.keep(
        links.join(names.toDF("a", "la"), "a").join(names.toDF("b", "lb"), "b")
        .where("la != lb").select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b")).distinct()
    )
    renamed = None
    while not open_links.isEmpty():
        both = open_links.select("a", "b").union(open_links.select("b", "a"))
        step = scratch.keep(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new")))
        following = scratch.keep(
            open_links.join(step.toDF("a", "na"), "a").join(step.toDF("b", "nb"), "b").where("na != nb")
            .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct()
        )
        if renamed is None:
            total = step
        else:
            moved = renamed.join(step.toDF("new", "newer"), "new", "left").select("old", F.coalesce("newer", "new").alias("new"))
            total = scratch.keep(moved)
            scratch.drop(renamed, step)
        scratch.drop(open_links)
        renamed, open_links = total, following
    scratch.drop(open_links)
    if renamed is None:
        return labels
    changed = names.join(renamed.toDF("label", "new"), "label", "left").select("node", F.coalesce("new", "label").alias("label"))
    result = scratch.keep(changed)
    scratch.drop(renamed)
    return result
