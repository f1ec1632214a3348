"""Graph hops over edge tables ``(src, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import Scratch


def two_hop_pairs(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Distinct ``(src, dst, hops)`` reachable in one or two directed edges.

    ``hops`` is 1 when a direct edge exists, else 2. A mutual pair gives ``(p, p, 2)``;
    dead ends add nothing. ``edges`` should already be distinct. The two-edge paths
    meet in one join on the middle node, and the pair minimum combines map-side, so
    duplicate paths shrink before the final shuffle; a hub's fan-out is split by
    adaptive skew handling. With ``starts (src)`` only pairs from those nodes are built.
    """
    first = edges
    if starts is not None:
        first = edges.join(starts.toDF("start"), F.col("src").eqNullSafe(F.col("start")), "left_semi")
    one = first.select("src", "dst", F.lit(1).alias("hops"))
    nxt = edges.select(F.col("src").alias("mid"), F.col("dst").alias("dst2"))
    two = (
        first.join(nxt, F.col("dst") == F.col("mid"))
        .select("src", F.col("dst2").alias("dst"), F.lit(2).alias("hops"))
    )
    return one.unionByName(two).groupBy("src", "dst").agg(F.min("hops").alias("hops"))


def reach_bounds(edges: DataFrame) -> DataFrame:
    """``(src, bound)``: each node's edges plus those of its neighbours, at least its two-hop reach."""
    degrees = edges.groupBy(F.col("src").alias("dst")).agg(F.count("*").alias("degree"))
    return edges.join(degrees, "dst", "left").groupBy("src").agg(
        F.sum(F.lit(1) + F.coalesce("degree", F.lit(0))).alias("bound")
    )


def all_two_hop_pairs(edges: DataFrame, hub_share: int = 200, chunk_rows: int = 1000) -> DataFrame:
    """The rows of :func:`two_hop_pairs` for every node, without shuffling the pairs that hubs cause.

    A hub is a node in the middle of at least one ``hub_share``-th of all two-edge paths.
    What the hubs reach is worked out once for all nodes that link to the same hubs, in
    chunks of about ``chunk_rows`` nodes. Each node then meets every chunk once, so these
    pairs are distinct as they are made. Only paths over other nodes need a comparison.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "two-hops")
    edges = scratch.keep(edges.select("src", "dst"))
    leaving = edges.groupBy(F.col("src").alias("middle")).agg(F.count("*").alias("leaving"))
    arriving = edges.groupBy(F.col("dst").alias("middle")).agg(F.count("*").alias("arriving"))
    paths = leaving.join(arriving, "middle").select("middle", (F.col("leaving") * F.col("arriving")).cast("double").alias("paths"))
    paths = scratch.keep(paths)
    total = paths.agg(F.sum("paths")).first()[0] or 0.0
    hubs = F.broadcast(paths.where(F.col("paths") * hub_share >= total).select("middle"))
    first, second = edges.withColumnRenamed("dst", "middle"), edges.withColumnRenamed("src", "middle")

    groups = scratch.keep(first.join(hubs, "middle").groupBy("src").agg(F.array_sort(F.collect_list("middle")).alias("hubs")))
    reached = groups.select("hubs").distinct().withColumn("middle", F.explode("hubs")).join(second, "middle")
    reached = scratch.keep(reached.select("hubs", "dst").distinct())
    chunks = reached.groupBy("hubs").agg(F.ceil(F.count("*") / chunk_rows).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("dst"), F.col("chunks")).cast("int").alias("chunk")
    # Nodes that an edge leads to as well are left out of the chunk; they count as one hop.
    direct = edges.join(groups, "src").join(chunks, "hubs").groupBy("src", chunk).agg(F.collect_list("dst").alias("direct"))
    starts = groups.join(chunks, "hubs").select("src", "hubs", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    starts = starts.join(direct, ["src", "chunk"], "left")
    ends = reached.join(chunks, "hubs").select("hubs", chunk, "dst")
    # A few small rows make very many pairs, so the number of tasks must not follow their size.
    tasks = 4 * spark.sparkContext.defaultParallelism
    over_hubs = starts.repartition(tasks, "hubs", "chunk").join(ends.repartition(tasks, "hubs", "chunk").hint("merge"), ["hubs", "chunk"])
    over_hubs = over_hubs.where(~F.coalesce(F.array_contains("direct", F.col("dst")), F.lit(False))).select("src", "dst")

    others = first.join(hubs, "middle", "left_anti").join(second, "middle").select("src", "dst").distinct()
    others = others.join(edges, ["src", "dst"], "left_anti").join(groups, "src", "left").join(reached, ["hubs", "dst"], "left_anti")
    two = over_hubs.unionByName(others.select("src", "dst")).withColumn("hops", F.lit(2))
    return edges.withColumn("hops", F.lit(1)).unionByName(two)


def two_hop_reach(edges: DataFrame, starts: DataFrame, hub_share: int = 200) -> DataFrame:
    """``(src, reach)``: how many nodes each node of ``starts (src)`` reaches in one or two edges, itself included.

    Counts the rows of :func:`two_hop_pairs` without making those over hubs: what the
    same hubs reach is counted once for all nodes that link to them.
    """
    scratch = Scratch(edges.sparkSession, "two-hop-reach")
    leaving = edges.groupBy(F.col("src").alias("middle")).agg(F.count("*").alias("leaving"))
    first = scratch.keep(edges.join(starts.select("src"), "src", "left_semi").select("src", F.col("dst").alias("middle")))
    paths = first.groupBy("middle").agg(F.count("*").alias("arriving")).join(leaving, "middle")
    paths = scratch.keep(paths.select("middle", (F.col("leaving") * F.col("arriving")).cast("double").alias("paths")))
    total = paths.agg(F.sum("paths")).first()[0] or 0.0
    hubs = F.broadcast(paths.where(F.col("paths") * hub_share >= total).select("middle"))
    second = edges.select(F.col("src").alias("middle"), "dst")
    groups = scratch.keep(first.join(hubs, "middle").groupBy("src").agg(F.array_sort(F.collect_list("middle")).alias("hubs")))
    reached = groups.select("hubs").distinct().withColumn("middle", F.explode("hubs")).join(second, "middle")
    reached = scratch.keep(reached.select("hubs", "dst").distinct())
    over_hubs = groups.join(reached.groupBy("hubs").agg(F.count("*").alias("n")), "hubs").select("src", "n")
    # Friends, and nodes reached over others, count unless the hubs reach them too.
    others = first.join(hubs, "middle", "left_anti").join(second, "middle").select("src", "dst")
    others = others.unionByName(first.withColumnRenamed("middle", "dst")).distinct()
    others = others.join(groups, "src", "left").join(reached, ["hubs", "dst"], "left_anti").groupBy("src").agg(F.count("*").alias("n"))
    return over_hubs.unionByName(others).groupBy("src").agg(F.sum("n").alias("reach"))
