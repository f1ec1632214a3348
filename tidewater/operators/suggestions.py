"""Nodes that share most neighbours with a node without being linked to it yet."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.blocks import suggested_in_block
from tidewater.operators.ranking import top_k_per_group
from tidewater.session import materialize


def suggest_links(edges: DataFrame, k: int = 10, block_ends: int = 1 << 18, block_edges: int = 1 << 22) -> DataFrame:
    """``(src, dst, shared, rank)``: for each node the ``k`` it is not linked to and reaches over most neighbours.

    ``edges (src, dst)`` must be distinct and free of loops, between nodes with whole-number
    ids. ``shared`` counts the neighbours of ``src`` that have an edge to ``dst``; ties go to
    the smaller ``dst``.

    Starts and ends are dealt into blocks of about the given sizes. Every block of starts
    meets every block of ends in one task, which counts the two-edge paths between them, and
    only the ``k`` best ends of each start leave it. So paths are never stored or shuffled,
    however many run over a hub; what is shuffled are the edges, once per block of the other side.
    """
    edges = materialize(edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst")), "suggestions")
    n_edges, n_starts, n_ends = edges.agg(F.count("*"), F.approx_count_distinct("src"), F.approx_count_distinct("dst")).first()
    end_blocks = max(1, -(-n_ends // block_ends), -(-n_edges // block_edges))
    # Enough blocks to keep all cores busy, unless they would be tiny.
    busy = min(-(-3 * edges.sparkSession.sparkContext.defaultParallelism // end_blocks), -(-n_starts // 1024))
    start_blocks = max(1, busy, -(-n_edges // block_edges))

    def dealt(key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int").alias(own)
        return edges.select(F.col("src").alias("src"), F.col("dst").alias("dst"), block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    first = dealt("src", "a", start_blocks, "b", end_blocks).groupBy("a", "b")
    second = dealt("dst", "b", end_blocks, "a", start_blocks).groupBy("a", "b")
    best = first.cogroup(second).applyInArrow(lambda one, two: suggested_in_block(one, two, k), "src bigint, dst bigint, shared bigint")
    return top_k_per_group(best, ["src"], [F.desc("shared"), F.asc("dst")], k)
