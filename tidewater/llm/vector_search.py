"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that gives all of them the same length; the largest
inner product then belongs to the nearest vector. The index keys each vector by its
nearest pivot and its distance to it, and cuts each pivot's vectors into rings of
distance. The triangle inequality bounds how near a ring can come to a query, so a
query first visits the rings that can come nearest, and then only those whose bound
can still reach its k-th best score.

Rings are split into blocks of bounded size, also when they hold equal vectors, and
queries meet a block in groups of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import Scratch
from tidewater.sources import read_table

BLOCK_ROWS = 4096
RINGS = 4
MAX_PIVOTS = 256
TOP = 5


def _matrix(vectors, width: int) -> np.ndarray:
    """Rows of numbers, short ones filled with zeros."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    return rows


def _ring_bounds(queries: np.ndarray, pivots: np.ndarray, rings: pd.DataFrame, longest: float) -> np.ndarray:
    """For each query, the largest inner product that each ring can hold."""
    length = (queries**2).sum(1)
    away = np.sqrt(np.maximum(length[:, None] + longest - 2 * queries @ pivots[:, :-1].T, 0.0))[:, rings["pivot"].to_numpy()]
    nearest = np.maximum(np.maximum(away - rings.far.to_numpy(), rings.near.to_numpy() - away), 0.0)
    return (length[:, None] + longest - nearest**2) / 2 + 1e-6 * (longest + 1)


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows of ``vectors (vec_id, values)``.

    ``values`` hold whole numbers. Returns ``(query_id, rank, vec_id, score)`` with ties
    to the smaller ``vec_id``. Rows whose id or ``values`` are null or hold a null or
    non-finite number take no part; a shorter vector counts as filled with zeros.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-search")
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = scratch.keep(
        vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select("vec_id", F.col("values").cast("array<double>").alias("values"), is_query.alias("is_query"))
    )
    length = F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x)
    n, n_queries, longest, width = usable.agg(F.count("*"), F.count_if("is_query"), F.max(length), F.max(F.size("values"))).first()
    schema = "query_id long, vec_id long, score long"
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, 1 + n // (2 * BLOCK_ROWS))).select("values").collect()
    pivots = _matrix([r[0] for r in drawn], width)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest - (pivots**2).sum(1), 0.0))])

    def key(parts):
        for part in parts:
            rows = _matrix(part["values"], width)
            rows = np.column_stack([rows, np.sqrt(np.maximum(longest - (rows**2).sum(1), 0.0))])
            away = np.sqrt(np.maximum((rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T, 0.0))
            yield part.assign(pivot=away.argmin(1), distance=away.min(1))

    keyed = usable.mapInPandas(key, "vec_id long, values array<double>, is_query boolean, pivot int, distance double")
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)], 1000).alias("cuts"))
    ring = F.size(F.filter("cuts", lambda c: c < F.col("distance")))
    index = scratch.keep(keyed.join(F.broadcast(cuts), "pivot").withColumn("ring", ring).drop("cuts"))
    rings = index.groupBy("pivot", "ring").agg(
        F.min("distance").alias("near"), F.max("distance").alias("far"), F.count("*").alias("n")
    ).orderBy("pivot", "ring").toPandas()
    blocks = np.ceil(rings.n / BLOCK_ROWS).astype(int).tolist()
    numbers = spark.createDataFrame([(int(r.pivot), int(r.ring), i, blocks[i]) for i, r in enumerate(rings.itertuples())],
                                    "pivot int, ring int, cell int, blocks int")
    placed = index.join(F.broadcast(numbers), ["pivot", "ring"]).select(
        "cell", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), "vec_id", "values"
    )
    queries = index.where("is_query").select(F.col("vec_id").alias("query_id"), "values")

    def visits(first: bool):
        def run(parts):
            for part in parts:
                bounds = _ring_bounds(_matrix(part["values"], width), pivots, rings, longest)
                if first:
                    # The most promising rings that hold k other rows between them.
                    order = np.argsort(-bounds, 1, kind="stable")
                    before = np.cumsum(rings.n.to_numpy()[order], 1) - rings.n.to_numpy()[order]
                    chosen = np.zeros(bounds.shape, bool)
                    np.put_along_axis(chosen, order, before <= k, 1)
                else:
                    seen = np.zeros(bounds.shape, bool)
                    for i, own in enumerate(part["seen"]):
                        seen[i, np.asarray(own, int)] = True
                    chosen = (bounds >= part["floor"].to_numpy()[:, None]) & ~seen
                rows, cells = np.nonzero(chosen)
                yield pd.DataFrame({"query_id": part["query_id"].to_numpy()[rows], "query": part["values"].to_numpy()[rows], "cell": cells})

        return run

    def compare(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        rows, ids = _matrix(held["values"], width), held["vec_id"].to_numpy()
        order = np.argsort(ids)
        rows, ids = rows[order], ids[order]
        # Products of whole numbers are exact in doubles below 2^53.
        exact = float if longest < 2**53 else np.int64
        scores = (_matrix(asked["query"], width).astype(exact) @ rows.astype(exact).T).astype(np.int64)
        best = np.argsort(-scores, 1, kind="stable")[:, : k + 1]
        found = pd.DataFrame({
            "query_id": np.repeat(asked["query_id"].to_numpy(), best.shape[1]), "vec_id": ids[best].ravel(),
            "score": np.take_along_axis(scores, best, 1).ravel(),
        })
        return found[found.query_id != found.vec_id]

    def answer(visited: DataFrame) -> DataFrame:
        # One row per ring. A ring is copied once per group of its own visitors, and not at all without any.
        visitors = visited.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("groups"))
        met = numbers.join(visitors, "cell").select("cell", "groups", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        group = F.pmod(F.xxhash64("query_id"), "groups").cast("int").alias("group")
        asked = visited.join(F.broadcast(met), "cell").select("cell", "block", group, "query_id", "query")
        held = placed.join(F.broadcast(visitors), "cell").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
        keys = ["cell", "block", "group"]
        return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, schema)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def top(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    visit_schema = "query_id long, query array<double>, cell int"
    near = scratch.keep(queries.mapInPandas(visits(True), visit_schema))
    first = scratch.keep(top(answer(near)).select("query_id", "vec_id", "score"))
    floor = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("floor"))
    seen = near.groupBy("query_id").agg(F.collect_list("cell").alias("seen"))
    open_queries = queries.join(seen, "query_id").join(floor, "query_id", "left").fillna(float("-inf"), ["floor"])
    rest = answer(scratch.keep(open_queries.mapInPandas(visits(False), visit_schema)))
    return top(first.unionByName(rest)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best matches of every 50th embedding, on components in steps of 1/256."""
    table = read_table(spark, sf_dir, "embeddings")
    # A component that is no finite number has no step; it stays as it is, and its row takes no part.
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")).otherwise(x.cast("double")))
    return top_products(table.select("vec_id", steps.alias("values")), F.col("vec_id") % 50 == 0)
