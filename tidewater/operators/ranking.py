"""Top-k rankings with deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order``; optionally numbered from 1 in ``rank_col``.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each partition keeps its own
    k best rows and only those are merged, so no full sort or large shuffle happens.
    The numbering runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def _cut(rows: DataFrame, wanted: int, by: Column, order: Column) -> object:
    """The value of ``by`` at which ``wanted`` rows are reached in its order; None if there are fewer."""
    reached = F.sum("_n").over(Window.orderBy(order))
    histogram = rows.groupBy(by.alias("_by")).agg(F.count("*").alias("_n")).withColumn("_n", reached)
    cut = histogram.where(F.col("_n") >= wanted).orderBy("_n").first()
    return cut and cut["_by"]


def most_frequent(counts: DataFrame, k: int, name: str = "word", n: str = "n") -> DataFrame:
    """The ``k`` rows with the highest count ``n``; ties by ascending ``name``, in no particular order.

    A plain ordered limit takes k rows from each partition to one task, which for a large
    k grows with the number of partitions. Here a histogram of the counts gives the count
    that the k-th row has, and one of the names' first letters narrows down the rows that
    tie there. Only those left are sorted. ``counts`` is read several times.
    """
    floor = _cut(counts, k, F.col(n), F.desc("_by"))
    if floor is None:
        return counts
    above, tied = counts.where(F.col(n) > floor), counts.where(F.col(n) == floor)
    room = k - above.count()
    start = F.substring(name, 1, 4)
    return above.unionByName(tied.where(start <= F.lit(_cut(tied, room, start, F.asc("_by")))).orderBy(name).limit(room))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    Spark plans the filter on ``row_number`` as a WindowGroupLimit, which drops rows
    beyond k per group before the window sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
