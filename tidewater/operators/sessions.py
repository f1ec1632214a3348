"""Joining time spans that follow each other closely into sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_spans(spans: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Sessions of each key: a new one begins where a span starts more than ``gap`` after all earlier ones have ended.

    ``spans`` has ``start``, ``end`` and numeric columns beside the keys; the result has
    the same columns, with the first start, the last end and the sums of a session. Spans
    may overlap. Joining the spans of parts first and the results afterwards gives the
    same sessions.
    """
    sums = [c for c in spans.columns if c not in {*keys, "start", "end"}]
    earlier = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.coalesce((F.col("start") > F.max("end").over(earlier) + F.lit(gap)).cast("int"), F.lit(1))
    numbered = spans.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(so_far))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *(F.sum(c).alias(c) for c in sums)
    ).drop("_session")


def sessions(spans: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """The sessions of :func:`join_spans`, found day by day first.

    A key with a large share of all spans is so dealt over many tasks, and only a few
    sessions per day are left to join across days.
    """
    by_day = spans.withColumn("_day", F.to_date("start"))
    return join_spans(join_spans(by_day, [*keys, "_day"], gap).drop("_day"), keys, gap)
