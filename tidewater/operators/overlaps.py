"""Time spans of one key that overlap each other.

Spans are cut at midnight first, so that a key with a large share of all spans is dealt
over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import seconds_between


def _by_day(spans: DataFrame) -> DataFrame:
    """The spans' parts on each day, from ``_from`` to ``_to``."""
    kind = spans.schema["start"].dataType
    days = spans.withColumn("_day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    return days.withColumns({
        "_from": F.greatest("start", F.col("_day").cast(kind)),
        "_to": F.least("end", F.date_add("_day", 1).cast(kind)),
    }).where("_from < _to")


def mark_overlaps(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct spans ``(*keys, start, end)`` and whether each ``overlaps`` another one of its key.

    A span that begins just when another ends does not overlap it. Spans must end after they start.
    """
    parts = _by_day(spans.select(*keys, "start", "end").distinct())
    day = Window.partitionBy(*keys, "_day").orderBy("_from", "_to")
    latest_end = F.max("_to").over(day.rowsBetween(Window.unboundedPreceding, -1))
    meets = F.coalesce(latest_end > F.col("_from"), F.lit(False)) | F.coalesce(F.lead("_from").over(day) < F.col("_to"), F.lit(False))
    return parts.withColumn("_meets", meets).groupBy(*keys, "start", "end").agg(F.max("_meets").alias("overlaps"))


def overlap_depth(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, max_at_once, overlap_secs)``: most spans at one moment, and the seconds covered by two or more."""
    edges = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("n")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("n"))))
    changes = _by_day(spans).select(*keys, "_day", edges.alias("e")).groupBy(*keys, "_day", "e.at").agg(F.sum("e.n").alias("n"))
    day = Window.partitionBy(*keys, "_day").orderBy("at")
    levels = changes.select(*keys, F.sum("n").over(day).alias("level"), seconds_between("at", F.lead("at").over(day)).alias("secs"))
    return levels.groupBy(*keys).agg(
        F.max("level").alias("max_at_once"),
        F.coalesce(F.sum(F.when(F.col("level") > 1, F.col("secs"))), F.lit(0)).cast("double").alias("overlap_secs"),
    )
