"""Finding for each moment the next event of the same key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import seconds_between


def next_events(moments: DataFrame, events: DataFrame, keys: list[str], within: timedelta) -> DataFrame:
    """Each distinct row of ``moments`` with the first event at or after its time ``at``, no later than ``within``.

    ``events`` has the keys, ``at`` and further columns. They arrive as the struct ``next``
    with ``at`` first; of several events at one time the smallest struct is taken. Moments
    without such an event are left out.

    Time is cut into blocks of ``within``. A moment looks into its own block and the one
    after it, so a key with very many events is dealt over many tasks.
    """
    details = [c for c in events.columns if c not in keys]
    others = [c for c in moments.columns if c not in keys]
    block = F.floor(seconds_between(F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col("at").cast("timestamp_ntz")) / within.total_seconds())
    first = events.groupBy(*keys, "at").agg(F.min(F.struct("at", *(c for c in details if c != "at"))).alias("next"))
    asked = moments.distinct().select(*keys, "at", F.struct(*others).alias("moment"), F.explode(F.array(block, block + 1)).alias("_block"))
    rows = first.withColumn("_block", block).unionByName(asked, allowMissingColumns=True)
    # From late to early, the last event seen is the next one; an event at the same time comes before the moment.
    backwards = Window.partitionBy(*keys, "_block").orderBy(F.desc("at"), F.col("moment").isNotNull())
    seen = F.last("next", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("next", seen).where("moment is not null and next is not null")
    nearest = found.where(F.col("next.at") - F.col("at") <= F.lit(within)).groupBy(*keys, "moment").agg(F.min("next").alias("next"))
    return nearest.select(*keys, "moment.*", "next")
