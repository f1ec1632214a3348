"""Loading the raw trip feed into a stored trip table, safely repeatable.

The trip table is a folder with one subfolder per load. A load only adds trips that the
table does not have yet, so existing files are never rewritten, and loading a feed again
adds nothing. Rejected lines are kept beside the trips in the same way. A load counts
once Spark has marked its folder as complete: one that was cut short is ignored by
readers, and the next load adds its trips. One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.taxi import TRIP_FIELDS_SQL
from tidewater.session import fresh_checkpoint
from tidewater.sources.tables import read_table
from tidewater.sources.trips import TRIP_COLUMNS, TRIP_SCHEMA, classify_trip_lines, typed_trip_columns

TRIP_KEY = ["medallion", "pickup_datetime"]
REJECTED_SCHEMA = "line_id bigint, line string, reason string"
SCHEMAS = {"trips": TRIP_SCHEMA, "rejected": REJECTED_SCHEMA}


def complete_loads(spark: SparkSession, table_path: str, kind: str) -> list[str]:
    """Folders of the finished loads of trips or rejected lines, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/{kind}-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def stored(spark: SparkSession, table_path: str, kind: str = "trips") -> DataFrame:
    """All trips (or rejected lines) of the table; empty if nothing was loaded yet."""
    loads = complete_loads(spark, table_path, kind)
    return spark.read.schema(SCHEMAS[kind]).parquet(*loads) if loads else spark.createDataFrame([], SCHEMAS[kind])


def add_load(rows: DataFrame, table_path: str, kind: str = "trips") -> DataFrame:
    """Append rows as a load of their own and read them back."""
    spark = rows.sparkSession
    path = f"{table_path}/{kind}-{len(complete_loads(spark, table_path, kind)):06d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(path)
    return spark.read.schema(SCHEMAS[kind]).parquet(path)


def feed_trips(lines: DataFrame) -> DataFrame:
    """Every feed line with its typed trip columns, and the reason if it is rejected."""
    typed = classify_trip_lines(lines).select("line_id", "line", "reason", *typed_trip_columns("fields"))
    keyed = F.when(F.col("medallion") == "", F.lit("no_taxi")).when(F.col("pickup_datetime").isNull(), F.lit("no_pickup_time"))
    return typed.withColumn("reason", F.coalesce("reason", keyed))


def merge_trip_feed(lines: DataFrame, table_path: str) -> DataFrame:
    """Add the feed's new valid trips to the table and return them.

    A trip is known by its taxi and pickup time. Of several lines with the same trip the
    one with the lowest ``line_id`` is taken. Only stored trips from the feed's own period
    are compared, so a daily feed does not read the whole table.
    """
    spark = lines.sparkSession
    feed = feed_trips(lines)
    accepted = feed.where("reason IS NULL")
    trips = accepted.groupBy(TRIP_KEY).agg(F.min_by(F.struct(*TRIP_COLUMNS), "line_id").alias("trip")).select("trip.*")
    pickup = F.col("pickup_datetime")
    first, last = accepted.agg(F.min(pickup).cast("string"), F.max(pickup).cast("string")).first()
    held = stored(spark, table_path).where(pickup.between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    rejected = feed.where("reason IS NOT NULL").select("line_id", "line", "reason")
    add_load(rejected.join(stored(spark, table_path, "rejected"), ["line_id", "line"], "left_anti"), table_path, "rejected")
    return add_load(trips.join(held, TRIP_KEY, "left_anti").select(*TRIP_COLUMNS), table_path)


def trip_feed_load(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the stored feed lines into the trip table and report its rows per pickup date.

    A table that does not exist yet starts with all trips of ``taxi_trips``, unchanged.
    Without ``table_path`` it is a new one in the shared checkpoint folder.
    """
    table_path = table_path or fresh_checkpoint(spark, "trip-table")
    if not complete_loads(spark, table_path, "trips"):
        add_load(read_table(spark, data_dir, "taxi_trips").select(*TRIP_COLUMNS), table_path)
    before = stored(spark, table_path)
    added = merge_trip_feed(read_table(spark, data_dir, "trip_lines"), table_path)
    rows = [trips.select(F.to_date("pickup_datetime").alias("day"), F.lit(n).alias("added")) for n, trips in enumerate((before, added))]
    return rows[0].unionByName(rows[1]).where("day IS NOT NULL").groupBy("day").agg(
        F.count_if(F.col("added") == 0).alias("n_before"), F.count_if(F.col("added") == 1).alias("n_added"), F.count("*").alias("n_after")
    )


# DuckDB SQL for the report of a first load.
TRIP_FEED_LOAD_SQL = TRIP_FIELDS_SQL + """
, a AS (
  SELECT DISTINCT fs[1] AS medallion, TRY_CAST(fs[3] AS TIMESTAMP) AS pickup_datetime FROM c
  WHERE reason IS NULL AND fs[1] <> '' AND regexp_full_match(fs[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
m AS (
  SELECT pickup_datetime, 0 AS added FROM taxi_trips
  UNION ALL SELECT pickup_datetime, 1 FROM a WHERE pickup_datetime IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM taxi_trips t WHERE t.medallion = a.medallion AND t.pickup_datetime = a.pickup_datetime))
SELECT pickup_datetime::DATE AS day, count(*) FILTER (added = 0) AS n_before, count(*) FILTER (added = 1) AS n_added, count(*) AS n_after
FROM m GROUP BY 1
"""
