"""What taxis do between and during trips: trips that cannot both be true, and earnings by area."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import seconds_between
from tidewater.operators.following import next_events
from tidewater.operators.overlaps import mark_overlaps, overlap_depth
from tidewater.plans.taxi import CLEAN_TRIPS_SQL, clean_trips
from tidewater.session import materialize
from tidewater.sources.sinks import store_table
from tidewater.sources.tables import read_table


def taxi_trip_conflicts(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Taxis with trips that overlap in time: how many, how many at once and for how long.

    A taxi can't make two trips at once, so such rows point to a wrong clock or a copied
    medallion. The trips concerned are written as a table ``(medallion, start, end)``.
    """
    trips = read_table(spark, data_dir, "taxi_trips").where("medallion is not null and dropoff_datetime > pickup_datetime")
    spans = trips.select("medallion", F.col("pickup_datetime").alias("start"), F.col("dropoff_datetime").alias("end"))
    marked = materialize(mark_overlaps(spans, ["medallion"]), "marked-trips")
    conflicts = store_table(marked.where("overlaps").drop("overlaps"), "trip-conflicts", output_path)
    counts = marked.groupBy("medallion").agg(F.count("*").alias("n_trips"), F.count_if("overlaps").alias("n_conflicting"))
    return counts.where("n_conflicting > 0").join(overlap_depth(conflicts, ["medallion"]), "medallion").select(
        "medallion", "n_trips", "n_conflicting", "max_at_once", F.col("overlap_secs").alias("conflict_secs")
    )


def taxi_area_earnings(spark: SparkSession, data_dir: str, max_wait: timedelta = timedelta(hours=2)) -> DataFrame:
    """What a taxi that drops someone off in an area earns with its next trip, per hour of waiting and driving.

    Areas are hundredths of a degree. Only next trips that begin within ``max_wait`` count.
    """
    trips = clean_trips(read_table(spark, data_dir, "taxi_trips")).where("dropoff_datetime > pickup_datetime")
    x, y = F.col("dropoff_longitude"), F.col("dropoff_latitude")
    located = trips.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & ((x != 0) | (y != 0)))
    ends = located.select(
        "medallion", F.col("dropoff_datetime").alias("at"), "pickup_datetime",
        F.floor(x * 100).alias("area_x"), F.floor(y * 100).alias("area_y"),
    )
    starts = trips.select("medallion", F.col("pickup_datetime").alias("at"), "dropoff_datetime", "total_amount")
    pairs = next_events(ends, starts, ["medallion"], max_wait)
    hours = F.sum(seconds_between("at", "next.dropoff_datetime")).cast("double") / 3600
    return pairs.groupBy("area_x", "area_y").agg(
        F.count("*").alias("n_trips"),
        (F.sum(seconds_between("at", "next.at")).cast("double") / F.count("*")).alias("mean_wait_secs"),
        (F.sum("next.total_amount") / hours).alias("earned_per_hour"),
    )


# ------------------------------------------------------------- expected-result SQL

TAXI_TRIP_CONFLICTS_SQL = """
WITH t AS (SELECT DISTINCT medallion, pickup_datetime AS s, dropoff_datetime AS e FROM taxi_trips WHERE dropoff_datetime > pickup_datetime),
hit AS (SELECT DISTINCT a.* FROM t a JOIN t b ON a.medallion = b.medallion AND a.s < b.e AND b.s < a.e AND (a.s <> b.s OR a.e <> b.e)),
edge AS (SELECT medallion, s AS moment, 1 AS n FROM t UNION ALL SELECT medallion, e, -1 FROM t),
level AS (SELECT medallion, sum(sum(n)) OVER w AS n, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS us
          FROM edge GROUP BY medallion, moment WINDOW w AS (PARTITION BY medallion ORDER BY moment))
SELECT medallion, (SELECT count(*) FROM t WHERE t.medallion = h.medallion) AS n_trips, count(*) AS n_conflicting,
  (SELECT max(n)::BIGINT FROM level l WHERE l.medallion = h.medallion) AS max_at_once,
  (SELECT sum(us) / 1e6 FROM level l WHERE l.medallion = h.medallion AND n > 1) AS conflict_secs
FROM hit h GROUP BY medallion
"""

TAXI_AREA_EARNINGS_SQL = f"""
WITH t AS (SELECT * FROM taxi_trips WHERE dropoff_datetime > pickup_datetime AND {CLEAN_TRIPS_SQL}),
e AS (SELECT DISTINCT medallion, pickup_datetime, dropoff_datetime AS moment,
        floor(100 * dropoff_longitude)::BIGINT AS area_x, floor(100 * dropoff_latitude)::BIGINT AS area_y
      FROM t WHERE NOT isnan(dropoff_longitude) AND NOT isnan(dropoff_latitude) AND (dropoff_longitude <> 0 OR dropoff_latitude <> 0)),
n AS (SELECT e.*, min(struct_pack(s := t.pickup_datetime, e := t.dropoff_datetime, a := t.total_amount)) AS f
      FROM e JOIN t ON t.medallion = e.medallion AND t.pickup_datetime BETWEEN e.moment AND e.moment + INTERVAL 2 HOUR GROUP BY ALL)
SELECT area_x, area_y, count(*) AS n_trips, avg(epoch_us(f.s) - epoch_us(moment)) / 1e6 AS mean_wait_secs,
  sum(f.a) / (sum(epoch_us(f.e) - epoch_us(moment)) / 3.6e9) AS earned_per_hour
FROM n GROUP BY area_x, area_y
"""
