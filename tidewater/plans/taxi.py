"""Taxi trip jobs: validity rules, busiest taxis, best-earning drivers, statistics,
repeatable samples and splits, and the raw line parser with its quarantine.

Each ``*_from`` function takes DataFrames; the function of the same name without the
suffix reads the tables from a data folder and is what a scheduler calls.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import pearson, present, stable_uniform
from tidewater.operators.ranking import top_k
from tidewater.operators.sessions import sessions
from tidewater.sources.sinks import store_report, store_table
from tidewater.sources.tables import read_table, read_table_with_row_key
from tidewater.sources.trips import (
    TRIP_COLUMNS,
    accepted_trip_lines,
    classify_trip_lines,
    rejected_trip_lines,
)

# Validity floors of a clean trip: more than a minute, and more than ten cents or
# a tenth of a mile.
MIN_TRIP_SECONDS = 60
MIN_AMOUNT = 0.10


def clean_trip_condition() -> Column:
    """Seconds, distance, fare and total present (non-null, not NaN), seconds > 60 and
    the other three > 0.10."""
    checked = ["trip_time_in_secs", "trip_distance", "fare_amount", "total_amount"]
    cond = F.lit(True)
    for c in checked:
        cond = cond & present(c)
    return (
        cond
        & (F.col("trip_time_in_secs") > MIN_TRIP_SECONDS)
        & (F.col("trip_distance") > MIN_AMOUNT)
        & (F.col("fare_amount") > MIN_AMOUNT)
        & (F.col("total_amount") > MIN_AMOUNT)
    )


def fit_trip_condition(max_distance: float = 50.0) -> Column:
    """Trips usable for fitting fare and total: seconds in [120, 3600], fare in [3, 200],
    distance in [1, max_distance] and tolls >= 3, with nulls and NaN failing."""
    cond = F.lit(True)
    for c in ["trip_time_in_secs", "trip_distance", "fare_amount", "tolls_amount"]:
        cond = cond & present(c)
    return (
        cond
        & F.col("trip_time_in_secs").between(120, 3600)
        & F.col("fare_amount").between(3.0, 200.0)
        & F.col("trip_distance").between(1.0, float(max_distance))
        & (F.col("tolls_amount") >= 3.0)
    )


def clean_trips(trips: DataFrame) -> DataFrame:
    """Rows of ``trips`` that pass :func:`clean_trip_condition`, unchanged."""
    return trips.where(clean_trip_condition())


# --------------------------------------------------------------------------- rankings


def busiest_taxis_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """Taxis with the most clean trips; ties by ascending medallion.

    Counting combines map-side, so a taxi holding a large share of rows costs one
    partial count per partition, not a hot shuffle key.
    """
    counts = (
        clean_trips(trips.select("medallion", "trip_time_in_secs", "trip_distance", "fare_amount", "total_amount"))
        .where(F.col("medallion").isNotNull())
        .groupBy("medallion")
        .agg(F.count("*").alias("n_trips"))
    )
    return top_k(counts, [F.desc("n_trips"), F.asc("medallion")], k)


def busiest_taxis(spark: SparkSession, data_dir: str, k: int = 10, output_path: str | None = None) -> DataFrame:
    """The ten busiest taxis, also written as one text file."""
    return store_report(busiest_taxis_from(read_table(spark, data_dir, "taxi_trips"), k), "busiest-taxis", output_path)


def top_earning_drivers_from(trips: DataFrame, k: int = 10) -> DataFrame:
    """Drivers by the plain mean of per-trip ``total / minutes`` over clean trips."""
    rates = (
        clean_trips(trips.select("hack_license", "trip_time_in_secs", "trip_distance", "fare_amount", "total_amount"))
        .where(F.col("hack_license").isNotNull())
        .groupBy("hack_license")
        .agg(F.avg(F.col("total_amount") / (F.col("trip_time_in_secs") / 60.0)).alias("mean_rate"))
    )
    return top_k(rates, [F.desc("mean_rate"), F.asc("hack_license")], k)


def top_earning_drivers(
    spark: SparkSession, data_dir: str, k: int = 10, output_path: str | None = None
) -> DataFrame:
    """The ten best-earning drivers, also written as one text file."""
    return store_report(top_earning_drivers_from(read_table(spark, data_dir, "taxi_trips"), k), "top-earning-drivers", output_path)


# ------------------------------------------------------------------- row selections


def clean_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with all 17 columns; repeated rows kept."""
    return clean_trips(read_table(spark, data_dir, "taxi_trips")).select(*TRIP_COLUMNS)


FIT_COLUMNS = [
    "medallion",
    "trip_time_in_secs",
    "trip_distance",
    "fare_amount",
    "surcharge",
    "tolls_amount",
    "total_amount",
]


def fit_trips(trips: DataFrame, max_distance: float = 50.0) -> DataFrame:
    """Fit-ready trips with the columns a fare or total model uses."""
    return trips.where(fit_trip_condition(max_distance)).select(*FIT_COLUMNS)


def fit_trip_rows(spark: SparkSession, data_dir: str, max_distance: float = 50.0) -> DataFrame:
    """Trips suitable for fitting fare and total models, up to ``max_distance`` miles."""
    return fit_trips(read_table(spark, data_dir, "taxi_trips"), max_distance)


def distinct_trip_rows(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The trip table without exact repeats (nulls and NaN compare equal), written as a table.

    One hash aggregation over all 17 columns; copies collapse map-side before the
    shuffle, so a large group of copies shrinks to one row per partition.
    """
    result = read_table(spark, data_dir, "taxi_trips").select(*TRIP_COLUMNS).dropDuplicates()
    return store_table(result, "distinct-trips", output_path)


# --------------------------------------------------------------------------- shifts

SHIFT_GAP = timedelta(hours=4)


def driver_shifts_from(trips: DataFrame, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Work shifts of each driver: their clean trips, cut where a pickup follows the latest dropoff by more than ``gap``.

    Exact repeats of a trip count once; trips that end before they begin are left
    out. Trips may overlap and be in any taxi.
    """
    driven = clean_trips(trips.select(*TRIP_COLUMNS)).where("hack_license IS NOT NULL AND dropoff_datetime >= pickup_datetime")
    spans = driven.dropDuplicates().select(
        "hack_license", F.col("pickup_datetime").alias("start"), F.col("dropoff_datetime").alias("end"),
        F.lit(1).cast("bigint").alias("n_trips"), F.col("trip_time_in_secs").alias("occupied_secs"), F.col("total_amount").alias("earned"),
    )
    return sessions(spans, ["hack_license"], gap).select(
        "hack_license", F.col("start").alias("shift_start"), F.col("end").alias("shift_end"), "n_trips", "occupied_secs", "earned"
    )


def driver_shifts(spark: SparkSession, data_dir: str, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Each driver's shifts with their length, trips, occupied time and earnings."""
    return driver_shifts_from(read_table(spark, data_dir, "taxi_trips"), gap)


# ---------------------------------------------------------------------- statistics

# The stand-in fare rule: a 2.50 flag drop plus 2.50 per mile.
FARE_RULE_BASE = 2.5
FARE_RULE_PER_MILE = 2.5


def fare_rule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MSE of the stand-in fare rule against actual fares over clean trips."""
    trips = clean_trips(read_table(spark, data_dir, "taxi_trips"))
    err = F.col("fare_amount") - (F.lit(FARE_RULE_BASE) + F.lit(FARE_RULE_PER_MILE) * F.col("trip_distance"))
    return trips.agg(
        F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse")
    )


def trip_fare_distance_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of distance and fare over clean trips."""
    trips = clean_trips(read_table(spark, data_dir, "taxi_trips"))
    return trips.agg(F.count("*").alias("n"), pearson("trip_distance", "fare_amount").alias("r"))


def trip_fare_median_approx(spark: SparkSession, data_dir: str, rel_error: float = 1e-4) -> DataFrame:
    """Approximate median fare per taxi over clean trips.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches
    across partitions, so a taxi with a tenth of all trips never gathers its fares in
    one place. The result's rank error is at most ``rel_error`` times the taxi's trip
    count; any value up to 0.25 meets the accepted tolerance.
    """
    accuracy = max(1, int(round(1.0 / rel_error)))
    trips = clean_trips(read_table(spark, data_dir, "taxi_trips")).where(F.col("medallion").isNotNull())
    return trips.groupBy("medallion").agg(
        F.count("*").alias("n_trips"),
        F.percentile_approx("fare_amount", 0.5, accuracy).alias("median_fare"),
    )


# ------------------------------------------------------------- samples and splits


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision hashes the row's ``key`` with the seed, so it is the same whatever the
    partitioning. ``key`` must tell rows apart, repeated identical rows included.
    """
    return df.where(stable_uniform(seed, *key) < F.lit(float(fraction)))


def trip_bernoulli_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of whole stored trips, keyed by each row's storage position."""
    trips = read_table_with_row_key(spark, data_dir, "taxi_trips")
    return bernoulli_sample(trips, fraction, seed, ["_row_file", "_row_index"]).select(*TRIP_COLUMNS)


def split_label(weights: tuple[float, float], seed: int, key: list[str]) -> Column:
    """``'train'`` or ``'test'`` for each row, from a seeded hash of ``key``."""
    train_share = weights[0] / (weights[0] + weights[1])
    return F.when(stable_uniform(seed, *key) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


SPLIT_COLUMNS = ["medallion", "hack_license", "pickup_datetime", "fare_amount", "total_amount"]


def trip_train_test_split(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.7, 0.3), seed: int = 200
) -> DataFrame:
    """Every stored trip labelled train or test, repeatably, at the given weights."""
    trips = read_table_with_row_key(spark, data_dir, "taxi_trips")
    return trips.select(*SPLIT_COLUMNS, split_label(weights, seed, ["_row_file", "_row_index"]).alias("split"))


# --------------------------------------------------------------- raw trip lines


def trip_line_parse(spark: SparkSession, data_dir: str, output_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Typed trips from the raw comma-separated feed; only well-formed, valid lines.

    The accepted rows are written as a table, and the rejected lines as another with
    the reason.
    """
    classified = classify_trip_lines(read_table(spark, data_dir, "trip_lines"))
    store_table(rejected_trip_lines(classified), "rejected-trip-lines", quarantine_path)
    return store_table(accepted_trip_lines(classified), "trip-lines", output_path)


def trip_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip lines that fail parsing or validation, with the first failing check."""
    return rejected_trip_lines(classify_trip_lines(read_table(spark, data_dir, "trip_lines")))


# ------------------------------------------------------------- expected-result SQL
# DuckDB SQL over the same tables (registered as views under their names), used by
# the tests to check the jobs above.

CLEAN_TRIPS_SQL = """
  trip_time_in_secs IS NOT NULL AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
  AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND total_amount IS NOT NULL AND NOT isnan(total_amount)
  AND trip_time_in_secs > 60 AND trip_distance > 0.10 AND fare_amount > 0.10 AND total_amount > 0.10
"""

BUSIEST_TAXIS_SQL = f"""
SELECT medallion, count(*) AS n_trips FROM taxi_trips
WHERE medallion IS NOT NULL AND {CLEAN_TRIPS_SQL}
GROUP BY medallion ORDER BY n_trips DESC, medallion ASC LIMIT 10
"""

TOP_EARNING_DRIVERS_SQL = f"""
SELECT hack_license, avg(total_amount / (trip_time_in_secs / 60.0)) AS mean_rate FROM taxi_trips
WHERE hack_license IS NOT NULL AND {CLEAN_TRIPS_SQL}
GROUP BY hack_license ORDER BY mean_rate DESC, hack_license ASC LIMIT 10
"""

CLEAN_TRIP_ROWS_SQL = f"SELECT * FROM taxi_trips WHERE {CLEAN_TRIPS_SQL}"

FIT_TRIP_ROWS_SQL = """
SELECT medallion, trip_time_in_secs, trip_distance, fare_amount, surcharge, tolls_amount, total_amount
FROM taxi_trips
WHERE trip_time_in_secs BETWEEN 120 AND 3600 AND NOT isnan(fare_amount) AND fare_amount BETWEEN 3 AND 200
  AND NOT isnan(trip_distance) AND trip_distance BETWEEN 1 AND 50
  AND NOT isnan(tolls_amount) AND tolls_amount >= 3
"""

DRIVER_SHIFTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT * FROM taxi_trips
  WHERE hack_license IS NOT NULL AND dropoff_datetime >= pickup_datetime AND {CLEAN_TRIPS_SQL}),
b AS (
  SELECT *, coalesce(pickup_datetime > max(dropoff_datetime) OVER (
    PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) + INTERVAL 4 HOUR, true) AS begins, row_number() OVER () AS place FROM t),
s AS (
  SELECT *, sum(begins::INT) OVER (
    PARTITION BY hack_license ORDER BY pickup_datetime, dropoff_datetime, begins DESC, place ROWS UNBOUNDED PRECEDING) AS shift FROM b)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end, count(*) AS n_trips,
  sum(trip_time_in_secs) AS occupied_secs, sum(total_amount) AS earned
FROM s GROUP BY hack_license, shift
"""

DISTINCT_TRIP_ROWS_SQL = "SELECT DISTINCT * FROM taxi_trips"

FARE_RULE_ERRORS_SQL = f"""
SELECT count(*) AS n, avg(abs(fare_amount - (2.5 + 2.5 * trip_distance))) AS mae,
       avg((fare_amount - (2.5 + 2.5 * trip_distance)) ^ 2) AS mse
FROM taxi_trips WHERE {CLEAN_TRIPS_SQL}
"""

TRIP_FARE_DISTANCE_PEARSON_SQL = f"""
SELECT count(*) AS n,
  CASE WHEN stddev_pop(trip_distance) * stddev_pop(fare_amount) = 0 THEN NULL
       ELSE covar_pop(trip_distance, fare_amount) / (stddev_pop(trip_distance) * stddev_pop(fare_amount)) END AS r
FROM taxi_trips WHERE {CLEAN_TRIPS_SQL}
"""

TRIP_FARE_MEDIAN_APPROX_SQL = f"""
SELECT medallion, count(*) AS n_trips, quantile_disc(fare_amount, 0.5) AS median_fare
FROM taxi_trips WHERE medallion IS NOT NULL AND {CLEAN_TRIPS_SQL}
GROUP BY medallion
"""

TRIP_FIELDS_SQL = """
WITH f AS (
  SELECT line_id, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(13))) AS fs
  FROM trip_lines
), n AS (
  SELECT line_id, fs, len(fs) AS nf,
    CASE WHEN regexp_full_match(fs[5], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fs[5] AS DOUBLE) END AS secs,
    CASE WHEN regexp_full_match(fs[6], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fs[6] AS DOUBLE) END AS dist,
    CASE WHEN regexp_full_match(fs[12], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fs[12] AS DOUBLE) END AS fare,
    CASE WHEN regexp_full_match(fs[13], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fs[13] AS DOUBLE) END AS surcharge,
    CASE WHEN regexp_full_match(fs[16], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fs[16] AS DOUBLE) END AS tolls,
    CASE WHEN regexp_full_match(fs[17], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fs[17] AS DOUBLE) END AS total
  FROM f
), c AS (
  SELECT *, CASE
    WHEN nf <> 17 THEN 'field_count'
    WHEN secs IS NULL OR NOT isfinite(secs) OR dist IS NULL OR NOT isfinite(dist)
      OR fare IS NULL OR NOT isfinite(fare) OR total IS NULL OR NOT isfinite(total) THEN 'not_numeric'
    WHEN NOT (secs > 60 AND dist > 0.10 AND fare > 0.10 AND total > 0.10) THEN 'out_of_range'
  END AS reason FROM n
)
"""

TRIP_LINE_PARSE_SQL = TRIP_FIELDS_SQL + """
SELECT line_id, fs[1] AS medallion, fs[2] AS hack_license, CAST(trunc(secs) AS BIGINT) AS trip_time_in_secs,
  dist AS trip_distance, fare AS fare_amount,
  CASE WHEN isfinite(surcharge) THEN surcharge END AS surcharge,
  CASE WHEN isfinite(tolls) THEN tolls END AS tolls_amount, total AS total_amount
FROM c WHERE reason IS NULL
"""

TRIP_LINE_REJECTS_SQL = TRIP_FIELDS_SQL + "SELECT line_id, reason FROM c WHERE reason IS NOT NULL"
