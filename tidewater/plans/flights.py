"""Flight schedule jobs: long-haul rankings, delay totals, cancellation shares, route
counts and one- and two-stop connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.paths import shortest_paths
from tidewater.operators.ranking import top_k, top_k_per_group
from tidewater.sources.tables import read_table


def long_haul_counts(flights: DataFrame, min_distance: int = 2500) -> DataFrame:
    """Flights of at least ``min_distance`` miles per airline, cancelled ones included."""
    return (
        flights.where(F.col("distance") >= min_distance)
        .groupBy("airline")
        .agg(F.count("*").alias("n_flights"))
    )


def long_haul_airlines(spark: SparkSession, data_dir: str, min_distance: int = 2500, k: int = 3) -> DataFrame:
    """The ``k`` airlines with the most long-haul flights; ties by ascending code."""
    counts = long_haul_counts(read_table(spark, data_dir, "flights"), min_distance)
    return top_k(counts, [F.desc("n_flights"), F.asc("airline")], k)


def long_haul_airline_names(spark: SparkSession, data_dir: str, min_distance: int = 2500, k: int = 3) -> DataFrame:
    """The long-haul ranking with each airline's name (null when the code is unlisted).

    The ranking holds at most k rows, so the lookup join is tiny whatever the size of
    the airline list; Spark chooses a broadcast by its own size check.
    """
    counts = long_haul_counts(read_table(spark, data_dir, "flights"), min_distance)
    ranked = top_k(counts, [F.desc("n_flights"), F.asc("airline")], k, rank_col="rank")
    names = read_table(spark, data_dir, "airlines").select(
        F.col("iata_code").alias("airline"), F.col("airline").alias("airline_name")
    )
    return ranked.join(names, "airline", "left").select("airline", "airline_name", "n_flights", "rank")


def delay_totals(flights: DataFrame) -> DataFrame:
    """Summed departure delay per (airline, weekday); groups with only null delays dropped."""
    return (
        flights.groupBy("airline", "day_of_week")
        .agg(F.sum("departure_delay").alias("total_delay"), F.count("departure_delay").alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def top_delay_airline_days(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` (airline, weekday) pairs with the largest summed departure delay."""
    totals = delay_totals(read_table(spark, data_dir, "flights"))
    return top_k(totals, [F.desc("total_delay"), F.asc("airline"), F.asc("day_of_week")], k)


def top_delays_per_weekday(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each weekday, the ``k`` airlines with the largest summed departure delay."""
    totals = delay_totals(read_table(spark, data_dir, "flights"))
    ranked = top_k_per_group(totals, ["day_of_week"], [F.desc("total_delay"), F.asc("airline")], k)
    return ranked.select("day_of_week", "airline", "total_delay", "rank")


def worst_cancellation_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the highest share of cancelled flights; ties by earlier weekday."""
    per_day = (
        read_table(spark, data_dir, "flights")
        .groupBy("day_of_week")
        .agg(F.count("*").alias("n_flights"), F.count_if(F.col("cancelled") == 1).alias("n_cancelled"))
        .withColumn("share", F.col("n_cancelled") / F.col("n_flights"))
    )
    return top_k(per_day, [F.desc("share"), F.asc("day_of_week")], 1)


def one_stop_routes_from(flights: DataFrame, origin: str = "LAX", dest: str = "JFK") -> DataFrame:
    """One-stop connections origin -> via -> dest, counted without listing them.

    Each side is reduced to a leg count per stop before the join, so the join sees one
    row per stop and ``n_paths`` is the product of the two counts.
    """
    via_ok = (F.col("via") != origin) & (F.col("via") != dest)
    first = (
        flights.where(F.col("origin_airport") == origin)
        .select(F.col("destination_airport").alias("via"))
        .where(via_ok)
        .groupBy("via")
        .agg(F.count("*").alias("n_first"))
    )
    second = (
        flights.where(F.col("destination_airport") == dest)
        .select(F.col("origin_airport").alias("via"))
        .where(via_ok)
        .groupBy("via")
        .agg(F.count("*").alias("n_second"))
    )
    return first.join(second, "via").select(
        F.lit(origin).alias("origin"), "via", F.lit(dest).alias("dest"),
        (F.col("n_first") * F.col("n_second")).alias("n_paths"),
    )


def one_stop_routes(spark: SparkSession, data_dir: str, origin: str = "LAX", dest: str = "JFK") -> DataFrame:
    """Number of one-stop flight pairs from ``origin`` to ``dest`` per stop, ignoring times."""
    return one_stop_routes_from(read_table(spark, data_dir, "flights"), origin, dest)


def flight_two_hop_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports reachable in two hops over distinct legs; a dead end keeps a null target.

    Legs are deduplicated first, so the self-join works on distinct airport pairs and
    its output is already distinct. A hub's fan-out is split by adaptive skew handling.
    """
    legs = (
        read_table(spark, data_dir, "flights")
        .select(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("via"))
        .distinct()
    )
    onward = legs.select(F.col("src").alias("via"), F.col("via").alias("dst"))
    return legs.join(onward, "via", "left").select("src", "via", "dst")


def shortest_air_routes_from(flights: DataFrame, origin: str = "LAX") -> DataFrame:
    """The shortest route from ``origin`` to every airport that flights connect to it.

    A leg is as long as the shortest positive distance given for its pair of airports.
    Of equally long routes one with the fewest flights is returned.
    """
    legs = flights.where("distance > 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL").groupBy(
        F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")
    ).agg(F.min("distance").alias("length"))
    return shortest_paths(legs, origin).select(
        F.col("node").alias("airport"), F.col("length").alias("miles"), F.col("hops").alias("n_flights"), F.col("path").alias("route")
    )


def shortest_air_routes(spark: SparkSession, data_dir: str, origin: str = "LAX") -> DataFrame:
    """Shortest routes by air, over any number of stops and ignoring times."""
    return shortest_air_routes_from(read_table(spark, data_dir, "flights"), origin)


def route_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and mean departure delay per directed route."""
    return (
        read_table(spark, data_dir, "flights")
        .groupBy("origin_airport", "destination_airport")
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
            F.avg("departure_delay").alias("mean_delay"),
        )
    )


def airport_disruption_days(spark: SparkSession, data_dir: str, late_minutes: float = 15, past_days: int = 28) -> DataFrame:
    """Disrupted departures per airport and day, beside what the airport's past days let expect.

    A flight is disrupted if it is cancelled, diverted or leaves at least ``late_minutes``
    late. ``expected`` applies the share of the ``past_days`` before to the day's flights;
    it is null without flights on those days. Flights whose date does not exist are left out.
    """
    late = F.coalesce(~F.isnan("departure_delay") & (F.col("departure_delay") >= late_minutes), F.lit(False))
    disrupted = F.coalesce(F.col("cancelled") == 1, F.lit(False)) | F.coalesce(F.col("diverted") == 1, F.lit(False)) | late
    date = F.expr("try_cast(concat(lpad(year, 4, '0'), '-', month, '-', day) as date)")
    days = (
        read_table(spark, data_dir, "flights").select(F.col("origin_airport").alias("airport"), date.alias("flight_date"), disrupted.alias("disrupted"))
        .where("airport is not null and flight_date is not null")
        .groupBy("airport", "flight_date").agg(F.count("*").alias("n_flights"), F.count_if("disrupted").alias("n_disrupted"))
    )
    past = Window.partitionBy("airport").orderBy(F.unix_date("flight_date")).rangeBetween(-past_days, -1)
    expected = F.col("n_flights") * F.sum("n_disrupted").over(past) / F.sum("n_flights").over(past)
    return days.withColumn("expected", expected.cast("double"))


# ------------------------------------------------------------- expected-result SQL

LONG_HAUL_AIRLINES_SQL = """
SELECT airline, count(*) AS n_flights FROM flights WHERE distance >= 2500
GROUP BY airline ORDER BY n_flights DESC, airline LIMIT 3
"""

LONG_HAUL_AIRLINE_NAMES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY n_flights DESC, airline) AS rank FROM ({LONG_HAUL_AIRLINES_SQL}))
SELECT r.airline, a.airline AS airline_name, r.n_flights, r.rank FROM r LEFT JOIN airlines a ON a.iata_code = r.airline
"""

_DELAY_TOTALS = """
SELECT airline, day_of_week, sum(departure_delay) AS total_delay FROM flights
GROUP BY airline, day_of_week HAVING count(departure_delay) > 0
"""

TOP_DELAY_AIRLINE_DAYS_SQL = f"""
SELECT * FROM ({_DELAY_TOTALS}) ORDER BY total_delay DESC, airline, day_of_week LIMIT 3
"""

TOP_DELAYS_PER_WEEKDAY_SQL = f"""
SELECT day_of_week, airline, total_delay, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day_of_week ORDER BY total_delay DESC, airline) AS rank
  FROM ({_DELAY_TOTALS})) WHERE rank <= 3
"""

WORST_CANCELLATION_WEEKDAY_SQL = """
SELECT day_of_week, count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS share
FROM flights GROUP BY day_of_week ORDER BY share DESC, day_of_week LIMIT 1
"""

ONE_STOP_ROUTES_SQL = """
SELECT a.origin_airport AS origin, a.destination_airport AS via, b.destination_airport AS dest, count(*) AS n_paths
FROM flights a JOIN flights b ON a.destination_airport = b.origin_airport
WHERE a.origin_airport = 'LAX' AND b.destination_airport = 'JFK'
  AND a.destination_airport <> 'LAX' AND a.destination_airport <> 'JFK'
GROUP BY 1, 2, 3
"""

FLIGHT_TWO_HOP_LEGS_SQL = """
WITH legs AS (SELECT DISTINCT origin_airport AS src, destination_airport AS via FROM flights)
SELECT DISTINCT a.src, a.via, b.via AS dst FROM legs a LEFT JOIN legs b ON a.via = b.src
"""

ROUTE_FLIGHT_COUNTS_SQL = """
SELECT origin_airport, destination_airport, count(*) AS n_flights,
       count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, avg(departure_delay) AS mean_delay
FROM flights GROUP BY 1, 2
"""

AIRPORT_DISRUPTION_DAYS_SQL = """
WITH f AS (SELECT origin_airport AS airport, TRY_CAST(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE) AS flight_date,
  coalesce(cancelled = 1, false) OR coalesce(diverted = 1, false) OR coalesce(NOT isnan(departure_delay) AND departure_delay >= 15, false) AS bad FROM flights),
d AS (SELECT airport, flight_date, count(*) AS n, count(*) FILTER (bad) AS b FROM f WHERE flight_date IS NOT NULL GROUP BY ALL)
SELECT airport, flight_date, n AS n_flights, b AS n_disrupted,
  (SELECT d.n * sum(p.b) / sum(p.n) FROM d p WHERE p.airport = d.airport AND p.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1)::DOUBLE AS expected
FROM d
"""
