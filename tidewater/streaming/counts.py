"""Running counts over tables read as streams of Parquet files.

Each job declares its input schema, keeps its running aggregates in Spark's state
store under a checkpoint, and writes every micro-batch's updated rows to an output
table (one folder per batch, overwritten if the batch is replayed). Restarting with
the same checkpoint resumes after the last committed batch, so no file is counted
twice. The current answer is the latest row per key in the output table.

The state of the three counting jobs is bounded by the number of keys (taxis, hours,
airline-weekdays). Dropping repeated likes "however far apart" keeps one state entry
per distinct like, which grows with the data; that is the price of exact
de-duplication without a time bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.taxi import clean_trip_condition
from tidewater.session import fresh_checkpoint
from tidewater.sources.trips import TRIP_SCHEMA

# Declared layouts of the streamed tables.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("airline", T.StringType()),
        T.StructField("flight_number", T.IntegerType()),
        T.StructField("tail_number", T.StringType()),
        T.StructField("origin_airport", T.StringType()),
        T.StructField("destination_airport", T.StringType()),
        T.StructField("scheduled_departure", T.IntegerType()),
        T.StructField("departure_delay", T.DoubleType()),
        T.StructField("distance", T.LongType()),
        T.StructField("arrival_delay", T.DoubleType()),
        T.StructField("diverted", T.IntegerType()),
        T.StructField("cancelled", T.IntegerType()),
        T.StructField("cancellation_reason", T.StringType()),
    ]
)
LIKE_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("creation_date", T.TimestampNTZType()),
    ]
)


@dataclass
class StreamRun:
    """Where a streaming job keeps its progress and writes its results."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        """A new run of job ``name`` under the session's shared checkpoint folder."""
        base = fresh_checkpoint(spark, name)
        return cls(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` in ``data_dir`` as a stream of its Parquet files.

    The table may be one file or a folder of part files; files added later are picked
    up by the next trigger. ``max_files_per_trigger`` splits the input into several
    micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A one-character class turns the table name into a glob, which the file source
    # accepts for a single file as well as for a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet")


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def run_until_caught_up(aggregated: DataFrame, run: StreamRun, query_name: str | None = None) -> None:
    """Process every file available now in update mode, then stop."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(_write_batch(run.output))
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def latest_rows(spark: SparkSession, run: StreamRun, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest row per key among all written micro-batches."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        written = spark.read.schema(with_batch).parquet(run.output)
    except Exception as err:
        # No micro-batch ran (the input had no files yet), so nothing was written.
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch_id")))
    return written.withColumn("_n", newest).where("_n = 1").drop("_n", "batch_id")


# ------------------------------------------------------------------------ jobs


def taxi_trip_counts(trips: DataFrame) -> DataFrame:
    """Running clean-trip count per taxi."""
    clean = trips.where(clean_trip_condition() & F.col("medallion").isNotNull())
    return clean.groupBy("medallion").agg(F.count("*").alias("n_trips"))


def taxi_trip_counts_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean-trip counts per taxi, maintained as trip files arrive."""
    run = run or StreamRun.fresh(spark, "taxi_trip_counts")
    stream = table_stream(spark, data_dir, "taxi_trips", TRIP_SCHEMA, max_files_per_trigger)
    run_until_caught_up(taxi_trip_counts(stream), run)
    schema = T.StructType([T.StructField("medallion", T.StringType()), T.StructField("n_trips", T.LongType())])
    return latest_rows(spark, run, ["medallion"], schema)


def hourly_trip_counts(trips: DataFrame, watermark: str | None = None) -> DataFrame:
    """Clean trips and summed totals per pickup hour.

    Without ``watermark`` every hour stays open, so a late trip is always counted in
    its own hour; the state holds one entry per hour seen. A watermark such as
    ``"7 days"`` bounds that state by closing older hours. Watermarks need a
    time-zone-aware event time, so the pickup time is then read in the session time
    zone (use UTC, or any zone with whole-hour offsets, to keep wall-clock hours).
    """
    clean = trips.where(clean_trip_condition() & F.col("pickup_datetime").isNotNull())
    event = "pickup_datetime"
    if watermark:
        event = "_event_time"
        clean = clean.withColumn(event, F.col("pickup_datetime").cast("timestamp")).withWatermark(event, watermark)
    return clean.groupBy(F.window(event, "1 hour").alias("w")).agg(
        F.count("*").alias("n_trips"), F.sum("total_amount").alias("total_amount_sum")
    ).select(F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "n_trips", "total_amount_sum")


def hourly_trip_counts_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                              max_files_per_trigger: int | None = None, watermark: str | None = None) -> DataFrame:
    """Clean trips and summed totals per pickup hour, late rows included."""
    run = run or StreamRun.fresh(spark, "hourly_trip_counts")
    stream = table_stream(spark, data_dir, "taxi_trips", TRIP_SCHEMA, max_files_per_trigger)
    run_until_caught_up(hourly_trip_counts(stream, watermark), run)
    schema = T.StructType(
        [T.StructField("hour_start", T.TimestampNTZType()), T.StructField("n_trips", T.LongType()),
         T.StructField("total_amount_sum", T.DoubleType())]
    )
    return latest_rows(spark, run, ["hour_start"], schema)


def airline_delay_totals(flights: DataFrame) -> DataFrame:
    """Running summed departure delay and flight count per airline and weekday."""
    return flights.groupBy("airline", "day_of_week").agg(
        F.sum("departure_delay").alias("total_delay"),
        F.count("*").alias("n_flights"),
        F.count("departure_delay").alias("n_delays"),
    )


def airline_delay_totals_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Summed departure delay per airline and weekday over the flights stream; groups
    without any known delay are left out."""
    run = run or StreamRun.fresh(spark, "airline_delay_totals")
    stream = table_stream(spark, data_dir, "flights", FLIGHT_SCHEMA, max_files_per_trigger)
    run_until_caught_up(airline_delay_totals(stream), run)
    schema = T.StructType(
        [T.StructField("airline", T.StringType()), T.StructField("day_of_week", T.IntegerType()),
         T.StructField("total_delay", T.DoubleType()), T.StructField("n_flights", T.LongType()),
         T.StructField("n_delays", T.LongType())]
    )
    latest = latest_rows(spark, run, ["airline", "day_of_week"], schema)
    return latest.where(F.col("n_delays") > 0).select("airline", "day_of_week", "total_delay", "n_flights")


def like_counts(likes: DataFrame) -> DataFrame:
    """Distinct likers and first like per post, ignoring repeated deliveries."""
    return (
        likes.dropDuplicates(["person_id", "post_id"])
        .groupBy("post_id")
        .agg(F.count("*").alias("n_likers"), F.min("creation_date").alias("first_like"))
    )


def like_counts_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running like counts per post over the likes stream, each like counted once."""
    run = run or StreamRun.fresh(spark, "like_counts")
    stream = table_stream(spark, data_dir, "likes", LIKE_SCHEMA, max_files_per_trigger)
    run_until_caught_up(like_counts(stream), run)
    schema = T.StructType(
        [T.StructField("post_id", T.LongType()), T.StructField("n_likers", T.LongType()),
         T.StructField("first_like", T.TimestampNTZType())]
    )
    return latest_rows(spark, run, ["post_id"], schema)


# ------------------------------------------------------------- expected-result SQL
# The batch answers that the streams must reach once every file is consumed.

TAXI_TRIP_COUNTS_STREAM_SQL = """
SELECT medallion, count(*) AS n_trips FROM taxi_trips
WHERE medallion IS NOT NULL AND trip_time_in_secs IS NOT NULL AND NOT isnan(trip_distance)
  AND NOT isnan(fare_amount) AND NOT isnan(total_amount)
  AND trip_time_in_secs > 60 AND trip_distance > 0.10 AND fare_amount > 0.10 AND total_amount > 0.10
GROUP BY medallion
"""

HOURLY_TRIP_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n_trips, sum(total_amount) AS total_amount_sum
FROM taxi_trips
WHERE pickup_datetime IS NOT NULL AND trip_time_in_secs IS NOT NULL AND NOT isnan(trip_distance)
  AND NOT isnan(fare_amount) AND NOT isnan(total_amount)
  AND trip_time_in_secs > 60 AND trip_distance > 0.10 AND fare_amount > 0.10 AND total_amount > 0.10
GROUP BY 1
"""

AIRLINE_DELAY_TOTALS_STREAM_SQL = """
SELECT airline, day_of_week, sum(departure_delay) AS total_delay, count(*) AS n_flights
FROM flights GROUP BY 1, 2 HAVING count(departure_delay) > 0
"""

LIKE_COUNTS_STREAM_SQL = """
SELECT post_id, count(DISTINCT person_id) AS n_likers, min(creation_date) AS first_like FROM likes GROUP BY post_id
"""
