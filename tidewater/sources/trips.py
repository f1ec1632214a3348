"""The taxi trip feed: its 17-field layout and the raw comma-separated line parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import finite_number

# The 17 fields of a trip record, in feed order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("medallion", T.StringType()),
        T.StructField("hack_license", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("trip_time_in_secs", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("surcharge", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
N_TRIP_FIELDS = len(TRIP_COLUMNS)

# Positions of the fields the line parser reads and validates.
_SECS, _DIST, _FARE, _SURCHARGE, _TOLLS, _TOTAL = (
    TRIP_COLUMNS.index(n)
    for n in (
        "trip_time_in_secs",
        "trip_distance",
        "fare_amount",
        "surcharge",
        "tolls_amount",
        "total_amount",
    )
)

# Characters stripped from both ends of every field: spaces and carriage returns.
_PAD = " \r"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def classify_trip_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each raw line into trimmed fields and decide whether it is accepted.

    Adds ``fields`` (array of strings), ``reason`` (null when accepted, else the first
    failing check: ``field_count``, ``not_numeric`` or ``out_of_range``) and the parsed
    numeric fields. Each line is handled on its own, so this is a narrow step.
    """
    fields = F.transform(F.split(F.col(line_col), ",", -1), lambda f: F.btrim(f, F.lit(_PAD)))
    df = lines.withColumn("fields", fields)
    f = F.col("fields")

    def num(i: int):
        return finite_number(F.try_element_at(f, F.lit(i + 1)))

    df = df.withColumns(
        {
            "_secs": num(_SECS),
            "_dist": num(_DIST),
            "_fare": num(_FARE),
            "_total": num(_TOTAL),
        }
    )
    checked = [F.col(c) for c in ("_secs", "_dist", "_fare", "_total")]
    numeric = F.lit(True)
    for c in checked:
        numeric = numeric & c.isNotNull()
    in_range = (
        (F.col("_secs") > 60)
        & (F.col("_dist") > 0.10)
        & (F.col("_fare") > 0.10)
        & (F.col("_total") > 0.10)
    )
    reason = (
        F.when(F.size(f) != N_TRIP_FIELDS, F.lit("field_count"))
        .when(~numeric, F.lit("not_numeric"))
        .when(~in_range, F.lit("out_of_range"))
    )
    return df.withColumn("reason", reason)


def typed_trip_columns(fields: str) -> list[Column]:
    """All trip columns in their types from an array of trimmed fields; null where a field cannot be read."""
    columns = []
    for i, field in enumerate(TRIP_SCHEMA.fields, 1):
        text = F.try_element_at(fields, F.lit(i))
        if isinstance(field.dataType, T.TimestampNTZType):
            value = F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = finite_number(text).try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return columns


def accepted_trip_lines(classified: DataFrame) -> DataFrame:
    """Typed trips from the accepted lines of :func:`classify_trip_lines`."""
    f = F.col("fields")
    return classified.where(F.col("reason").isNull()).select(
        "line_id",
        f[0].alias("medallion"),
        f[1].alias("hack_license"),
        F.col("_secs").try_cast("bigint").alias("trip_time_in_secs"),
        F.col("_dist").alias("trip_distance"),
        F.col("_fare").alias("fare_amount"),
        finite_number(f[_SURCHARGE]).alias("surcharge"),
        finite_number(f[_TOLLS]).alias("tolls_amount"),
        F.col("_total").alias("total_amount"),
    )


def rejected_trip_lines(classified: DataFrame) -> DataFrame:
    """The quarantined lines of :func:`classify_trip_lines`, with their first failing check."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "reason")
