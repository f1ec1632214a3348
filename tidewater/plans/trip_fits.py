"""Linear fits of fare and total over fit-ready trips.

Every descent step of a linear least-squares model depends on the data only through
the moment sums X'X, X'y, y'y and n. One aggregation over the trips gathers them (a
few dozen numbers, whatever the data size); each step then follows exactly from those
sums, so ten or fifty steps cost one pass over the table instead of one per step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import present
from tidewater.plans.taxi import fit_trips
from tidewater.sources.sinks import store_report
from tidewater.sources.tables import read_table


def moment_sums(df: DataFrame, features: list, target) -> tuple[np.ndarray, np.ndarray, float, int]:
    """X'X, X'y, y'y and n for the given feature columns (an intercept column of ones
    is appended), from one aggregation."""
    xs = list(features) + [F.lit(1.0)]
    d = len(xs)
    exprs = []
    for i in range(d):
        for j in range(i, d):
            exprs.append(F.sum(xs[i] * xs[j]))
    for i in range(d):
        exprs.append(F.sum(xs[i] * target))
    exprs.append(F.sum(target * target))
    exprs.append(F.count(F.lit(1)))
    row = df.agg(*exprs).first()
    vals = [0.0 if v is None else float(v) for v in row]
    xtx = np.zeros((d, d))
    k = 0
    for i in range(d):
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = vals[k]
            k += 1
    xty = np.array(vals[k : k + d])
    yty = vals[k + d]
    n = int(row[-1])
    return xtx, xty, yty, n


def _cost(w: np.ndarray, xtx: np.ndarray, xty: np.ndarray, yty: float) -> float:
    """Sum of squared residuals of weights ``w``, from the moment sums."""
    return float(yty - 2.0 * w @ xty + w @ xtx @ w)


def ols_line_from(df: DataFrame, x: str, y: str) -> DataFrame:
    """Closed-form least-squares slope and intercept of y on x, with the row count.

    Slope and intercept are null when there are fewer than two rows or x is constant.
    """
    return df.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.count("*").alias("n"),
    )


def fare_distance_ols(spark: SparkSession, data_dir: str, max_distance: float = 50.0,
                      output_path: str | None = None) -> DataFrame:
    """Least-squares line of fare on distance over fit-ready trips, also written as one text line."""
    result = ols_line_from(fit_trips(read_table(spark, data_dir, "taxi_trips"), max_distance),
                           "trip_distance", "fare_amount")
    return store_report(result, "fare-distance-line", output_path)


def linear_descent_history(xtx, xty, yty, n, rate: float, steps: int, bold_driver: bool = False):
    """Full-batch descent on the sum of squared errors from zero weights.

    Step i records the weights before its update and their cost ``sum(r^2)``, then
    moves ``w += rate * sum(x r) / n``. With ``bold_driver``, from the second step the
    rate is multiplied by 1.05 when the cost fell and by 0.5 otherwise (never rolling
    back). Returns a list of (step, cost, rate, weights) and the final weights.
    """
    d = len(xty)
    w = np.zeros(d)
    history = []
    previous = None
    for i in range(steps):
        cost = _cost(w, xtx, xty, yty)
        if bold_driver and previous is not None:
            rate = rate * 1.05 if cost < previous else rate * 0.5
        history.append((i, cost, rate, w.copy()))
        grad = xty - xtx @ w
        w = w + rate * grad / max(n, 1)
        previous = cost
    return history, w


def fare_distance_descent_from(df: DataFrame, rate: float = 1e-6, steps: int = 10) -> DataFrame:
    """Gradient descent of fare on distance; one row per step and a final row."""
    spark = df.sparkSession
    xtx, xty, yty, n = moment_sums(df, [F.col("trip_distance")], F.col("fare_amount"))
    history, w = linear_descent_history(xtx, xty, yty, n, rate, steps)
    rows = [(i, float(wi[0]), float(wi[1]), c) for i, c, _, wi in history]
    rows.append((steps, float(w[0]), float(w[1]), _cost(w, xtx, xty, yty)))
    schema = "step int, slope double, intercept double, cost double"
    return spark.createDataFrame(rows, schema)


def fare_distance_descent(spark: SparkSession, data_dir: str, rate: float = 1e-6, steps: int = 10) -> DataFrame:
    """Ten full-batch descent steps of fare on distance with the cost of each."""
    return fare_distance_descent_from(fit_trips(read_table(spark, data_dir, "taxi_trips")), rate, steps)


BOLD_DRIVER_FEATURES = ["w_minutes", "w_distance", "w_fare", "w_surcharge"]


def total_fare_bold_driver_from(df: DataFrame, rate: float = 1e-6, steps: int = 50) -> DataFrame:
    """Descent of total on minutes, distance, fare and surcharge with bold-driver rates."""
    spark = df.sparkSession
    rows = df.where(present("surcharge") & present("total_amount"))
    feats = [F.col("trip_time_in_secs") / 60.0, F.col("trip_distance"), F.col("fare_amount"), F.col("surcharge")]
    xtx, xty, yty, n = moment_sums(rows, feats, F.col("total_amount"))
    history, _ = linear_descent_history(xtx, xty, yty, n, rate, steps, bold_driver=True)
    out = [(i, c, r, *[float(v) for v in wi]) for i, c, r, wi in history]
    schema = T.StructType(
        [T.StructField("step", T.IntegerType()), T.StructField("cost", T.DoubleType()),
         T.StructField("rate", T.DoubleType())]
        + [T.StructField(c, T.DoubleType()) for c in BOLD_DRIVER_FEATURES + ["intercept"]]
    )
    return spark.createDataFrame(out, schema)


def total_fare_bold_driver(spark: SparkSession, data_dir: str, rate: float = 1e-6, steps: int = 50) -> DataFrame:
    """Fifty bold-driver descent steps of total over fit-ready trips up to 100 miles."""
    trips = fit_trips(read_table(spark, data_dir, "taxi_trips"), max_distance=100.0)
    return total_fare_bold_driver_from(trips, rate, steps)


# ------------------------------------------------------------- expected-result SQL

_FIT50 = """
SELECT trip_distance AS x, fare_amount AS y FROM taxi_trips
WHERE trip_time_in_secs BETWEEN 120 AND 3600 AND NOT isnan(fare_amount) AND fare_amount BETWEEN 3 AND 200
  AND NOT isnan(trip_distance) AND trip_distance BETWEEN 1 AND 50
  AND NOT isnan(tolls_amount) AND tolls_amount >= 3
"""

FARE_DISTANCE_OLS_SQL = f"""
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS n FROM ({_FIT50})
"""

# The descent written as a recursive query: each step's weights follow from the last.
FARE_DISTANCE_DESCENT_SQL = f"""
WITH RECURSIVE pts AS ({_FIT50}),
s AS (SELECT count(*)::DOUBLE AS n, sum(x*x) AS sxx, sum(x) AS sx, sum(y) AS sy, sum(x*y) AS sxy, sum(y*y) AS syy FROM pts),
g(step, slope, intercept) AS (
  SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE
  UNION ALL
  SELECT step + 1,
         slope + 1e-6 * (sxy - slope * sxx - intercept * sx) / n,
         intercept + 1e-6 * (sy - slope * sx - intercept * n) / n
  FROM g, s WHERE step < 10
)
SELECT step, slope, intercept,
       syy - 2*slope*sxy - 2*intercept*sy + slope*slope*sxx + 2*slope*intercept*sx + n*intercept*intercept AS cost
FROM g, s
"""


def _bold_driver_sql(steps: int = 50, rate: float = 1e-6) -> str:
    """Recursive SQL for the bold-driver descent, written out from the moment sums."""
    xs = ["trip_time_in_secs / 60.0", "trip_distance", "fare_amount", "surcharge", "1.0"]
    d = len(xs)
    sums = [f"sum(({xs[i]}) * ({xs[j]})) AS s{i}{j}" for i in range(d) for j in range(i, d)]
    sums += [f"sum(({xs[i]}) * total_amount) AS s{i}y" for i in range(d)]

    def s(i, j):
        return f"s{min(i, j)}{max(i, j)}"

    def cost(w):
        quad = " + ".join(f"{w}{i} * {w}{j} * {s(i, j)}" for i in range(d) for j in range(d))
        lin = " + ".join(f"{w}{i} * s{i}y" for i in range(d))
        return f"(syy - 2 * ({lin}) + {quad})"

    grads = [f"s{i}y - (" + " + ".join(f"w{j} * {s(i, j)}" for j in range(d)) + ")" for i in range(d)]
    nxt = ", ".join(f"w{i} + rate * ({grads[i]}) / n AS w{i}" for i in range(d))
    zeros = ", ".join(f"0.0::DOUBLE AS w{i}" for i in range(d))
    ws = ", ".join(f"w{i}" for i in range(d))
    return f"""
WITH RECURSIVE m AS (
  SELECT {", ".join(sums)}, sum(total_amount * total_amount) AS syy, count(*)::DOUBLE AS n
  FROM taxi_trips
  WHERE trip_time_in_secs BETWEEN 120 AND 3600 AND NOT isnan(fare_amount) AND fare_amount BETWEEN 3 AND 200
    AND NOT isnan(trip_distance) AND trip_distance BETWEEN 1 AND 100
    AND NOT isnan(tolls_amount) AND tolls_amount >= 3
    AND surcharge IS NOT NULL AND NOT isnan(surcharge) AND total_amount IS NOT NULL AND NOT isnan(total_amount)
),
g(step, {ws}, rate, cost) AS (
  SELECT 0, {zeros}, {rate}::DOUBLE, syy FROM m
  UNION ALL
  SELECT t.step, {", ".join(f"t.w{i}" for i in range(d))},
         CASE WHEN {cost("t.w")} < t.prev THEN t.rate * 1.05 ELSE t.rate * 0.5 END,
         {cost("t.w")}
  FROM (SELECT step + 1 AS step, {nxt}, rate, cost AS prev FROM g, m WHERE step < {steps - 1}) t, m
)
SELECT step, cost, rate, w0 AS w_minutes, w1 AS w_distance, w2 AS w_fare, w3 AS w_surcharge, w4 AS intercept FROM g
"""


TOTAL_FARE_BOLD_DRIVER_SQL = _bold_driver_sql()
