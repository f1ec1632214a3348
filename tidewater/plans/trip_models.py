"""Models over clean trips: total from distance and tolls (least squares, Gaussian GLM,
regression tree) and a weighted logistic classifier for high fares.

Train and test come from a seeded hash of each stored row's position, so the split is
repeatable, disjoint and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import present
from tidewater.operators.evaluation import binary_metrics, regression_errors
from tidewater.operators.models import assemble, classifier, complement_weights, with_weights
from tidewater.plans.taxi import clean_trips, split_label
from tidewater.sources.tables import read_table_with_row_key

REGRESSION_FEATURES = ["trip_distance", "tolls_amount"]
CLASSIFIER_FEATURES = ["trip_time_in_secs", "trip_distance", "surcharge", "tolls_amount"]
# A trip is a high-fare trip above this fare.
HIGH_FARE = 30.0
SPLIT_SEED = 200


def split_clean_trips(spark: SparkSession, data_dir: str, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Clean trips with the ``required`` columns present, split about 70/30."""
    trips = clean_trips(read_table_with_row_key(spark, data_dir, "taxi_trips"))
    for c in required:
        trips = trips.where(present(c))
    trips = trips.withColumn("split", split_label((0.7, 0.3), SPLIT_SEED, ["_row_file", "_row_index"]))
    return trips.where(F.col("split") == "train"), trips.where(F.col("split") == "test")


def _regression_result(model_kind: str, spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_clean_trips(spark, data_dir, REGRESSION_FEATURES)
    train = assemble(train, REGRESSION_FEATURES).select("features", F.col("total_amount").alias("label")).cache()
    test = assemble(test, REGRESSION_FEATURES).select("features", F.col("total_amount").alias("label"))
    if model_kind == "linear":
        est = LinearRegression(maxIter=50, regParam=0.0)
    elif model_kind == "glm":
        est = GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=50, regParam=0.0)
    else:
        est = DecisionTreeRegressor(maxDepth=5, maxBins=5, seed=SPLIT_SEED)
    model = est.fit(train)
    train.unpersist()
    errors = regression_errors(model.transform(test))
    out = errors.withColumns(
        {"n_train": train.select(F.count("*")).scalar(), "n_test": test.select(F.count("*")).scalar()}
    )
    if model_kind == "tree":
        leaves = (model.numNodes + 1) // 2
        return out.select("mae", "mse", "n_train", "n_test", F.lit(leaves).cast("int").alias("n_leaves"))
    coef = [float(c) for c in model.coefficients]
    return out.select(
        F.lit(coef[0]).alias("coef_distance"), F.lit(coef[1]).alias("coef_tolls"),
        F.lit(float(model.intercept)).alias("intercept"), "mae", "mse", "n_train", "n_test",
    )


def trip_total_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of total on distance and tolls, with held-out MAE and MSE."""
    return _regression_result("linear", spark, data_dir)


def trip_total_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian identity-link GLM of total on distance and tolls, with held-out errors."""
    return _regression_result("glm", spark, data_dir)


def trip_total_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree (depth 5, 5 bins) of total on distance and tolls."""
    return _regression_result("tree", spark, data_dir)


def trip_high_fare_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted logistic classifier of fare > 30 from time, distance, surcharge and tolls."""
    train, test = split_clean_trips(spark, data_dir, CLASSIFIER_FEATURES)
    label = (F.col("fare_amount") > HIGH_FARE).cast("int").alias("label")
    train = train.select(*CLASSIFIER_FEATURES, label)
    test = test.select(*CLASSIFIER_FEATURES, label)
    weights = complement_weights(train, "label")
    train = assemble(with_weights(train, weights, "label"), CLASSIFIER_FEATURES).cache()
    model = classifier("logistic", 5).fit(train)
    train.unpersist()
    return binary_metrics(model.transform(assemble(test, CLASSIFIER_FEATURES)))
