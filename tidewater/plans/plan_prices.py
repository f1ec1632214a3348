"""Streaming-plan price regression: basic monthly price from library size, number of
shows and number of movies (collinear, size = shows + movies) with three models."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.evaluation import regression_errors
from tidewater.operators.models import assemble
from tidewater.plans.taxi import split_label
from tidewater.sources.tables import read_table

PRICE_FEATURES = ["total_library_size", "num_tv_shows", "num_movies"]
SPLIT_SEED = 200


def plan_price_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, Gaussian GLM and tree models of the basic price with test MAE and MSE.

    Rows are split 70/30 by a seeded hash of the country code. On collinear features
    the two linear fits give the same predictions even though their coefficients are
    not unique.
    """
    prices = read_table(spark, data_dir, "plan_prices").withColumn(
        "split", split_label((0.7, 0.3), SPLIT_SEED, ["country_code"])
    )
    data = assemble(prices, PRICE_FEATURES).select(
        "features", F.col("cost_per_month_basic").alias("label"), "split"
    )
    train = data.where(F.col("split") == "train").cache()
    test = data.where(F.col("split") == "test")
    models = {
        "linear": LinearRegression(maxIter=50, regParam=0.0),
        "glm": GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=50, regParam=0.0),
        "tree": DecisionTreeRegressor(maxDepth=5, maxBins=5, seed=SPLIT_SEED),
    }
    n = {"n_train": train.select(F.count("*")).scalar(), "n_test": test.select(F.count("*")).scalar()}
    out = None
    for name, est in models.items():
        errs = regression_errors(est.fit(train).transform(test)).withColumns(n)
        row = errs.select(F.lit(name).alias("model"), "n_train", "n_test", "mae", "mse")
        out = row if out is None else out.unionByName(row)
    train.unpersist()
    return out
