"""Evaluation of 0/1 classifiers and regressors as single aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import binary_counts_metrics

CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]


def binary_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
                   columns: list[str] | None = None) -> DataFrame:
    """One row of tp, fp, fn, tn, accuracy, precision, recall and f1 (class 1 positive).

    ``columns`` picks and orders the output columns. All counts come from one pass.
    """
    out = predictions.agg(*binary_counts_metrics(label, prediction))
    return out.select(*columns) if columns else out


def confusion_cells(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for all four cells of the 2x2 table, empty cells as 0."""
    m = predictions.agg(*binary_counts_metrics(label, prediction)[:4])
    cells = F.array(
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
    )
    return m.select(F.inline(cells))


def regression_errors(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with mean absolute and mean squared error."""
    e = F.col(prediction) - F.col(label)
    return predictions.agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))
