"""MLlib model fitting with class weights and feature assembly.

All fitting happens in the JVM through MLlib; these helpers only prepare columns.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column (rows with nulls must be removed first)."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def complement_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """``(label, n_rows, weight)``: each class weighted by the other class's share of rows.

    Classes are 0 and 1; the class table has at most two rows, so the share is taken
    over a window of those rows only.
    """
    counts = train.groupBy(label).agg(F.count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).alias("label"), "n_rows", ((total - F.col("n_rows")) / total).alias("weight")
    )


def with_weights(df: DataFrame, weights: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach each row's class weight; the weight table has one row per class."""
    w = weights.select(F.col("label").alias(label), F.col("weight").alias(out))
    return df.join(F.broadcast(w), label)


def classifier(kind: str, max_iter: int, features: str = "features", label: str = "label",
               weight: str | None = "weight", seed: int = 7):
    """A weighted MLlib classifier: ``logistic`` (unregularised), ``svm`` or ``gbt``."""
    common = {"featuresCol": features, "labelCol": label}
    if weight:
        common["weightCol"] = weight
    if kind == "logistic":
        return LogisticRegression(maxIter=max_iter, regParam=0.0, **common)
    if kind == "svm":
        return LinearSVC(maxIter=max_iter, **common)
    if kind == "gbt":
        return GBTClassifier(maxIter=max_iter, seed=seed, **common)
    raise ValueError(f"unknown classifier {kind!r}")
