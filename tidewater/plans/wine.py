"""Wine quality classification: weighted logistic regression, linear SVM and boosted
trees on the stored train/test split, and a fixed alcohol rule as a baseline."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.evaluation import CONFUSION_COLUMNS, binary_metrics, confusion_cells
from tidewater.operators.models import assemble, classifier, complement_weights, with_weights
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

WINE_FEATURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol", "red",
]
METRIC_COLUMNS = CONFUSION_COLUMNS + ["precision", "recall", "f1"]
# Iterations per model, as the comparison runs them.
MODEL_ITERATIONS = {"logistic": 5, "svm": 10, "gbt": 50}
# The stand-in rule: a sample is predicted high quality above this alcohol level.
ALCOHOL_RULE_THRESHOLD = 11.5


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def complement_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's train rows and its weight, the other label's share of train rows."""
    train = _samples(spark, data_dir).where(F.col("split") == "train")
    return complement_weights(train, "label")


def prepared_splits(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assembled, weighted train and test rows; rows with a null feature are dropped."""
    complete = samples.na.drop(subset=WINE_FEATURES)
    train = complete.where(F.col("split") == "train")
    test = complete.where(F.col("split") == "test")
    weights = complement_weights(train, "label")
    train = assemble(with_weights(train, weights, "label"), WINE_FEATURES)
    return train, assemble(test, WINE_FEATURES)


def fit_and_score(kind: str, train: DataFrame, test: DataFrame, max_iter: int | None = None,
                  report: dict | None = None) -> DataFrame:
    """Fit one weighted classifier on train and return its test metrics row."""
    iters = MODEL_ITERATIONS[kind] if max_iter is None else max_iter
    started = time.perf_counter()
    model = classifier(kind, iters).fit(train)
    if report is not None:
        report[f"fit_seconds_{kind}"] = time.perf_counter() - started
    return binary_metrics(model.transform(test), "label", "prediction", METRIC_COLUMNS)


def _fit_one(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    train, test = prepared_splits(_samples(spark, data_dir))
    train = train.cache()
    try:
        return fit_and_score(kind, train, test)
    finally:
        train.unpersist()


def wine_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of an unregularised class-weighted logistic regression (5 iterations)."""
    return _fit_one(spark, data_dir, "logistic")


def wine_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of a class-weighted linear SVM (10 iterations)."""
    return _fit_one(spark, data_dir, "svm")


def wine_gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of class-weighted gradient-boosted trees (50 iterations)."""
    return _fit_one(spark, data_dir, "gbt")


def wine_classifier_comparison(spark: SparkSession, data_dir: str, report: dict | None = None) -> DataFrame:
    """Logistic regression, linear SVM and boosted trees side by side on the test rows.

    The train class distribution is logged and, with ``report``, stored under
    ``train_class_distribution`` along with each model's fit time.
    """
    samples = _samples(spark, data_dir)
    train, test = prepared_splits(samples)
    train = train.cache()
    dist = {r.label: r.n_rows for r in complement_weights(train, "label").collect()}
    log.info("wine train class distribution: %s", dist)
    if report is not None:
        report["train_class_distribution"] = dist
    rows = None
    try:
        for kind in ("logistic", "svm", "gbt"):
            m = fit_and_score(kind, train, test, report=report).select(F.lit(kind).alias("model"), *METRIC_COLUMNS)
            rows = m if rows is None else rows.unionByName(m)
    finally:
        train.unpersist()
    return rows


def _rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _samples(spark, data_dir).where((F.col("split") == "test") & F.col("alcohol").isNotNull())
    return test.select("label", (F.col("alcohol") > ALCOHOL_RULE_THRESHOLD).cast("int").alias("prediction"))


def wine_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the alcohol rule on the test rows, all four present."""
    return confusion_cells(_rule_predictions(spark, data_dir))


def wine_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the alcohol rule on the test rows."""
    m = binary_metrics(_rule_predictions(spark, data_dir))
    return m.select((F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
                    "accuracy", "precision", "recall", "f1")


# ------------------------------------------------------------- expected-result SQL

COMPLEMENT_CLASS_WEIGHTS_SQL = """
SELECT label, count(*) AS n_rows,
       ((SELECT count(*) FROM wine_samples WHERE split = 'train') - count(*))::DOUBLE
         / (SELECT count(*) FROM wine_samples WHERE split = 'train') AS weight
FROM wine_samples WHERE split = 'train' GROUP BY label
"""

_RULE = """
WITH p AS (SELECT label, (alcohol > 11.5)::INT AS prediction FROM wine_samples
           WHERE split = 'test' AND alcohol IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM p)
"""

WINE_RULE_CONFUSION_SQL = _RULE + """
SELECT 1 AS label, 1 AS prediction, tp AS n FROM c UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 0, 0, tn FROM c
"""

WINE_RULE_METRICS_SQL = _RULE + """
SELECT tp + fp + fn + tn AS n, (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(tp + fn, 0) AS recall,
       tp::DOUBLE / nullif(tp + (fp + fn) / 2.0, 0) AS f1 FROM c
"""
